"""The stages of the corpus pipeline, on documents made up for the test."""

import random

import corpus_pipeline
from pyspark.sql import functions as F

from test_text_operators import words_of


def documents(spark):
    copied, passage = " ".join(words_of(1, 80)), " ".join(words_of(2, 40))
    rows = [(1, copied), (1, copied), (2, copied + " more"), (3, " ".join(words_of(3, 60)) + " " + passage), (4, passage + " " + " ".join(words_of(4, 60))),
            (5, None), (6, ""), (None, " ".join(words_of(6, 50)))]
    return spark.createDataFrame([(i, t, f"hit {i}", 0) for i, t in rows], "doc_id long, text string, N_HIT string, n_chars long")


def test_one_of_equal_rows_stays(spark):
    kept = corpus_pipeline.keep_one_of_similar(spark, documents(spark), "")
    assert sorted((r.doc_id or 0 for r in kept.collect())) == [0, 1, 3, 4, 5, 6]
    assert kept.columns == documents(spark).columns


def test_stages_keep_columns_named_like_results(spark, tmp_path):
    docs = corpus_pipeline.keep_one_of_similar(spark, documents(spark), "")
    cut = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    left = {r.doc_id: (len((r.text or "").split()), r.N_HIT) for r in cut.collect()}
    assert left == {1: (80, "hit 1"), 3: (60, "hit 3"), 4: (60, "hit 4"), 5: (0, "hit 5"), 6: (0, "hit 6"), None: (50, "hit None")}
    spark.createDataFrame([(9, " ".join(words_of(3, 60)[20:32]))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = corpus_pipeline.drop_contaminated(spark, cut, str(tmp_path))
    assert {(r.doc_id, r.N_HIT) for r in clean.collect()} == {(i, f"hit {i}") for i in (1, 4, 5, 6, None)}
    for _, stage in corpus_pipeline.STAGES[1:3]:
        assert stage(spark, docs.limit(0), "").count() == 0


def test_the_whole_pipeline(spark, tmp_path):
    r = random.Random(1)
    good, bad = [f"word{i}" for i in range(300)], [f"junk{i}" for i in range(300)]
    rows = [(i, " ".join(r.choices(good if i % 3 else bad, k=60))) for i in range(300)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, rows[1][1])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    tokens = corpus_pipeline.run(spark, str(tmp_path))
    assert {x.doc_id for x in tokens.collect()} == {i for i in range(300) if i % 3} - {1}
    assert tokens.filter(F.size("token_ids") != F.col("n_tokens")).isEmpty() and tokens.filter("n_tokens < 60").isEmpty()
