"""Language of web pages, from several pieces of evidence joined by Bayes' rule.

The text's likelihood comes from byte runs counted in documents of known language. The language that the
markup declares is right with a known chance. The prior is the host's mix of languages, drawn towards that
of its address suffix, and this towards that of all pages, the more so the fewer pages there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxsignal.llm.frames import materialize, without
from rxsignal.llm.text import text_blocks
from rxsignal.llm.url_rules import host_and_path

BITS = 14
_RUN = 3  # bytes
MAX_LANGUAGES = 200  # that are told apart; their counts reach the driver
OTHER = "und"  # what all further languages count as


def _runs(content: np.ndarray) -> np.ndarray:
    size = max(len(content) - _RUN + 1, 0)
    key = np.zeros(size, np.uint32)
    for i in range(_RUN):
        key |= content[i:i + size].astype(np.uint32) << np.uint32(8 * i)
    return (key * np.uint32(2654435761) >> np.uint32(32 - BITS)).astype(np.int64)


def learn_languages(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, np.ndarray]:
    """Log chances of hashed byte runs in each language, counted over all documents with a text and a language.

    A tag such as en-GB counts as its primary language, en. Of more than MAX_LANGUAGES languages those with the most
    documents are told apart, and the texts of all others count as one, OTHER.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            names = np.array(batch.column("lang").to_pylist(), object)
            for low, high, content, at in text_blocks(batch.column("text")):
                size = np.diff(at)
                for name in set(names[low:high]):
                    own = content[np.repeat(names[low:high] == name, size)]
                    counts[name] = counts.get(name, 0) + np.bincount(_runs(own), minlength=1 << BITS)
        for name, n in counts.items():
            used = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(used), pa.string()), pa.array(used), pa.array(n[used], pa.int64())], ["lang", "run", "n"])

    primary = F.lower(F.regexp_extract(F.col(lang), "^[^-_]*", 0))
    rows = docs.select(F.col(text).alias("text"), primary.alias("lang")).filter("text is not null and lang is not null")
    common = [r.lang for r in rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MAX_LANGUAGES).collect()]
    rows = rows.withColumn("lang", F.when(F.col("lang").isin(common), F.col("lang")).otherwise(OTHER))
    totals: dict[str, np.ndarray] = {}
    for name, at, n in rows.mapInArrow(run, "lang string, run long, n long").groupBy("lang", "run").agg(F.sum("n")).collect():
        totals.setdefault(name, np.ones(1 << BITS))[at] += n
    return {name: np.log(n / n.sum()) for name, n in sorted(totals.items())}


def _shares(logs: Column) -> Column:
    """Chances from unnormalised logs."""
    top = F.array_max(logs)
    raised = F.transform(logs, lambda x: F.exp(x - top))
    return F.transform(raised, lambda x: x / F.aggregate(raised, F.lit(0.0), lambda a, b: a + b))


def identify_languages(pages: DataFrame, model: dict[str, np.ndarray], text: str = "text", url: str = "url", declared: str = "declared",
                       trust: float = 0.9, weight: float = 0.1, smoothing: float = 10.0) -> DataFrame:
    """Add lang, the likeliest language of each page, and probability; columns of these names are replaced.

    `weight` is the share of a text's byte runs that count as independent; `trust` is the chance that the
    declared language is right; `smoothing` is how many pages the next wider prior is worth. A null or empty
    text, a declaration of another or no language and an address without a host say nothing, so that the
    rest decides; the alphabetically first of equals wins. Without any known language both results are null.
    """
    pages = without(pages, "lang", "probability")
    names = list(model)
    if not names:
        return pages.withColumns({"lang": F.lit(None).cast("string"), "probability": F.lit(None).cast("double")})
    table = pages.sparkSession.sparkContext.broadcast(np.stack([model[n] for n in names], 1))

    @F.arrow_udf("array<double>")
    def likelihood(texts: pa.Array) -> pa.Array:
        out = [np.zeros((0, len(names)))]
        for _, _, content, at in text_blocks(texts):
            logs = [weight * table.value[_runs(content[a:b])].sum(0) for a, b in zip(at[:-1], at[1:])]
            out.append(np.stack(logs))
        values = np.concatenate(out)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(values) + 1) * len(names), pa.int32()), pa.array(values.ravel()))

    host = host_and_path(F.col(url))[0]
    own = {"host of the page": host, "suffix of the page": F.substring_index(host, ".", -1), "logs of the page": likelihood(F.col(text))}
    seen = pages.withColumns(own)
    known = F.array(*[F.lit(n) for n in names])
    said = F.lower(F.substring_index(F.col(declared), "-", 1))
    right = F.transform(known, lambda n: F.when(F.array_contains(known, said), F.log(
        F.when(n == said, F.lit(trust)).otherwise(F.lit((1 - trust) / max(len(names) - 1, 1) + 1e-9)))).otherwise(0.0))
    add = lambda a, b: F.zip_with(a, b, lambda x, y: x + y)
    evidence = materialize(seen.withColumn("logs of the page", add(F.col("logs of the page"), right)), "evidence")

    # Sums of the pages' chances by host, then by suffix and over all, each drawn towards the next.
    counts = evidence.select(F.col("host of the page").alias("host"), F.col("suffix of the page").alias("suffix"), _shares(F.col("logs of the page")).alias("p"))
    sums = counts.groupBy("host", "suffix").agg(*[F.sum(F.col("p")[i]).alias(f"h{i}") for i in range(len(names))])
    wider = sums.groupBy("suffix").agg(*[F.sum(f"h{i}").alias(f"s{i}") for i in range(len(names))])
    total = wider.agg(*[F.sum(f"s{i}") for i in range(len(names))]).first()
    overall = [((total[i] or 0) + 1) / (sum(x or 0 for x in total) + len(names)) for i in range(len(names))]

    def drawn(prefix: str, prior: list[Column]) -> list[Column]:
        n = sum((F.col(f"{prefix}{i}") for i in range(len(names))), F.lit(0.0))
        return [(F.col(f"{prefix}{i}") + smoothing * p) / (n + smoothing) for i, p in enumerate(prior)]

    priors = sums.join(wider, "suffix").select(F.col("host").alias("host of the page"), F.array(*[
        F.log(p) for p in drawn("h", drawn("s", [F.lit(p) for p in overall]))]).alias("prior of the page"))
    fused = evidence.join(priors, "host of the page", "left").withColumn(
        "logs of the page", _shares(add(F.col("logs of the page"), F.col("prior of the page"))))
    best = F.array_max("logs of the page")
    return fused.select(*[F.col(f"`{c}`") for c in pages.columns],
                        F.element_at(known, F.array_position(F.col("logs of the page"), best).cast("int")).alias("lang"), best.alias("probability"))
