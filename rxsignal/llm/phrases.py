"""Phrases whose words occur together more often than apart, from suffix trees built in independent parts.

The tree of all suffixes of the corpus, cut off after a few words, holds the count of every short phrase: the total of
the leaves below its node. It is built by vertical partitioning, as ERA does for strings on disk: suffixes are divided by
their first words into groups that fit a memory budget, and each group's subtrees are built on their own.

Few phrases occur often, so a first pass counts runs of up to three words in a table of counters of fixed size, by hash. A
suffix is cut where the next run can't be frequent. Counters only ever count too much, so no frequent phrase is lost.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxsignal.llm.frames import materialize, text_bytes
from rxsignal.llm.text import LOWER, _byte_class, mix, split_words, text_blocks

DEPTH = 4  # words of the longest phrase
BUDGET = 100_000  # suffixes of which one task builds subtrees at a time
SLICE = 1 << 16  # counters that one task adds up
MAX_BITS = 27  # of the number of counters, of which the result takes one bit each: 16 MB
BREAKS = _byte_class(*[(ord(c), ord(c)) for c in ".,;:!?"], (0x0A, 0x0D))
WORD = ~(BREAKS | _byte_class((0x20, 0x20), (0x09, 0x09)))
WORDS = [f"w{i}" for i in range(1, DEPTH + 1)]


def _runs(batch: pa.RecordBatch) -> Iterator[tuple]:
    """For each block of texts its lower-case bytes and words, each word's row, and the runs of one, two and three words: their
    hashes, which depend on the language too, and whether each word does begin one."""
    langs = batch.column("lang").dictionary_encode()
    salt = np.array([hash_text(x) for x in langs.dictionary.to_pylist()] or [0], np.uint64)
    codes = langs.indices.to_numpy(zero_copy_only=False)
    for low, _, content, offsets in text_blocks(batch.column("text")):
        content = LOWER[content]
        words = split_words(content, offsets, WORD)
        if len(words.starts) == 0:
            continue
        row = low + np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))
        breaks = np.concatenate([[0], np.cumsum(BREAKS[content])])
        pair = np.zeros(len(row) + 1, bool)
        pair[:-2] = (row[1:] == row[:-1]) & (breaks[words.ends[:-1]] == breaks[words.starts[1:]])
        single = mix(words.hashes ^ salt[codes[row]])
        double = mix(single * np.uint64(3) + np.roll(words.hashes, -1))
        triple = mix(double * np.uint64(3) + np.roll(words.hashes, -2))
        yield content, words, row, [(single, np.ones(len(row), bool)), (double, pair[:-1]), (triple, pair[:-1] & pair[1:])]


def hash_text(text: str) -> int:
    """A 64-bit hash that is the same in every process."""
    value = 1469598103934665603
    for byte in text.encode():
        value = (value ^ byte) * 1099511628211 % 2**64
    return value


def _count_by_hash(bits: int) -> Callable:
    """Counts of runs by hash, of one task: the counters that aren't 0, in slices. 255 stands for more, too."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(1 << bits, np.uint8)
        for batch in batches:
            for _, _, _, runs in _runs(batch):
                at, n = np.unique(np.concatenate([hashes[begins] for hashes, begins in runs]) >> np.uint64(64 - bits), return_counts=True)
                counters[at] = np.minimum(counters[at] + n, 255)
        for number in range(len(counters) // SLICE):
            part = counters[number * SLICE:(number + 1) * SLICE]
            at = np.flatnonzero(part)
            if len(at):
                yield pa.RecordBatch.from_pydict({"slice": pa.array([number], pa.int32()), "places": [at.astype(np.uint16).tobytes()],
                                                  "counts": [part[at].tobytes()]})
    return count


def _frequent(min_count: int) -> Callable:
    """Which counters of a slice reach the least count, as bits."""
    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(SLICE, np.int64)
        for places, counts in zip(table["places"], table["counts"]):
            total[np.frombuffer(places.as_buffer(), np.uint16)] += np.frombuffer(counts.as_buffer(), np.uint8)
        bits = np.packbits(total >= min_count).tobytes()
        return pa.table({"slice": table["slice"].slice(0, 1), "bits": pa.array([bits], pa.binary())})
    return add


def frequent_hashes(texts: DataFrame, min_count: int) -> np.ndarray:
    """One bit for each value of the leading bits of a hash: unset if no run with it can reach the least count."""
    size = text_bytes(texts, "text")
    bits = min(MAX_BITS, max(SLICE.bit_length() - 1, math.ceil(math.log2(size / 32 + 1))))
    counted = texts.mapInArrow(_count_by_hash(bits), "slice int, places binary, counts binary")
    found = np.zeros((1 << bits) // 8, np.uint8)
    for row in counted.groupBy("slice").applyInArrow(_frequent(min(min_count, 255)), "slice int, bits binary").collect():
        found[row["slice"] * SLICE // 8:(row["slice"] + 1) * SLICE // 8] = np.frombuffer(row["bits"], np.uint8)
    return found


def _suffixes(frequent: np.ndarray) -> Callable:
    """The suffixes that begin at each word, cut where they can't be frequent, with how often each occurs in the block.

    A suffix of no words stands for a word that is rare by itself.
    """
    shift = np.uint64(64 - (len(frequent) * 8).bit_length() + 1)

    def known(hashes: np.ndarray) -> np.ndarray:
        at = (hashes >> shift).astype(np.int64)
        return (frequent[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 == 1

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for content, words, row, runs in _runs(batch):
                n = len(row)
                one, two, three = (np.concatenate([begins & known(hashes), np.zeros(DEPTH, bool)]) for hashes, begins in runs)
                following = np.concatenate([words.hashes, np.zeros(DEPTH, np.uint64)])
                going = one[:n]
                depth, key = going.astype(np.int64), np.where(going, runs[0][0], _salt(row, langs))
                for i in range(1, DEPTH):
                    going = going & (two[:n] if i == 1 else three[i - 2:n + i - 2])
                    depth += going
                    key = np.where(going, mix(key * np.uint64(5) + following[i:n + i]), key)
                _, first, counts = np.unique(key, return_index=True, return_counts=True)
                text = content.tobytes()
                starts, ends = words.starts.tolist(), words.ends.tolist()
                columns = [[text[starts[at + i]:ends[at + i]] if i < d else None for at, d in zip(first.tolist(), depth[first].tolist())]
                           for i in range(DEPTH)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([langs[r] for r in row[first].tolist()], pa.string()),
                     *[pa.array(c, pa.binary()).cast(pa.string()) for c in columns], pa.array(counts, pa.int64())], ["lang", *WORDS, "n"])
    return cut


def _salt(row: np.ndarray, langs: list[str]) -> np.ndarray:
    """Per word the hash of its language alone."""
    by_lang = {lang: hash_text(lang) for lang in set(langs)}
    return np.array([by_lang[lang] for lang in langs], np.uint64)[row]


def _subtrees(min_count: int) -> Callable:
    """Totals of all nodes below the prefixes of one group that reach the least count.

    A node above the group's prefix has leaves in other groups too, so its part of the total is kept in any case.
    """
    def build(table: pa.Table) -> pa.Table:
        names = ["lang", *WORDS]
        codes = [pc.fill_null(table[c].combine_chunks().dictionary_encode().indices, -1).to_numpy(zero_copy_only=False) for c in names]
        order = np.lexsort(codes[::-1])
        leaves, prefix = table["n"].to_numpy()[order], table["prefix"].to_numpy()[order]
        new = np.zeros(len(order), bool)
        new[:1] = True
        new[1:] |= codes[0][order][1:] != codes[0][order][:-1]
        found = []
        for depth, code in enumerate(codes[1:], start=1):
            code = code[order]
            new[1:] |= code[1:] != code[:-1]
            at = np.flatnonzero(new)
            total = np.add.reduceat(leaves, at)
            at, total = (x[(code[at] >= 0) & ((total >= min_count) | (depth < prefix[at]))] for x in (at, total))
            rows = table.take(order[at])
            phrase = pc.binary_join_element_wise(*[rows[w].combine_chunks() for w in WORDS[:depth]], " ")
            found.append(pa.table({"lang": rows["lang"].combine_chunks(), "phrase": phrase, "size": pa.array(np.full(len(at), depth), pa.int32()),
                                   "f": pa.array(total, pa.int64())}))
        return pa.concat_tables(found)
    return build


def count_phrases(docs: DataFrame, min_count: int, budget: int = BUDGET) -> tuple[DataFrame, DataFrame]:
    """Counts per language of all words, (lang, n), and of the phrases of up to ``DEPTH`` words that occur at least
    ``min_count`` times, (lang, phrase, size, f)."""
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    schema = f"lang string, {', '.join(f'{w} string' for w in WORDS)}, n long"
    cut = texts.mapInArrow(_suffixes(frequent_hashes(texts, min_count)), schema)
    suffixes = materialize(cut.groupBy("lang", *WORDS).agg(F.sum("n").alias("n")), "suffixes")
    words = suffixes.groupBy("lang").agg(F.sum("n").alias("n"))
    # A prefix with more suffixes than the budget is made longer. There are at most as many as budgets in the table.
    divided = suffixes.filter("w1 is not null").withColumn("prefix", F.lit(1))
    for size in (1, 2):
        keys = ["lang", *WORDS[:size]]
        large = divided.filter(F.col("prefix") == size).groupBy(*keys).count().filter(F.col("count") > budget).select(*keys, F.lit(1).alias("longer"))
        # Written first, so that Spark knows how small it is before it plans the join.
        divided = divided.join(materialize(large.coalesce(1), "prefixes"), keys, "left").withColumn(
            "prefix", F.col("prefix") + F.coalesce("longer", F.lit(0))).drop("longer")
    groups = max(1, math.ceil(suffixes.count() / budget * 2))
    start = F.xxhash64("lang", "w1", F.when(F.col("prefix") > 1, F.col("w2")), F.when(F.col("prefix") > 2, F.col("w3")))
    nodes = divided.withColumn("group", F.pmod(start, F.lit(groups))).groupBy("group").applyInArrow(
        _subtrees(min_count), "lang string, phrase string, size int, f long")
    totals = nodes.groupBy("lang", "phrase", "size").agg(F.sum("f").alias("f")).filter(F.col("f") >= min_count)
    return words, materialize(totals, "phrases")


def _part(words: str, start: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice(F.col(words), start, size), " ")


def find_collocations(docs: DataFrame, min_count: int = 30, covered_percent: int = 80, limit: int = 2000) -> DataFrame:
    """The phrases of 2 to 4 words of each language that are most tightly bound: (lang, rank, phrase, a, l, r, n, score).

    Phrases lie within a piece of text without ``.,;:!?`` or a line break; A-Z count as a-z. ``a`` is how often the phrase
    occurs. Its score is 2,000,000 a / (l + r), rounded down, where ``l`` and ``r`` count the two parts at the cut with the
    lowest score. A phrase goes if a longer one that contains it occurs at least ``covered_percent`` as often. ``n`` counts
    all words of the language. A null language counts as ``und``, a null text as empty; repeated rows count each time; ties
    go to the more frequent phrase, then by its bytes. An empty table gives no rows. Other columns are ignored.
    """
    words, phrases = count_phrases(docs, min_count)
    candidates = phrases.filter("size > 1").select("lang", "phrase", "size", F.col("f").alias("a"), F.split("phrase", " ").alias("words"))
    cuts = candidates.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", _part("words", F.lit(1), F.col("k")).alias("first"), _part("words", F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    counted = (cuts.join(phrases.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l")), ["lang", "first"])
               .join(phrases.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r")), ["lang", "rest"]))
    # In decimals, as the product may pass 64 bits.
    score = F.expr("cast(a as decimal(20, 0)) * cast(2000000 as decimal(7, 0)) div (cast(l as decimal(20, 0)) + r)").cast("long")
    scored = counted.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    places = F.explode(F.expr("flatten(transform(sequence(2, size - 1), s -> transform(sequence(1, size - s + 1), i -> array_join(slice(words, i, s), ' '))))"))
    within = (candidates.filter("size > 2").select("lang", "a", places.alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = (scored.join(within, ["lang", "phrase"], "left")
            .filter(F.coalesce(F.col("longer").cast("decimal(20, 0)") * 100 < F.col("a").cast("decimal(20, 0)") * covered_percent, F.lit(True))))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return (kept.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= limit).join(words, "lang")
            .select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
