"""Documents that share most of their runs of five words.

1. Texts with equal sets of runs (shingles) are copies; from here on one stands for all.
2. Texts that agree on a band of MinHash values share a bucket. Each is linked to two texts of its bucket,
   chosen by hash, which connects most groups of near copies with few links.
3. A link's MinHash values are compared a few at a time. It is dropped once the chance that the Jaccard
   similarity reaches the threshold, given the agreement so far, falls below a tolerance.
4. Where that leaves a bucket in several parts, near copies may be unlike both chosen texts. All texts of such
   a bucket are compared with each other in the same way, in blocks.
5. What is connected then is a neighbourhood. Its texts meet once, in blocks, and all similarities are
   worked out exactly from the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxsignal.llm.components import connected_components
from rxsignal.llm.frames import materialize
from rxsignal.llm.text import ALPHANUMERIC, Words, mix, split_words, text_blocks, window_hashes

BANDS, ROWS = 32, 5
VALUES = BANDS * ROWS
STEP = 16  # MinHash values compared at a time
BLOCK = 512  # texts of a neighbourhood that are compared with as many others in one task
BUCKET_BLOCK = 1024  # the same for the MinHash values of a bucket's texts
_FACTORS = np.random.default_rng(5).integers(1, 2**31, VALUES).astype(np.uint32) * np.uint32(2) + np.uint32(1)


def _shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words, and where each text's begin and end. A shorter text is one run."""
    found, at = window_hashes(words, size)
    ends = np.searchsorted(at, words.first)
    short = np.flatnonzero((np.diff(words.first) > 0) & (np.diff(words.first) < size))
    own = [mix(np.bitwise_xor.reduce(mix(words.hashes[a:b] + np.arange(b - a, dtype=np.uint64)), keepdims=True))
           for a, b in zip(words.first[short], words.first[short + 1])]
    if own:
        found = np.insert(found, ends[short], np.concatenate(own))
        ends = ends + np.searchsorted(short, np.arange(len(ends)))
    return found, ends


def _sets(column: pa.ChunkedArray | pa.Array, size: int) -> Iterator[list[np.ndarray]]:
    for _, _, content, at in text_blocks(column):
        found, ends = _shingles(split_words(content, at, ALPHANUMERIC, lower=True), size)
        yield [np.unique(found[a:b]) for a, b in zip(ends[:-1], ends[1:])]


def _set_key(shingles: np.ndarray) -> int:
    """The same for equal sets only, up to 64-bit hashing."""
    return int(mix(np.array([mix(shingles).sum() + np.uint64(len(shingles))], np.uint64)).view(np.int64)[0])


def _sketch(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for sets in _sets(batch.column("text"), size):
                full = [i for i, s in enumerate(sets) if len(s)]
                keys, prints = [None] * len(sets), [None] * len(sets)
                if full:
                    starts = np.cumsum([0] + [len(sets[i]) for i in full[:-1]])
                    low = (np.concatenate([sets[i] for i in full]) >> np.uint64(32)).astype(np.uint32)
                    values = np.stack([np.minimum.reduceat(low * f, starts) for f in _FACTORS], 1)
                    values = (mix(values.astype(np.uint64)) >> np.uint64(48)).astype(np.uint16)
                    for i, v in zip(full, values):
                        keys[i], prints[i] = _set_key(sets[i]), v.tobytes()
                ids = batch.column("doc_id").slice(row, len(sets))
                row += len(sets)
                yield pa.RecordBatch.from_arrays([ids, pa.array(keys, pa.int64()), pa.array(prints, pa.binary())], ["doc_id", "copy", "minhash"])

    return run


def least_agreement(threshold: float, tolerance: float) -> list[int]:
    """How many of the first STEP, 2 * STEP, ... values must agree for a pair to stay.

    With an even prior, the similarity reaches the threshold after m of n agreements with the chance that
    n + 1 draws of that probability succeed at most m times.
    """
    out = []
    for n in range(STEP, VALUES + 1, STEP):
        chance = np.cumsum([comb(n + 1, k) * threshold**k * (1 - threshold)**(n + 1 - k) for k in range(n + 1)])
        out.append(int(np.searchsorted(chance, tolerance)))
    return out


def _prune(least: list[int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, VALUES) for c in ("one", "other"))
            left, agreed = np.arange(batch.num_rows), np.zeros(batch.num_rows, np.int64)
            for i, enough in enumerate(least):
                part = slice(i * STEP, (i + 1) * STEP)
                agreed = agreed + (one[left, part] == other[left, part]).sum(1)
                left, agreed = left[agreed >= enough], agreed[agreed >= enough]
            yield pa.RecordBatch.from_arrays([batch.column("a").take(pa.array(left)), batch.column("b").take(pa.array(left))], ["a", "b"])

    return run


def _roots(linked: np.ndarray, root: np.ndarray) -> np.ndarray:
    """The smallest of the given numbers that each text is linked to, over any number of steps."""
    while True:
        lower = np.minimum(root, np.where(linked, root, len(root)).min(1))
        lower = lower[lower]
        if (lower == root).all():
            return root
        root = lower


def _join_parts(least: list[int]):
    """Links between the parts of a bucket, from the MinHash values of the texts of two blocks, or of one with itself."""

    def run(rows: pa.Table) -> pa.Table:
        values = np.frombuffer(b"".join(rows["minhash"].to_pylist()), np.uint16).reshape(-1, VALUES).T.copy()
        labels, part = np.unique(rows["label"].to_numpy(), return_inverse=True)
        linked = np.zeros((len(part), len(part)), bool)
        for low in range(0, len(part), 128):
            stay = part[low:low + 128, None] != part
            agreed = np.zeros(stay.shape, np.uint8)
            for i, enough in enumerate(least):
                if not stay.any():
                    break
                for value in values[i * STEP:(i + 1) * STEP]:
                    agreed += value[low:low + 128, None] == value
                stay &= agreed >= enough
            linked[low:low + 128] = stay
        one, other = np.nonzero(linked)
        joined = np.zeros((len(labels), len(labels)), bool)
        joined[part[one], part[other]] = True
        root = _roots(joined, np.arange(len(labels)))
        on = root != np.arange(len(labels))
        return pa.table({"a": labels[on], "b": labels[root[on]]})

    return run


def _compare(size: int, threshold: float):
    """Exact similarities of the texts of two blocks, or of one with itself."""

    def run(rows: pa.Table) -> pa.Table:
        keys, weights = rows["copy"].to_numpy(), rows["copies"].to_numpy()
        second = rows["second"].to_numpy(zero_copy_only=False)
        sets = [s for block in _sets(rows["text"], size) for s in block]
        # Another row may have the id of the text that was asked for; each text counts once.
        right = np.array([_set_key(s) == key for s, key in zip(sets, keys.tolist())])
        index = np.flatnonzero(right)
        index = index[np.unique(np.stack([keys[index], second[index]], 1), axis=0, return_index=True)[1]] if len(index) else index
        keys, weights, second, sets = keys[index], weights[index], second[index], [sets[i] for i in index]
        n, lengths = len(sets), np.array([len(s) for s in sets])
        if n < 2:
            return pa.table({"copy": pa.array([], pa.int64()), "root": pa.array([], pa.int64()), "links": pa.array([], pa.int64())})
        _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        shared = count > 1
        column, owner = (np.cumsum(shared) - 1)[column[shared[column]]], np.repeat(np.arange(n), lengths)[shared[column]]
        order = np.argsort(column, kind="stable")
        column, owner = column[order], owner[order]
        common = np.zeros((n, n), np.float32)
        for low in range(0, int(shared.sum()), 4096):
            a, b = np.searchsorted(column, [low, low + 4096])
            has = np.zeros((n, 4096), np.float32)
            has[owner[a:b], column[a:b] - low] = 1
            common += has @ has.T
        linked = common >= threshold * (lengths[:, None] + lengths - common) - 1e-3
        np.fill_diagonal(linked, False)
        if second.any():
            linked &= second[:, None] != second
        links, root = linked @ weights, _roots(linked, np.arange(n))
        on = links > 0
        return pa.table({"copy": keys[on], "root": keys[root[on]], "links": links[on].astype(np.int64)})

    return run


def _with_partners(rows: DataFrame) -> DataFrame:
    """Repeat each row (block, blocks) for every pair of blocks that its block is in: low, high, and second for the higher one's rows."""
    partners = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda i: F.struct(
        F.least(i, "block").alias("low"), F.greatest(i, "block").alias("high"), (F.col("block") > i).alias("second")))
    return rows.withColumn("p", F.explode(partners)).select(*[c for c in rows.columns if c not in ("block", "blocks")], "p.*")


def _neighbourhoods(copies: DataFrame, least: list[int]) -> DataFrame:
    """Connect texts (copy, minhash) that share a bucket and agree often enough: (node, label), without texts that are alone."""
    bands = copies.select("copy", F.posexplode(F.array(*[
        F.xxhash64(F.lit(i), F.substring("minhash", 1 + 2 * ROWS * i, 2 * ROWS)) for i in range(BANDS)]))).select("copy", F.col("col").alias("bucket"))
    # One centre by an order that all buckets share, so that links repeat, and one by the bucket's own.
    orders = {"c0": F.xxhash64("copy"), "c1": F.xxhash64("copy", "bucket")}
    centres = bands.groupBy("bucket").agg(*[F.min(F.struct(order, "copy"))["copy"].alias(name) for name, order in orders.items()],
                                          F.count("*").alias("n")).filter("n > 1")
    shared = materialize(bands.join(centres, "bucket"), "buckets")
    pairs = shared.select("copy", F.explode(F.array("c0", "c1")).alias("centre")).filter("copy <> centre").select(
        F.least("copy", "centre").alias("a"), F.greatest("copy", "centre").alias("b")).distinct()
    one = copies.select(F.col("copy").alias("a"), F.col("minhash").alias("one"))
    other = copies.select(F.col("copy").alias("b"), F.col("minhash").alias("other"))
    near = pairs.join(one, "a").join(other, "b").mapInArrow(_prune(least), "a long, b long")
    groups = connected_components(near)

    # In a bucket of two, and of three with two centres, all texts have met.
    crowded = shared.filter("n > 3 or n = 3 and c0 = c1").select("bucket", "copy").join(groups.toDF("copy", "label"), "copy", "left").select(
        "bucket", "copy", F.coalesce("label", "copy").alias("label"))
    parted = crowded.groupBy("bucket").agg(F.min("label").alias("lowest"), F.max("label").alias("highest"), F.count("*").alias("n")).filter(
        "lowest <> highest").select("bucket", F.ceil(F.col("n") / BUCKET_BLOCK).cast("int").alias("blocks"))
    members = crowded.join(parted, "bucket").join(copies.select("copy", "minhash"), "copy").select(
        "bucket", "label", "minhash", "blocks", F.pmod(F.xxhash64("copy"), F.col("blocks")).cast("int").alias("block"))
    joined = _with_partners(members).groupBy("bucket", "low", "high").applyInArrow(_join_parts(least), "a long, b long")
    return connected_components(groups.select(F.col("node").alias("a"), F.col("label").alias("b")).unionAll(joined))


def similar_documents(docs: DataFrame, threshold: float = 0.8, size: int = 5, tolerance: float = 1e-6,
                      doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents by the Jaccard similarity of their sets of `size` consecutive words.

    Returns for each row doc_id, class_id (the smallest id among the documents it is linked to, over any
    number of links) and n_links (how many other documents reach the threshold with it). Words are runs of
    digits, letters and non-ASCII characters, ASCII in lower case. A text of fewer than `size` words is one
    run. Null texts and texts without words are alone. Rows without an id are not compared: class_id is
    null. Repeated rows are copies of each other.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    sketches = materialize(rows.mapInArrow(_sketch(size), "doc_id long, copy long, minhash binary"), "sketches")
    copies = materialize(sketches.filter("copy is not null and doc_id is not null").groupBy("copy").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.first("minhash").alias("minhash")), "copies")

    groups = _neighbourhoods(copies.select("copy", "minhash"), least_agreement(threshold, tolerance))
    blocks = materialize(groups.groupBy("label").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")), "blocks")
    members = groups.join(blocks, "label").join(copies.drop("minhash"), groups["node"] == copies["copy"]).select(
        "label", "copy", "copies", F.col("first_id").alias("doc_id"), "blocks", F.pmod(F.xxhash64("copy"), F.col("blocks")).cast("int").alias("block"))
    # Every pair of blocks meets in one task.
    met = _with_partners(rows.join(members, "doc_id").select("label", "copy", "copies", "text", "block", "blocks"))
    found = materialize(met.groupBy("label", "low", "high").applyInArrow(_compare(size, threshold), "copy long, root long, links long"), "links")

    classes = connected_components(found.select(F.col("copy").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("copy").agg(F.sum("links").alias("links"))
    named = copies.select("copy", "first_id", "copies").join(links, "copy", "left").join(classes.withColumnRenamed("node", "copy"), "copy", "left")
    lowest = named.filter("label is not null").groupBy("label").agg(F.min("first_id").alias("lowest"))
    named = named.join(lowest, "label", "left").select("copy", F.coalesce("lowest", "first_id").alias("class_id"),
                                                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    known = F.col("doc_id").isNotNull()
    return sketches.drop("minhash").join(named, "copy", "left").select(
        "doc_id", F.when(known, F.coalesce("class_id", "doc_id")).alias("class_id"), F.when(known, F.coalesce("n_links", F.lit(0))).otherwise(0).alias("n_links"))
