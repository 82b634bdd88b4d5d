"""Hard negatives for contrastive training: rows of another label that score nearly as high as an anchor's positives.

Scores are products of int64 matrices, multiplied by Strassen's recursion: seven products of half the size in place of
eight. Whole numbers make its extra additions exact. Each block of rows keeps only the first rows that an anchor asks for,
and what the blocks keep is merged by keeping the first again.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxsignal.llm.frames import materialize
from rxsignal.llm.vectors import QUERIES, compare, first_of_each, matrix, parts, same_width

LEAF = 32  # a matrix with a side of this length is multiplied directly


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices. Sides of odd length get a row or column of zeros."""
    (m, d), n = a.shape, b.shape[1]
    if min(m, d, n) <= LEAF:
        return a @ b
    a = np.pad(a, ((0, m % 2), (0, d % 2)))
    b = np.pad(b, ((0, d % 2), (0, n % 2)))
    i, j, k = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :j], a[:i, j:], a[i:, :j], a[i:, j:]
    b11, b12, b21, b22 = b[:j, :k], b[:j, k:], b[j:, :k], b[j:, k:]
    p1 = strassen(a11 + a22, b11 + b22)
    p2 = strassen(a21 + a22, b11)
    p3 = strassen(a11, b12 - b22)
    p4 = strassen(a22, b21 - b11)
    p5 = strassen(a11 + a12, b22)
    p6 = strassen(a21 - a11, b11 + b12)
    p7 = strassen(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:m, :n]


def _in_order(anchors: pa.Table, rows: pa.Table) -> tuple[np.ndarray, ...]:
    """Per anchor all rows by falling score, then by id: their ids, labels and scores."""
    a, b = same_width(matrix(anchors["vector"]), matrix(rows["vector"]))
    scores = strassen(a, b.T)
    order = np.argsort(-scores, axis=1, kind="stable")  # rows come in order of their ids
    return rows["vec_id"].to_numpy()[order], rows["label"].to_numpy()[order], np.take_along_axis(scores, order, axis=1)


def _pieces(anchors: pa.Table) -> list[pa.Table]:
    return [anchors.slice(low, 512) for low in range(0, anchors.num_rows, 512)]


def _positives(k: int) -> Callable:
    """The first k other rows of the anchor's label."""
    def solve(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        for part in _pieces(anchors):
            ids, labels, scores = _in_order(part, rows)
            own = part["vec_id"].to_numpy()
            at = first_of_each((labels == part["label"].to_numpy()[:, None]) & (ids != own[:, None]), k)
            found.append(np.stack([own[at[0]], ids[at], scores[at]]))
        anchor, row, score = np.concatenate(found, axis=1)
        return pa.table({"anchor_id": anchor, "positive_id": row, "positive_score": score})
    return solve


def _negatives(k: int, low: int, high: int) -> Callable:
    """For each positive the first k rows of another label within its window of scores."""
    def solve(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = [np.zeros((5, 0), np.int64)]
        for part in _pieces(anchors):
            ids, labels, scores = _in_order(part, rows)
            own, other = part["vec_id"].to_numpy(), labels != part["label"].to_numpy()[:, None]
            positives = part["positives"].to_pylist()
            for number in range(max(map(len, positives))):
                has = np.array([i for i, p in enumerate(positives) if len(p) > number])
                positive, score = (np.array([positives[i][number][name] for i in has], np.int64) for name in ("positive_id", "positive_score"))
                # The same as low * positive <= 100 * negative <= high * positive, in whole numbers that can't grow too large.
                least, most = (np.array([f(int(s)) for s in score], np.int64)[:, None] for f in (lambda s: -(-low * s // 100), lambda s: high * s // 100))
                at = first_of_each(other[has] & (scores[has] >= least) & (scores[has] <= most), k)
                found.append(np.stack([own[has][at[0]], positive[at[0]], ids[has][at], score[at[0]], scores[has][at]]))
        return pa.table(dict(zip(("anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"), np.concatenate(found, axis=1))))
    return solve


def _first(found: DataFrame, k: int, keys: list[str], row: str, score: str) -> DataFrame:
    """Merge what the blocks kept: the first k rows of each key, with their rank."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), row)
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90) -> DataFrame:
    """Negatives of each anchor and positive: (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Both tables have vec_id, vector and label, as ``whole_vectors`` makes them; ids are unique, rows without a label take no
    part. An anchor's positives are the other rows of its label with the highest products, its negatives the rows of other
    labels whose product is from ``low`` to ``high`` percent of the positive's. Ties go to the smaller id. An anchor without
    a positive, or a positive without a negative, has no row; a table without rows gives none.
    """
    labelled, asked = (df.filter("label is not null").select("vec_id", F.col("label").cast("long").alias("label"), "vector") for df in (rows, anchors))
    n, queries = labelled.count(), asked.count()
    groups = max(1, math.ceil(queries / QUERIES * 2))
    everywhere = labelled.withColumn("groups", F.sequence(F.lit(0), F.lit(groups - 1)).cast("array<long>"))
    grouped = asked.withColumn("group", F.pmod(F.xxhash64("vec_id"), F.lit(groups)))
    found = compare(grouped, everywhere, parts(n), _positives(positives), "anchor_id long, positive_id long, positive_score long")
    kept = _first(found, positives, ["anchor_id"], "positive_id", "positive_score")
    chosen = materialize(kept.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives")), "positives")
    windows = compare(grouped.join(chosen, "vec_id"), everywhere, parts(n), _negatives(negatives, low, high),
                      "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    return _first(windows, negatives, ["anchor_id", "positive_id"], "negative_id", "negative_score").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
