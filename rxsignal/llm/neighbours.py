"""Exact nearest vectors by inner product, as a Voronoi k-nearest-neighbour join.

A further coordinate gives all rows the same length, so that the greatest product is the least distance. Some rows serve
as pivots, and every query and row belongs to the cell of its nearest pivot. From a summary of each cell, how far it reaches
and how near its nearest rows are, follows how far away the k-th neighbour of a cell's queries can be at most. Only cells
within that distance are compared with them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxsignal.llm.frames import materialize
from rxsignal.llm.vectors import QUERIES, compare, first_of_each, matrix, parts, same_width

PIVOTS = 128  # at most; they and their distances from each other reach every task


class Pivots(NamedTuple):
    """Some of the rows, and the square of the length that the further coordinate brings all rows to."""

    points: np.ndarray
    square: float

    def lift(self, rows: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self.square - (rows * rows).sum(axis=1), 0))

    def distances(self, rows: np.ndarray, lifted: bool) -> np.ndarray:
        """From each row to each pivot. Queries aren't lifted: their further coordinate is 0."""
        a, b = same_width(rows.astype(float), self.points)
        up = self.lift(a)[:, None] if lifted else 0.0
        squares = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T + (up - self.lift(b)) ** 2
        return np.sqrt(np.maximum(squares, 0))


def _nearest(pivots: Pivots, lifted: bool) -> Callable:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                distances = pivots.distances(matrix(batch.column("vector")), lifted)
                cell = distances.argmin(axis=1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell, pa.int32()), pa.array(distances[np.arange(len(cell)), cell])],
                                                 ["vec_id", "vector", "cell", "distance"])
    return assign


def _needed(pivots: Pivots, k: int, own: dict[int, float], reach: dict[int, float], near: list[tuple[int, float]]) -> dict[int, list[int]]:
    """For each cell with queries the cells whose rows can be among their k nearest."""
    between = pivots.distances(pivots.points, True)
    slack = 1e-6 * math.sqrt(pivots.square) + 1e-6  # for rounding
    out = {}
    for cell, radius in own.items():
        # A query is no farther from a row than by way of both pivots. It may itself be one of these rows.
        bounds = sorted(radius + between[cell, other] + distance for other, distance in near)
        bound = bounds[k] if len(bounds) > k else math.inf
        out[cell] = [other for other, far in reach.items() if between[cell, other] - radius - far <= bound + slack]
    return out


def _top(k: int) -> Callable:
    """Of one group and block, each query's k best rows; ties go to the smaller id."""
    def solve(queries: pa.Table, rows: pa.Table) -> pa.Table:
        a, b = same_width(matrix(queries["vector"]), matrix(rows["vector"]))
        ids, own = rows["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
        largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
        exact = float if largest < 2**53 else np.int64  # products of doubles are exact up to here, and faster
        found = []
        for low in range(0, len(a), 256):
            scores = (a[low:low + 256].astype(exact) @ b.astype(exact).T).astype(np.int64)
            order = np.argsort(-scores, axis=1, kind="stable")  # rows come in order of their ids
            query, place = first_of_each(ids[order] != own[low:low + 256, None], k)
            row = order[query, place]
            found.append(np.stack([own[low + query], ids[row], scores[query, row]]))
        query, row, score = np.concatenate(found, axis=1)
        return pa.table({"query_id": query, "vec_id": row, "score": score})
    return solve


def nearest_by_product(rows: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Each query's k rows with the greatest inner product, other than its own: (query_id, rank, vec_id, score).

    Both tables have vec_id and vector, as ``whole_vectors`` makes them; ids are unique. Ties go to the smaller id. If there
    are fewer rows, all are returned; a table without rows gives none.
    """
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    n, square = rows.agg(F.count("*"), F.max(length)).first()
    if n == 0:
        return rows.limit(0).select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.col("vec_id").alias("score"))
    sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(min(PIVOTS, math.ceil(math.sqrt(n)))).select("vector").toArrow()
    pivots = Pivots(matrix(sample["vector"]).astype(float), float(square))
    schema = "vec_id long, vector array<long>, cell int, distance double"
    data = materialize(rows.select("vec_id", "vector").mapInArrow(_nearest(pivots, True), schema), "cells")
    asked = materialize(queries.select("vec_id", "vector").mapInArrow(_nearest(pivots, False), schema), "queries")

    # Summaries: a few numbers for each cell.
    reach = dict(map(tuple, data.groupBy("cell").agg(F.max("distance")).collect()))
    closest = F.row_number().over(Window.partitionBy("cell").orderBy("distance"))
    near = [tuple(r) for r in data.select("cell", "distance").withColumn("_n", closest).filter(F.col("_n") <= k + 1).drop("_n").collect()]
    own = {r.cell: (r.n, r.radius) for r in asked.groupBy("cell").agg(F.count("*").alias("n"), F.max("distance").alias("radius")).collect()}
    if not own:
        return nearest_by_product(rows.limit(0), queries, k)
    needed = _needed(pivots, k, {cell: radius for cell, (_, radius) in own.items()}, reach, near)

    # Small cells of queries share a group, and large ones are divided.
    routes, groups, last, room = [], {}, -1, 0
    for cell in sorted(own, key=lambda c: sorted(needed[c])):
        share = math.ceil(own[cell][0] / QUERIES)
        if share > 1 or own[cell][0] > room:
            last, room = last + share, QUERIES if share == 1 else 0
        room -= own[cell][0] if share == 1 else 0
        routes.append((cell, last - share + 1, share))
        for other in needed[cell]:
            groups.setdefault(other, set()).update(range(last - share + 1, last + 1))
    spark = rows.sparkSession
    route = spark.createDataFrame(routes, "cell int, first int, share int")
    need = spark.createDataFrame([(cell, sorted(to)) for cell, to in groups.items()], "cell int, groups array<int>")
    grouped = asked.join(F.broadcast(route), "cell").select("vec_id", "vector", (F.col("first") + F.pmod(F.xxhash64("vec_id"), "share")).cast("int").alias("group"))
    found = compare(grouped, data.join(F.broadcast(need), "cell").select("vec_id", "vector", "groups"), parts(n), _top(k),
                    "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
