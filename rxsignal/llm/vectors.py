"""Whole-number vectors in Spark tables, and comparing a set of query vectors with all others in bounded blocks."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxsignal.llm.frames import materialize

QUERIES = 8192  # queries that one task compares with its rows


def whole_vectors(df: DataFrame, id_column: str, vector: str, scale: int, **more: Column) -> DataFrame:
    """(vec_id, vector, ...): each component x as floor(scale * x). Rows without a vector, or with a component that is
    null or not finite, are left out. Of rows that share an id the greatest counts, compared column by column. The result
    is written to the shared folder, as what uses it reads it several times."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = df.filter(F.col(id_column).isNotNull() & F.col(vector).isNotNull() & finite).select(
        F.col(id_column).cast("long").alias("vec_id"), F.struct(whole.alias("vector"), *[c.alias(name) for name, c in more.items()]).alias("row"))
    return materialize(rows.groupBy("vec_id").agg(F.max("row").alias("row")).select("vec_id", "row.*"), "vectors")


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors as the rows of an int64 matrix. Shorter ones end in zeros, which add nothing to a product."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), int(sizes.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both matrices with as many columns as the wider one."""
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b))


def first_of_each(wanted: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the first k true values of each row."""
    return np.nonzero(wanted & (np.cumsum(wanted, axis=1, dtype=np.int32) <= k))


def parts(n: int) -> int:
    """Into how many blocks to divide n rows: blocks grow with the table, but more slowly."""
    return max(1, math.ceil(math.sqrt(n) / 4))


def compare(queries: DataFrame, rows: DataFrame, blocks: int, solve: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Apply ``solve`` to each group of queries with each block of the rows that go with the group.

    ``queries`` have a ``group`` of a bounded number of queries, ``rows`` the ``groups`` that need them. Every pair of
    query and row meets in one task, and no task holds more than one group and one block.
    """
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")
    own = [F.col(c).alias(c) for c in queries.columns]  # as queries and rows may come from one table
    left = queries.select(*own, F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")).alias("block")).groupBy("group", "block")
    right = rows.select("*", F.explode("groups").alias("group"), block).drop("groups").groupBy("group", "block")
    names = [part.split()[0] for part in schema.split(", ")]

    def solved(own: pa.Table, others: pa.Table) -> pa.Table:
        if own.num_rows == 0 or others.num_rows == 0:
            return pa.table({name: pa.array([], pa.int64()) for name in names})
        return solve(own.combine_chunks(), others.sort_by("vec_id").combine_chunks())

    return left.cogroup(right).applyInArrow(solved, schema)
