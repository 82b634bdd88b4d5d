"""Reading input tables and publishing result tables.

Input tables live in one folder as ``<name>.parquet`` and are read with the
fixed schemas of :mod:`rxsignal.sources.schemas`.

Result tables are *versioned folders*: each full rebuild writes a new version
next to the old ones, and only after that write succeeds is the version named
in the table's manifest (an append-only folder with one partition per version).
Readers resolve the newest listed version, so a failed or running rebuild never
changes what they see, and nothing ever overwrites a folder being read. Old
versions are left in place for the operator's retention policy.
"""

from __future__ import annotations

import re
import uuid
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rxsignal.sources.schemas import DRUG_COLUMNS, REACTION_COLUMNS, TABLE_SCHEMAS

COMPRESSION = "zstd"  # hashed keys take half the space that they take with Spark's default
ROWS_PER_TASK = 400_000  # as many wide rows as a task sorts in memory

MANIFEST_SCHEMA = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("published_at", T.StringType()),
])


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its fixed schema."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``; jobs write their tables below it."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by the cluster")
    return root.rstrip("/")


def new_version() -> str:
    stamp = datetime.now(timezone.utc).strftime("%Y%m%d%H%M%S%f")
    return f"v{stamp}-{uuid.uuid4().hex[:8]}"


def tasks_for(rows: DataFrame) -> int:
    """How many tasks a whole table's rows are dealt to, so that none has to sort more than it can hold in memory."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, rows.count() // ROWS_PER_TASK + 1)


def alike_first(rows: DataFrame) -> DataFrame:
    """Report rows with the columns first that stay the same from row to row.

    Rows of a report follow each other, so what they share then lies in one stretch, which compresses better in a shuffle.
    """
    place = {c: i for i, c in enumerate([*DRUG_COLUMNS, *REACTION_COLUMNS], start=1)}
    return rows.select(*sorted(rows.columns, key=lambda c: place.get(c, 0)))


def publish(df: DataFrame, table_path: str, partition_by: list[str] | None = None,
            max_records_per_file: int | None = None) -> str:
    """Write ``df`` as a new version of the table, then list it in the manifest. Returns its path."""
    spark = df.sparkSession
    version = new_version()
    path = f"{table_path}/versions/{version}"
    writer = df.write.mode("errorifexists").option("compression", COMPRESSION)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    writer.parquet(path)
    published = datetime.now(timezone.utc).isoformat()
    entry = spark.createDataFrame([(version, published)], MANIFEST_SCHEMA)
    entry.coalesce(1).write.mode("append").partitionBy("version").json(f"{table_path}/manifest")
    return path


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of a partition column that hold data, from the names of the files alone; none if the folder is missing."""
    try:
        files = spark.read.schema(f"`{column}` string").text(path).inputFiles()
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    found = (re.search(rf"/{re.escape(column)}=([^/]+)/[^/]+$", name) for name in files)
    return sorted({match[1] for match in found if match})


def current_path(spark: SparkSession, table_path: str) -> str | None:
    """Path of the newest published version, or None when the table does not exist yet."""
    versions = partition_values(spark, f"{table_path}/manifest", "version")
    return f"{table_path}/versions/{versions[-1]}" if versions else None


def read_current(spark: SparkSession, table_path: str, schema: T.StructType | None = None) -> DataFrame | None:
    path = current_path(spark, table_path)
    if path is None:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)
