"""Nested rows stored as JSON documents, each in a folder of its own name, for consumers without Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rxsignal.sources.tables import new_version

NAME = "document"


def store_documents(rows: DataFrame, key: str, folder: str) -> str:
    """Write each row as a JSON document named by its key, in a new subfolder; returns that subfolder."""
    path = f"{folder.rstrip('/')}/{new_version()}"
    rows.withColumn(NAME, F.col(key)).write.partitionBy(NAME).option("ignoreNullFields", "false").json(path)
    return path


def read_documents(spark: SparkSession, path: str, schema: T.StructType, name: str | None = None) -> DataFrame:
    """The stored documents, or the one of this name, for which no other file is opened."""
    stored = spark.read.schema(T.StructType([*schema.fields, T.StructField(NAME, T.StringType())])).json(path)
    return (stored if name is None else stored.filter(F.col(NAME) == name)).drop(NAME)
