"""CSV export of result tables that reads back to the same values.

Standard CSV: a header row, comma separator, fields quoted only when they hold a
comma, quote or line break, quotes doubled inside quoted fields, an empty field
for null and ISO dates. Reading back uses the table's own schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rxsignal.sources.tables import new_version

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
    "lineSep": "\n",
}


def export_csv(df: DataFrame, folder: str) -> str:
    """Write ``df`` as CSV files under a new subfolder of ``folder``; returns that subfolder."""
    path = f"{folder.rstrip('/')}/{new_version()}"
    (df.write.mode("errorifexists").options(**CSV_OPTIONS).option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))
    return path


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export back. An empty field is null, a quoted empty one an empty text."""
    absent = "\x00"  # stands for an unquoted empty field while reading; no text that Spark exports is just this
    return (spark.read.schema(schema).options(**CSV_OPTIONS).option("nullValue", absent).option("emptyValue", "").option("multiLine", "true")
            .option("mode", "FAILFAST").csv(path))
