"""Landed search-result pages → one row per report.

A page body is the search service's JSON response. It is parsed once into a
Variant, which keeps the difference between a missing key and a JSON null and
tolerates any shape; typed values are extracted from it afterwards. Bodies that
are not JSON (cut off mid-text, empty) or have no ``results`` array give no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _vget(v: Column, path: str, type_: str = "variant") -> Column:
    return F.try_variant_get(v, path, type_)


def parse_pages(pages: DataFrame) -> DataFrame:
    """Pages with the parsed body as a Variant column ``doc`` (null when the body is not JSON).

    Of a repeated key in an object the last value holds, so such a page keeps its reports.
    """
    pages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return pages.withColumn("doc", F.try_parse_json(F.col("body")))


def explode_reports(pages: DataFrame) -> DataFrame:
    """One row per element of each page's top-level ``results`` array, with ``report`` as a Variant."""
    parsed = parse_pages(pages)
    return (parsed
            .select("page_id", "query_drug", "window_start", "window_end", "landed_at",
                    _vget(F.col("doc"), "$.meta.results.total", "bigint").alias("meta_total"),
                    F.posexplode(_vget(F.col("doc"), "$.results", "array<variant>")).alias("report_pos", "report"))
            .withColumn("report_pos", F.col("report_pos").cast("int")))


def report_id_text(report: Column) -> Column:
    """The report id as text: a JSON string as is, a number as its decimal text, null when absent."""
    return _vget(report, "$.safetyreportid", "string")


def is_json_string(v: Column) -> Column:
    """True when the Variant holds a JSON string (null when the Variant is SQL null)."""
    return F.schema_of_variant(v) == F.lit("STRING")


def read_report_pages(pages: DataFrame) -> DataFrame:
    """One row per report in each page, with its id, receive and receipt dates and the report as JSON text."""
    reports = explode_reports(pages)
    r = F.col("report")
    return reports.select(
        "page_id", "report_pos", "query_drug", "window_end", "landed_at",
        report_id_text(r).alias("safetyreportid"),
        _vget(r, "$.receivedate", "string").alias("receivedate"),
        _vget(r, "$.receiptdate", "string").alias("receiptdate"),
        "meta_total",
        F.to_json(r).alias("report"),
    )


def _as_list(v: Column) -> Column:
    """A Variant list, a lone object wrapped as a one-element list; JSON null or absent gives []."""
    as_array = _vget(v, "$", "array<variant>")
    empty = F.array().cast("array<variant>")
    return (F.when(v.isNull() | F.is_variant_null(v), empty)
            .when(as_array.isNotNull(), as_array)
            .otherwise(F.array(v)))


def drug_list(report: Column) -> Column:
    """Drugs from ``patient.drug`` when the patient object has that key (whatever its value), else the root list."""
    patient_drug = F.variant_get(report, "$.patient.drug", "variant")
    root_drug = F.variant_get(report, "$.drug", "variant")
    return _as_list(F.when(patient_drug.isNotNull(), patient_drug).otherwise(root_drug))


def reaction_list(report: Column) -> Column:
    return _as_list(F.variant_get(report, "$.patient.reaction", "variant"))


def normalize_report_shape(reports: DataFrame) -> DataFrame:
    """Reports (from :func:`explode_reports`) with non-empty ids and their drug and reaction lists in one shape.

    Adds ``drugs`` and ``reactions`` as ``array<variant>``; null elements are kept so
    positions stay those of the source lists.
    """
    r = F.col("report")
    return (reports
            .withColumn("safetyreportid", report_id_text(r))
            .filter(F.col("safetyreportid").isNotNull() & (F.col("safetyreportid") != ""))
            .withColumn("drugs", drug_list(r))
            .withColumn("reactions", reaction_list(r)))


def report_shape_summary(shaped: DataFrame) -> DataFrame:
    """List lengths and product names per report, for inspecting the normalized shape."""
    return shaped.select(
        "page_id", "report_pos", "safetyreportid",
        F.size("drugs").alias("n_drugs"),
        F.size("reactions").alias("n_reactions"),
        F.transform("drugs", lambda d: _vget(d, "$.medicinalproduct", "string")).alias("drug_names"),
    )
