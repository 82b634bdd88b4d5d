"""Ingest: landed report pages → flat, validated, lineage-stamped bronze rows.

One report with D drug entries and R reaction entries flattens to
``max(1, D) x max(1, R)`` rows (an empty list counts as one all-null entry).
Numbers arrive as JSON numbers or as text and are coerced the way the loader
always has: integers keep integral text and truncate JSON decimals, anything
else becomes null. Validation collects every failed rule per row instead of
stopping at the first, so rejected rows can be stored with their reasons.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxsignal.functions.cleaning import strict_date
from rxsignal.functions.rounding import pct_half_up
from rxsignal.sources.pages import explode_reports, is_json_string, normalize_report_shape
from rxsignal.sources.schemas import BRONZE_COLUMNS

INTEGRAL_TEXT = r"^\s*[+-]?[0-9]+\s*$"
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
NUMERIC_VARIANT_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"

# Load rules, in the order their field names are reported.
VALID_SEX_CODES = (0, 1, 2)
VALID_SERIOUS_CODES = (1, 2)
AGE_RANGE = (0, 150)

BROADCAST_IDS = 1_000_000  # page ids that are sent to every task, about 8 MB


def _field(v: Column, name: str) -> Column:
    return F.variant_get(v, f"$.{name}", "variant")


def _text(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "string")


def variant_int(v: Column) -> Column:
    """Integer rule: integral numbers kept, decimals truncated toward zero, integral text parsed, else null."""
    kind = F.schema_of_variant(v)
    as_text = F.try_variant_get(v, "$", "string")
    return (F.when(kind.rlike(NUMERIC_VARIANT_TYPES), F.try_variant_get(v, "$", "int"))
            .when((kind == "STRING") & as_text.rlike(INTEGRAL_TEXT), F.trim(as_text).try_cast("int")))


def variant_decimal(v: Column) -> Column:
    """Decimal rule: numbers kept, decimal text parsed, anything else null."""
    kind = F.schema_of_variant(v)
    as_text = F.try_variant_get(v, "$", "string")
    return (F.when(kind.rlike(NUMERIC_VARIANT_TYPES), F.try_variant_get(v, "$", "double"))
            .when((kind == "STRING") & as_text.rlike(DECIMAL_TEXT), F.trim(as_text).try_cast("double")))


INT_HEADER_FIELDS = {
    "serious": "serious",
    "seriousness_death": "seriousnessdeath",
    "seriousness_hospitalization": "seriousnesshospitalization",
    "seriousness_lifethreatening": "seriousnesslifethreatening",
    "seriousness_disability": "seriousnessdisability",
}
INT_PATIENT_FIELDS = {
    "patient_onsetage": "patientonsetage",
    "patient_onsetage_unit": "patientonsetageunit",
    "patient_sex": "patientsex",
}


def flatten_reports(pages: DataFrame) -> DataFrame:
    """Pages → one row per report x drug entry x reaction entry, numbers coerced, not yet validated.

    Besides the bronze fields (without lineage) the rows carry ``page_id``, ``report_pos``,
    the page's ``query_drug`` and ``window_end`` and three type markers used by
    :func:`validate_rows`: ``is_text_id``, ``drug_name_is_text``, ``reaction_name_is_text``.
    """
    shaped = normalize_report_shape(explode_reports(pages))
    r = F.col("report")
    patient = F.variant_get(r, "$.patient", "variant")
    header = [
        F.col("page_id"), F.col("report_pos"), F.col("query_drug"), F.col("window_end"),
        F.col("safetyreportid"),
        is_json_string(_field(r, "safetyreportid")).alias("is_text_id"),
        _text(r, "reporttype").alias("report_type"),
    ]
    header += [variant_int(_field(r, src)).alias(dst) for dst, src in INT_HEADER_FIELDS.items()]
    header += [variant_int(_field(patient, src)).alias(dst) for dst, src in INT_PATIENT_FIELDS.items()]
    header += [
        variant_decimal(_field(patient, "patientweight")).alias("weight_value"),
        _text(r, "eventdate").alias("event_date"),
        _text(r, "reportdate").alias("report_date"),
        _text(r, "receiptdate").alias("received_date"),
        F.col("drugs"), F.col("reactions"),
    ]
    per_report = shaped.select(*header)
    per_drug = per_report.select("*", F.posexplode_outer("drugs").alias("drug_pos", "drug")).drop("drugs")
    rows = per_drug.select("*", F.posexplode_outer("reactions").alias("reaction_pos", "reaction")).drop("reactions")
    d, x = F.col("drug"), F.col("reaction")
    weight = F.col("weight_value")
    return rows.select(
        "page_id", "report_pos", "query_drug", "window_end", "safetyreportid", "report_type",
        *INT_HEADER_FIELDS.keys(), *INT_PATIENT_FIELDS.keys(),
        F.when(F.abs(weight) < 1e8, F.round(weight.cast("decimal(38,10)"), 2).try_cast("decimal(10,2)"))
        .alias("patient_weight"),
        _text(d, "medicinalproduct").alias("drug_name"),
        variant_int(_field(d, "drugcharacterization")).alias("drug_characterization"),
        _text(d, "drugadministrationroute").alias("drug_route"),
        _text(d, "drugseparatedosagenumber").alias("drug_dose_value"),
        _text(d, "drugdosagetext").alias("drug_dose_unit"),
        _text(d, "drugindication").alias("drug_indication"),
        _text(x, "reactionmeddrapt").alias("reaction_name"),
        variant_int(_field(x, "reactionoutcome")).alias("reaction_outcome"),
        _text(x, "reactionmeddrapt").alias("reaction_meddra_pt"),
        _text(x, "reactionmeddrallt").alias("reaction_meddra_llt"),
        "event_date", "report_date", "received_date",
        F.col("drug_pos").cast("int").alias("drug_pos"),
        F.col("reaction_pos").cast("int").alias("reaction_pos"),
        "is_text_id",
        F.coalesce(is_json_string(_field(d, "medicinalproduct")), F.lit(True)).alias("drug_name_is_text"),
        F.coalesce(is_json_string(_field(x, "reactionmeddrapt")), F.lit(True)).alias("reaction_name_is_text"),
    )


def coerced_numbers(pages: DataFrame) -> DataFrame:
    """The coerced numeric fields per flattened row (integers, and the weight as a double)."""
    shaped = normalize_report_shape(explode_reports(pages))
    r = F.col("report")
    patient = F.variant_get(r, "$.patient", "variant")
    per_report = shaped.select(
        "page_id", "report_pos",
        variant_int(_field(r, "serious")).alias("serious"),
        variant_int(_field(patient, "patientonsetage")).alias("patient_onsetage"),
        variant_int(_field(patient, "patientsex")).alias("patient_sex"),
        variant_decimal(_field(patient, "patientweight")).alias("patient_weight"),
        "drugs", "reactions",
    )
    rows = (per_report.select("*", F.posexplode_outer("drugs").alias("drug_pos", "drug"))
            .select("*", F.posexplode_outer("reactions").alias("reaction_pos", "reaction")))
    return rows.select(
        "page_id", "report_pos", F.col("drug_pos").cast("int"), F.col("reaction_pos").cast("int"),
        "serious", "patient_onsetage", "patient_sex",
        variant_int(_field(F.col("reaction"), "reactionoutcome")).alias("reaction_outcome"),
        "patient_weight",
    )


def validation_errors(rows: DataFrame) -> Column:
    """Field names of the failed load rules, in rule order (empty when the row passes)."""
    rid = F.col("safetyreportid")
    age, sex, serious = F.col("patient_onsetage"), F.col("patient_sex"), F.col("serious")
    checks = [
        F.when(rid.isNull() | (rid == "") | ~F.coalesce(F.col("is_text_id"), F.lit(False)), F.lit("safetyreportid")),
        F.when(age.isNotNull() & ~age.between(*AGE_RANGE), F.lit("patient_onsetage")),
        F.when(sex.isNotNull() & ~sex.isin(*VALID_SEX_CODES), F.lit("patient_sex")),
        F.when(F.col("drug_name").isNotNull() & ~F.col("drug_name_is_text"), F.lit("drug_name")),
        F.when(F.col("reaction_name").isNotNull() & ~F.col("reaction_name_is_text"), F.lit("reaction_name")),
        F.when(serious.isNotNull() & ~serious.isin(*VALID_SERIOUS_CODES), F.lit("serious")),
    ]
    return F.array_compact(F.array(*checks))


def validate_rows(flat: DataFrame) -> DataFrame:
    """Flattened rows with ``errors`` (failed rules in order) and ``passed``."""
    return (flat.withColumn("errors", validation_errors(flat))
            .withColumn("passed", F.size("errors") == 0))


def split_validated(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passed rows, failed rows) of :func:`validate_rows` output."""
    return validated.filter(F.col("passed")), validated.filter(~F.col("passed"))


def stamp_lineage(passed: DataFrame, run_id: str, now: datetime) -> DataFrame:
    """Add load time, query drug, run id and search-window end; columns in bronze order.

    ``page_id`` and ``report_pos`` are kept in front when present so rows can be traced back.
    """
    stamped = passed.withColumns({
        "loaded_at": F.lit(now).cast("timestamp_ntz"),
        "source_drug": F.col("query_drug"),
        "ingestion_batch_id": F.lit(run_id),
        "source_date": F.col("window_end"),
    })
    lead = [c for c in ("page_id", "report_pos") if c in passed.columns]
    return stamped.select(*lead, *BRONZE_COLUMNS)


def distinct_pages(pages: DataFrame) -> DataFrame:
    """Pages that landed more than once with the same query, window end and body count once, by the smallest id.

    Only ids and hashes are compared; the repeated ids, normally few, are then left out. Bodies are shuffled only
    if there are too many of these to send to every task.
    """
    keys = ["query_drug", "window_end", "_body"]
    hashed = pages.select("page_id", "query_drug", "window_end", F.sha2(F.col("body"), 256).alias("_body"))
    several = hashed.groupBy(*keys).agg(F.min("page_id").alias("_first"), F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    repeated = hashed.join(several, keys).filter("page_id <> _first").select("page_id").checkpoint()
    few = repeated.count() <= BROADCAST_IDS
    return pages.join(F.broadcast(repeated) if few else repeated, "page_id", "left_anti")


def within_windows(bronze: DataFrame, requested: DataFrame) -> DataFrame:
    """Bronze rows from the first to the last window end in ``requested``, which is read at once for them."""
    first, last = requested.agg(F.min("window_end"), F.max("window_end")).first()
    return bronze.filter(F.col("source_date").between(first, last))


def pending_drugs(requested: DataFrame, bronze: DataFrame) -> DataFrame:
    """Requested ``(query_drug, window_end)`` pairs with no bronze row for that drug and window end.

    Exact, case-sensitive match; one earlier row marks the pair as done. Only bronze
    partitions between the first and last requested window end are read.
    """
    req = requested.select("query_drug", "window_end").dropDuplicates()
    done = (within_windows(bronze, requested)
            .select(F.col("source_drug").alias("query_drug"), F.col("source_date").alias("window_end"))
            .join(req, ["query_drug", "window_end"], "left_semi")
            .dropDuplicates())
    return req.join(done, ["query_drug", "window_end"], "left_anti")


def search_reports(pages: DataFrame, query_drugs: DataFrame) -> DataFrame:
    """Distinct (query_drug, safetyreportid) where some product name equals the upper-cased query exactly.

    Reports are reduced to their distinct product names before the join, and the
    query list is joined on the name, so the work is one shuffle on the name.
    """
    shaped = normalize_report_shape(explode_reports(pages))
    names = (shaped.select("safetyreportid",
                           F.explode(F.array_distinct(F.transform(
                               "drugs", lambda d: F.try_variant_get(d, "$.medicinalproduct", "string")))).alias("name"))
             .filter(F.col("name").isNotNull())
             .dropDuplicates())
    queries = query_drugs.select(F.upper(F.col("drug_name")).alias("query_drug")).dropDuplicates()
    return (names.join(queries, names["name"] == queries["query_drug"])
            .select("query_drug", "safetyreportid").dropDuplicates())


def cap_reports(found: DataFrame, max_records: int) -> DataFrame:
    """At most ``max_records`` reports per query drug: those with the smallest ids in text order.

    ``row_number`` with a limit lets Spark keep only the top rows per group in each
    task before the shuffle (a group-limit), so a hot query drug stays cheap.
    """
    w = Window.partitionBy("query_drug").orderBy(F.col("safetyreportid").asc())
    return (found.withColumn("_rank", F.row_number().over(w))
            .filter(F.col("_rank") <= max_records).drop("_rank"))


def receive_window(start: str | None, end: str | None, days_back: int | None,
                   as_of: date | None) -> tuple[date, date] | None:
    """The inclusive window: ``days_back`` before ``as_of`` wins; a lone bound means no window."""
    if days_back is not None:
        if as_of is None:
            raise ValueError("days_back needs as_of")
        return as_of - timedelta(days=days_back), as_of
    if start and end:
        return datetime.strptime(start, "%Y%m%d").date(), datetime.strptime(end, "%Y%m%d").date()
    return None


def filter_receive_window(reports: DataFrame, start: str | None = None, end: str | None = None,
                          days_back: int | None = None, as_of: date | None = None) -> DataFrame:
    """Reports whose ``receivedate`` lies in the inclusive window; ``source_date`` is the window end.

    Without a window every report with a non-empty id is kept and ``source_date`` is ``as_of``.
    """
    window = receive_window(start, end, days_back, as_of)
    kept = reports.filter(F.col("safetyreportid").isNotNull() & (F.col("safetyreportid") != ""))
    if window is None:
        stamp = as_of.strftime("%Y%m%d") if as_of else None
        return kept.withColumn("source_date", F.lit(stamp))
    lo, hi = window
    received = strict_date(F.col("receivedate"))
    return (kept.filter(received.between(F.lit(lo), F.lit(hi)))
            .withColumn("source_date", F.lit(hi.strftime("%Y%m%d"))))


def validation_summary(validated: DataFrame, sample: int = 5) -> DataFrame:
    """Total, passed, failed, pass rate (0 when empty) and the error lists of the first ``sample`` failures.

    The sample is a top-k (each task keeps its first ``sample`` failures), never a
    collection of every failure. The outcome of each row is stored, so pages are parsed once.
    """
    keys = ["page_id", "report_pos", "drug_pos", "reaction_pos"]
    validated = validated.select(*keys, "passed", "errors").checkpoint()
    counts = validated.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("passed")).alias("passed"),
        F.count_if(~F.col("passed")).alias("failed"),
    ).withColumn("_one", F.lit(1))
    first = (validated.filter(~F.col("passed"))
             .orderBy(*[F.col(k).asc_nulls_first() for k in keys]).limit(sample)
             .agg(F.sort_array(F.collect_list(F.struct(*keys, "errors"))).alias("_sample"))
             .withColumn("_one", F.lit(1)))
    return counts.join(first, "_one", "left").select(
        "total", "passed", "failed",
        F.coalesce(pct_half_up(F.col("passed"), F.col("total"), 2), F.lit(0.0)).alias("pass_rate"),
        F.coalesce(F.transform("_sample", lambda s: s["errors"]),
                   F.array().cast("array<array<string>>")).alias("sample_failures"),
    )


def quarantine_rows(failed: DataFrame, run_id: str | Column, now: datetime) -> DataFrame:
    """Rejected rows with their errors and lineage, for the quarantine table."""
    return failed.select(
        "page_id", "report_pos", "drug_pos", "reaction_pos", "safetyreportid", "errors",
        F.col("query_drug").alias("source_drug"),
        F.lit(run_id).alias("ingestion_batch_id"),
        F.lit(now).cast("timestamp_ntz").alias("quarantined_at"),
        F.col("window_end").alias("source_date"),
    )


def handled_pairs(pages: DataFrame, run_id: str) -> DataFrame:
    """The query drugs and window ends that a run handles, as the quarantine and audit tables name them."""
    return pages.select(F.lit(run_id).alias("ingestion_batch_id"), F.col("query_drug").alias("source_drug"),
                        F.col("window_end").alias("source_date")).distinct()
