"""Data-quality metrics and the declared data checks.

Checks return counts of violating rows (or the rows themselves); zero means
pass. Nulls pass every range and domain rule, as in SQL: a rule that evaluates
to null is not a violation.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxsignal.functions.cleaning import AGE_GROUPS, OUTCOME_DOMAIN, SEX_DOMAIN
from rxsignal.functions.rounding import pct_half_up

METRIC_SCHEMA = "metric string, scope string, value double, value_pct double, detail string"

ACCEPTED_VALUES = {
    "patient_age_group": AGE_GROUPS,
    "patient_sex": SEX_DOMAIN,
    "reaction_outcome": OUTCOME_DOMAIN,
}

# Columns declared required, per table (table name, column).
NOT_NULL_CHECKS = (
    ("bronze_reports", "safetyreportid"),
    ("silver", "event_id"), ("silver", "report_id"), ("silver", "drug_name"), ("silver", "drug_name_raw"),
    ("fact_events", "fact_id"), ("fact_events", "event_id"),
    ("reaction_frequency", "drug_name"),
    ("drug_safety_profile", "drug_name"),
    ("patient_demographics", "drug_name"),
    ("polypharmacy_signals", "drug_1_name"), ("polypharmacy_signals", "drug_2_name"),
    ("disproportionality", "drug_name"), ("disproportionality", "reaction_name"),
    ("disproportionality", "prr"), ("disproportionality", "ror"),
    ("validate_positive_controls", "drug_name"), ("validate_positive_controls", "reaction_name"),
    ("data_quality_metrics", "metric"),
)

# Keys declared unique, per table.
UNIQUE_CHECKS = (
    ("silver", ("event_id",)),
    ("fact_events", ("fact_id",)),
    ("drug_safety_profile", ("drug_name",)),
    ("disproportionality", ("drug_name", "reaction_name")),
)


def _between(c: str, lo: float, hi: float) -> Column:
    return F.col(c).between(lo, hi)


def _ge0(*cols: str) -> Column:
    out = None
    for c in cols:
        e = F.col(c) >= 0
        out = e if out is None else out & e
    return out


# Range and ordering rules, numbered 1..10 in this order: (table, predicate).
EXPRESSION_RULES = (
    ("silver", lambda: F.col("patient_age").isNull() | _between("patient_age", 0, 150)),
    ("reaction_frequency", lambda: _between("reaction_frequency_pct", 0, 100)),
    ("drug_safety_profile", lambda: _between("serious_rate_pct", 0, 100)),
    ("drug_safety_profile", lambda: _between("fatal_rate_pct", 0, 100)),
    ("disproportionality", lambda: _ge0("reports_with_both", "b", "c", "d")),
    ("disproportionality", lambda: F.col("reports_with_both") >= 3),
    ("disproportionality", lambda: _ge0("prr", "ror")),
    ("disproportionality", lambda: (F.col("prr_lower_95") <= F.col("prr")) & (F.col("prr") <= F.col("prr_upper_95"))),
    ("disproportionality", lambda: (F.col("ror_lower_95") <= F.col("ror")) & (F.col("ror") <= F.col("ror_upper_95"))),
    ("disproportionality", lambda: F.col("chi_squared") >= 0),
)

BROADCAST_KEYS = 1_000_000  # hashes of repeated keys that are sent to every task, about 8 MB
UNUSED_BITS = 24  # a key's hash is cut to 40 bits: short in a shuffle, and few of a billion keys share one by chance

FRESHNESS_WARN_DAYS = 2
FRESHNESS_ERROR_DAYS = 7


def repeated_keys(rows: DataFrame, *keys: str) -> DataFrame:
    """Key values that occur in more than one row, with their number of rows as ``_n``.

    Hashes are counted first, as they take a quarter of the space of a hashed key in a shuffle. Only rows whose hash
    occurs more than once, normally few, are then counted by the keys themselves.
    """
    hashed = rows.select(*keys, F.shiftrightunsigned(F.xxhash64(*keys), UNUSED_BITS).alias("_hash"))
    several = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("_hash").checkpoint()
    if several.count() <= BROADCAST_KEYS:
        hashed = hashed.join(F.broadcast(several), "_hash", "left_semi")
    return hashed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1")


def data_quality_metrics(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Eleven metrics, one row each, stacked long.

    Plain counts share one pass over silver. Each distinct count reads its own column and moves distinct values only;
    event keys are hardly ever repeated, so their repeats are counted instead.
    """
    null_d, null_s = F.lit(None).cast("double"), F.lit(None).cast("string")

    def metric(name: str, value: Column, pct: Column = null_d, detail: Column = null_s, scope: str = "silver") -> Column:
        return F.struct(F.lit(name).alias("metric"), F.lit(scope).alias("scope"),
                        value.cast("double").alias("value"), pct.cast("double").alias("value_pct"),
                        detail.cast("string").alias("detail"))

    n, extra = F.col("rows"), F.col("rows") - F.col("ids")
    plain = silver.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("patient_sex") == "Unknown").alias("patient_sex_unknown"),
        F.count_if(F.col("patient_age").isNull()).alias("patient_age_null"),
        F.count_if(F.col("reaction_name").isNull()).alias("reaction_name_null"),
        F.min("received_date").alias("dmin"), F.max("received_date").alias("dmax"))
    share = lambda name: metric(f"pct_{name}", F.col(name), pct_half_up(F.col(name), n, 2))
    repeats = repeated_keys(silver.filter(F.col("event_id").isNotNull()), "event_id")
    by_key = _union([
        silver.agg(F.count(F.lit(1)).alias("rows"), F.count("event_id").alias("ids")),
        repeats.agg(F.lit(0).cast("long").alias("rows"), F.coalesce(F.sum(1 - F.col("_n")), F.lit(0)).alias("ids")),
    ]).agg(F.sum("rows").alias("rows"), F.sum("ids").alias("ids"))
    return _union([
        bronze.agg(F.count(F.lit(1)).alias("n")).select(F.inline(F.array(metric("bronze_rows", F.col("n"), scope="bronze")))),
        plain.select(F.inline(F.array(
            metric("silver_rows", n), share("patient_sex_unknown"), share("patient_age_null"), share("reaction_name_null"),
            metric("received_date_min", null_d, null_d, F.date_format("dmin", "yyyy-MM-dd")),
            metric("received_date_max", null_d, null_d, F.date_format("dmax", "yyyy-MM-dd"))))),
        by_key.select(F.inline(F.array(metric("event_id_duplicate_rate", extra, pct_half_up(extra, n, 4))))),
        *[silver.agg(F.count_distinct(column).alias("n")).select(F.inline(F.array(metric(f"silver_distinct_{name}", F.col("n")))))
          for name, column in (("reports", "report_id"), ("drugs", "drug_name"), ("reactions", "reaction_name"))]])


def not_null_counts(tables: dict[str, DataFrame], checks=NOT_NULL_CHECKS) -> DataFrame:
    """One row per declared required column: ``null_rows`` in its table (one pass per table)."""
    parts = []
    by_table: dict[str, list[str]] = {}
    for table, col in checks:
        by_table.setdefault(table, []).append(col)
    for table, cols in by_table.items():
        agg = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        parts.append(agg.select(F.inline(F.array(*[
            F.struct(F.lit(table).alias("model"), F.lit(c).alias("column_name"), F.col(c).alias("null_rows"))
            for c in cols]))))
    return _union(parts)


def unique_violations(tables: dict[str, DataFrame], checks=UNIQUE_CHECKS) -> DataFrame:
    """One row per declared unique key: repeated key values and the extra rows they add."""
    parts = []
    for table, keys in checks:
        df = tables[table]
        non_null = None
        for k in keys:
            e = F.col(k).isNotNull()
            non_null = e if non_null is None else non_null & e
        parts.append(repeated_keys(df.filter(non_null), *keys).agg(
            F.lit(table).alias("model"), F.lit(",".join(keys)).alias("key_columns"),
            F.count(F.lit(1)).alias("repeated_keys"),
            F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("extra_rows")))
    return _union(parts)


def accepted_value_violations(silver: DataFrame, domains: dict[str, tuple[str, ...]] = ACCEPTED_VALUES) -> DataFrame:
    """(column, value, rows) for every non-null value outside its column's domain."""
    parts = []
    for col, allowed in domains.items():
        bad = silver.filter(F.col(col).isNotNull() & ~F.col(col).isin(*allowed))
        parts.append(bad.groupBy(F.lit(col).alias("column_name"), F.col(col).cast("string").alias("value"))
                     .agg(F.count(F.lit(1)).alias("rows")))
    return _union(parts)


def _key_sums(table: DataFrame) -> tuple:
    """Number of event keys and two sums of their hashes: equal for two tables that hold the same keys equally often."""
    hashes = [F.xxhash64("event_id"), F.xxhash64("event_id", F.lit(1))]
    return tuple(table.filter(F.col("event_id").isNotNull()).agg(
        F.count(F.lit(1)), *[F.sum(h.cast("decimal(20,0)")) for h in hashes]).first())


def relationship_violations(fact: DataFrame, silver: DataFrame) -> DataFrame:
    """Fact rows whose event key is not null and missing from silver.

    Both tables normally hold the same keys, which sums over all of them show without a shuffle. Keys are joined if they don't.
    """
    keyed = fact.filter(F.col("event_id").isNotNull()).select("fact_id", "event_id")
    if _key_sums(fact) == _key_sums(silver):
        return keyed.limit(0)
    return keyed.join(silver.select("event_id"), "event_id", "left_anti").select("fact_id", "event_id")


def expression_violations(tables: dict[str, DataFrame], rules=EXPRESSION_RULES) -> DataFrame:
    """One row per rule: rows where the predicate is false (null passes)."""
    parts = []
    for i, (table, pred) in enumerate(rules, start=1):
        parts.append(tables[table].agg(
            F.lit(i).alias("rule_no"), F.lit(table).alias("model"),
            F.count_if(~F.coalesce(pred(), F.lit(True))).alias("violations")))
    return _union(parts)


BAD_DRUG_NAME = r"^[0-9 .]*$"


def _bad_drug_name() -> Column:
    name = F.col("drug_name")
    return name.isNull() | (F.trim(name) == "") | name.rlike(BAD_DRUG_NAME)


def drug_name_violations(silver: DataFrame) -> DataFrame:
    """Rows whose canonical name is null, blank after trimming, or only digits, spaces and dots."""
    return silver.filter(_bad_drug_name()).select("event_id", "drug_name_raw", "drug_name")


def check_freshness(bronze: DataFrame, now: datetime, warn_days: int = FRESHNESS_WARN_DAYS,
                    error_days: int = FRESHNESS_ERROR_DAYS) -> DataFrame:
    """Age in hours of the newest load, classed pass / warn / error (error when bronze is empty)."""
    newest = bronze.agg(F.max("loaded_at").alias("newest_loaded_at"))
    age = (F.unix_micros(F.lit(now).cast("timestamp_ntz").cast("timestamp"))
           - F.unix_micros(F.col("newest_loaded_at").cast("timestamp"))) / 3.6e9
    return newest.select(
        "newest_loaded_at",
        age.cast("double").alias("age_hours"),
        F.when(F.col("newest_loaded_at").isNull(), F.lit("error"))
        .when(age > error_days * 24, F.lit("error"))
        .when(age > warn_days * 24, F.lit("warn"))
        .otherwise(F.lit("pass")).alias("status"),
    )


def future_event_dates(silver: DataFrame, as_of: date) -> DataFrame:
    """Rows whose event date is after ``as_of`` (a warning); null dates pass."""
    return silver.filter(F.col("event_date") > F.lit(as_of)).select("event_id", "event_date", "report_date")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def row_checks() -> dict[str, dict[str, Column]]:
    """The checks that look at one row at a time: by table and name, the condition that breaks each."""
    checks: dict[str, dict[str, Column]] = {}
    for table, column in NOT_NULL_CHECKS:
        checks.setdefault(table, {})[f"not_null:{table}:{column}"] = F.col(column).isNull()
    for i, (table, holds) in enumerate(EXPRESSION_RULES, start=1):
        checks.setdefault(table, {})[f"expression:{table}:{i}"] = ~F.coalesce(holds(), F.lit(True))
    silver = checks.setdefault("silver", {})
    for column, allowed in ACCEPTED_VALUES.items():
        silver[f"accepted_values:silver:{column}"] = ~F.col(column).isin(*allowed)
    silver["drug_names:silver:drug_name"] = _bad_drug_name()
    return checks


def row_failures(table: DataFrame, checks: dict[str, Column]) -> DataFrame:
    """Rows that break each check, counted in one pass over the table."""
    counts = table.agg(*[F.count_if(broken).alias(name) for name, broken in checks.items()])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("check_name"), F.col(f"`{name}`").alias("failures")) for name in checks])))


def data_test_results(tables: dict[str, DataFrame], bronze: DataFrame, now: datetime) -> DataFrame:
    """Every declared check as (check_name, failures, status).

    Checks of single rows share one pass over their table; unique keys and the relationship take one each.
    """
    by_row = [row_failures(tables[table], checks) for table, checks in row_checks().items()]
    uq = unique_violations(tables).select(
        F.concat_ws(":", F.lit("unique"), "model", "key_columns").alias("check_name"),
        F.col("extra_rows").alias("failures"))
    rel = relationship_violations(tables["fact_events"], tables["silver"]).agg(
        F.lit("relationship:fact_events:event_id").alias("check_name"), F.count(F.lit(1)).alias("failures"))
    counted = _union([*by_row, uq, rel]).select(
        "check_name", F.col("failures").cast("long"),
        F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")).alias("status"))
    fresh = check_freshness(bronze, now).select(
        F.lit("freshness:bronze_reports:loaded_at").alias("check_name"),
        F.when(F.col("status") == "pass", F.lit(0)).otherwise(F.lit(1)).cast("long").alias("failures"),
        "status")
    return counted.unionByName(fresh)


def run_verdict(results: DataFrame, run_id: str) -> DataFrame:
    """Verdict of a run from its data-test results, one row per tested table.

    A failed or errored check fails its table, and one failed table fails the run.
    """
    parts = F.split("check_name", ":")
    table = F.when(F.col("check_name").startswith("freshness"), F.lit("bronze_reports")).otherwise(parts[1])
    named = lambda *status: F.array_sort(F.collect_list(F.when(F.col("status").isin(*status), F.col("check_name"))))
    tables = results.groupBy(table.alias("table_name")).agg(
        F.count("*").alias("checks"), F.coalesce(F.sum("failures"), F.lit(0)).cast("long").alias("failures"),
        named("fail", "error").alias("failed_checks"), named("warn").alias("warned_checks"))
    level = F.when(F.size("failed_checks") > 0, 2).when(F.size("warned_checks") > 0, 1).otherwise(0)
    names_of = F.array(F.lit("pass"), F.lit("warn"), F.lit("fail"))
    whole = F.max(level).over(Window.partitionBy(F.lit(0)))  # a row for each tested table, about ten
    return tables.select(F.lit(run_id).alias("run_id"), "*", names_of[level].alias("table_status"), names_of[whole].alias("run_status"))


def rejected_reports(rejects: DataFrame, bronze: DataFrame) -> DataFrame:
    """Per report with rejected rows: their number, the fields at fault, the searches and runs they came from."""
    names = lambda c: F.array_sort(F.collect_set(c))
    rows = rejects.groupBy("safetyreportid").agg(
        F.count("*").alias("rejected_rows"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("errors")))).alias("errors"),
        names("source_drug").alias("source_drugs"), F.min("ingestion_batch_id").alias("first_run"), F.max("ingestion_batch_id").alias("last_run"))
    loaded = bronze.select("safetyreportid").distinct().withColumn("is_loaded", F.lit(True))
    return rows.join(loaded, "safetyreportid", "left").withColumn("is_loaded", F.coalesce("is_loaded", F.lit(False)))
