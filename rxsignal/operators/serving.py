"""Serving queries: the small, ordered views a dashboard reads from the result tables.

Every ordering ends with the row's key so that ties come back in a stable order,
and every top-k is Spark's sort-with-limit (each task keeps its own top rows).
Two views limit first and filter afterwards (the shortlist and the pairs for one
drug); that reproduces what the dashboard shows, and ``pool=None`` gives the
complete answer instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ARROW = " → "


def with_position(df: DataFrame, *order: Column) -> DataFrame:
    """Adds ``position`` 1..n in the given order.

    Only used on small, already-limited results or on per-drug slices of result
    tables, so the single window partition stays small.
    """
    return df.withColumn("position", F.row_number().over(Window.orderBy(*order)))


def global_position(df: DataFrame, *order: Column) -> DataFrame:
    """Adds ``position`` 1..n in the given order without gathering the rows in one task.

    Rows are range-partitioned on the order, numbered inside each partition, and
    shifted by the row counts of the partitions before them (a table of one row
    per partition, which is what gets broadcast). Rows that tie in ``order`` must be equal.
    """
    ranged = df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id())
    local = ranged.withColumn("_row", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    local = local.checkpoint(eager=True)
    sizes = local.groupBy("_part").agg(F.max("_row").alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (local.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
            .withColumn("position", (F.col("_offset") + F.col("_row")).cast("int"))
            .drop("_part", "_row", "_offset"))


def top_drug_by_reports(profile: DataFrame) -> DataFrame:
    """One-row frame holding the drug with the most profiled reports (ties: smallest name)."""
    return profile.orderBy(F.col("total_reports").desc(), F.col("drug_name").asc()).limit(1).select("drug_name")


def for_drug(df: DataFrame, drug: str | DataFrame, column: str = "drug_name") -> DataFrame:
    """Rows of ``df`` for one drug, given as a name or as a one-row frame of names."""
    if isinstance(drug, str):
        return df.filter(F.col(column) == F.lit(drug))
    return df.join(F.broadcast(drug.select(F.col("drug_name").alias(column))), column, "left_semi")


def list_drugs(profile: DataFrame) -> DataFrame:
    names = profile.select("drug_name").dropDuplicates()
    return global_position(names, F.col("drug_name").asc()).select("position", "drug_name")


def drug_profile(profile: DataFrame, drug: str | DataFrame) -> DataFrame:
    return for_drug(profile, drug).select(
        "drug_name", "total_reports", "serious_reports", "serious_rate_pct", "fatal_reports", "fatal_rate_pct",
        "hospitalized_reports", "hospitalization_rate_pct", "avg_patient_age")


def top_reactions(frequency: DataFrame, drug: str | DataFrame, limit: int = 10) -> DataFrame:
    order = (F.col("reaction_count").desc(), F.col("reaction_name").asc())
    rows = for_drug(frequency, drug).orderBy(*order).limit(limit)
    return with_position(rows, *order).select(
        "position", "reaction_name", "reaction_count", "reaction_frequency_pct",
        "serious_reaction_count", "fatal_reaction_count")


def signal_order() -> tuple[Column, ...]:
    return F.col("ror_lower_95").desc(), F.col("drug_name").asc(), F.col("reaction_name").asc()


def top_signals(signals: DataFrame, drug: str | None = None, limit: int = 100) -> DataFrame:
    rows = signals.filter(F.col("is_signal"))
    if drug is not None:
        rows = rows.filter(F.col("drug_name") == F.lit(drug))
    rows = rows.orderBy(*signal_order()).limit(limit)
    return with_position(rows, *signal_order()).select(
        "position", "drug_name", "reaction_name", "reports_with_both", "n_drug", "n_reaction",
        "prr", "ror", "ror_lower_95", "chi_squared", "is_signal")


def signal_shortlist(signals: DataFrame, drug: str | None = None, min_prr: float = 2.0,
                     pool: int | None = 200, k: int = 15) -> DataFrame:
    """Top ``pool`` consensus signals, then PRR (null as 0) at least ``min_prr``; first ``k`` labelled, by PRR."""
    rows = signals.filter(F.col("is_signal"))
    if drug is not None:
        rows = rows.filter(F.col("drug_name") == F.lit(drug))
    if pool is not None:
        rows = rows.orderBy(*signal_order()).limit(pool)
    rows = rows.filter(F.coalesce(F.col("prr"), F.lit(0.0)) >= F.lit(min_prr)).orderBy(*signal_order()).limit(k)
    labelled = rows.withColumn("label", F.concat(F.col("drug_name"), F.lit(ARROW), F.col("reaction_name")))
    return with_position(labelled, F.col("prr").asc(), F.col("label").asc()).select(
        "position", "label", "drug_name", "reaction_name", "prr", "ror_lower_95")


def drug_demographics(demographics: DataFrame, drug: str | DataFrame) -> DataFrame:
    order = (F.col("patient_age_group").asc(), F.col("patient_sex").asc())
    return with_position(for_drug(demographics, drug), *order).select(
        "position", "patient_age_group", "patient_sex", "patient_count", "event_count",
        "serious_event_count", "serious_rate_pct", "fatal_event_count")


def pair_order() -> tuple[Column, ...]:
    return F.col("co_occurrence_count").desc(), F.col("drug_1_name").asc(), F.col("drug_2_name").asc()


def top_drug_pairs(pairs: DataFrame, limit: int = 20) -> DataFrame:
    rows = pairs.orderBy(*pair_order()).limit(limit)
    return with_position(rows, *pair_order()).select(
        "position", "drug_1_name", "drug_2_name", "co_occurrence_count",
        "combined_serious_rate_pct", "combined_fatal_rate_pct")


def pairs_for_drug(pairs: DataFrame, drug: str | DataFrame, pool: int | None = 200, k: int = 12) -> DataFrame:
    """Of the top ``pool`` pairs, those containing the drug, or the whole pool if none do; first ``k`` labelled."""
    rows = pairs.orderBy(*pair_order()).limit(pool) if pool is not None else pairs
    target = (F.broadcast(drug.select(F.col("drug_name").alias("_drug"))) if not isinstance(drug, str)
              else rows.sparkSession.createDataFrame([(drug,)], "_drug string"))
    flagged = rows.join(target, how="left", on=(F.col("drug_1_name") == F.col("_drug"))
                        | (F.col("drug_2_name") == F.col("_drug")))
    flagged = flagged.withColumn("_hit", F.col("_drug").isNotNull()).drop("_drug")
    any_hit = F.max(F.col("_hit").cast("int")).over(Window.partitionBy(F.lit(1)))
    kept = flagged.withColumn("_any", any_hit).filter(F.col("_hit") | (F.col("_any") == 0))
    kept = kept.orderBy(*pair_order()).limit(k)
    labelled = kept.withColumn("label", F.concat(F.col("drug_1_name"), F.lit(" + "), F.col("drug_2_name")))
    return with_position(labelled, *pair_order()).select(
        "position", "label", "co_occurrence_count", "combined_serious_rate_pct")


def forest_rows(signals: DataFrame, metric: str = "ROR", limit: int = 15) -> DataFrame:
    """Top consensus signals by lower ROR bound (whatever the metric), with the metric's estimate and bars."""
    m = metric.lower()
    if m not in ("ror", "prr"):
        raise ValueError("metric must be ROR or PRR")
    rows = signals.filter(F.col("signal_flag")).orderBy(*signal_order()).limit(limit)
    est, lo, hi = F.col(m), F.col(f"{m}_lower_95"), F.col(f"{m}_upper_95")
    out = rows.select(
        F.concat(F.col("drug_name"), F.lit(ARROW), F.col("reaction_name")).alias("label"),
        F.col("reports_with_both").alias("a"),
        est.alias("estimate"), lo.alias("lower"), hi.alias("upper"),
        (est - lo).alias("err_minus"), (hi - est).alias("err_plus"),
    )
    return with_position(out, F.col("estimate").asc(), F.col("label").asc()).select(
        "position", "label", "a", "estimate", "lower", "upper", "err_minus", "err_plus")


def control_results(results: DataFrame) -> DataFrame:
    order = (F.col("detected").desc(), F.col("prr").desc_nulls_last(),
             F.col("drug_name").asc(), F.col("reaction_name").asc())
    return global_position(results, *order).select(
        "position", "drug_name", "reaction_name", "expected_signal", "a", "prr", "prr_lower_95", "ror",
        "ror_lower_95", "chi_squared", "prr_signal", "ror_signal", "signal_flag", "detected", "validation_note")


def most_fatal_drugs(profile: DataFrame, limit: int = 10) -> DataFrame:
    order = (F.col("fatal_rate_pct").desc(), F.col("drug_name").asc())
    rows = profile.orderBy(*order).limit(limit)
    return with_position(rows, *order).select("position", "drug_name", "total_reports", "fatal_reports",
                                              "fatal_rate_pct")


def high_fatality_pairs(pairs: DataFrame, above_pct: float = 5.0) -> DataFrame:
    rows = pairs.filter(F.col("combined_fatal_rate_pct") > F.lit(above_pct))
    return global_position(rows, *pair_order()).select(
        "position", "drug_1_name", "drug_2_name", "co_occurrence_count", "combined_fatal_rate_pct")


def most_affected_segments(demographics: DataFrame, drug: str | DataFrame) -> DataFrame:
    order = (F.col("event_count").desc(), F.col("patient_age_group").asc(), F.col("patient_sex").asc())
    return with_position(for_drug(demographics, drug), *order).select(
        "position", "patient_age_group", "patient_sex", "event_count", "serious_rate_pct", "fatal_rate_pct")


def serious_split(frequency: DataFrame, drug: str | DataFrame, k: int = 10) -> DataFrame:
    """Serious and non-serious row totals over the drug's top ``k`` reactions only."""
    top = top_reactions(frequency, drug, k)
    totals = top.agg(
        F.coalesce(F.sum("serious_reaction_count"), F.lit(0)).cast("long").alias("serious"),
        F.coalesce(F.sum(F.col("reaction_count") - F.col("serious_reaction_count")), F.lit(0))
        .cast("long").alias("non_serious"),
    )
    return totals.unpivot([], ["serious", "non_serious"], "kind", "count")


def relabel_table(df: DataFrame, column_labels: dict[str, str], value_maps: dict[str, dict[str, str]],
                  keep: list[str] | None = None) -> DataFrame:
    """Recode category values, then rename columns; unmapped values pass through unchanged."""
    out = df
    for col, mapping in value_maps.items():
        expr = F.col(col)
        for old, new in mapping.items():
            expr = F.when(F.col(col) == F.lit(old), F.lit(new)).otherwise(expr)
        out = out.withColumn(col, expr)
    if keep is not None:
        out = out.select(*keep)
    return out.withColumnsRenamed(column_labels)


DEMOGRAPHIC_EXPORT_LABELS = {
    "drug_name": "drug", "patient_age_group": "age_group", "patient_sex": "sex",
    "patient_count": "reports", "event_count": "events",
}
DEMOGRAPHIC_EXPORT_VALUES = {
    "patient_sex": {"Male": "M", "Female": "F", "Unknown": "U"},
    "patient_age_group": {"Unknown": "n/a"},
}
