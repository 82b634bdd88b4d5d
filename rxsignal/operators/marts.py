"""Result tables over silver: fact, safety profile, reaction frequency, demographics, drug pairs.

Each table counts a different population, on purpose:

* the profile counts *reports* where the drug is suspect, monitored drugs only;
* demographics count silver *rows* of monitored drugs (all roles), with
  distinct reports alongside;
* reaction frequency counts rows of monitored drugs, short term list excluded;
* drug pairs count reports, over all drugs and roles.

Seriousness codes are 1 (yes) and 2 (no); flags are always compared with 1 and
never summed.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxsignal.functions.rounding import mean_half_up, pct_half_up, scaled_sum
from rxsignal.functions.terms import TERM_LISTS


def _ts(now: datetime) -> Column:
    return F.lit(now).cast("timestamp_ntz")


def _is1(c: str) -> Column:
    return F.col(c) == 1


def _any1(c: str) -> Column:
    return F.max(F.when(_is1(c), 1).otherwise(0))


def restrict_to_cohort(df: DataFrame, monitored: DataFrame, column: str = "drug_name") -> DataFrame:
    """Rows whose drug is one of the monitored drugs (exact match); a name listed twice keeps rows once."""
    names = monitored.select(F.col("drug_name").alias(column)).dropDuplicates()
    return df.join(names, column, "left_semi")


def exclude_terms(silver: DataFrame, terms: str | tuple[str, ...] = "long") -> DataFrame:
    """Rows with a reaction that is not null and not a non-clinical term."""
    listed = TERM_LISTS[terms] if isinstance(terms, str) else terms
    return silver.filter(F.col("reaction_name").isNotNull() & ~F.col("reaction_name").isin(*listed))


def fact_events(silver: DataFrame, now: datetime) -> DataFrame:
    """Twelve-column fact: hashed key, numeric yyyyMMdd date key, unit event count, build time."""
    return silver.select(
        F.md5(F.col("event_id")).alias("fact_id"),
        "event_id", "drug_name", "reaction_name", "patient_age_group", "patient_sex", "reaction_outcome",
        (F.year("event_date") * 10000 + F.month("event_date") * 100 + F.dayofmonth("event_date"))
        .cast("int").alias("event_date_key"),
        F.col("serious").alias("is_serious"),
        "is_fatal",
        F.lit(1).alias("event_count"),
        _ts(now).alias("loaded_at"),
    )


def collapse_reports(silver: DataFrame) -> DataFrame:
    """Suspect rows → one row per (drug, report): 'any row is 1' flags and the greatest age."""
    suspect = silver.filter((F.col("is_suspect") == 1) & F.col("drug_name").isNotNull())
    return suspect.groupBy("drug_name", "report_id").agg(
        _any1("serious").alias("is_serious"),
        *[_any1(c).alias(c) for c in ("is_fatal", "is_hospitalized", "is_life_threatening", "is_disability")],
        F.max("patient_age").alias("patient_age"),
    )


def drug_safety_profile(silver: DataFrame, monitored: DataFrame, now: datetime, min_reports: int = 30) -> DataFrame:
    """Per monitored drug with at least ``min_reports`` suspect reports: counts and rates, mean age."""
    per_report = restrict_to_cohort(collapse_reports(silver), monitored)
    agg = per_report.groupBy("drug_name").agg(
        F.count(F.lit(1)).alias("total_reports"),
        F.sum("is_serious").alias("serious_reports"),
        F.sum("is_fatal").alias("fatal_reports"),
        F.sum("is_hospitalized").alias("hospitalized_reports"),
        F.sum("is_life_threatening").alias("life_threatening_reports"),
        F.sum("is_disability").alias("disability_reports"),
        scaled_sum(F.col("patient_age"), 1).alias("_age10"),
        F.count("patient_age").alias("_aged"),
    ).filter(F.col("total_reports") >= min_reports)
    t = F.col("total_reports")
    return agg.select(
        "drug_name", "total_reports",
        F.col("serious_reports").cast("long"), pct_half_up(F.col("serious_reports"), t).alias("serious_rate_pct"),
        F.col("fatal_reports").cast("long"), pct_half_up(F.col("fatal_reports"), t).alias("fatal_rate_pct"),
        F.col("hospitalized_reports").cast("long"),
        pct_half_up(F.col("hospitalized_reports"), t).alias("hospitalization_rate_pct"),
        F.col("life_threatening_reports").cast("long"),
        pct_half_up(F.col("life_threatening_reports"), t).alias("life_threatening_rate_pct"),
        F.col("disability_reports").cast("long"),
        pct_half_up(F.col("disability_reports"), t).alias("disability_rate_pct"),
        mean_half_up(F.col("_age10"), F.col("_aged"), 1).alias("avg_patient_age"),
        _ts(now).alias("updated_at"),
    )


def patient_demographics(silver: DataFrame, monitored: DataFrame, now: datetime, min_reports: int = 10) -> DataFrame:
    """Per monitored drug, age group and sex: reports, rows, serious and fatal rows and rates, mean age."""
    rows = restrict_to_cohort(silver, monitored)
    keys = ["drug_name", "patient_age_group", "patient_sex"]
    agg = rows.groupBy(*keys).agg(
        F.count_distinct("report_id").alias("patient_count"),
        F.count(F.lit(1)).alias("event_count"),
        F.count_if(_is1("serious")).alias("serious_event_count"),
        F.count_if(_is1("is_fatal")).alias("fatal_event_count"),
        scaled_sum(F.col("patient_age"), 1).alias("_age10"),
        F.count("patient_age").alias("_aged"),
    ).filter(F.col("patient_count") >= min_reports)
    e = F.col("event_count")
    return agg.select(
        *keys, "patient_count", "event_count", "serious_event_count",
        pct_half_up(F.col("serious_event_count"), e).alias("serious_rate_pct"),
        "fatal_event_count",
        pct_half_up(F.col("fatal_event_count"), e).alias("fatal_rate_pct"),
        mean_half_up(F.col("_age10"), F.col("_aged"), 1).alias("avg_patient_age"),
        _ts(now).alias("updated_at"),
    )


def reaction_counts(silver: DataFrame, monitored: DataFrame) -> DataFrame:
    """Per monitored drug and reaction (short term list excluded): rows, latest event date, serious and fatal rows."""
    rows = exclude_terms(restrict_to_cohort(silver, monitored), "short")
    return rows.groupBy("drug_name", "reaction_name").agg(
        F.count(F.lit(1)).alias("reaction_count"),
        F.max("event_date").alias("last_observed_date"),
        F.count_if(_is1("serious")).alias("serious_reaction_count"),
        F.count_if(_is1("is_fatal")).alias("fatal_reaction_count"),
    )


def share_within_drug(counts: DataFrame) -> DataFrame:
    """Adds each reaction's percentage of its drug's counted rows (2 places).

    Runs on aggregated rows, so the per-drug window holds one row per reaction.
    """
    total = F.sum("reaction_count").over(Window.partitionBy("drug_name"))
    return counts.withColumn("reaction_frequency_pct", pct_half_up(F.col("reaction_count"), total))


def rank_within_drug(counts: DataFrame) -> DataFrame:
    """Adds distinct ranks 1..n per drug by count, descending, ties by reaction name."""
    w = Window.partitionBy("drug_name").orderBy(F.col("reaction_count").desc(), F.col("reaction_name").asc())
    return counts.withColumn("rank_within_drug", F.row_number().over(w))


def reaction_frequency(silver: DataFrame, monitored: DataFrame, now: datetime) -> DataFrame:
    counts = rank_within_drug(share_within_drug(reaction_counts(silver, monitored)))
    return counts.select(
        "drug_name", "reaction_name", "reaction_count", "reaction_frequency_pct", "rank_within_drug",
        "last_observed_date", "serious_reaction_count", "fatal_reaction_count", _ts(now).alias("updated_at"),
    )


def report_drug_sets(silver: DataFrame) -> DataFrame:
    """One row per report: sorted distinct canonical drugs and the greatest serious and fatal codes.

    This is the only shuffle on ``report_id``; pairs are formed from each report's
    set afterwards, so the pair step never joins rows with rows.
    """
    return (silver.filter(F.col("drug_name").isNotNull())
            .groupBy("report_id")
            .agg(F.array_sort(F.collect_set("drug_name")).alias("drugs"),
                 F.max("serious").alias("s"), F.max("is_fatal").alias("f")))


def pairs_from_sets(sets: DataFrame) -> DataFrame:
    """Unordered pairs (drug_1 < drug_2) from each report's sorted drug set, once per report."""
    d = F.col("drugs")
    with_pos = sets.select("*", F.posexplode(d).alias("_i", "drug_1_name"))
    return (with_pos
            .select("*", F.explode(F.slice(d, F.col("_i") + 2, F.size(d))).alias("drug_2_name"))
            .drop("_i", "drugs"))


def drug_pairs(silver: DataFrame) -> DataFrame:
    return pairs_from_sets(report_drug_sets(silver)).select("report_id", "drug_1_name", "drug_2_name")


def polypharmacy_signals(silver: DataFrame, now: datetime, min_count: int = 5) -> DataFrame:
    """Per drug pair in at least ``min_count`` reports: co-occurrence and serious and fatal shares.

    A report counts as serious when its greatest serious code is 1 (so a report
    holding both 1 and 2 is not serious here), likewise fatal.
    """
    pairs = pairs_from_sets(report_drug_sets(silver))
    agg = pairs.groupBy("drug_1_name", "drug_2_name").agg(
        F.count(F.lit(1)).alias("co_occurrence_count"),
        F.count_if(F.col("s") == 1).alias("_serious"),
        F.count_if(F.col("f") == 1).alias("_fatal"),
    ).filter(F.col("co_occurrence_count") >= min_count)
    n = F.col("co_occurrence_count")
    return agg.select(
        "drug_1_name", "drug_2_name", "co_occurrence_count",
        pct_half_up(F.col("_serious"), n).alias("combined_serious_rate_pct"),
        pct_half_up(F.col("_fatal"), n).alias("combined_fatal_rate_pct"),
        _ts(now).alias("updated_at"),
    )
