"""Further views over silver and the result tables: trends, outcome mix, spans, pair margins,
dimensions, incremental counts, reporting anomalies and a cohort risk score.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxsignal.functions.rounding import pct_half_up
from rxsignal.operators.marts import report_drug_sets, restrict_to_cohort

SKETCH_SIZE = 14  # log2 of the entries that a distinct-count sketch keeps


def _is1(c: str) -> Column:
    return F.col(c) == 1


def event_trend(fact: DataFrame, start: date, end: date) -> DataFrame:
    """Monthly event counts per drug from the fact table, for event dates in [start, end]."""
    lo = start.year * 10000 + start.month * 100 + start.day
    hi = end.year * 10000 + end.month * 100 + end.day
    rows = fact.filter(F.col("event_date_key").between(lo, hi))
    month = F.trunc(F.to_date(F.col("event_date_key").cast("string"), "yyyyMMdd"), "month")
    return rows.groupBy("drug_name", month.alias("month")).agg(
        F.sum("event_count").cast("long").alias("events"),
        F.count_if(_is1("is_serious")).alias("serious_events"),
        F.count_if(_is1("is_fatal")).alias("fatal_events"),
    )


def outcome_distribution(silver: DataFrame, monitored: DataFrame) -> DataFrame:
    """Per monitored drug: fatal, serious non-fatal and non-serious rows, and rows per outcome label.

    Counted per (drug, outcome) first, so the per-drug map is built from at most
    six pre-aggregated rows.
    """
    rows = restrict_to_cohort(silver, monitored)
    per_outcome = rows.groupBy("drug_name", "reaction_outcome").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(_is1("is_fatal")).alias("fatal"),
        F.count_if(_is1("serious") & ~_is1("is_fatal")).alias("serious_non_fatal"),
        F.count_if(~_is1("serious")).alias("non_serious"),
    )
    return per_outcome.groupBy("drug_name").agg(
        F.sum("n").cast("long").alias("events"),
        F.sum("fatal").cast("long").alias("fatal_events"),
        F.sum("serious_non_fatal").cast("long").alias("serious_non_fatal_events"),
        F.sum("non_serious").cast("long").alias("non_serious_events"),
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("reaction_outcome", "n"))))
        .alias("outcome_distribution"),
    )


def drug_event_span(silver: DataFrame, monitored: DataFrame) -> DataFrame:
    """Per monitored drug: congenital-anomaly rows and rate, approximate distinct reports, event-date span.

    The distinct-report count comes from a theta sketch, which needs no shuffle of
    report ids, is exact for small counts and within about 1.6% for large ones (two standard errors).
    """
    rows = restrict_to_cohort(silver, monitored)
    agg = rows.groupBy("drug_name").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("reaction_outcome") == "Congenital Anomaly").alias("congenital_anomaly_events"),
        F.theta_sketch_estimate(F.theta_sketch_agg("report_id", SKETCH_SIZE)).alias("unique_patients_approx"),
        F.min("event_date").alias("date_first_event"),
        F.max("event_date").alias("date_last_event"),
    )
    return agg.select(
        "drug_name", "events", "congenital_anomaly_events",
        pct_half_up(F.col("congenital_anomaly_events"), F.col("events")).alias("congenital_anomaly_rate_pct"),
        F.col("unique_patients_approx").cast("long"),
        "date_first_event", "date_last_event",
        F.datediff("date_last_event", "date_first_event").cast("int").alias("event_date_range_days"),
    )


def pair_margins(silver: DataFrame, pairs: DataFrame, pair_reports: DataFrame) -> DataFrame:
    """Extend frequent pairs with each drug's report count, a co-occurrence rate and the top reaction.

    ``pairs`` is the polypharmacy table; ``pair_reports`` the per-report pairs with
    their greatest serious (``s``) and fatal (``f``) codes.
    """
    keys = ["drug_1_name", "drug_2_name"]
    drug_reports = (report_drug_sets(silver).select("report_id", F.explode("drugs").alias("drug_name"))
                    .groupBy("drug_name").agg(F.count(F.lit(1)).alias("n")))
    frequent = pair_reports.join(pairs.select(*keys), keys, "left_semi")
    counts = frequent.groupBy(*keys).agg(
        F.count_if(F.col("s") == 1).alias("combined_serious_count"),
        F.count_if(F.col("f") == 1).alias("combined_fatal_count"),
    )
    reactions = (silver.filter(F.col("reaction_name").isNotNull())
                 .select("report_id", "reaction_name").dropDuplicates())
    per_reaction = (frequent.select("report_id", *keys).join(reactions, "report_id")
                    .groupBy(*keys, "reaction_name").agg(F.count(F.lit(1)).alias("n")))
    top = per_reaction.groupBy(*keys).agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("reaction_name"))).alias("_top"),
        F.count(F.lit(1)).alias("unique_reactions"),
    )
    d1 = drug_reports.select(F.col("drug_name").alias("drug_1_name"), F.col("n").alias("total_drug_1_events"))
    d2 = drug_reports.select(F.col("drug_name").alias("drug_2_name"), F.col("n").alias("total_drug_2_events"))
    out = (pairs.select(*keys, "co_occurrence_count")
           .join(d1, "drug_1_name", "left").join(d2, "drug_2_name", "left")
           .join(counts, keys, "left").join(top, keys, "left"))
    either = F.col("total_drug_1_events") + F.col("total_drug_2_events") - F.col("co_occurrence_count")
    return out.select(
        *keys, "co_occurrence_count", "total_drug_1_events", "total_drug_2_events",
        pct_half_up(F.col("co_occurrence_count"), either).alias("co_occurrence_rate_pct"),
        F.coalesce("combined_serious_count", F.lit(0)).cast("long").alias("combined_serious_count"),
        F.coalesce("combined_fatal_count", F.lit(0)).cast("long").alias("combined_fatal_count"),
        F.col("_top.reaction_name").alias("most_common_reaction"),
        (-F.col("_top.neg")).cast("long").alias("most_common_reaction_count"),
        F.coalesce("unique_reactions", F.lit(0)).cast("long").alias("unique_reactions"),
    )


def drug_dimension(silver: DataFrame, monitored: DataFrame, synonyms: DataFrame) -> DataFrame:
    """One row per canonical drug: cohort membership, synonym count, raw spellings, first receipt, reports."""
    agg = silver.groupBy("drug_name").agg(
        F.count_distinct("drug_name_raw").alias("raw_spellings"),
        F.min("received_date").alias("first_received"),
        F.count_distinct("report_id").alias("reports"),
    )
    syn = (synonyms.groupBy(F.col("canonical_name").alias("drug_name"))
           .agg(F.count_distinct("drug_name_variant").alias("synonym_count")))
    cohort = monitored.select("drug_name").dropDuplicates().withColumn("_m", F.lit(True))
    out = agg.join(syn, "drug_name", "left").join(cohort, "drug_name", "left")
    return out.select(
        "drug_name", F.coalesce("_m", F.lit(False)).alias("is_monitored"),
        F.coalesce("synonym_count", F.lit(0)).cast("long").alias("synonym_count"),
        "raw_spellings", "first_received", "reports",
    )


def date_dimension(silver: DataFrame) -> DataFrame:
    """Every calendar day from the earliest to the latest receipt date, with reports received that day."""
    bounds = silver.agg(F.min("received_date").alias("lo"), F.max("received_date").alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day_date"))
    per_day = (silver.filter(F.col("received_date").isNotNull())
               .groupBy(F.col("received_date").alias("day_date"))
               .agg(F.count_distinct("report_id").alias("reports_received")))
    out = days.join(per_day, "day_date", "left")
    dow = F.dayofweek("day_date")
    iso = F.when(dow == 1, 7).otherwise(dow - 1)
    return out.select(
        F.date_format("day_date", "yyyyMMdd").cast("int").alias("date_key"),
        "day_date",
        F.year("day_date").alias("year"), F.month("day_date").alias("month"), F.dayofmonth("day_date").alias("day"),
        iso.cast("int").alias("iso_weekday"),
        iso.isin(6, 7).alias("is_weekend"),
        F.coalesce("reports_received", F.lit(0)).cast("long").alias("reports_received"),
    )


def reaction_counts_all(silver: DataFrame) -> DataFrame:
    """Per (drug, reaction) with a reaction: rows and latest event date, over all drugs and roles."""
    return (silver.filter(F.col("reaction_name").isNotNull())
            .groupBy("drug_name", "reaction_name")
            .agg(F.count(F.lit(1)).alias("reaction_count"), F.max("event_date").alias("last_observed_date")))


def refresh_reaction_counts(state: DataFrame, silver: DataFrame, incoming: DataFrame) -> DataFrame:
    """Recount only the drugs that have an incoming row and keep every other drug's counts as they are.

    ``silver`` is the merged table; ``incoming`` the cleaned increment. The touched
    drugs are usually few, so only their slice of silver is re-aggregated.
    """
    touched = incoming.select("drug_name").dropDuplicates()
    fresh = reaction_counts_all(silver.join(touched, "drug_name", "left_semi"))
    kept = state.join(touched, "drug_name", "left_anti")
    return kept.unionByName(fresh.select(*state.columns))


def reporting_anomalies(silver: DataFrame, as_of: date | None = None, history_months: int = 6,
                        z_threshold: float = 3.0, min_reports: int = 5) -> DataFrame:
    """Months where a drug's, or a drug–reaction pair's, report volume departs from its recent history.

    Volumes are distinct reports per receipt month, up to ``as_of``; later receipt dates are mistakes. A month is
    compared with the mean and standard deviation of the ``history_months`` months before it, in which a month
    without reports counts 0, also before the key's first report, so a sudden newcomer stands out. It is an
    anomaly when it lies ``z_threshold`` standard deviations above or below that baseline (with the deviation
    floored at 1 so a flat history still needs a real change) and the higher of the two is at least
    ``min_reports``. A month that the table doesn't cover to its end can't show a fall. A key has rows for the
    months with reports now or in the baseline; the table grows with the reports, not with the calendar.
    """
    base = silver.filter(F.col("received_date").isNotNull())
    if as_of is not None:
        base = base.filter(F.col("received_date") <= F.lit(as_of))
    month_no = (F.year("received_date") * 12 + F.month("received_date") - 1)
    first, last, until = base.agg(F.min(month_no), F.max(month_no), F.max(F.to_date("received_date"))).first()
    # Both levels are counted from one row per drug, month and report, so reports are shuffled once. No reaction stands for the drug.
    told = (base.groupBy("drug_name", month_no.alias("month_no"), "report_id")
            .agg(F.collect_set("reaction_name").alias("reactions")))
    whole = F.array(F.lit(None).cast("string"))
    counts = (told.select("drug_name", "month_no", F.explode(F.concat(whole, "reactions")).alias("reaction_name"))
              .groupBy("drug_name", "reaction_name", "month_no").agg(F.count(F.lit(1)).alias("reports"))
              .withColumn("level", F.when(F.col("reaction_name").isNull(), "drug").otherwise("drug_reaction")))
    keys = ["level", "drug_name", "reaction_name"]
    # Each month with reports also opens the months whose baseline it belongs to.
    reach = F.sequence(F.col("month_no"), F.least(F.col("month_no") + history_months, F.lit(last)))
    filled = (counts
              .select(*keys, F.posexplode(reach).alias("_ahead", "month_no"), "reports")
              .groupBy(*keys, "month_no").agg(F.sum(F.when(F.col("_ahead") == 0, F.col("reports")).otherwise(0)).alias("reports")))
    before = Window.partitionBy(*keys).orderBy("month_no").rangeBetween(-history_months, -1)
    months = F.least(F.col("month_no") - F.lit(first), F.lit(history_months))
    total = lambda value: F.coalesce(F.sum(value).over(before), F.lit(0)).cast("double")
    mean = F.try_divide(total(F.col("reports")), months)
    scored = filled.withColumns({"baseline_months": months, "baseline_mean": F.coalesce(mean, F.lit(0.0)),
                                 "_squares": F.coalesce(F.try_divide(total(F.col("reports") * F.col("reports")), months), F.lit(0.0))})
    spread = F.sqrt(F.greatest(F.col("_squares") - F.pow("baseline_mean", F.lit(2)), F.lit(0.0)))
    scored = scored.withColumns({"baseline_std": spread,
                                 "z_score": (F.col("reports") - F.col("baseline_mean")) / F.greatest(spread, F.lit(1.0))})
    month = F.add_months(F.lit(date(1970, 1, 1)), F.col("month_no") - 1970 * 12)
    rise = (F.col("reports") >= min_reports) & (F.col("z_score") >= z_threshold)
    fall = ((F.col("baseline_mean") >= min_reports) & (F.col("z_score") <= -z_threshold)
            & (F.last_day(month) <= F.lit(until).cast("date")))
    return scored.select(
        *keys, month.alias("month"), "reports", F.round("baseline_mean", 3).alias("baseline_mean"),
        F.round("baseline_std", 3).alias("baseline_std"), F.round("z_score", 3).alias("z_score"),
        ((F.col("baseline_months") >= history_months) & (rise | fall)).alias("is_anomaly"))


def drug_risk_scores(profile: DataFrame, signals: DataFrame) -> DataFrame:
    """A 0–100 risk score per profiled drug from its outcome rates and its consensus signals.

    Each component is ranked within the cohort (percent rank, 0 = lowest): fatal
    rate, serious rate, life-threatening rate, number of consensus signals and the
    strongest lower ROR bound. The score is the mean of those ranks x 100 and the
    tier splits it at 33 and 67. The cohort is one row per drug, so the ranking
    windows are small.
    """
    sig = (signals.filter(F.col("is_signal")).groupBy("drug_name")
           .agg(F.count(F.lit(1)).alias("signal_count"), F.max("ror_lower_95").alias("max_ror_lower_95")))
    base = profile.join(sig, "drug_name", "left").select(
        "drug_name", "total_reports", "serious_rate_pct", "fatal_rate_pct", "life_threatening_rate_pct",
        F.coalesce("signal_count", F.lit(0)).cast("long").alias("signal_count"),
        F.coalesce("max_ror_lower_95", F.lit(0.0)).alias("max_ror_lower_95"))
    comps = ["fatal_rate_pct", "serious_rate_pct", "life_threatening_rate_pct", "signal_count", "max_ror_lower_95"]
    ranked = base
    for c in comps:
        ranked = ranked.withColumn(f"_r_{c}", F.percent_rank().over(Window.orderBy(F.col(c).asc())))
    score = sum((F.col(f"_r_{c}") for c in comps), F.lit(0.0)) / len(comps) * 100.0
    out = ranked.withColumn("risk_score", F.round(score, 1))
    return out.select(
        "drug_name", "total_reports", "serious_rate_pct", "fatal_rate_pct", "life_threatening_rate_pct",
        "signal_count", "max_ror_lower_95", "risk_score",
        F.when(F.col("risk_score") >= 67, "high").when(F.col("risk_score") >= 33, "medium")
        .otherwise("low").alias("risk_tier"),
    )
