"""Signals and report counts over time: the state of each pair at every quarter's end, and the periodic report."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxsignal.functions.terms import TERM_LISTS
from rxsignal.operators.marts import collapse_reports, restrict_to_cohort
from rxsignal.operators.signals import MIN_A, MIN_DRUG, MIN_REACTION, flag_signals, score, two_by_two


def _clinical() -> Column:
    return F.when(~F.col("reaction_name").isin(*TERM_LISTS["long"]), F.col("reaction_name"))


def _running(reports: DataFrame, quarters: list[date], name: str, least: int, *keys: str) -> DataFrame:
    """Reports of each key received by the end of each quarter, where they are at least so many.

    One pass counts all quarters: a report adds to the counter of its quarter and of every later one.
    """
    counters = F.array(*[F.count_if(F.col("quarter") <= F.lit(q)) for q in quarters])
    by_quarter = reports.groupBy(*keys).agg(F.arrays_zip(F.array(*map(F.lit, quarters)).alias("quarter"), counters.alias(name)).alias("_counts"))
    return by_quarter.select(*keys, F.inline("_counts")).filter(F.col(name) >= least)


def signal_trend(silver: DataFrame, monitored: DataFrame, min_a: int = MIN_A, min_drug: int = MIN_DRUG,
                 min_reaction: int = MIN_REACTION) -> DataFrame:
    """The 2x2 counts, ratios and signal flag of each monitored pair at the end of every quarter.

    A report counts from the quarter of its first receipt on. Counts run on from quarter to quarter instead of being
    built anew for each; the last quarter's rows equal the disproportionality table. Quarters in which no report
    with a suspect drug was received are left out. The list of quarters is all that reaches the driver.
    """
    suspect = F.when(F.col("is_suspect") == 1, F.col("drug_name"))
    reports = (silver.groupBy("report_id").agg(
        F.to_date(F.trunc(F.min("received_date"), "quarter")).alias("quarter"),
        F.collect_set(suspect).alias("drugs"), F.collect_set(_clinical()).alias("reactions"))
        .filter(F.size("drugs") > 0).drop("report_id").checkpoint())
    quarters = [r.quarter for r in reports.select("quarter").filter("quarter is not null").distinct().orderBy("quarter").collect()]
    if not quarters:
        quarters = [date(1970, 1, 1)]  # nothing will be counted
    total = _running(reports, quarters, "n_total", 1)
    by_drug = restrict_to_cohort(reports.select("quarter", "reactions", F.explode("drugs").alias("drug_name")), monitored)
    drugs = _running(by_drug, quarters, "n_drug", min_drug, "drug_name")
    reactions = _running(reports.select("quarter", F.explode("reactions").alias("reaction_name")), quarters, "n_reaction",
                         min_reaction, "reaction_name")
    pairs = _running(by_drug.select("quarter", "drug_name", F.explode("reactions").alias("reaction_name")), quarters,
                     "reports_with_both", min_a, "drug_name", "reaction_name")
    counts = pairs.join(drugs, ["quarter", "drug_name"]).join(reactions, ["quarter", "reaction_name"]).join(total, "quarter")
    first = F.min(F.when(F.col("signal_flag"), F.col("quarter"))).over(Window.partitionBy("drug_name", "reaction_name"))
    return (flag_signals(score(two_by_two(counts, "quarter"))).withColumn("first_signal_quarter", first)
            .select("quarter", "drug_name", "reaction_name", "reports_with_both", "b", "c", "d", "n_drug", "n_reaction", "n_total",
                    "prr", "ror", "chi_squared", "prr_lower_95", "ror_lower_95", "signal_flag", "first_signal_quarter"))


def periodic_safety_report(silver: DataFrame, monitored: DataFrame, start: date, end: date) -> DataFrame:
    """Serious, non-serious and fatal reports per monitored drug and reaction, in the period and since the first report.

    A row without a reaction counts all reports of the drug, each once, also those that tell of no reaction. Both
    levels come from one pass: every report is counted under each of its reactions and once under none.
    """
    reports = silver.groupBy("report_id").agg(F.min("received_date").alias("received"), F.collect_set(_clinical()).alias("reactions"))
    of_drug = restrict_to_cohort(collapse_reports(silver), monitored).select("report_id", "drug_name", "is_serious", "is_fatal")
    told = (of_drug.join(reports.filter(F.col("received") <= F.lit(end)), "report_id")
            .select("drug_name", "is_serious", "is_fatal", "received",
                    F.explode(F.concat(F.array(F.lit(None).cast("string")), "reactions")).alias("reaction_name")))
    kinds = {"serious": F.col("is_serious") == 1, "non_serious": F.col("is_serious") == 0, "fatal": F.col("is_fatal") == 1}
    recent = F.col("received") >= F.lit(start)
    return told.groupBy("drug_name", "reaction_name").agg(
        *[F.count_if(recent & holds).alias(f"interval_{kind}") for kind, holds in kinds.items()],
        *[F.count_if(holds).alias(f"cumulative_{kind}") for kind, holds in kinds.items()],
        (F.min("received") >= F.lit(start)).alias("is_new"))
