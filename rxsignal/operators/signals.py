"""Disproportionality: which drug–reaction pairs are reported more often than the background predicts.

The unit is the report. ``N`` is the number of reports with at least one
suspect drug (monitored or not, including reports whose reactions are all
excluded). Margins are counted over every drug and reaction first; the
monitored cohort and the minimum counts are applied only afterwards, so they
never change a margin. These are reporting associations, not incidence.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxsignal.functions.terms import TERM_LISTS
from rxsignal.functions import statistics as S
from rxsignal.functions.rounding import pct_half_up
from rxsignal.operators.marts import exclude_terms, restrict_to_cohort

CELL_COLUMNS = ["reports_with_both", "b", "c", "d", "n_drug", "n_reaction", "n_total"]
MIN_A, MIN_DRUG, MIN_REACTION = 3, 50, 5

CONTROL_NOTES = {
    "missing": "Not in results (below thresholds or not ingested)",
    "consensus": "Detected as consensus signal",
    "partial": "Partial: one criterion met",
    "below": "Present but below signal threshold (see limitations: class dilution)",
}


def suspect_pairs(silver: DataFrame) -> DataFrame:
    """Distinct (report, drug) where the drug is suspect."""
    return (silver.filter((F.col("is_suspect") == 1) & F.col("drug_name").isNotNull())
            .select("report_id", "drug_name").dropDuplicates())


def suspect_reactions(silver: DataFrame, terms: str = "long", suspects: DataFrame | None = None) -> DataFrame:
    """Distinct (report, reaction) for reports with a suspect drug, non-clinical terms excluded."""
    universe = (suspects if suspects is not None else suspect_pairs(silver)).select("report_id").dropDuplicates()
    reactions = exclude_terms(silver, terms).select("report_id", "reaction_name").dropDuplicates()
    return reactions.join(universe, "report_id", "left_semi")


def report_sets(silver: DataFrame, terms: str = "long") -> DataFrame:
    """One row per report with a suspect drug: its suspect drugs and its clinical reactions, each once."""
    suspect = F.when(F.col("is_suspect") == 1, F.col("drug_name"))
    reaction = F.when(~F.col("reaction_name").isin(*TERM_LISTS[terms]), F.col("reaction_name"))
    return (silver.groupBy("report_id")
            .agg(F.collect_set(suspect).alias("drugs"), F.collect_set(reaction).alias("reactions"))
            .filter(F.size("drugs") > 0))


def contingency_table(silver: DataFrame, monitored: DataFrame, min_a: int = MIN_A, min_drug: int = MIN_DRUG,
                      min_reaction: int = MIN_REACTION) -> DataFrame:
    """The 2x2 report counts per monitored suspect drug and reaction, with margins and the total.

    All counts come from one row per report, which is stored, so reports are shuffled once. Pairs
    are formed only for monitored drugs that have enough reports; the margins and
    the total, a single number that reaches the driver, cover all drugs.
    """
    reports = report_sets(silver).checkpoint()
    n_total = reports.count()
    drug_tot = (restrict_to_cohort(reports.select(F.explode("drugs").alias("drug_name")), monitored)
                .groupBy("drug_name").agg(F.count(F.lit(1)).alias("n_drug")).filter(F.col("n_drug") >= min_drug))
    reaction_tot = (reports.select(F.explode("reactions").alias("reaction_name"))
                    .groupBy("reaction_name").agg(F.count(F.lit(1)).alias("n_reaction")).filter(F.col("n_reaction") >= min_reaction))
    cells = (reports.select(F.explode("drugs").alias("drug_name"), "reactions").join(drug_tot, "drug_name")
             .select("drug_name", "n_drug", F.explode("reactions").alias("reaction_name"))
             .groupBy("drug_name", "n_drug", "reaction_name").agg(F.count(F.lit(1)).alias("reports_with_both")))
    cells = cells.filter(F.col("reports_with_both") >= min_a).join(reaction_tot, "reaction_name")
    return two_by_two(cells.withColumn("n_total", F.lit(n_total).cast("long")))


def two_by_two(counts: DataFrame, *keys: str) -> DataFrame:
    """The four cells of each pair from its reports with both, the margins and the total."""
    a, nd, nr, n = (F.col(c) for c in ("reports_with_both", "n_drug", "n_reaction", "n_total"))
    return counts.select(*keys, "drug_name", "reaction_name", a, (nd - a).alias("b"), (nr - a).alias("c"),
                         (n - nd - (nr - a)).alias("d"), nd, nr, n)


def score(cells: DataFrame) -> DataFrame:
    """Adds PRR, ROR and chi-squared with their 95% bounds to contingency rows."""
    a, b, c, d = (F.col(x) for x in ("reports_with_both", "b", "c", "d"))
    nd, nr, n = F.col("n_drug"), F.col("n_reaction"), F.col("n_total")
    scored = cells.withColumns({
        "prr": S.prr(a, b, c, d),
        "ror": S.ror(a, b, c, d),
        "chi_squared": S.chi_squared(a, b, c, d, nd, nr, n),
        "_se_ror": S.ror_se(a, b, c, d),
        "_se_prr": S.prr_se(a, c, nd, n),
    })
    ror_lo, ror_hi = S.ror_bounds(F.col("ror"), F.col("_se_ror"))
    prr_lo, prr_hi = S.prr_bounds(F.col("prr"), F.col("_se_prr"))
    return scored.withColumns({
        "ror_lower_95": ror_lo, "ror_upper_95": ror_hi,
        "prr_lower_95": prr_lo, "prr_upper_95": prr_hi,
    }).drop("_se_ror", "_se_prr")


def disproportionality(silver: DataFrame, monitored: DataFrame, now: datetime) -> DataFrame:
    """Contingency cells, PRR, ROR, chi-squared with intervals, and the signal flags; non-signals kept."""
    flagged = flag_signals(score(contingency_table(silver, monitored)))
    return flagged.select(
        "drug_name", "reaction_name", *CELL_COLUMNS,
        "prr", "ror", "chi_squared", "ror_lower_95", "ror_upper_95", "prr_lower_95", "prr_upper_95",
        "prr_signal", "ror_signal", "signal_flag", F.col("signal_flag").alias("is_signal"),
        F.lit(now).cast("timestamp_ntz").alias("updated_at"),
    )


def flag_signals(scored: DataFrame) -> DataFrame:
    """Adds whether PRR, ROR and both of them make each pair a signal."""
    a = F.col("reports_with_both")
    return (scored.withColumns({"prr_signal": S.prr_signal(F.col("prr"), F.col("chi_squared"), a),
                                "ror_signal": S.ror_signal(F.col("ror_lower_95"), a)})
            .withColumn("signal_flag", F.col("prr_signal") & F.col("ror_signal")))


def validate_positive_controls(controls: DataFrame, signals: DataFrame, now: datetime) -> DataFrame:
    """Each known association (repeats kept) with its statistics, whether it is detected, and a note."""
    stats = signals.select(
        "drug_name", "reaction_name", F.col("reports_with_both").alias("a"),
        "prr", "prr_lower_95", "prr_upper_95", "ror", "ror_lower_95", "ror_upper_95", "chi_squared",
        "prr_signal", "ror_signal", "signal_flag", F.lit(True).alias("_matched"),
    )
    joined = controls.join(stats, ["drug_name", "reaction_name"], "left")
    note = (F.when(F.col("_matched").isNull(), F.lit(CONTROL_NOTES["missing"]))
            .when(F.col("signal_flag"), F.lit(CONTROL_NOTES["consensus"]))
            .when(F.col("prr_signal") | F.col("ror_signal"), F.lit(CONTROL_NOTES["partial"]))
            .otherwise(F.lit(CONTROL_NOTES["below"])))
    return joined.select(
        "drug_name", "reaction_name", "expected_signal", "source", "a",
        "prr", "prr_lower_95", "prr_upper_95", "ror", "ror_lower_95", "ror_upper_95", "chi_squared",
        "prr_signal", "ror_signal", "signal_flag",
        F.coalesce(F.col("signal_flag"), F.lit(False)).alias("detected"),
        note.alias("validation_note"),
        F.lit(now).cast("timestamp_ntz").alias("updated_at"),
    )


def control_sensitivity(results: DataFrame) -> DataFrame:
    """Detected, total and percentage of positive controls detected (1 place); expected_signal ignored."""
    agg = results.agg(F.count_if(F.col("detected")).alias("detected"), F.count(F.lit(1)).alias("total"))
    return agg.select("detected", "total", pct_half_up(F.col("detected"), F.col("total"), 1).alias("pct_detected"))


def signal_kpis(signals: DataFrame, drug: str | None = None, min_prr: float = 2.0) -> DataFrame:
    """Count, distinct drugs, exact median and maximum PRR over consensus signals with PRR at least ``min_prr``."""
    rows = signals.filter(F.col("is_signal") & (F.col("prr") >= F.lit(min_prr)))
    if drug is not None:
        rows = rows.filter(F.col("drug_name") == F.lit(drug))
    agg = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("drug_name").alias("drugs"),
        F.median("prr").alias("_med"),
        F.max("prr").alias("_max"),
    )
    # PRR has 3 decimals, so 2000 x median and 1000 x max are integers; round those exactly.
    med2000 = F.round(F.col("_med") * 2000).cast("long")
    max1000 = F.round(F.col("_max") * 1000).cast("long")
    return agg.select(
        "n", "drugs",
        (F.floor((med2000 + 100) / 200) / 10.0).cast("double").alias("med_prr"),
        (F.floor((max1000 + 50) / 100) / 10.0).cast("double").alias("max_prr"),
    )
