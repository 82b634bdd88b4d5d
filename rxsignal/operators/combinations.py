"""Drugs reported together: reactions that neither drug alone explains, and risk within a patient group."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxsignal.functions.terms import TERM_LISTS
from rxsignal.operators.marts import pairs_from_sets

PAIR = ["drug_1_name", "drug_2_name"]


def _count(df: DataFrame, *keys: str, name: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def _by_drug(counts: DataFrame, number: int, *more: str) -> DataFrame:
    """Counts per drug, named for the first or second drug of a pair."""
    return counts.select(F.col("drug_name").alias(f"drug_{number}_name"), *more, F.col("n").alias(f"n{number}"))


def interaction_signals(silver: DataFrame, min_pair: int = 5, min_reports: int = 3) -> DataFrame:
    """Reactions reported more often with two drugs together than either drug alone explains (Norén et al., 2008).

    Reports are split by which of the two drugs they name. Only reports with both drugs are counted by pair and
    reaction, and only for pairs that occur often enough; the other parts follow by subtraction from the counts of
    each drug, each drug with the reaction, and each reaction. Reports are shuffled once, into one row each.
    """
    clinical = F.when(~F.col("reaction_name").isin(*TERM_LISTS["long"]), F.col("reaction_name"))
    reports = silver.groupBy("report_id").agg(
        F.array_sort(F.collect_set("drug_name")).alias("drugs"), F.collect_set(clinical).alias("reactions")
    ).drop("report_id").checkpoint()
    total = reports.count()
    by_drug = reports.select(F.explode("drugs").alias("drug_name"), "reactions")
    drugs = _count(by_drug, "drug_name", name="n")
    reactions = _count(reports.select(F.explode("reactions").alias("reaction_name")), "reaction_name", name="kr")
    drug_reactions = _count(by_drug.select("drug_name", F.explode("reactions").alias("reaction_name")),
                            "drug_name", "reaction_name", name="n").filter(F.col("n") >= min_reports)
    together = pairs_from_sets(reports)
    pairs = _count(together, *PAIR, name="n11").filter(F.col("n11") >= min_pair)
    both = (together.join(pairs, PAIR).select(*PAIR, "n11", F.explode("reactions").alias("reaction_name"))
            .groupBy(*PAIR, "n11", "reaction_name").agg(F.count(F.lit(1)).alias("k11")).filter(F.col("k11") >= min_reports))
    counted = (both.join(_by_drug(drugs, 1), "drug_1_name").join(_by_drug(drugs, 2), "drug_2_name").join(reactions, "reaction_name")
               .join(_by_drug(drug_reactions, 1, "reaction_name").withColumnRenamed("n1", "k1"), ["drug_1_name", "reaction_name"])
               .join(_by_drug(drug_reactions, 2, "reaction_name").withColumnRenamed("n2", "k2"), ["drug_2_name", "reaction_name"]))
    n11, n1, n2, k11, k1, k2, kr = (F.col(c) for c in ("n11", "n1", "n2", "k11", "k1", "k2", "kr"))
    odds = counted.withColumns({"o10": _odds(k1 - k11, n1 - n11), "o01": _odds(k2 - k11, n2 - n11),
                                "o00": _odds(kr - k1 - k2 + k11, F.lit(total) - n1 - n2 + n11)})
    known = F.col("o10").isNotNull() & F.col("o01").isNotNull() & F.col("o00").isNotNull()
    alone = F.greatest("o00", "o10") + F.greatest("o00", "o01") - F.col("o00") + 1
    expected = F.when(known, n11 * (1 - 1 / alone))
    omega = F.log2((k11 + 0.5) / (F.col("expected") + 0.5))
    return (odds.withColumn("expected", expected).withColumn("omega", omega)
            .withColumn("omega_lower", F.col("omega") - 1.96 / (F.lit(math.log(2)) * F.sqrt(k11)))
            .select(*PAIR, "reaction_name", n11.alias("pair_reports"), k11.alias("reports"), "expected", "omega", "omega_lower",
                    (F.col("omega_lower") > 0).alias("is_signal")))


def _odds(k: Column, n: Column) -> Column:
    """Reports with the reaction to those without it; null if there are none without it."""
    return F.try_divide(k.cast("double"), n - k)


def combination_risk(silver: DataFrame, min_reports: int = 10) -> DataFrame:
    """Serious and fatal reports of each drug pair and patient group, against all reports of such patients.

    A report belongs to every age group and sex that its rows carry. The ratio of reported to expected reports
    therefore isn't raised by a pair that is merely used by patients who are at risk anyway.
    """
    group = ["patient_age_group", "patient_sex"]
    reports = silver.groupBy("report_id").agg(
        F.array_sort(F.collect_set("drug_name")).alias("drugs"), F.collect_set(F.struct(*group)).alias("groups"),
        (F.max("serious") == 1).alias("serious"), (F.max("is_fatal") == 1).alias("fatal")).drop("report_id").checkpoint()
    counts = [F.count(F.lit(1)).alias("reports"), F.count_if("serious").alias("serious_reports"), F.count_if("fatal").alias("fatal_reports")]
    patients = reports.select(F.inline("groups"), "serious", "fatal").groupBy(*group).agg(*counts)
    shares = patients.select(*group, (F.col("serious_reports") / F.col("reports")).alias("serious_share"),
                             (F.col("fatal_reports") / F.col("reports")).alias("fatal_share"))
    pairs = (pairs_from_sets(reports).select(*PAIR, F.inline("groups"), "serious", "fatal").groupBy(*PAIR, *group).agg(*counts)
             .filter(F.col("reports") >= min_reports))
    ratio = lambda kind: ((F.col(f"{kind}_reports") + 0.5) / (F.col(f"expected_{kind}") + 0.5)).alias(f"{kind}_ratio")
    return (pairs.join(shares, group)
            .withColumns({f"expected_{kind}": F.col("reports") * F.col(f"{kind}_share") for kind in ("serious", "fatal")})
            .select(*PAIR, *group, "reports", "serious_reports", "fatal_reports", "expected_serious", "expected_fatal",
                    ratio("serious"), ratio("fatal")))
