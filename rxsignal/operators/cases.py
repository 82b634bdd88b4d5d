"""Reports that belong together: several reports of one case, and the successive versions of one report."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rxsignal.functions.cleaning import strict_date, upper_trim


def connected_components(edges: DataFrame) -> DataFrame:
    """Group the nodes that ``edges`` (columns ``a`` and ``b``) connect: (node, component), named by its least node.

    Each round points every node at the least node among its neighbours, first from the larger ones and then from
    the smaller ones, until every edge leads from a node to its component's least. The number of rounds grows with
    the logarithm of the longest chain. Each round is checkpointed, so a lost executor costs one round at most.
    """
    def digest(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())

    links = (edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before, now = None, digest(links)
    while before != now:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        # Larger neighbours of a node point at the least node it knows.
        links = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        # What a node points at, and the node itself, point at the least of them.
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        links = (links.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
                 .filter("a <> b").distinct().checkpoint())
        before, now = now, digest(links)
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def matching_reports(silver: DataFrame) -> DataFrame:
    """Links (a, b) from each report to the least of those that it matches by one reaction and all else; see duplicate_cases."""
    reports = silver.groupBy("report_id").agg(
        F.min("event_date").alias("day"), F.max("patient_age").alias("age"),
        F.min(F.when(F.col("patient_sex") != "Unknown", F.col("patient_sex"))).alias("sex"),
        F.array_sort(F.collect_set("drug_name")).alias("drugs"), F.collect_set("reaction_name").alias("reactions"))
    shared = ["day", "age", "sex", "drugs", "reaction"]
    told = (reports.filter("day is not null and age is not null and sex is not null")
            .select("report_id", *shared[:-1], F.explode("reactions").alias("reaction")))
    first = F.min("report_id").over(Window.partitionBy(*shared))
    return told.select(F.col("report_id").alias("a"), first.alias("b")).filter("a <> b")


def duplicate_cases(silver: DataFrame) -> DataFrame:
    """Reports of one case under several ids: (report_id, case_id, case_size), for cases of two or more reports.

    Reports match if event date, age and sex are known and equal, their drugs are the same and they share a
    reaction; matches chain. Reports that share all of these with a reaction are linked to the first of them only,
    so the work grows with the number of reactions reported and not with the pairs of reports.
    """
    cases = connected_components(matching_reports(silver)).toDF("report_id", "case_id")
    sizes = cases.groupBy("case_id").agg(F.count("*").alias("case_size"))
    return cases.join(sizes, "case_id").select("report_id", "case_id", "case_size")


def report_follow_ups(bronze: DataFrame) -> DataFrame:
    """One row per report and load: what the load changed against the report's load before it.

    Rows repeated within a load, or stored under a second query drug, belong to one version. Reaction terms are
    compared in upper case without outer spaces. The windows run over versions, not over rows.
    """
    versions = bronze.groupBy("safetyreportid", "loaded_at").agg(
        F.collect_set(upper_trim(F.col("reaction_name"))).alias("reactions"),
        F.max(F.when(F.col("serious") == 1, 1).otherwise(0)).alias("is_serious"),
        F.max(strict_date(F.col("received_date"))).alias("received_date"))
    loads = Window.partitionBy("safetyreportid").orderBy("loaded_at")
    none = F.array().cast("array<string>")
    before = F.lag("reactions").over(loads)
    changed = versions.select(
        "*", F.row_number().over(loads).alias("version"), before.alias("before"),
        F.lag("is_serious").over(loads).alias("previous_is_serious"),
        F.lag("received_date").over(loads).alias("previous_received_date"))
    return changed.select(
        F.col("safetyreportid").alias("report_id"), "version", "loaded_at",
        F.coalesce(F.array_sort(F.array_except("reactions", "before")), none).alias("reactions_added"),
        F.coalesce(F.array_sort(F.array_except("before", "reactions")), none).alias("reactions_dropped"),
        "is_serious", "previous_is_serious", "received_date", "previous_received_date")
