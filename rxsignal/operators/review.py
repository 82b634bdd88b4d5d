"""Views for people outside the analysis: the reports behind each signal, one document per drug, and searches to repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxsignal.functions.terms import TERM_LISTS
from rxsignal.sources.pages import parse_pages, report_id_text

# Flags of a case, and the columns that they come from.
FLAGS = {"is_serious": "serious", **{c: c for c in ("is_fatal", "is_hospitalized", "is_life_threatening", "is_disability")}}
SEARCH = ("query_drug", "window_start", "window_end")


def signal_case_series(silver: DataFrame, signals: DataFrame) -> DataFrame:
    """One row per consensus signal and report that counts for it, with patient, outcome, and what else was reported.

    Flags and age come from the report's rows where the drug is suspect; date and sex from all its rows. Rows are
    summed up per report and drug, then per report, so no report's rows are joined with one another. Lists are sorted,
    hold each value once and are empty rather than null.
    """
    suspect = F.col("is_suspect") == 1
    drugs = silver.groupBy("report_id", "drug_name").agg(
        F.max(F.when(suspect, True).otherwise(False)).alias("suspect"),
        *[F.max(F.when(suspect & (F.col(c) == 1), 1).otherwise(0)).alias(flag) for flag, c in FLAGS.items()],
        F.max(F.when(suspect, F.col("patient_age"))).alias("patient_age"),
        F.sort_array(F.collect_set("drug_indication")).alias("indications"),
        F.min("received_date").alias("received_date"),
        F.min(F.when(F.col("patient_sex") != "Unknown", F.col("patient_sex"))).alias("patient_sex"),
        F.collect_set(F.when(~F.col("reaction_name").isin(*TERM_LISTS["long"]), F.col("reaction_name"))).alias("reactions"))
    reports = drugs.groupBy("report_id").agg(
        F.collect_list(F.struct("drug_name", "suspect", "patient_age", "indications", *FLAGS)).alias("drugs"), F.min("received_date").alias("received_date"),
        F.coalesce(F.min("patient_sex"), F.lit("Unknown")).alias("patient_sex"),
        F.array_distinct(F.flatten(F.collect_list("reactions"))).alias("reactions"))

    def names(which) -> Column:
        others = F.filter("drugs", lambda d: which(d["suspect"]) & d["drug_name"].isNotNull() & (d["drug_name"] != F.col("drug.drug_name")))
        return F.sort_array(F.transform(others, lambda d: d["drug_name"]))

    flagged = signals.filter("signal_flag").groupBy("drug_name").agg(F.collect_set("reaction_name").alias("flagged"))
    cases = (reports.select("*", F.explode(F.filter("drugs", lambda d: d["suspect"])).alias("drug"))
             .join(flagged, F.col("drug.drug_name") == flagged["drug_name"]).drop("drug_name")
             .select("*", F.explode(F.array_intersect("reactions", "flagged")).alias("reaction_name")))
    return cases.select(
        "drug.drug_name", "reaction_name", "report_id", "received_date", "drug.patient_age", "patient_sex",
        *[f"drug.{flag}" for flag in FLAGS], "drug.indications",
        names(lambda s: s).alias("other_suspects"), names(lambda s: ~s).alias("concomitants"),
        F.sort_array(F.array_remove("reactions", F.col("reaction_name"))).alias("other_reactions"))


def _listed(rows: DataFrame, name: str, order: list[Column], *fields: str) -> DataFrame:
    """Per drug, its rows as a list of the given fields in the given order."""
    keys = F.struct(*[c.alias(f"k{i}") for i, c in enumerate(order)], F.struct(*fields).alias("entry"))
    return rows.groupBy("drug_name").agg(F.transform(F.array_sort(F.collect_list(keys)), lambda x: x["entry"]).alias(name))


def drug_documents(profile: DataFrame, reactions: DataFrame, signals: DataFrame, groups: DataFrame, pairs: DataFrame) -> DataFrame:
    """One nested row per profiled drug: its profile, reactions, signals, patient groups and the drugs reported with it.

    A pair of two profiled drugs is in the documents of both. Lists without entries are empty.
    """
    partners = pairs.select("*", F.explode(F.array(F.struct(F.col("drug_1_name").alias("drug_name"), F.col("drug_2_name").alias("partner_name")),
                                                   F.struct(F.col("drug_2_name").alias("drug_name"), F.col("drug_1_name").alias("partner_name")))).alias("side"))
    lists = {
        "reactions": _listed(reactions, "reactions", [F.col("rank_within_drug")], "reaction_name", "reaction_count", "reaction_frequency_pct",
                             "serious_reaction_count", "fatal_reaction_count"),
        "signals": _listed(signals.filter("signal_flag"), "signals", [-F.col("ror_lower_95"), F.col("reaction_name")],
                           "reaction_name", "reports_with_both", "prr", "ror", "ror_lower_95", "ror_upper_95", "chi_squared"),
        "patient_groups": _listed(groups, "patient_groups", [F.col("patient_age_group"), F.col("patient_sex")], "patient_age_group", "patient_sex",
                                  "patient_count", "event_count", "serious_rate_pct", "fatal_rate_pct"),
        "partner_drugs": _listed(partners.select("side.*", "co_occurrence_count", "combined_serious_rate_pct", "combined_fatal_rate_pct"),
                                 "partner_drugs", [-F.col("co_occurrence_count"), F.col("partner_name")], "partner_name", "co_occurrence_count",
                                 "combined_serious_rate_pct", "combined_fatal_rate_pct"),
    }
    out = profile.select("drug_name", F.struct("total_reports", "serious_rate_pct", "fatal_rate_pct", "hospitalization_rate_pct",
                                               "life_threatening_rate_pct", "disability_rate_pct", "avg_patient_age").alias("profile"))
    for name, rows in lists.items():
        out = out.join(rows, "drug_name", "left").withColumn(name, F.coalesce(name, F.array()))
    return out


def incomplete_searches(pages: DataFrame, bronze: DataFrame) -> DataFrame:
    """Searches whose landed pages hold fewer reports than the source announced, or no readable page at all.

    A search is done for the resume check as soon as one of its rows is loaded (``is_loaded``), so these would never
    be repeated. A page that says that nothing was found is readable and announces none. Reports without an
    id count once for each distinct body. Reports are told apart within one aggregate, so a search of any size is spread
    over tasks.
    """
    def field(path: str, type_: str = "string") -> Column:
        return F.try_variant_get(F.col("doc"), path, type_)

    results, total = field("$.results", "array<variant>"), field("$.meta.results.total")
    whole = F.when(total.rlike("^-?[0-9]+$") & (F.schema_of_variant(field("$.meta.results.total", "variant")) != "STRING"), total.try_cast("long"))
    body = F.sha2("body", 256)
    units = F.transform("results", lambda r, i: F.coalesce(F.concat(F.lit("id "), F.nullif(report_id_text(r), F.lit(""))),
                                                           F.concat_ws(" ", F.lit("at"), F.col("body"), i)))
    read = parse_pages(pages).select(
        *SEARCH, results.alias("results"), body.alias("body"),
        F.when(results.isNotNull(), F.coalesce(whole, F.size(results).cast("long")))
        .when(field("$.error.code") == "NOT_FOUND", F.lit(0).cast("long")).alias("announced"))
    searches = read.select(*SEARCH, "announced", F.explode_outer(units).alias("report")).groupBy(*SEARCH).agg(
        F.max("announced").alias("announced_reports"), F.count_distinct("report").alias("received_reports"),
        F.count_if(F.col("announced").isNull()).alias("unreadable_pages"))
    loaded = bronze.select(F.col("source_drug").alias("query_drug"), F.col("source_date").alias("window_end"), F.lit(True).alias("is_loaded")).distinct()
    missing = searches.filter("announced_reports is null or announced_reports > received_reports")
    return missing.join(loaded, ["query_drug", "window_end"], "left").select(
        *SEARCH, "announced_reports", "received_reports", "unreadable_pages", F.coalesce("is_loaded", F.lit(False)).alias("is_loaded"))
