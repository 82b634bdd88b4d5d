"""Runnable jobs over a folder of input tables, one per query the project serves.

Every job takes ``(spark, folder)`` (``folder`` holds ``<table>.parquet`` files),
uses the default :class:`RunSettings` (as-of date and logical run time) unless
given others, and returns a DataFrame. Jobs that produce a result table publish
it first and return what was published.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxsignal.functions import cleaning as C
from rxsignal.operators import cases, combinations, ingest, insights, marts, naming, periods, quality, review, serving, signals, silver as silver_ops
from rxsignal.plans.workspace import GOLD_BUILDERS, GOLD_TABLES, RunSettings, Workspace
from rxsignal.sources.runs import append_attempt, read_attempts, read_runs, write_run
from rxsignal.sources import pages as pages_src
from rxsignal.sources.documents import read_documents, store_documents
from rxsignal.sources.schemas import QUARANTINE
from rxsignal.sources.seeds import seed_summary
from rxsignal.sources.tables import publish, tasks_for

# ---- column rules, each shown over the distinct inputs it maps -----------------------------


def age_to_years(spark: SparkSession, folder: str) -> DataFrame:
    b = Workspace(spark, folder).bronze().select("patient_onsetage", "patient_onsetage_unit").dropDuplicates()
    return b.withColumn("age_years", C.age_in_years(F.col("patient_onsetage"), F.col("patient_onsetage_unit")))


def bucket_age(spark: SparkSession, folder: str) -> DataFrame:
    b = Workspace(spark, folder).bronze().select("patient_onsetage", "patient_onsetage_unit").dropDuplicates()
    y = C.age_in_years(F.col("patient_onsetage"), F.col("patient_onsetage_unit"))
    return b.select("patient_onsetage", "patient_onsetage_unit",
                    C.plausible_age(y).alias("patient_age"), C.age_group(y).alias("patient_age_group"))


def standardize_flags(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["serious", "seriousness_death", "seriousness_hospitalization", "seriousness_lifethreatening",
            "seriousness_disability", "drug_characterization"]
    b = Workspace(spark, folder).bronze().select(*cols).dropDuplicates()
    return b.select(
        F.col("serious").alias("serious_code"), F.col("seriousness_death").alias("death_code"),
        F.col("seriousness_hospitalization").alias("hosp_code"),
        F.col("seriousness_lifethreatening").alias("life_code"),
        F.col("seriousness_disability").alias("disab_code"), "drug_characterization",
        C.flag_or_zero(F.col("serious")).alias("serious"),
        C.flag_or_zero(F.col("seriousness_death")).alias("is_fatal"),
        C.flag_or_zero(F.col("seriousness_hospitalization")).alias("is_hospitalized"),
        C.flag_or_zero(F.col("seriousness_lifethreatening")).alias("is_life_threatening"),
        C.flag_or_zero(F.col("seriousness_disability")).alias("is_disability"),
        C.suspect_flag(F.col("drug_characterization")).alias("is_suspect"),
    )


def decode_codes(spark: SparkSession, folder: str) -> DataFrame:
    b = Workspace(spark, folder).bronze().select("patient_sex", "reaction_outcome").dropDuplicates()
    return b.withColumns({"patient_sex_label": C.sex_label(F.col("patient_sex")),
                          "outcome_label": C.outcome_label(F.col("reaction_outcome"))})


def parse_measures(spark: SparkSession, folder: str) -> DataFrame:
    b = Workspace(spark, folder).bronze().select("patient_weight", "drug_dose_value").dropDuplicates()
    return b.withColumns({"patient_weight_kg": C.weight_kg(F.col("patient_weight")),
                          "drug_dosage_value": C.dose_number(F.col("drug_dose_value"))})


def parse_dates(spark: SparkSession, folder: str) -> DataFrame:
    b = Workspace(spark, folder).bronze().select(
        F.col("event_date").alias("event_date_text"), F.col("report_date").alias("report_date_text"),
        F.col("received_date").alias("received_date_text")).dropDuplicates()
    ev, rp = C.strict_date(F.col("event_date_text")), C.strict_date(F.col("report_date_text"))
    return b.select("*", ev.alias("event_date"), rp.alias("report_date"),
                    C.strict_date(F.col("received_date_text")).alias("received_date"),
                    C.days_between(rp, ev).alias("days_to_event"))


def standardize_terms(spark: SparkSession, folder: str) -> DataFrame:
    b = Workspace(spark, folder).bronze().select("drug_name", "reaction_name").dropDuplicates()
    return b.withColumns({"drug_name_raw": C.upper_trim(F.col("drug_name")),
                          "reaction_name_std": C.upper_trim(F.col("reaction_name"))})


def clean_strings(spark: SparkSession, folder: str) -> DataFrame:
    b = Workspace(spark, folder).bronze()
    return b.select(*[C.strip_all_whitespace(F.col(f.name)).alias(f.name) if f.dataType.simpleString() == "string"
                      else F.col(f.name) for f in b.schema.fields])


def normalize_drug_names(spark: SparkSession, folder: str) -> DataFrame:
    names = Workspace(spark, folder).bronze().select("drug_name").filter(F.col("drug_name").isNotNull())
    return names.dropDuplicates().withColumn("drug_name_clean", C.clean_drug_name(F.col("drug_name")))


def canonicalize_drugs(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace(spark, folder)
    names = ws.bronze().select("drug_name").filter(F.col("drug_name").isNotNull()).dropDuplicates()
    return silver_ops.canonical_names(names, ws.synonyms()).select("drug_name", "drug_name_raw", "canonical_name")


# ---- silver ----------------------------------------------------------------------------------


def filter_eligible(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace(spark, folder)
    return silver_ops.filter_eligible(ws.bronze(), ws.settings.as_of)


def dedup_latest(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace(spark, folder)
    bronze = ws.bronze()
    return silver_ops.dedup_latest(silver_ops.filter_eligible(bronze, ws.settings.as_of), tasks_for(bronze))


def assign_event_key(spark: SparkSession, folder: str) -> DataFrame:
    return dedup_latest(spark, folder).select(
        "safetyreportid", "drug_name", "reaction_name",
        C.event_key(F.col("safetyreportid"), F.col("drug_name"), F.col("reaction_name")).alias("event_id"))


def build_silver(spark: SparkSession, folder: str) -> DataFrame:
    return Workspace(spark, folder).silver()


def exclude_terms(spark: SparkSession, folder: str) -> DataFrame:
    return marts.exclude_terms(Workspace(spark, folder).silver(), "long")


def restrict_to_cohort(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace(spark, folder)
    return marts.restrict_to_cohort(ws.silver(), ws.monitored())


# ---- result tables ---------------------------------------------------------------------------


def fact_events(spark: SparkSession, folder: str) -> DataFrame:
    return Workspace(spark, folder).gold("fact_events")


def collapse_reports(spark: SparkSession, folder: str) -> DataFrame:
    return marts.collapse_reports(Workspace(spark, folder).silver())


def drug_safety_profile(spark: SparkSession, folder: str) -> DataFrame:
    return Workspace(spark, folder).gold("drug_safety_profile")


def patient_demographics(spark: SparkSession, folder: str) -> DataFrame:
    return Workspace(spark, folder).gold("patient_demographics")


def reaction_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return Workspace(spark, folder).gold("reaction_frequency")


def share_within_drug(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace(spark, folder)
    counts = marts.share_within_drug(marts.reaction_counts(ws.silver(), ws.monitored()))
    return counts.select("drug_name", "reaction_name", "reaction_count", "reaction_frequency_pct")


def rank_within_drug(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace(spark, folder)
    counts = marts.rank_within_drug(marts.reaction_counts(ws.silver(), ws.monitored()))
    return counts.select("drug_name", "reaction_name", "reaction_count", "rank_within_drug")


def drug_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return marts.drug_pairs(Workspace(spark, folder).silver())


def polypharmacy_signals(spark: SparkSession, folder: str) -> DataFrame:
    return Workspace(spark, folder).gold("polypharmacy_signals")


def suspect_reactions(spark: SparkSession, folder: str) -> DataFrame:
    return signals.suspect_reactions(Workspace(spark, folder).silver())


def contingency_table(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace(spark, folder)
    return signals.contingency_table(ws.silver(), ws.monitored())


def score_prr(spark: SparkSession, folder: str) -> DataFrame:
    return disproportionality(spark, folder).select("drug_name", "reaction_name", "prr", "prr_lower_95",
                                                    "prr_upper_95")


def score_ror(spark: SparkSession, folder: str) -> DataFrame:
    return disproportionality(spark, folder).select("drug_name", "reaction_name", "ror", "ror_lower_95",
                                                    "ror_upper_95")


def score_chi_squared(spark: SparkSession, folder: str) -> DataFrame:
    return disproportionality(spark, folder).select("drug_name", "reaction_name", "chi_squared")


def disproportionality(spark: SparkSession, folder: str) -> DataFrame:
    return Workspace(spark, folder).gold("disproportionality")


def validate_positive_controls(spark: SparkSession, folder: str) -> DataFrame:
    return Workspace(spark, folder).gold("validate_positive_controls")


def control_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    return signals.control_sensitivity(validate_positive_controls(spark, folder))


def signal_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return signals.signal_kpis(disproportionality(spark, folder), None, 2.0)


def data_quality_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return Workspace(spark, folder).gold("data_quality_metrics")


def materialize_gold(spark: SparkSession, folder: str, settings: RunSettings | None = None) -> DataFrame:
    """Rebuild all eight result tables in full, each published as a new version; report their row counts.

    Controls are built after disproportionality because they read it. A table
    whose build fails leaves its previous version as the readable one.
    """
    ws = Workspace(spark, folder, settings)
    counts = []
    published: dict[str, str] = {}
    for name in GOLD_TABLES:
        if name == "validate_positive_controls":
            signals_now = spark.read.parquet(published["disproportionality"])
            table = signals.validate_positive_controls(ws.controls(), signals_now, ws.settings.now)
        else:
            table = GOLD_BUILDERS[name](ws)
        published[name] = publish(table, f"{ws.root}/gold/{name}")
        counts.append((name, spark.read.parquet(published[name]).count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


# ---- serving ---------------------------------------------------------------------------------


def _top_drug(ws: Workspace) -> DataFrame:
    return serving.top_drug_by_reports(ws.gold("drug_safety_profile"))


def list_drugs(spark: SparkSession, folder: str) -> DataFrame:
    return serving.list_drugs(drug_safety_profile(spark, folder))


def drug_profile(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace(spark, folder)
    return serving.drug_profile(ws.gold("drug_safety_profile"), _top_drug(ws))


def top_reactions(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace(spark, folder)
    return serving.top_reactions(ws.gold("reaction_frequency"), _top_drug(ws), 10)


def top_signals(spark: SparkSession, folder: str) -> DataFrame:
    return serving.top_signals(disproportionality(spark, folder), None, 100)


def signal_shortlist(spark: SparkSession, folder: str) -> DataFrame:
    return serving.signal_shortlist(disproportionality(spark, folder), None, 2.0)


def drug_demographics(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace(spark, folder)
    return serving.drug_demographics(ws.gold("patient_demographics"), _top_drug(ws))


def top_drug_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return serving.top_drug_pairs(polypharmacy_signals(spark, folder), 20)


def pairs_for_drug(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace(spark, folder)
    return serving.pairs_for_drug(ws.gold("polypharmacy_signals"), _top_drug(ws), 200, 12)


def forest_rows(spark: SparkSession, folder: str) -> DataFrame:
    return serving.forest_rows(disproportionality(spark, folder), "ROR", 15)


def control_results(spark: SparkSession, folder: str) -> DataFrame:
    return serving.control_results(validate_positive_controls(spark, folder))


def most_fatal_drugs(spark: SparkSession, folder: str) -> DataFrame:
    return serving.most_fatal_drugs(drug_safety_profile(spark, folder), 10)


def high_fatality_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return serving.high_fatality_pairs(polypharmacy_signals(spark, folder), 5.0)


def most_affected_segments(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace(spark, folder)
    return serving.most_affected_segments(ws.gold("patient_demographics"), _top_drug(ws))


def serious_split(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace(spark, folder)
    return serving.serious_split(ws.gold("reaction_frequency"), _top_drug(ws), 10)


def relabel_table(spark: SparkSession, folder: str) -> DataFrame:
    return serving.relabel_table(
        patient_demographics(spark, folder), serving.DEMOGRAPHIC_EXPORT_LABELS, serving.DEMOGRAPHIC_EXPORT_VALUES,
        keep=list(serving.DEMOGRAPHIC_EXPORT_LABELS))


# ---- data checks -----------------------------------------------------------------------------


def _check_tables(ws: Workspace, checks: tuple[tuple, ...] | None = None) -> dict[str, DataFrame]:
    """The tables that ``checks`` name first, or all tables; others needn't be built for them."""
    named = [*GOLD_TABLES, "silver", "bronze_reports"] if checks is None else dict.fromkeys(check[0] for check in checks)
    others = {"silver": ws.silver, "bronze_reports": ws.bronze}
    return {name: others[name]() if name in others else ws.gold(name) for name in named}


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return quality.not_null_counts(_check_tables(Workspace(spark, folder), quality.NOT_NULL_CHECKS))


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    return quality.unique_violations(_check_tables(Workspace(spark, folder), quality.UNIQUE_CHECKS))


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    return quality.accepted_value_violations(Workspace(spark, folder).silver())


def check_relationship(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace(spark, folder)
    return quality.relationship_violations(ws.gold("fact_events"), ws.silver())


def check_expression(spark: SparkSession, folder: str) -> DataFrame:
    return quality.expression_violations(_check_tables(Workspace(spark, folder), quality.EXPRESSION_RULES))


def check_drug_names(spark: SparkSession, folder: str) -> DataFrame:
    return quality.drug_name_violations(Workspace(spark, folder).silver())


def check_freshness(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace(spark, folder)
    return quality.check_freshness(ws.bronze(), ws.settings.now)


def future_event_dates(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace(spark, folder)
    return quality.future_event_dates(ws.silver(), ws.settings.as_of)


def run_data_tests(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace(spark, folder)
    return quality.data_test_results(_check_tables(ws), ws.bronze(), ws.settings.now)


# ---- ingestion -------------------------------------------------------------------------------


def read_report_pages(spark: SparkSession, folder: str) -> DataFrame:
    return pages_src.read_report_pages(Workspace(spark, folder).pages())


def normalize_report_shape(spark: SparkSession, folder: str) -> DataFrame:
    shaped = pages_src.normalize_report_shape(pages_src.explode_reports(Workspace(spark, folder).pages()))
    return pages_src.report_shape_summary(shaped)


FLAT_COLUMNS = ["page_id", "report_pos", "safetyreportid", "report_type", "serious", "seriousness_death",
                "seriousness_hospitalization", "seriousness_lifethreatening", "seriousness_disability",
                "patient_onsetage", "patient_onsetage_unit", "patient_sex", "patient_weight", "drug_name",
                "drug_characterization", "drug_route", "drug_dose_value", "drug_dose_unit", "drug_indication",
                "reaction_name", "reaction_outcome", "reaction_meddra_pt", "reaction_meddra_llt", "event_date",
                "report_date", "received_date", "drug_pos", "reaction_pos", "is_text_id"]


def flatten_reports(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.flatten_reports(Workspace(spark, folder).pages()).select(*FLAT_COLUMNS)


def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.coerced_numbers(Workspace(spark, folder).pages())


def validate_rows(spark: SparkSession, folder: str) -> DataFrame:
    validated = ingest.validate_rows(ingest.flatten_reports(Workspace(spark, folder).pages()))
    return validated.select("page_id", "report_pos", "drug_pos", "reaction_pos", "passed", "errors")


def stamp_lineage(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace(spark, folder)
    passed, _ = ingest.split_validated(ingest.validate_rows(ingest.flatten_reports(ws.pages())))
    return ingest.stamp_lineage(passed, ws.settings.run_id, ws.settings.now)


def validation_summary(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.validation_summary(ingest.validate_rows(ingest.flatten_reports(Workspace(spark, folder).pages())))


def pending_drugs(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace(spark, folder)
    return ingest.pending_drugs(ws.pages(), ws.bronze())


def filter_receive_window(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace(spark, folder)
    reports = pages_src.read_report_pages(ws.pages())
    kept = ingest.filter_receive_window(reports, "20260601", "20260630", None, ws.settings.as_of)
    return kept.select("page_id", "report_pos", "safetyreportid", "receivedate", "source_date")


def search_reports(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace(spark, folder)
    return ingest.search_reports(ws.pages(), ws.table("monitored_drugs"))


def cap_reports(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.cap_reports(search_reports(spark, folder), 1000)


def quarantine_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Failed rows of this run, stored in the quarantine table in place of what the run stored before."""
    ws = Workspace(spark, folder)
    s = ws.settings
    _, failed = ingest.split_validated(ingest.validate_rows(ingest.flatten_reports(ws.pages())))
    run = spark.createDataFrame([(s.run_id,)], "ingestion_batch_id string")
    table = f"{ws.root}/quarantine"
    append_attempt(ingest.quarantine_rows(failed, s.run_id, s.now), run, table, "ingestion_batch_id")
    stored = read_attempts(spark, table, QUARANTINE, ("ingestion_batch_id",))
    return stored.filter(F.col("ingestion_batch_id") == s.run_id).drop("source_date")


def rejected_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Reports with rejected rows over all load runs, one run per search-window end."""
    ws = Workspace(spark, folder)
    _, failed = ingest.split_validated(ingest.validate_rows(ingest.flatten_reports(ws.pages())))
    runs = ws.pages().select(F.col("window_end").alias("ingestion_batch_id")).distinct()
    table = f"{ws.root}/quarantine-by-window"
    append_attempt(ingest.quarantine_rows(failed, F.col("window_end"), ws.settings.now), runs, table, "ingestion_batch_id")
    stored = read_attempts(spark, table, QUARANTINE, ("ingestion_batch_id",))
    return quality.rejected_reports(stored.join(runs, "ingestion_batch_id", "left_semi"), ws.bronze())


def run_verdict(spark: SparkSession, folder: str) -> DataFrame:
    """The recorded verdict of this run's data tests, for each table and the whole run."""
    ws = Workspace(spark, folder)
    rows = quality.run_verdict(run_data_tests(spark, folder), ws.settings.run_id)
    table = f"{ws.root}/verdicts"
    write_run(rows, table, "run_id")
    return read_runs(spark, table, rows.schema).filter(F.col("run_id") == ws.settings.run_id)


def load_seeds(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace(spark, folder)
    return seed_summary(ws.table("drug_synonyms"), ws.table("monitored_drugs"), ws.table("positive_controls"))


# ---- further views ---------------------------------------------------------------------------

TREND_START, TREND_END = date(2023, 7, 1), date(2026, 6, 30)


def event_trend(spark: SparkSession, folder: str) -> DataFrame:
    return insights.event_trend(fact_events(spark, folder), TREND_START, TREND_END)


def outcome_distribution(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace(spark, folder)
    return insights.outcome_distribution(ws.silver(), ws.monitored())


def drug_event_span(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace(spark, folder)
    return insights.drug_event_span(ws.silver(), ws.monitored())


def pair_margins(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace(spark, folder)
    silver = ws.silver()
    pair_reports = marts.pairs_from_sets(marts.report_drug_sets(silver))
    return insights.pair_margins(silver, ws.gold("polypharmacy_signals"), pair_reports)


def drug_dimension(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace(spark, folder)
    return insights.drug_dimension(ws.silver(), ws.monitored(), ws.synonyms())


def date_dimension(spark: SparkSession, folder: str) -> DataFrame:
    return insights.date_dimension(Workspace(spark, folder).silver())


def export_gold_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the reaction-frequency table to CSV and return the file read back."""
    from rxsignal.sources.export import export_csv, read_csv_export
    ws = Workspace(spark, folder)
    table = ws.gold("reaction_frequency").drop("updated_at")
    path = export_csv(table, f"{ws.root}/exports/reaction_frequency")
    return read_csv_export(spark, path, table.schema)


def reporting_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace(spark, folder)
    return insights.reporting_anomalies(ws.silver(), ws.settings.as_of)


def drug_risk_scores(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace(spark, folder)
    return insights.drug_risk_scores(ws.gold("drug_safety_profile"), ws.gold("disproportionality"))


# ---- case linkage, combinations and periods -----------------------------------------------------

REPORT_START, REPORT_END = date(2026, 1, 1), date(2026, 6, 30)


def duplicate_cases(spark: SparkSession, folder: str) -> DataFrame:
    return cases.duplicate_cases(Workspace(spark, folder).silver())


def report_follow_ups(spark: SparkSession, folder: str) -> DataFrame:
    return cases.report_follow_ups(Workspace(spark, folder).bronze())


def synonym_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace(spark, folder)
    return naming.synonym_suggestions(ws.silver(), ws.synonyms(), ws.monitored())


def interaction_signals(spark: SparkSession, folder: str) -> DataFrame:
    return combinations.interaction_signals(Workspace(spark, folder).silver())


def combination_risk(spark: SparkSession, folder: str) -> DataFrame:
    return combinations.combination_risk(Workspace(spark, folder).silver())


def signal_trend(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace(spark, folder)
    return periods.signal_trend(ws.silver(), ws.monitored())


def periodic_safety_report(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace(spark, folder)
    return periods.periodic_safety_report(ws.silver(), ws.monitored(), REPORT_START, REPORT_END)


# ---- review and publication ---------------------------------------------------------------------


def signal_case_series(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace(spark, folder)
    return review.signal_case_series(ws.silver(), ws.gold("disproportionality"))


def publish_drug_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Store one JSON document per profiled drug and return the documents read back."""
    ws = Workspace(spark, folder)
    documents = review.drug_documents(*[ws.gold(name) for name in (
        "drug_safety_profile", "reaction_frequency", "disproportionality", "patient_demographics", "polypharmacy_signals")])
    return read_documents(spark, store_documents(documents, "drug_name", f"{ws.root}/documents"), documents.schema)


def incomplete_searches(spark: SparkSession, folder: str) -> DataFrame:
    ws = Workspace(spark, folder)
    return review.incomplete_searches(ws.pages(), ws.bronze())
