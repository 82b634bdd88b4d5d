"""Jobs on small tables made up for the tests, with results worked out by hand."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from rxsignal.operators import insights, quality, signals
from rxsignal.plans import jobs
from rxsignal.sources.export import export_csv, read_csv_export
from rxsignal.sources.pages import read_report_pages
from rxsignal.sources.schemas import BRONZE_REPORTS

NOW = datetime(2026, 7, 3)
PAGE = "page_id long, query_drug string, window_start string, window_end string, landed_at timestamp_ntz, body string"


def bronze(spark, rows):
    """Rows of (report, drug, reaction) or with more fields in a dict; the rest has usual values."""
    usual = {"serious": 1, "drug_characterization": 1, "received_date": "20260101", "loaded_at": datetime(2026, 1, 2),
             "source_drug": "A", "ingestion_batch_id": "run", "source_date": "20260101"}
    full = [{**usual, "safetyreportid": r, "drug_name": d, "reaction_name": x, **(more[0] if more else {})} for r, d, x, *more in rows]
    return spark.createDataFrame([tuple(r.get(n) for n in BRONZE_REPORTS.names) for r in full], BRONZE_REPORTS)


def save(spark, folder, rows, drugs=("DRUGA",), synonyms=(("DRUGA TRADE", "DRUGA"),)):
    bronze(spark, rows).write.mode("overwrite").parquet(f"{folder}/bronze_reports.parquet")
    spark.createDataFrame(list(synonyms), "drug_name_variant string, canonical_name string").write.mode("overwrite").parquet(
        f"{folder}/drug_synonyms.parquet")
    spark.createDataFrame([(d,) for d in drugs], "drug_name string").write.mode("overwrite").parquet(f"{folder}/monitored_drugs.parquet")
    spark.createDataFrame([], "drug_name string, reaction_name string, expected_signal boolean, source string").write.mode(
        "overwrite").parquet(f"{folder}/positive_controls.parquet")
    return str(folder)


REPORTS = [("1", "DrugA", "Rash"), ("1", "DrugB", "Rash"), ("2", "DrugA Trade", "Rash"), ("2", "DrugA Trade", "Fever"),
           ("3", "DrugA", "Fever"), ("4", "DrugB", "Rash"), ("5", "DrugB", "Fever"), ("6", "DrugB", "Fever", {"drug_characterization": 2})]


def test_two_by_two_counts(spark, tmp_path):
    silver = jobs.build_silver(spark, save(spark, tmp_path, REPORTS))
    monitored = spark.createDataFrame([("DRUGA",), ("DRUGA",)], "drug_name string")
    found = signals.contingency_table(silver, monitored, min_a=1, min_drug=1, min_reaction=1).collect()
    cells = {(r.drug_name, r.reaction_name): (r.reports_with_both, r.b, r.c, r.d) for r in found}
    # Reports with a suspect drug: 1 to 5. DRUGA is in 1, 2 and 3; rash in 1, 2 and 4; fever in 2, 3 and 5.
    assert cells == {("DRUGA", "RASH"): (2, 1, 1, 1), ("DRUGA", "FEVER"): (2, 1, 1, 1)}


def test_drug_pairs_and_latest_load(spark, tmp_path):
    newer = {"loaded_at": datetime(2026, 1, 9), "serious": 2}
    folder = save(spark, tmp_path, [*REPORTS, ("1", "DrugA", "Rash", newer), ("7", "DrugA", "Rash", {"received_date": "20230630"}),
                                    (None, "DrugA", "Rash"), ("8", None, "Rash"), ("9", "DrugA", "Rash", {"received_date": "20260230"})])
    pairs = jobs.drug_pairs(spark, folder).collect()
    assert len(pairs) == 1 and {"DRUGA", "DRUGB", "1"} <= set(pairs[0])
    silver = jobs.build_silver(spark, folder)
    assert silver.count() == len(REPORTS)
    assert [r.serious for r in silver.filter("report_id = '1' and drug_name = 'DRUGA'").collect()] == [2]


def test_replaced_tables_are_noticed(spark, tmp_path):
    assert jobs.build_silver(spark, save(spark, tmp_path, REPORTS)).count() == len(REPORTS)
    assert jobs.build_silver(spark, save(spark, tmp_path, REPORTS[:3])).count() == 3


def test_a_long_synonym_list(spark, tmp_path):
    folder = save(spark, tmp_path, REPORTS)
    spark.range(100_001).selectExpr("concat('NAME ', id) drug_name_variant", "'X' canonical_name").write.mode("overwrite").parquet(
        f"{folder}/drug_synonyms.parquet")
    assert jobs.build_silver(spark, folder).count() == len(REPORTS)


def test_a_page_with_a_repeated_key_keeps_its_reports(spark):
    body = '{"meta":{"a":1,"a":2},"results":[{"safetyreportid":"7","serious":"1","serious":"2"},{"safetyreportid":"8"}]}'
    pages = spark.createDataFrame([(1, "A", None, "20260101", NOW, body)], PAGE)
    assert {r.safetyreportid for r in read_report_pages(pages).collect()} == {"7", "8"}


def test_anomalies_of_drugs_and_newcomers(spark):
    rows = [(f"{m}-{i}", "OLD", None, date(2025, m, 1)) for m in range(1, 10) for i in range(5 if m < 9 else 40)]
    rows += [(f"n{i}", "NEW", "RASH", date(2025, 9, 1)) for i in range(50)]
    silver = spark.createDataFrame(rows, "report_id string, drug_name string, reaction_name string, received_date date")
    found = {(r.level, r.drug_name, r.month.month, r.reports) for r in insights.reporting_anomalies(silver).filter("is_anomaly").collect()}
    assert found == {("drug", "OLD", 9, 40), ("drug", "NEW", 9, 50), ("drug_reaction", "NEW", 9, 50)}


def test_reports_that_stop_are_an_anomaly(spark):
    rows = [(f"{m}-{i}", "GONE", None, date(2025, m, 1)) for m in range(1, 8) for i in range(20)]
    rows += [(f"k{m}-{i}", "KEPT", None, date(2025, m, 1)) for m in range(1, 10) for i in range(20 if m < 9 else 1)]
    silver = spark.createDataFrame(rows, "report_id string, drug_name string, reaction_name string, received_date date")
    found = {(r.drug_name, r.month.month, r.reports) for r in insights.reporting_anomalies(silver).filter("is_anomaly").collect()}
    assert found == {("GONE", 8, 0)}  # September has only begun


def test_small_distinct_counts_are_exact(spark):
    silver = spark.range(9900).selectExpr("cast(id % 100 as string) drug_name", "cast(id as string) report_id",
                                          "'Fatal' reaction_outcome", "date'2026-01-01' event_date")
    found = insights.drug_event_span(silver, silver.select("drug_name").distinct())
    assert {r.unique_patients_approx for r in found.collect()} == {99}


def test_csv_export_keeps_values(spark, tmp_path):
    rows = [("", 1), (None, 2), ("\ttab ", 3), ('a "b", c', 4), ("two\nlines", None), ('""', 5)]
    df = spark.createDataFrame(rows, "name string, n int")
    assert {tuple(r) for r in read_csv_export(spark, export_csv(df, str(tmp_path)), df.schema).collect()} == set(rows)


def test_failed_checks_mark_the_run(spark):
    results = spark.createDataFrame([("not_null:silver:drug_name", 2, "fail"), ("unique:silver:event_id", 0, "pass"),
                                     ("unique:fact_events:event_id", 0, "pass"), ("freshness:bronze_reports:loaded_at", 1, "warn")],
                                    "check_name string, failures long, status string")
    found = {r.table_name: (r.checks, r.failures, r.failed_checks, r.table_status, r.run_status) for r in quality.run_verdict(results, "r").collect()}
    assert found == {"silver": (2, 2, ["not_null:silver:drug_name"], "fail", "fail"), "fact_events": (1, 0, [], "pass", "fail"),
                     "bronze_reports": (1, 1, [], "warn", "fail")}


def test_rejected_reports_by_id(spark):
    rows = [("1", ["serious"], "A", "r1"), ("1", ["age", "serious"], "B", "r2"), ("2", ["sex"], "A", "r1")]
    rejects = spark.createDataFrame(rows, "safetyreportid string, errors array<string>, source_drug string, ingestion_batch_id string")
    found = {tuple(map(str, r)) for r in quality.rejected_reports(rejects, bronze(spark, [("1", "A", "R")]).filter(F.lit(True))).collect()}
    assert found == {("1", "2", "['age', 'serious']", "['A', 'B']", "r1", "r2", "True"), ("2", "1", "['sex']", "['A']", "r1", "r1", "False")}
