"""Silver kept by increments, and value tests of searches and checks, on rows made up for the tests."""

from datetime import date, datetime

from pyspark.sql import functions as F

from rxsignal.operators import ingest, marts, quality
from rxsignal.operators.silver import build_silver
from test_jobs import NOW, bronze

AS_OF = date(2026, 7, 1)


def load(day, **more):
    return {"loaded_at": datetime(2026, 1, day), **more}


def outcome(silver):
    return {(r.report_id, r.drug_name, r.reaction_name): r.serious for r in silver.collect()}


def test_pending_drugs_match_exactly(spark):
    loaded = bronze(spark, [("1", "A", "Rash", {"source_drug": "A", "source_date": "20260105"})])
    asked = spark.createDataFrame([("A", "20260105"), ("a", "20260105"), ("A", "20260106"), ("A", "20260106")],
                                  "query_drug string, window_end string")
    assert sorted(map(tuple, ingest.pending_drugs(asked, loaded).collect())) == [("A", "20260106"), ("a", "20260105")]
    assert ingest.pending_drugs(asked.limit(0), loaded).isEmpty()


def test_cap_keeps_the_smallest_ids_in_text_order(spark):
    found = spark.createDataFrame([("A", "9"), ("A", "10"), ("A", "11"), ("B", "3")], "query_drug string, safetyreportid string")
    assert sorted(map(tuple, ingest.cap_reports(found, 2).collect())) == [("A", "10"), ("A", "11"), ("B", "3")]


def test_checks_count_what_breaks_them(spark):
    rows = spark.createDataFrame([("x", "A", 20.0), ("x", "A", 151.0), (None, None, None), ("y", "B", -1.0), ("x", "C", None)],
                                 "event_id string, drug_name string, patient_age double")
    tables = {"silver": rows}
    nulls = quality.not_null_counts(tables, (("silver", "event_id"), ("silver", "drug_name"))).collect()
    assert {r.column_name: r.null_rows for r in nulls} == {"event_id": 1, "drug_name": 1}
    repeated = quality.unique_violations(tables, (("silver", ("event_id",)), ("silver", ("event_id", "drug_name")))).collect()
    assert {r.key_columns: (r.repeated_keys, r.extra_rows) for r in repeated} == {"event_id": (1, 2), "event_id,drug_name": (1, 1)}
    assert quality.expression_violations(tables, quality.EXPRESSION_RULES[:1]).first().violations == 2
    facts = spark.createDataFrame([("1", "x"), ("2", "z"), ("3", None)], "fact_id string, event_id string")
    assert [r.fact_id for r in quality.relationship_violations(facts, rows).collect()] == ["2"]


def test_pairs_in_a_report_with_very_many_drugs(spark):
    """One report with 300 drugs, and one with two of them."""
    rows = spark.range(300).select(F.lit("1").alias("report_id"), F.format_string("D%03d", "id").alias("drug_name"),
                                   F.lit(1).alias("serious"), F.lit(2).alias("is_fatal"))
    rows = rows.unionByName(rows.filter("drug_name < 'D002'").withColumn("report_id", F.lit("2")))
    assert marts.drug_pairs(rows).count() == 300 * 299 // 2 + 1
    found = marts.polypharmacy_signals(rows, NOW, min_count=2).collect()
    assert [(r.drug_1_name, r.drug_2_name, r.co_occurrence_count) for r in found] == [("D000", "D001", 2)]
