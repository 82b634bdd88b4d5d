"""Repeated and resumed loads, on pages and rows made up for the tests."""

from datetime import date, datetime

from pyspark.sql import functions as F

from rxsignal.operators import insights
from rxsignal.operators.silver import build_silver
from rxsignal.streaming import streams
from test_jobs import NOW, PAGE, bronze

AS_OF = date(2026, 7, 1)


def page(spark, *rows):
    """Pages of (id, query drug, report, serious code); only the codes 1 and 2 are valid."""
    report = '{"results":[{"safetyreportid":"%s","serious":"%s","patient":{"drug":[{"medicinalproduct":"A"}]}}]}'
    return spark.createDataFrame([(i, drug, None, "20260101", NOW, report % (r, code)) for i, drug, r, code in rows], PAGE)


def test_rows_tied_across_micro_batches(spark, tmp_path):
    """Both rows have the same load time and position; the greater value in the first column that differs counts."""
    synonyms = spark.createDataFrame([], "drug_name_variant string, canonical_name string")
    rows = [("1", "A", "Rash", {"serious": code, "drug_pos": 0, "reaction_pos": 0}) for code in (2, 1)]
    for row in rows:
        bronze(spark, [row]).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
    streams.stream_silver(spark, f"{tmp_path}/in", f"{tmp_path}/silver", f"{tmp_path}/state", synonyms, AS_OF, NOW,
                          max_files_per_trigger=1).awaitTermination()
    got = [r.serious for r in streams.read_stream_silver(spark, f"{tmp_path}/silver").collect()]
    assert got == [2] == [r.serious for r in build_silver(bronze(spark, rows), synonyms, AS_OF, NOW).collect()]


def test_alerts_are_raised_once(spark, tmp_path):
    synonyms = spark.createDataFrame([("A TRADE", "A")], "drug_name_variant string, canonical_name string")
    monitored = spark.createDataFrame([("A",), ("A",)], "drug_name string")
    death = {"seriousness_death": 1}

    def land(*rows):
        bronze(spark, rows).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        streams.stream_alerts(spark, f"{tmp_path}/in", f"{tmp_path}/alerts", f"{tmp_path}/state", synonyms, monitored).awaitTermination()
        return sorted((r.report_id, r.drug_name) for r in spark.read.parquet(f"{tmp_path}/alerts").collect())

    others = [("2", "B", "R", death), ("3", "A", "R", {**death, "drug_characterization": 2}), ("4", "A", "R"), ("5", None, "R", death)]
    assert land(("1", "A 5 mg", "R", death), ("1", "A", "X", death), *others) == [("1", "A")]
    # After a restart: the same report under the drug's trade name, and without the death.
    assert land(("1", "a trade", "R", death), ("1", "A", "R"), ("6", "A", "R", {**death, "received_date": "20100101"})) == [("1", "A"), ("6", "A")]


def test_a_receipt_date_in_the_future_marks_no_drug_as_stopped(spark):
    rows = [(f"{m}-{i}", "A", None, date(2025, m, 28)) for m in range(1, 13) for i in range(9)] + [("x", "A", None, date(2035, 1, 1))]
    table = spark.createDataFrame(rows, "report_id string, drug_name string, reaction_name string, received_date date")
    found = insights.reporting_anomalies(table, date(2026, 1, 1))
    assert found.filter("is_anomaly").isEmpty() and found.agg(F.max("month")).first()[0] == date(2025, 12, 1)
    steady = found.filter("month = '2025-09-01'").first()
    assert (steady.reports, steady.baseline_mean, steady.baseline_std, steady.z_score) == (9, 9.0, 0.0, 0.0)
