"""Case series, drug documents, incomplete searches and undone loads, on rows made up for the tests with results worked out by hand."""

import json
from datetime import date, datetime

from rxsignal.operators import marts, review, signals
from rxsignal.operators.silver import build_silver
from rxsignal.sources.documents import read_documents, store_documents
from test_jobs import NOW, PAGE, bronze
from test_surveillance import found

AS_OF = date(2026, 7, 1)


def silver_of(spark, rows):
    synonyms = spark.createDataFrame([("A TRADE", "A")], "drug_name_variant string, canonical_name string")
    return build_silver(bronze(spark, rows), synonyms, AS_OF, NOW)


def test_reports_behind_a_signal(spark):
    rows = [("1", "A", "Rash", {"patient_sex": 2, "drug_indication": "pain", "patient_onsetage": 40, "patient_onsetage_unit": 801}),
            ("1", "A Trade", "Fever", {"drug_indication": "ache", "received_date": "20251231"}),
            ("1", "B", "Rash", {"drug_characterization": 2, "seriousness_death": 1}), ("1", "C", "Off label use"), ("1", "C", None),
            ("2", "A", "Rash", {"drug_characterization": 2}), ("3", "A", "Rash", {"serious": 2, "seriousness_death": 1}), ("4", "C", "Rash")]
    flags = spark.createDataFrame([("A", "RASH", True), ("A", "FEVER", False), ("C", "RASH", True)], "drug_name string, reaction_name string, signal_flag boolean")
    got = found(review.signal_case_series(silver_of(spark, rows), flags))
    first, usual = date(2025, 12, 31), date(2026, 1, 1)
    assert got == [
        ("A", "RASH", "1", first, 40.0, "Female", 1, 0, 0, 0, 0, ["ache", "pain"], ["C"], ["B"], ["FEVER"]),
        ("A", "RASH", "3", usual, None, "Unknown", 0, 1, 0, 0, 0, [], [], [], []),
        ("C", "RASH", "1", first, None, "Female", 1, 0, 0, 0, 0, [], ["A"], ["B"], ["FEVER"]),
        ("C", "RASH", "4", usual, None, "Unknown", 1, 0, 0, 0, 0, [], [], [], [])]


def test_each_signal_lists_the_reports_that_it_counts(spark):
    rows = [(str(i), "A" if i % 4 == 0 else "B", "Rash" if i % 4 == 0 or i % 31 == 0 else "Fever") for i in range(400)]
    silver = silver_of(spark, rows)
    table = signals.disproportionality(silver, spark.createDataFrame([("A",), ("B",)], "drug_name string"), NOW)
    counted = {(r.drug_name, r.reaction_name): r.reports_with_both for r in table.filter("signal_flag").collect()}
    listed = review.signal_case_series(silver, table).groupBy("drug_name", "reaction_name").count().collect()
    assert {(r[0], r[1]): r[2] for r in listed} == counted and ("A", "RASH") in counted


def test_documents_hold_lists_in_order_and_read_back_by_name(spark, tmp_path):
    rows = [(str(i), d, x) for i in range(6) for d in ("A/1 %", "B", "C") for x in ("Rash", "Fever")] + [("9", "B", "Fever"), ("10", "D", "Rash")]
    silver = silver_of(spark, rows)
    drugs = spark.createDataFrame([("A/1 %",), ("B",), ("D",)], "drug_name string")
    names = {r.drug_name for r in silver.select("drug_name").collect()}
    monitored = spark.createDataFrame([(n,) for n in names - {"C"}], "drug_name string").unionByName(drugs).distinct()
    documents = review.drug_documents(
        marts.drug_safety_profile(silver, monitored, NOW, 1), marts.reaction_frequency(silver, monitored, NOW),
        signals.disproportionality(silver, monitored, NOW), marts.patient_demographics(silver, monitored, NOW, 1), marts.polypharmacy_signals(silver, NOW))
    path = store_documents(documents, "drug_name", str(tmp_path))
    stored = read_documents(spark, path, documents.schema)
    assert {json.dumps(r.asDict(True), sort_keys=True) for r in stored.collect()} == {json.dumps(r.asDict(True), sort_keys=True) for r in documents.collect()}
    b = read_documents(spark, path, documents.schema, "B").collect()
    assert len(b) == 1 and b[0].profile.total_reports == 7
    assert [(x.reaction_name, x.reaction_count) for x in b[0].reactions] == [("FEVER", 7), ("RASH", 6)]
    assert [(x.partner_name, x.co_occurrence_count) for x in b[0].partner_drugs] == [(n, 6) for n in sorted(names - {"B", "D"})]
    d = read_documents(spark, path, documents.schema, "D").first()
    assert d.partner_drugs == d.signals == [] and len(d.patient_groups) == 1


def test_searches_with_missing_reports(spark):
    def body(total, *ids):
        return json.dumps({"meta": {"results": {"total": total}}, "results": [{} if i is None else {"safetyreportid": i} for i in ids]})

    none_found = '{"error": {"code": "NOT_FOUND"}}'
    pages = {"short": [body(3, "1", "2"), body(3, "2")], "whole": [body(2, "1"), body(2, 2)], "cut": [body(1, "1")[:-9], ""],
             "nothing": [none_found], "then": [none_found, body(1)], "no total": [body(None, "1", "1")], "text": [body("9", "1")],
             "same": [body(4, None, "", "1")] * 2, "other": [body(4, None, None), body(4, None, "1")], "failed": ['{"error": {"code": "SERVER"}}', body(0)]}
    rows = [(i, drug, None if drug == "short" else "20260601", "20260602", NOW, b) for i, (drug, b) in enumerate((d, b) for d, bodies in pages.items() for b in bodies)]
    loaded = bronze(spark, [("1", "A", None, {"source_drug": "short", "source_date": "20260602"}), ("1", "A", None, {"source_drug": "cut", "source_date": "20260601"})])
    got = review.incomplete_searches(spark.createDataFrame(rows, PAGE), loaded)
    assert sorted(map(tuple, got.collect())) == [
        ("cut", "20260601", "20260602", None, 0, 2, False), ("no total", "20260601", "20260602", 2, 1, 0, False),
        ("same", "20260601", "20260602", 4, 3, 0, False), ("short", None, "20260602", 3, 2, 0, True), ("then", "20260601", "20260602", 1, 0, 0, False)]
