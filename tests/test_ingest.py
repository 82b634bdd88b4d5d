"""Flattening, coercion and validation of hand-built report pages, including odd shapes.

All reports below are made up for the tests.
"""

import datetime as dt
import json

import pytest

from rxsignal.operators import ingest
from rxsignal.sources.pages import read_report_pages

LANDED = dt.datetime(2026, 6, 1, 8, 0)


def pages_df(spark, bodies):
    rows = [(i, "QUELTAMIDE", None, "20260531", LANDED, b if isinstance(b, str) else json.dumps(b))
            for i, b in enumerate(bodies)]
    return spark.createDataFrame(
        rows, "page_id long, query_drug string, window_start string, window_end string, "
              "landed_at timestamp_ntz, body string")


# An old report, with its drugs beside the patient, and a newer one that writes its codes as text.
OLD_REPORT = {"safetyreportid": 70031, "serious": 2, "patient": {"patientonsetage": 8, "patientsex": 2, "reaction": [
    {"reactionmeddrapt": "Hiccups"}, {"reactionmeddrapt": "Yawning"}, {"reactionmeddrapt": "Sneezing"}]},
    "drug": [{"medicinalproduct": "QUELTAMIDE"}, {"medicinalproduct": "Zorvex 5 mg"}]}
TEXT_CODES = {"safetyreportid": "R-88", "serious": "1", "patient": {
    "patientonsetage": "14", "patientonsetageunit": "802", "patientsex": "2",
    "drug": {"medicinalproduct": "QUELTAMIDE", "drugcharacterization": "3"}, "reaction": [{"reactionmeddrapt": "Hiccups"}]}}


def flat(spark, reports):
    return ingest.flatten_reports(pages_df(spark, [{"results": reports, "meta": {"results": {"total": 1}}}]))


def test_every_drug_meets_every_reaction(spark):
    rows = flat(spark, [OLD_REPORT]).orderBy("drug_pos", "reaction_pos").collect()
    assert [(r["drug_name"], r["reaction_name"]) for r in rows] == [
        (drug, reaction) for drug in ("QUELTAMIDE", "Zorvex 5 mg") for reaction in ("Hiccups", "Yawning", "Sneezing")]
    assert {(r["safetyreportid"], r["is_text_id"], r["patient_onsetage_unit"], r["drug_characterization"]) for r in rows} == {("70031", False, None, None)}


def test_a_report_without_reactions_keeps_its_drugs(spark):
    report = {**OLD_REPORT, "patient": {"patientsex": 2}}
    assert sorted((r["drug_name"], r["reaction_name"], r["reaction_pos"]) for r in flat(spark, [report]).collect()) == [
        ("QUELTAMIDE", None, None), ("Zorvex 5 mg", None, None)]


def test_codes_written_as_text(spark):
    r = flat(spark, [TEXT_CODES]).first()
    assert (r["serious"], r["patient_onsetage"], r["patient_onsetage_unit"], r["patient_sex"], r["drug_characterization"]) == (1, 14, 802, 2, 3)
    assert (r["safetyreportid"], r["is_text_id"]) == ("R-88", True)


def test_shapes(spark):
    reports = [
        {"safetyreportid": "a", "patient": {"drug": {"medicinalproduct": "LONE"}, "reaction": {"reactionmeddrapt": "X"}}},
        {"safetyreportid": "b", "patient": {"drug": [None, {"medicinalproduct": "SECOND"}]}},
        {"safetyreportid": "c", "patient": None, "drug": [{"medicinalproduct": "ROOT"}]},
        {"safetyreportid": "d", "patient": {"drug": None}, "drug": [{"medicinalproduct": "ROOT"}]},
        {"safetyreportid": "e", "patient": {"drug": []}, "drug": [{"medicinalproduct": "ROOT"}]},
        {"safetyreportid": "f", "patient": {}, "drug": [{"medicinalproduct": "ROOT"}]},
        {"safetyreportid": "", "patient": {"drug": [{"medicinalproduct": "DROPPED"}]}},
        {"patient": {"drug": [{"medicinalproduct": "NO ID"}]}},
    ]
    rows = flat(spark, reports).select("safetyreportid", "drug_name", "drug_pos", "reaction_name").collect()

    def key(t):
        return tuple("" if x is None else str(x) for x in t)

    got = sorted(((r[0], r[1], r[2], r[3]) for r in rows), key=key)
    assert got == sorted([
        ("a", "LONE", 0, "X"),
        ("b", None, 0, None), ("b", "SECOND", 1, None),
        ("c", "ROOT", 0, None),
        ("d", None, None, None),
        ("e", None, None, None),
        ("f", "ROOT", 0, None),
    ], key=key)


@pytest.mark.parametrize("field, column, cases", [
    ("patientonsetage", "patient_onsetage", [(7, 7), ("+12", 12), (" 31\t", 31), (-2.9, -2), ("2.9", None), ("1e2", None), ("old", None), (" ", None), (None, None), (True, None)]),
    ("patientweight", "patient_weight", [(3, 3.0), ("61.256", 61.26), (" .5 ", 0.5), ("1e2", 100.0), ("12 kg", None), ("-", None), (None, None), ("1" * 12, None)])])
def test_numbers_in_any_form(spark, field, column, cases):
    reports = [{"safetyreportid": str(i), "patient": {field: value}} for i, (value, _) in enumerate(cases)]
    found = {int(r["safetyreportid"]): r[column] for r in flat(spark, reports).collect()}
    assert [None if found[i] is None else float(found[i]) for i in range(len(cases))] == [expected for _, expected in cases]


def test_validation_rules(spark):
    base = {"safetyreportid": "R-1", "serious": 2,
            "patient": {"patientonsetage": 30, "patientsex": 2, "drug": [{"medicinalproduct": "QUELTAMIDE"}]}}

    def variant(**patch):
        r = json.loads(json.dumps(base))
        for k, v in patch.items():
            if k in ("patientonsetage", "patientsex"):
                r["patient"][k] = v
            elif k == "medicinalproduct":
                r["patient"]["drug"][0][k] = v
            else:
                r[k] = v
        return r

    reports = [base, variant(safetyreportid=777), variant(patientonsetage=200), variant(patientsex=9),
               variant(patientsex="U"), variant(serious=3), variant(serious=None), variant(medicinalproduct=81),
               variant(patientonsetage=200, serious=3)]
    validated = ingest.validate_rows(flat(spark, reports)).orderBy("report_pos").collect()
    assert [r["errors"] for r in validated] == [
        [], ["safetyreportid"], ["patient_onsetage"], ["patient_sex"], [], ["serious"], [], ["drug_name"],
        ["patient_onsetage", "serious"],
    ]


def test_bad_pages_give_no_rows(spark):
    bodies = ['{"results": [{"safetyreportid": "1"}', '{"error": {"code": "NOT_FOUND"}}', "", '{"results": []}',
              {"results": [{"safetyreportid": "2", "receivedate": "20260601"}], "meta": {"results": {"total": 1}}}]
    rows = read_report_pages(pages_df(spark, bodies)).collect()
    assert [(r["safetyreportid"], r["meta_total"], r["receivedate"]) for r in rows] == [("2", 1, "20260601")]


def test_summary_counts_and_sample(spark):
    reports = [{"safetyreportid": "ok"}, {"safetyreportid": 5}, {"safetyreportid": "x", "serious": 7}]
    summary = ingest.validation_summary(ingest.validate_rows(flat(spark, reports))).first()
    assert (summary["total"], summary["passed"], summary["failed"]) == (3, 1, 2)
    assert summary["pass_rate"] == 33.33
    assert summary["sample_failures"] == [["safetyreportid"], ["serious"]]
    empty = ingest.validation_summary(ingest.validate_rows(flat(spark, []))).first()
    assert (empty["total"], empty["pass_rate"], empty["sample_failures"]) == (0, 0.0, [])
