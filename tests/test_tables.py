"""Result tables and views over one small silver table made up for the tests, with every value worked out by hand."""

import hashlib
from datetime import date, datetime

import pytest

from rxsignal.operators import insights, marts, quality, serving, signals
from rxsignal.plans import jobs
from test_jobs import NOW, REPORTS, bronze, save

COLUMNS = {
    "report_id": "string", "drug_name": "string", "reaction_name": "string", "event_id": "string", "drug_name_raw": "string",
    "serious": "int", "is_fatal": "int", "is_hospitalized": "int", "is_life_threatening": "int", "is_disability": "int", "is_suspect": "int",
    "patient_age": "double", "patient_age_group": "string", "patient_sex": "string", "reaction_outcome": "string",
    "event_date": "date", "report_date": "date", "received_date": "date"}
WOMAN = {"patient_age": 51.0, "patient_age_group": "41-60", "patient_sex": "Female", "serious": 1}
NO_AGE = {"patient_age": None, "patient_age_group": "Unknown"}
ROWS = [
    ("1", "A", "RASH", {"serious": 1, "is_fatal": 1, "event_date": date(2026, 1, 5), "reaction_outcome": "Fatal", "drug_name_raw": "A TRADE"}),
    ("1", "A", "FEVER", {}),  # the same report isn't serious here
    ("2", "A", "RASH", WOMAN), ("2", "B", "RASH", {**WOMAN, "is_suspect": 0}),
    ("3", "A", "OFF LABEL USE", NO_AGE), ("3", "A", None, {**NO_AGE, "event_date": None}),
    ("4", "B", "COUGH", {"is_hospitalized": 1, "received_date": date(2026, 1, 4)}),
    ("5", "C", "DRUG LEVEL ABOVE THERAPEUTIC", {}), ("6", "C", "RASH", {"is_suspect": 0})]
LEVEL, USE = "DRUG LEVEL ABOVE THERAPEUTIC", "OFF LABEL USE"


def key(row):
    return tuple((x is not None, str(x)) for x in row)


def found(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=key)


@pytest.fixture(scope="module")
def silver(spark):
    usual = {"serious": 2, "is_fatal": 2, "is_hospitalized": 2, "is_life_threatening": 0, "is_disability": 0, "is_suspect": 1, "patient_age": 40.0,
             "patient_age_group": "19-40", "patient_sex": "Male", "reaction_outcome": "Other", "event_date": date(2026, 1, 1),
             "report_date": date(2026, 1, 2), "received_date": date(2026, 1, 2)}
    rows = [{**usual, "event_id": f"e{i}", "drug_name_raw": d, **more, "report_id": r, "drug_name": d, "reaction_name": x}
            for i, (r, d, x, more) in enumerate(ROWS)]
    return spark.createDataFrame([tuple(r[c] for c in COLUMNS) for r in rows], ", ".join(f"{c} {t}" for c, t in COLUMNS.items())).cache()


@pytest.fixture(scope="module")
def monitored(spark):
    return spark.createDataFrame([("A",), ("A",), ("B",)], "drug_name string")


def test_terms_that_are_no_reactions_go(silver):
    kept = [("1", "FEVER"), ("1", "RASH"), ("2", "RASH"), ("2", "RASH"), ("4", "COUGH"), ("6", "RASH")]
    assert found(marts.exclude_terms(silver), "report_id", "reaction_name") == kept
    assert found(marts.exclude_terms(silver, "short"), "report_id", "reaction_name") == sorted([*kept, ("5", LEVEL)])
    # Report 6 names its drug only as taken besides others.
    assert found(signals.suspect_reactions(silver).select("report_id", "reaction_name")) == [("1", "FEVER"), ("1", "RASH"), ("2", "RASH"), ("4", "COUGH")]


def test_facts(silver):
    facts = {r.event_id: r for r in marts.fact_events(silver, NOW).collect()}
    assert tuple(facts["e0"]) == (hashlib.md5(b"e0").hexdigest(), "e0", "A", "RASH", "19-40", "Male", "Fatal", 20260105, 1, 1, 1, NOW)
    assert len(facts) == 9 and facts["e5"].event_date_key is None and facts["e1"].is_serious == 2


def test_reports_by_suspect_drug(silver, monitored):
    assert found(marts.collapse_reports(silver), "drug_name", "report_id", "is_serious", "is_fatal", "is_hospitalized", "patient_age") == [
        ("A", "1", 1, 1, 0, 40.0), ("A", "2", 1, 0, 0, 51.0), ("A", "3", 0, 0, 0, None), ("B", "4", 0, 0, 1, 40.0), ("C", "5", 0, 0, 0, 40.0)]
    a = ("A", 3, 2, 66.67, 1, 33.33, 0, 0.0, 0, 0.0, 0, 0.0, 45.5, NOW)
    assert found(marts.drug_safety_profile(silver, monitored, NOW, 1)) == [a, ("B", 1, 0, 0.0, 0, 0.0, 1, 100.0, 0, 0.0, 0, 0.0, 40.0, NOW)]
    assert found(marts.drug_safety_profile(silver, monitored, NOW, 3)) == [a]


def test_patient_groups(silver, monitored):
    table = marts.patient_demographics(silver, monitored, NOW, 1).drop("updated_at")
    # Reports, rows, serious rows and their share, fatal rows and their share, mean age.
    assert found(table) == [
        ("A", "19-40", "Male", 1, 2, 1, 50.0, 1, 50.0, 40.0), ("A", "41-60", "Female", 1, 1, 1, 100.0, 0, 0.0, 51.0),
        ("A", "Unknown", "Male", 1, 2, 0, 0.0, 0, 0.0, None), ("B", "19-40", "Male", 1, 1, 0, 0.0, 0, 0.0, 40.0),
        ("B", "41-60", "Female", 1, 1, 1, 100.0, 0, 0.0, 51.0)]
    assert found(serving.drug_demographics(table, "A"), "position", "patient_age_group") == [(1, "19-40"), (2, "41-60"), (3, "Unknown")]
    assert found(serving.most_affected_segments(table, "A")) == [
        (1, "19-40", "Male", 2, 50.0, 50.0), (2, "Unknown", "Male", 2, 0.0, 0.0), (3, "41-60", "Female", 1, 100.0, 0.0)]
    labelled = serving.relabel_table(table, serving.DEMOGRAPHIC_EXPORT_LABELS, serving.DEMOGRAPHIC_EXPORT_VALUES, list(serving.DEMOGRAPHIC_EXPORT_LABELS))
    assert labelled.columns == ["drug", "age_group", "sex", "reports", "events"] and ("A", "n/a", "M", 1, 2) in found(labelled)


def test_reactions_by_drug(silver, monitored):
    table = marts.reaction_frequency(silver, monitored, NOW).drop("updated_at")
    first, fifth = date(2026, 1, 1), date(2026, 1, 5)
    assert found(table) == [("A", "FEVER", 1, 33.33, 2, first, 0, 0), ("A", "RASH", 2, 66.67, 1, fifth, 2, 1),
                            ("B", "COUGH", 1, 50.0, 1, first, 0, 0), ("B", "RASH", 1, 50.0, 2, first, 1, 0)]
    assert found(serving.top_reactions(table, "B", 1)) == [(1, "COUGH", 1, 50.0, 0, 0)]
    assert found(serving.serious_split(table, "A", 10)) == [("non_serious", 1), ("serious", 2)]
    assert found(serving.serious_split(table, "A", 1)) == [("non_serious", 0), ("serious", 2)]


def test_outcomes_dimensions_and_trend(spark, silver, monitored):
    assert found(insights.outcome_distribution(silver, monitored)) == [("A", 5, 1, 1, 3, {"Fatal": 1, "Other": 4}), ("B", 2, 0, 1, 1, {"Other": 2})]
    synonyms = spark.createDataFrame([("A TRADE", "A"), ("A X", "A"), ("Z", "Z")], "drug_name_variant string, canonical_name string")
    second = date(2026, 1, 2)
    assert found(insights.drug_dimension(silver, monitored, synonyms)) == [
        ("A", True, 2, 2, second, 3), ("B", True, 0, 1, second, 2), ("C", False, 0, 1, second, 2)]
    # 2 January 2026 is a Friday.
    assert found(insights.date_dimension(silver)) == [
        (20260102, second, 2026, 1, 2, 5, False, 5), (20260103, date(2026, 1, 3), 2026, 1, 3, 6, True, 0), (20260104, date(2026, 1, 4), 2026, 1, 4, 7, True, 1)]
    trend = insights.event_trend(marts.fact_events(silver, NOW), date(2026, 1, 1), date(2026, 1, 4))
    assert found(trend) == [("A", date(2026, 1, 1), 3, 1, 0), ("B", date(2026, 1, 1), 2, 1, 0), ("C", date(2026, 1, 1), 2, 0, 0)]
    assert found(quality.future_event_dates(silver, date(2026, 1, 4)), "event_id") == [("e0",)]


def test_quality_of_silver(spark, silver):
    metrics = {r.metric: (r.value, r.value_pct, r.detail) for r in quality.data_quality_metrics(bronze(spark, REPORTS), silver.union(silver.limit(1))).collect()}
    assert metrics == {
        "bronze_rows": (8.0, None, None), "silver_rows": (10.0, None, None), "silver_distinct_reports": (6.0, None, None),
        "silver_distinct_drugs": (3.0, None, None), "silver_distinct_reactions": (5.0, None, None), "pct_patient_sex_unknown": (0.0, 0.0, None),
        "pct_patient_age_null": (2.0, 20.0, None), "pct_reaction_name_null": (1.0, 10.0, None), "event_id_duplicate_rate": (1.0, 10.0, None),
        "received_date_min": (None, None, "2026-01-02"), "received_date_max": (None, None, "2026-01-04")}
    odd = silver.replace({"Male": "male"}, subset="patient_sex")
    assert found(quality.accepted_value_violations(odd)) == [("patient_sex", "male", 7)]


@pytest.fixture(scope="module")
def scored(spark):
    """Pairs by their reports with both, with the drug only, the reaction only and neither."""
    cells = [("A", "RASH", 20, 80, 10, 890), ("B", "FEVER", 30, 70, 150, 750), ("A", "COUGH", 20, 80, 10, 890), ("B", "RASH", 2, 0, 1, 900)]
    rows = [(d, r, a, a + b, a + c, a + b + c + e) for d, r, a, b, c, e in cells]
    counts = spark.createDataFrame(rows, "drug_name string, reaction_name string, reports_with_both long, n_drug long, n_reaction long, n_total long")
    flagged = signals.flag_signals(signals.score(signals.two_by_two(counts)))
    return flagged.withColumn("is_signal", flagged["signal_flag"]).cache()


def test_signal_flags_and_their_views(scored):
    columns = ["drug_name", "reaction_name", "prr", "prr_lower_95", "prr_upper_95", "prr_signal", "ror_signal", "is_signal"]
    strong = (17.417, 8.523, 35.592, True, True, True)
    rows = {r[:2]: r[2:] for r in found(scored, *columns)}
    assert rows["A", "RASH"] == rows["A", "COUGH"] == strong
    assert rows["B", "FEVER"][0] == 1.808 and rows["B", "FEVER"][3:] == (False, True, False)
    assert rows["B", "RASH"][3:] == (False, False, False)  # too few reports
    fever = scored.filter("reaction_name = 'FEVER'").first()
    assert (fever.ror, fever.ror_lower_95, fever.chi_squared) == (2.157, 1.362, 10.84)
    assert found(serving.top_signals(scored), "position", "drug_name", "reaction_name") == [(1, "A", "COUGH"), (2, "A", "RASH")]
    assert found(serving.top_signals(scored, "B")) == []
    forest = found(serving.forest_rows(scored, "PRR", 1))
    assert forest[0][:6] == (1, "A → COUGH", 20, 17.417, 8.523, 35.592) and forest[0][6:] == pytest.approx((8.894, 18.175))
    assert found(signals.signal_kpis(scored)) == [(2, 1, 17.4, 17.4)]


def test_known_associations(spark, scored):
    controls = [("B", "RASH"), ("A", "RASH"), ("B", "FEVER"), ("C", "RASH"), ("A", "RASH")]
    table = signals.validate_positive_controls(spark.createDataFrame([(*c, True, "label") for c in controls],
                                               "drug_name string, reaction_name string, expected_signal boolean, source string"), scored, NOW)
    notes = signals.CONTROL_NOTES
    assert found(serving.control_results(table), "position", "drug_name", "reaction_name", "detected", "validation_note") == [
        (1, "A", "RASH", True, notes["consensus"]), (2, "A", "RASH", True, notes["consensus"]), (3, "B", "RASH", False, notes["below"]),
        (4, "B", "FEVER", False, notes["partial"]), (5, "C", "RASH", False, notes["missing"])]
    assert found(signals.control_sensitivity(table)) == [(2, 5, 40.0)]


def test_drug_views(spark):
    rows = [("B", 9, 1, 11.11, 2, 22.22), ("A", 9, 3, 33.33, 2, 22.22), ("C", 4, 0, 0.0, 3, 75.0)]
    profile = spark.createDataFrame([(*r, 0, 0.0, None) for r in rows], "drug_name string, total_reports long, serious_reports long, serious_rate_pct double, "
                                    "fatal_reports long, fatal_rate_pct double, hospitalized_reports long, hospitalization_rate_pct double, avg_patient_age double")
    assert found(serving.list_drugs(profile.union(profile))) == [(1, "A"), (2, "B"), (3, "C")]
    assert found(serving.drug_profile(profile, serving.top_drug_by_reports(profile))) == [("A", 9, 3, 33.33, 2, 22.22, 0, 0.0, None)]
    assert found(serving.most_fatal_drugs(profile, 2)) == [(1, "C", 4, 3, 75.0), (2, "A", 9, 2, 22.22)]


def test_pair_views(spark):
    rows = [("A", "B", 9, 10.0, 5.0), ("B", "C", 9, 20.0, 5.01), ("A", "C", 12, 0.0, 0.0), ("C", "D", 5, 0.0, 60.0)]
    pairs = spark.createDataFrame(rows, "drug_1_name string, drug_2_name string, co_occurrence_count long, combined_serious_rate_pct double, combined_fatal_rate_pct double")
    assert found(serving.top_drug_pairs(pairs, 3)) == [(1, "A", "C", 12, 0.0, 0.0), (2, "A", "B", 9, 10.0, 5.0), (3, "B", "C", 9, 20.0, 5.01)]
    assert found(serving.pairs_for_drug(pairs, "B")) == [(1, "A + B", 9, 10.0), (2, "B + C", 9, 20.0)]
    assert found(serving.pairs_for_drug(pairs, "D", pool=3, k=2)) == [(1, "A + C", 12, 0.0), (2, "A + B", 9, 10.0)]  # D isn't in the pool
    assert found(serving.high_fatality_pairs(pairs)) == [(1, "B", "C", 9, 5.01), (2, "C", "D", 5, 60.0)]


def test_all_result_tables_are_built(spark, tmp_path):
    counts = dict(found(jobs.materialize_gold(spark, save(spark, tmp_path, REPORTS))))
    assert counts == {"fact_events": 8, "drug_safety_profile": 0, "reaction_frequency": 2, "patient_demographics": 0, "polypharmacy_signals": 0,
                      "disproportionality": 0, "validate_positive_controls": 0, "data_quality_metrics": 11}
