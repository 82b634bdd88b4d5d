"""Case linkage, naming, combinations and periods, on rows made up for the tests with results worked out by hand."""

import math
import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from rxsignal.operators import cases, combinations, naming, periods, signals
from test_jobs import NOW, bronze

SILVER = ("report_id string, drug_name string, reaction_name string, event_date date, patient_age double, patient_sex string, "
          "patient_age_group string, serious int, is_fatal int, is_hospitalized int, is_life_threatening int, is_disability int, "
          "is_suspect int, received_date date")


def silver(spark, rows):
    """Rows of (report, drug, reaction) or with more fields in a dict; the rest has usual values."""
    usual = {"event_date": date(2026, 1, 1), "patient_age": 40.0, "patient_sex": "Male", "patient_age_group": "19-40", "serious": 2,
             "is_fatal": 0, "is_hospitalized": 0, "is_life_threatening": 0, "is_disability": 0, "is_suspect": 1, "received_date": date(2026, 1, 9)}
    names = [part.split()[0] for part in SILVER.split(", ")]
    full = [{**usual, "report_id": r, "drug_name": d, "reaction_name": x, **(more[0] if more else {})} for r, d, x, *more in rows]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in full], SILVER)


def found(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect()) if columns else sorted(tuple(r) for r in df.collect())


def test_matches_chain_into_one_case(spark):
    rows = [("A", "X", "RASH"), ("B", "X", "RASH"), ("B", "X", "FEVER"), ("C", "X", "FEVER"),  # A and C share no reaction
            ("D", "X", "RASH", {"patient_age": 41.0}), ("E", "X", "RASH"), ("E", "Y", "RASH"), ("F", "X", None), ("G", "X", None),
            ("H", "X", "RASH", {"patient_sex": "Unknown"}), ("I", "X", "RASH", {"event_date": None}),
            # One row of J has no date and no sex, the other has; the least date and the greatest age count.
            ("J", "X", "RASH", {"event_date": None, "patient_sex": "Unknown", "patient_age": None}), ("J", "X", "COUGH")]
    assert found(cases.duplicate_cases(silver(spark, rows))) == [(r, "A", 4) for r in "ABCJ"]
    assert found(cases.duplicate_cases(silver(spark, rows[:1]))) == []


def test_components_of_chains_stars_and_random_links(spark):
    r = random.Random(5)
    edges = [(f"c{i:03}", f"c{i + 1:03}") for i in range(200)] + [("s0", f"s{i}") for i in range(60)] + [("x", "x")]
    edges += [(f"r{r.randrange(150):03}", f"r{r.randrange(150):03}") for _ in range(90)]
    parent = {}

    def root(n):
        while parent.setdefault(n, n) != n:
            n = parent[n]
        return n

    for a, b in edges:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    linked = {n for a, b in edges if a != b for n in (a, b)}
    got = cases.connected_components(spark.createDataFrame(r.sample(edges, len(edges)), "a string, b string"))
    assert found(got) == sorted((n, root(n)) for n in linked)


def test_a_reaction_dropped_and_added_again(spark):
    day = lambda n, **more: {"loaded_at": datetime(2026, 1, n), "serious": 2, **more}
    rows = [("1", "A", "Rash", day(1)), ("1", "A", "Fever", day(1)), ("1", "A", " fever ", day(2, serious=1)),
            ("1", "A", "FEVER", day(2, source_drug="B", received_date="20260230")), ("1", "A", "Rash", day(3, received_date="20260105")),
            ("1", "A", "FEVER", day(3, received_date="20260103")), ("1", "A", None, day(4, received_date=None)), ("2", "A", None, day(9))]
    got = found(cases.report_follow_ups(bronze(spark, rows)), "report_id", "version", "reactions_added", "reactions_dropped",
                "is_serious", "previous_is_serious", "received_date", "previous_received_date")
    first, later = date(2026, 1, 1), date(2026, 1, 5)
    assert got == [("1", 1, [], [], 0, None, first, None), ("1", 2, [], ["RASH"], 1, 0, first, first), ("1", 3, ["RASH"], [], 0, 1, later, first),
                   ("1", 4, [], ["FEVER", "RASH"], 0, 0, None, later), ("2", 1, [], [], 0, None, first, None)]


@pytest.fixture
def seeds(spark):
    synonyms = [("VELMIDE HCL", "VELMIDE"), ("VELMIDE HCL XX", "OTHER"), ("TARNOLOL", "TARNOLOL"), ("TARNOLIL", "BETA"), ("", "NONE"), ("SHORT", "SHORTNAME")]
    return (spark.createDataFrame(synonyms, "drug_name_variant string, canonical_name string"),
            spark.createDataFrame([("VELMIDE",), ("MONITORED DRUG",), ("MONITORED DRUG",)], "drug_name string"))


def test_suggestions_by_words_and_spelling(spark, seeds):
    expected = {
        "VELMIDE EXTENDED RELEASE": ("VELMIDE", "words"), "A VELMIDE HCL": ("VELMIDE", "words"), "VELMIDE HCL XX 5": ("OTHER", "words"),
        "VELMIDES": ("VELMIDE", "spelling"),  # not as a whole word
        "TARNOLL": ("BETA", "spelling"),  # one edit from both TARNOLIL and TARNOLOL: the least known name
        "TRNOLOLX": ("TARNOLOL", "spelling"),  # two edits
        "TRNXLLX": (None, None), "SHORY": (None, None), "81": (None, None), "NEW  DRUG": (None, None),
        "MONITORED": (None, None), "XMONITORED DRUGY": ("MONITORED DRUG", "spelling")}
    rows = [(str(i), name, "RASH") for i, name in enumerate(expected)] + [("0", "VELMIDE EXTENDED RELEASE", None), ("x", "VELMIDES", None)]
    rows += [("1", "VELMIDE", "RASH"), ("1", "MONITORED DRUG", "RASH"), ("1", "BETA", "RASH")]
    got = {r.drug_name: (r.suggested_name, r.match, r.reports) for r in naming.synonym_suggestions(silver(spark, rows), *seeds).collect()}
    assert got == {name: (*meaning, 2 if name == "VELMIDES" else 1) for name, meaning in expected.items()}


def test_spelling_finds_what_comparing_all_names_finds(spark):
    def edits(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, last = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        return row[-1]

    r = random.Random(3)
    known = ["".join(r.choice("AB") for _ in range(r.randrange(5, 12))) for _ in range(40)]
    names = {"".join(r.choice("ABC") for _ in range(r.randrange(5, 13))) for _ in range(150)}
    best = {}
    for name in names:
        near = [(d, k) for k in known if min(len(k), len(name)) >= 6 and (d := edits(name, k)) <= 2]
        if near:
            best[name] = min(near)[1]
    got = naming.find_by_spelling(spark.createDataFrame([(n,) for n in names], "drug_name string"),
                                  spark.createDataFrame([(k, k) for k in known], "known string, meaning string"))
    assert len(best) > 20 and dict(found(got)) == best


def interactions(spark, first, second):
    """20 reports: 6 with both drugs, 4 of them with a rash; 5 with the first alone (1 rash); 4 with the second alone (1); 5 with neither (1)."""
    rows = []
    for i in range(20):
        drugs = [first, second] if i < 6 else [first] if i < 11 else [second] if i < 15 else ["Z"]
        reaction = "RASH" if i in (0, 1, 2, 3, 6, 11, 15) else "FEVER"
        rows += [(f"r{i}", d, reaction) for d in drugs]
    return combinations.interaction_signals(silver(spark, [*rows, ("r0", first, "OFF LABEL USE"), ("r1", first, None)]))


def test_interactions_beyond_either_drug(spark):
    got = found(interactions(spark, "A", "B").drop("drug_1_name", "drug_2_name"))
    # Odds of a rash: 1/4 with A alone, 1/3 with B alone, 1/4 with neither.
    expected = 6 * (1 - 1 / (1 / 4 + 1 / 3 - 1 / 4 + 1))
    omega = math.log2(4.5 / (expected + 0.5))
    assert [r[:3] for r in got] == [("RASH", 6, 4)]
    assert got[0][3:6] == pytest.approx((expected, omega, omega - 1.96 / (math.log(2) * 2))) and got[0][6] is False
    assert found(interactions(spark, "B", "A").drop("drug_1_name", "drug_2_name")) == got


def test_an_interaction_without_comparable_reports_has_no_estimate(spark):
    rows = [(f"r{i}", d, "RASH") for i in range(6) for d in ("A", "B")]
    assert [r[3:] for r in found(combinations.interaction_signals(silver(spark, rows)))] == [(6, 6, None, None, None, None)]


def test_combination_risk_allows_for_the_patients(spark):
    old = {"patient_age_group": "60+", "serious": 1}
    # Half of the old patients' reports are with both drugs, and all of them are serious; those of the young aren't.
    rows = [(f"o{i}", d, "RASH", old) for i in range(20) for d in (("A", "B") if i < 10 else ("C",))]
    rows += [(f"y{i}", "C", "RASH") for i in range(20)] + [("o0", "A", "FEVER", {**old, "serious": 2})]
    got = found(combinations.combination_risk(silver(spark, rows)))
    # Report o0 holds both codes, so it isn't serious.
    assert got == [("A", "B", "60+", "Male", 10, 9, 0, 9.5, 0.0, 9.5 / 10.0, 1.0)]


def test_the_last_quarter_is_the_current_state(spark):
    r = random.Random(7)
    rows = [(f"r{i}", d, x, {"received_date": date(2025, r.randrange(i % 12, 12) + 1, 1), "is_suspect": r.choice((1, 1, 2))})
            for i in range(300) for d in r.sample("ABCD", 2) for x in r.sample(["RASH", "FEVER", "COUGH", "X-RAY ABNORMAL", None], 2)]
    table, monitored = silver(spark, rows), spark.createDataFrame([("A",), ("B",), ("B",)], "drug_name string")
    trend = periods.signal_trend(table, monitored)
    columns = [c for c in trend.columns if c not in ("quarter", "first_signal_quarter")]
    now = signals.disproportionality(table, monitored, NOW).select(*columns)
    assert now.count() > 3 and found(trend.filter("quarter = '2025-10-01'").select(*columns)) == found(now)
    # An earlier quarter is what the reports first received by its end give.
    early = table.groupBy("report_id").agg(F.min("received_date").alias("d")).filter("d < '2025-07-01'")
    then = signals.disproportionality(table.join(early, "report_id", "left_semi"), monitored, NOW).select(*columns)
    assert found(trend.filter("quarter = '2025-04-01'").select(*columns)) == found(then)


def test_first_signal_quarter_stays_on_all_rows(spark):
    at = lambda month: {"received_date": date(2025, month, 1)}
    rows = [(f"a{i}", "A", "RASH", at(5)) for i in range(10)] + [(f"b{i}", "B", "FEVER", at(2 if i < 80 else 8)) for i in range(100)]
    rows += [(f"c{i}", "A", "FEVER", at(2)) for i in range(5)] + [(f"d{i}", "B", "RASH", at(11)) for i in range(200)]
    got = periods.signal_trend(silver(spark, rows), spark.createDataFrame([("A",)], "drug_name string"), min_drug=5)
    rash = found(got.filter("reaction_name = 'RASH'"), "quarter", "reports_with_both", "signal_flag", "first_signal_quarter")
    second = date(2025, 4, 1)
    assert rash == [(second, 10, True, second), (date(2025, 7, 1), 10, True, second), (date(2025, 10, 1), 10, False, second)]


def test_periodic_report_counts_each_report_once(spark):
    old, late = {"received_date": date(2025, 12, 31)}, {"received_date": date(2026, 7, 1)}
    rows = [("1", "A", "RASH", {"serious": 1}), ("1", "A", "FEVER"), ("2", "A", None, {"is_fatal": 1}), ("3", "A", "RASH", old), ("3", "A", "FEVER"),
            ("4", "A", "RASH", late), ("5", "B", "RASH"), ("6", "A", "COUGH", {"is_suspect": 0}), ("6", "C", "COUGH"), ("7", "A", "OFF LABEL USE")]
    monitored = spark.createDataFrame([("A",), ("A",)], "drug_name string")
    got = periods.periodic_safety_report(silver(spark, rows), monitored, date(2026, 1, 1), date(2026, 6, 30))
    # Report 3 was received before the period, so both of its reactions count there; 2 and 7 tell of no reaction.
    assert {r[1]: r[2:] for r in map(tuple, got.collect())} == {
        None: (1, 2, 1, 1, 3, 1, False), "RASH": (1, 0, 0, 1, 1, 0, False), "FEVER": (1, 0, 0, 1, 1, 0, False)}
    assert {r.drug_name for r in got.collect()} == {"A"}
