"""Result tables and views on rows made up for the tests, with values worked out by hand."""

from datetime import date, datetime

from pyspark.sql import functions as F

from rxsignal.operators import ingest, insights, marts, quality, serving

NOW = datetime(2026, 7, 3)


def test_receive_window_includes_both_ends(spark):
    days = ["20260531", "20260601", "20260615", "20260630", "20260701", "202606", "20260631", None]
    reports = spark.createDataFrame([(str(i), d) for i, d in enumerate(days)], "safetyreportid string, receivedate string")
    kept = lambda *window: {tuple(r) for r in ingest.filter_receive_window(reports, *window).select("receivedate", "source_date").collect()}
    assert kept("20260601", "20260630") == {(d, "20260630") for d in days[1:4]}
    assert kept("20200101", "20200102", 2, date(2026, 7, 1)) == {("20260630", "20260701"), ("20260701", "20260701")}


def test_search_compares_whole_names(spark):
    report = '{"safetyreportid":"%s","patient":{"drug":[{"medicinalproduct":"%s"},{"medicinalproduct":"OTHER"}]}}'
    body = '{"results":[%s]}' % ",".join(report % x for x in [("1", "DRUGA"), ("1", "DRUGA"), ("2", "DrugA"), ("3", "DRUGA 5 MG")])
    pages = spark.createDataFrame([(1, "A", None, "20260101", NOW, body)],
                                  "page_id long, query_drug string, window_start string, window_end string, landed_at timestamp_ntz, body string")
    queries = spark.createDataFrame([("DrugA",), ("DRUGA",), ("NONE",)], "drug_name string")
    assert [tuple(r) for r in ingest.search_reports(pages, queries).collect()] == [("DRUGA", "1")]


def test_only_the_smallest_ids_are_kept(spark):
    found = spark.createDataFrame([("A", "10"), ("A", "9"), ("A", "2"), ("B", "1")], "query_drug string, safetyreportid string")
    assert {tuple(r) for r in ingest.cap_reports(found, 2).collect()} == {("A", "10"), ("A", "2"), ("B", "1")}


def test_shortlist_filters_after_its_pool(spark):
    rows = [("A", "R1", 9.0, 5.0, True), ("A", "R2", 1.5, 4.0, True), ("B", "R1", None, 3.0, True), ("B", "R2", 3.0, 2.0, True),
            ("C", "R1", 8.0, 1.0, True), ("C", "R2", 9.0, 9.0, False)]
    signals = spark.createDataFrame(rows, "drug_name string, reaction_name string, prr double, ror_lower_95 double, is_signal boolean")
    names = lambda **options: [(r.position, r.drug_name, r.reaction_name) for r in serving.signal_shortlist(signals, **options).orderBy("position").collect()]
    assert names(pool=4) == [(1, "B", "R2"), (2, "A", "R1")]
    assert names(pool=None) == [(1, "B", "R2"), (2, "C", "R1"), (3, "A", "R1")]


def test_risk_scores_are_mean_ranks(spark):
    profile = spark.createDataFrame([("LOW", 9, 1.0, 1.0, 1.0), ("MID", 9, 2.0, 2.0, 2.0), ("HIGH", 9, 3.0, 3.0, 3.0)],
                                    "drug_name string, total_reports long, serious_rate_pct double, fatal_rate_pct double, life_threatening_rate_pct double")
    signals = spark.createDataFrame([("HIGH", 4.0, True), ("HIGH", 2.0, True), ("MID", 9.0, False)], "drug_name string, ror_lower_95 double, is_signal boolean")
    found = {r.drug_name: (r.signal_count, r.max_ror_lower_95, r.risk_score, r.risk_tier) for r in insights.drug_risk_scores(profile, signals).collect()}
    # MID ranks halfway in the three rates and last, as LOW does, in both signal figures.
    assert found == {"LOW": (0, 0.0, 0.0, "low"), "MID": (0, 0.0, 30.0, "low"), "HIGH": (2, 4.0, 100.0, "high")}


def test_pairs_and_their_margins(spark):
    rows = [(str(i), d, "RASH" if i < 4 else "FEVER", 1 if i < 2 else 2, 0) for i in range(6) for d in ("A", "B")]
    rows += [("6", "A", None, 1, 1), ("7", "A", "RASH", 1, 1), ("7", "C", "RASH", 1, 1), ("0", "A", "COUGH", 1, 0)]
    silver = spark.createDataFrame(rows, "report_id string, drug_name string, reaction_name string, serious int, is_fatal int")
    pairs = marts.polypharmacy_signals(silver, NOW)
    assert [tuple(r)[:5] for r in pairs.collect()] == [("A", "B", 6, 33.33, 0.0)]
    found = insights.pair_margins(silver, pairs, marts.pairs_from_sets(marts.report_drug_sets(silver))).collect()
    # Of the 8 reports with A or B, 6 have both; 4 of these have a rash, 2 a fever and 1 a cough.
    assert [tuple(r) for r in found] == [("A", "B", 6, 8, 6, 75.0, 2, 0, "RASH", 4, 3)]


def test_broken_rows_are_counted_by_check(spark):
    names = sorted({c for t, c in quality.NOT_NULL_CHECKS if t == "silver"} | set(quality.ACCEPTED_VALUES) | {"drug_name", "patient_age"})
    fine = {c: quality.ACCEPTED_VALUES.get(c, ("X",))[0] for c in names} | {"patient_age": "40"}
    odd = next(iter(quality.ACCEPTED_VALUES))
    rows = [fine, fine | {"drug_name": "81"}, fine | {"drug_name": None}, fine | {"patient_age": "151"}, fine | {"patient_age": None}, fine | {odd: "odd"}]
    silver = spark.createDataFrame([tuple(r[c] for c in names) for r in rows], ", ".join(f"`{c}` string" for c in names))
    silver = silver.withColumn("patient_age", F.col("patient_age").cast("double"))
    found = {r.check_name: r.failures for r in quality.row_failures(silver, quality.row_checks()["silver"]).collect() if r.failures}
    expected = {"drug_names:silver:drug_name": 2, "expression:silver:1": 1, f"accepted_values:silver:{odd}": 1}
    if ("silver", "drug_name") in quality.NOT_NULL_CHECKS:
        expected["not_null:silver:drug_name"] = 1
    assert found == expected


def test_tables_with_the_same_event_keys_are_not_joined(spark):
    table = lambda *keys: spark.createDataFrame([(f"f{i}", k) for i, k in enumerate(keys)], "fact_id string, event_id string")
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    silver = table("a", "b", "b", None)
    same = quality.relationship_violations(table("b", None, "a", "b"), silver)
    assert same.count() == 0 and "Join" not in plan(same)
    for facts, missing in ((table("a", "a", "b"), []), (table("a", "b", "c"), ["c"]), (table("c", "c", "a", None), ["c", "c"])):
        assert [r.event_id for r in quality.relationship_violations(facts, silver).collect()] == missing


def test_repeated_keys_are_counted_by_short_hashes_first(spark, monkeypatch):
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), ("b", 1), ("b", None), ("b", None)], "x string, y int")
    found = lambda *keys: sorted(tuple(r) for r in quality.repeated_keys(rows.filter("y is not null"), *keys).collect())
    for bits, most in ((quality.UNUSED_BITS, quality.BROADCAST_KEYS), (63, quality.BROADCAST_KEYS), (63, 0)):  # 63: nearly all share a hash
        monkeypatch.setattr(quality, "UNUSED_BITS", bits)
        monkeypatch.setattr(quality, "BROADCAST_KEYS", most)
        assert found("x") == [("a", 3)] and found("x", "y") == [("a", 1, 2)]
