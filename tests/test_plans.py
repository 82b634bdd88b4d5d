"""Plan shape: no Python UDFs, no cartesian products, filters reach the scan, and no broadcast of big sides."""

import os
import re

import pytest

from rxsignal.plans import jobs

JOBS = ["build_silver", "disproportionality", "contingency_table", "drug_safety_profile", "patient_demographics",
        "reaction_frequency", "polypharmacy_signals", "drug_pairs", "pair_margins", "data_quality_metrics",
        "flatten_reports", "validate_rows", "search_reports", "reporting_anomalies", "run_data_tests"]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_python_or_cartesian(spark, data_root, name):
    plan = plan_text(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} plan contains {bad}"


def test_eligibility_filter_reaches_scan(spark, data_root):
    from rxsignal.operators.silver import filter_eligible
    from rxsignal.plans.workspace import Workspace

    ws = Workspace(spark, os.path.join(data_root, "sf0.001"))
    plan = plan_text(filter_eligible(ws.bronze(), ws.settings.as_of).select("safetyreportid"))
    assert "PushedFilters: [IsNotNull(received_date), GreaterThanOrEqual(received_date,20230701)" in plan
    assert "ReadSchema: struct<safetyreportid:string,drug_name:string,received_date:string>" in plan


def test_only_the_tasks_that_keep_latest_rows_sort_them(spark, data_root):
    """Sorting before rows are dealt out would take memory for a whole file's rows, which grows with the file."""
    plan = plan_text(jobs.dedup_latest(spark, os.path.join(data_root, "sf0.001")))
    above, exchange, below = plan.partition("Exchange hashpartitioning(safetyreportid")
    assert "Sort" in above and exchange and "Sort" not in below and "Exchange" not in below


def test_rows_are_dealt_out_with_alike_columns_first(spark, data_root):
    """What a report's rows share lies in one stretch, so that it compresses; the result keeps its columns' order."""
    from rxsignal.sources.schemas import BRONZE_COLUMNS

    latest = jobs.dedup_latest(spark, os.path.join(data_root, "sf0.001"))
    below = plan_text(latest).partition("Exchange hashpartitioning(safetyreportid")[2]
    dealt = re.findall(r"(\w+)#", re.search(r"Project \[(.*?)\]", below)[1])
    assert dealt.index("source_date") < dealt.index("drug_characterization")
    assert latest.columns == BRONZE_COLUMNS


def test_checks_build_only_the_tables_they_read(spark, data_root, monkeypatch):
    from rxsignal.plans.workspace import Workspace

    built, gold = [], Workspace.gold
    monkeypatch.setattr(Workspace, "gold", lambda ws, name: built.append(name) or gold(ws, name))
    assert jobs.check_expression(spark, os.path.join(data_root, "sf0.001")).count() == 10
    assert sorted(built) == ["disproportionality", "drug_safety_profile", "reaction_frequency"]


def test_anomalies_shuffle_reports_once(spark, data_root):
    plan = plan_text(jobs.reporting_anomalies(spark, os.path.join(data_root, "sf0.001")))
    assert len(re.findall(r"Exchange hashpartitioning\([^\n]*report_id", plan)) == 1


def test_matching_reports_are_worked_out_once(spark, data_root):
    from rxsignal.operators.cases import matching_reports

    plan = plan_text(matching_reports(jobs.build_silver(spark, os.path.join(data_root, "sf0.001"))))
    assert plan.count("Exchange hashpartitioning") == 2 and "Join" not in plan


def test_streamed_rows_store_no_column_twice(spark, data_root):
    from rxsignal.plans.workspace import Workspace
    from rxsignal.streaming import streams

    ws = Workspace(spark, os.path.join(data_root, "sf0.001"))
    rows = streams.ranked_silver(ws.bronze(), ws.synonyms(), ws.settings.as_of, ws.settings.now)
    assert not set(rows.schema[streams.RANK].dataType.names) & set(streams.KEPT)
    assert rows.select(*streams.NEWEST).columns[:4] == ["loaded_at", "drug_pos", "reaction_pos", "source_drug"]


def test_results_do_not_depend_on_partitioning(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        from rxsignal.operators.signals import contingency_table
        from rxsignal.plans.workspace import Workspace
        ws = Workspace(spark, folder)
        a = sorted(tuple(r) for r in contingency_table(ws.silver(), ws.monitored()).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    b = sorted(tuple(r) for r in jobs.contingency_table(spark, folder).collect())
    assert a == b
