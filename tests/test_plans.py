"""Plan shape: pushed filters, pruned columns, no Python rows, no products."""

from __future__ import annotations

import contextlib
import io

from tracewise.plans import runs


def _plan(df, mode: str = "formatted") -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode=mode)
    return buffer.getvalue()


def test_extract_plan_pushes_filters_and_has_no_python_or_products(spark, small_dir):
    plan = _plan(runs.cohort_extract(spark, small_dir))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "PushedFilters: [In(group_id, [123,141])" in plan
    assert "EqualTo(source_type,MANUAL)" in plan
    assert "ReadSchema: struct<patient_id:bigint,postcode:string,source_type:string," in plan


def test_top_one_per_patient_is_limited_before_the_shuffle(spark, small_dir):
    plan = _plan(runs.latest_hospital(spark, small_dir))
    assert plan.count("WindowGroupLimit") >= 2


def test_reconciliation_has_no_python_and_no_products(spark, small_dir):
    for df in (runs.all_findings(spark, small_dir), runs.response_file_stats(spark, small_dir),
               runs.death_date_changes(spark, small_dir)):
        plan = _plan(df)
        assert "Python" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_each_reply_line_is_split_once(spark, small_dir):
    optimised = runs.reconcile(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert optimised.count("regexp_extract_all(") == 1
