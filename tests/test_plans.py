"""Plan properties: no Python evaluation, single scans, pushed-down columns."""

import pytest

from jobtrail.plans import activity, labelled, scoring

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("run", [
    
    activity.run_daily_active_users, activity.run_user_sessions, activity.run_top_jobs_per_region,
    activity.run_action_cube, labelled.run_feature_profile, labelled.run_labelled_vectors,
    scoring.run_fixed_model_threshold_report, scoring.run_fixed_model_auc,
])
def test_no_python_in_plans(spark, sf0001, run):
    plan = _plan(run(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_threshold_report_reads_its_input_once(spark, sf0001):
    plan = _plan(scoring.run_fixed_model_threshold_report(spark, sf0001))
    assert plan.count("FileScan parquet") == 1 and plan.count("HashAggregate") <= 2


def test_log_scan_reads_only_the_line_text(spark, sf0001):
    df = activity.run_daily_active_users(spark, sf0001)
    plan = _plan(df)
    assert "ReadSchema: struct<value:string>" in plan or "ReadSchema: struct<value:string,arrival_time" in plan


def test_top_k_limits_before_the_shuffle(spark, sf0001):
    plan = _plan(activity.run_top_jobs_per_region(spark, sf0001))
    assert "WindowGroupLimit" in plan and "Partial" in plan
