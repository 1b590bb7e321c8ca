import pytest

from jobtrail.plans import activity as A
from tests.helpers import assert_same_rows, duck

CHECKED = [
    ("daily_active_users", A.DAILY_ACTIVE_USERS_DUCKDB),
    ("hourly_action_counts", A.HOURLY_ACTION_COUNTS_DUCKDB),
    ("user_activity_summary", A.USER_ACTIVITY_SUMMARY_DUCKDB),
    ("top_users", A.TOP_USERS_DUCKDB),
    ("suspected_bot_users", A.SUSPECTED_BOT_USERS_DUCKDB),
    ("job_funnel", A.JOB_FUNNEL_DUCKDB),
    ("action_counts_by_region", A.ACTION_COUNTS_BY_REGION_DUCKDB),
    ("top_jobs_per_region", A.TOP_JOBS_PER_REGION_DUCKDB),
    ("job_rank_in_region", A.JOB_RANK_IN_REGION_DUCKDB),
    ("actions_by_region_name", A.ACTIONS_BY_REGION_NAME_DUCKDB),
    ("school_activity", A.SCHOOL_ACTIVITY_DUCKDB),
    ("region_city_rollup", A.REGION_CITY_ROLLUP_DUCKDB),
    ("action_cube", A.ACTION_CUBE_DUCKDB),
    ("action_mix_pivot", A.ACTION_MIX_PIVOT_DUCKDB),
    ("rolling_7day_school_actions", A.ROLLING_7DAY_SCHOOL_ACTIONS_DUCKDB),
    ("cross_region_applications", A.CROSS_REGION_APPLICATIONS_DUCKDB),
    ("user_primary_school", A.USER_PRIMARY_SCHOOL_DUCKDB),
    ("retention_cohorts", A.RETENTION_COHORTS_DUCKDB),
    ("new_vs_returning_daily", A.NEW_VS_RETURNING_DAILY_DUCKDB),
    ("weekday_hour_heatmap", A.WEEKDAY_HOUR_HEATMAP_DUCKDB),
    ("late_arrivals", A.LATE_ARRIVALS_DUCKDB),
    ("user_sessions", A.USER_SESSIONS_DUCKDB),
    ("session_summary_by_day", A.SESSION_SUMMARY_BY_DAY_DUCKDB),
]


@pytest.mark.parametrize("name,sql", CHECKED, ids=[c[0] for c in CHECKED])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_report_matches_duckdb(spark, data_root, name, sql, which):
    import os

    d = os.path.join(data_root, which)
    df = getattr(A, f"run_{name}")(spark, d)
    assert_same_rows(df, duck(d), sql)
