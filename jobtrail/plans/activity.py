"""Activity reports over the usable action log.

Every report starts from ``usable_actions``: well-formed group-0 lines, each
distinct text once. Aggregations are grouped and combined map-side, so a hot
user, job or school adds rows to a partial aggregate, never a whole group to
one task. Dimensions are joined after the fact table has been reduced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtrail.operators.ranking import dense_rank_by_value, top_k_per_group
from jobtrail.operators.sessions import sessionize
from jobtrail.plans.actions import usable_actions
from jobtrail.plans.dimensions import current_job_regions, school_regions
from jobtrail.sources.tables import Tables

# Action names of the job board, in the order the mix report lists them.
KNOWN_ACTIONS = ["view", "click", "search", "favorite", "apply", "share"]

SESSION_GAP_SECONDS = 30 * 60


def hour_start(ts: Column) -> Column:
    """Start of the UTC hour of a timestamp, independent of the session zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def _count() -> Column:
    return F.count(F.lit(1))


def _usable(spark, tables_dir: str) -> DataFrame:
    return usable_actions(Tables(spark, tables_dir).action_lines())


def with_job_region(usable: DataFrame, job_lines: DataFrame) -> DataFrame:
    """Add region_id of each line's current job (NULL when unknown)."""
    return usable.join(current_job_regions(job_lines), "job_id", "left")


def with_school_region(usable: DataFrame, schools: DataFrame) -> DataFrame:
    """Add region_code, city_code and name of each line's current school."""
    return usable.join(school_regions(schools), "school_id", "left")


def daily_active_users(u: DataFrame) -> DataFrame:
    """Distinct users and lines per UTC event date."""
    return u.groupBy("event_date").agg(F.count_distinct("user_id").alias("users"), _count().alias("actions"))


def hourly_action_counts(u: DataFrame) -> DataFrame:
    """Lines and distinct users per UTC event hour and action: the basic traffic series."""
    return u.groupBy(hour_start(F.col("event_time")).alias("event_hour"), "action").agg(
        _count().alias("actions"), F.count_distinct("user_id").alias("users")
    )


def user_activity_summary(u: DataFrame) -> DataFrame:
    """Per user: lines, views, clicks, applies, distinct jobs and schools, active span and days."""
    a = F.col("action")
    return u.groupBy("user_id").agg(
        _count().alias("actions"),
        F.count_if(a == "view").alias("views"),
        F.count_if(a == "click").alias("clicks"),
        F.count_if(a == "apply").alias("applies"),
        F.count_distinct("job_id").alias("jobs"),
        F.count_distinct("school_id").alias("schools"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
        F.count_distinct("event_date").alias("active_days"),
    )


def top_users(u: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` users with most lines (ties by user id) and their share of all lines.

    The total is a scalar subquery; ordering and limit plan as a per-partition
    top-n merged on one task, which only ever sees ``n`` rows per partition.
    """
    total = u.select(_count()).scalar()
    per_user = u.groupBy("user_id").agg(_count().alias("actions"))
    top = per_user.orderBy(F.col("actions").desc(), F.col("user_id").asc()).limit(n)
    ranked = top_k_per_group(
        top.withColumn("_all", F.lit(1)), ["_all"], [F.col("actions").desc(), F.col("user_id").asc()], n
    )
    return ranked.select(
        F.col("rank").cast("int").alias("rank"), "user_id", "actions",
        (F.col("actions") / total).alias("share"),
    )


def suspected_bot_users(u: DataFrame, max_per_hour: int = 500) -> DataFrame:
    """Users with at least one clock hour above ``max_per_hour`` lines, with their peak hour.

    Counts per (user, hour) are combined map-side; the peak is the hour with
    most lines, the earliest on ties.
    """
    per_hour = u.groupBy("user_id", hour_start(F.col("event_time")).alias("hour")).agg(_count().alias("n"))
    peak = F.max(F.struct(F.col("n"), (-F.unix_seconds("hour")).alias("neg")))
    per_user = per_hour.groupBy("user_id").agg(
        F.count_if(F.col("n") > max_per_hour).alias("busy_hours"),
        peak.alias("_peak"),
        F.sum("n").alias("actions"),
    )
    return per_user.where(F.col("busy_hours") > 0).select(
        "user_id", "busy_hours",
        F.timestamp_seconds(-F.col("_peak.neg")).alias("peak_hour"),
        F.col("_peak.n").alias("peak_actions"),
        F.col("actions").cast("bigint").alias("actions"),
    )


def job_funnel(u: DataFrame) -> DataFrame:
    """Per job: views, clicks, favorites and applies, distinct applicants and applies per view."""
    a = F.col("action")
    agg = u.groupBy("job_id").agg(
        F.count_if(a == "view").alias("views"),
        F.count_if(a == "click").alias("clicks"),
        F.count_if(a == "favorite").alias("favorites"),
        F.count_if(a == "apply").alias("applies"),
        F.count_distinct(F.when(a == "apply", F.col("user_id"))).alias("appliers"),
    )
    return agg.withColumn("apply_rate", F.try_divide(F.col("applies").cast("double"), F.col("views")))


def action_counts_by_region(u: DataFrame, job_lines: DataFrame) -> DataFrame:
    """Lines and distinct users per (job region, action).

    The log is first reduced to (job, action, user) with line counts; only
    that reduced table meets the job dimension, so a hot job or user never
    sends its raw lines through the join.
    """
    triples = u.groupBy("job_id", "action", "user_id").agg(_count().alias("n"))
    return with_job_region(triples, job_lines).groupBy("region_id", "action").agg(
        F.sum("n").cast("bigint").alias("actions"), F.count_distinct("user_id").alias("users")
    )


def _job_users(u: DataFrame, job_lines: DataFrame, name: str) -> DataFrame:
    """Distinct users per job, then the job's current region (jobs without one left out)."""
    per_job = u.groupBy("job_id").agg(F.count_distinct("user_id").alias(name))
    regions = current_job_regions(job_lines).where(F.col("region_id").isNotNull())
    return per_job.join(regions, "job_id", "inner")


def top_jobs_per_region(u: DataFrame, job_lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` jobs with most distinct applicants per job region."""
    per_job = _job_users(u.where(F.col("action") == "apply"), job_lines, "applicants")
    top = top_k_per_group(per_job, ["region_id"], [F.col("applicants").desc(), F.col("job_id").asc()], k)
    return top.select("region_id", F.col("rank").cast("int").alias("rank"), "job_id", "applicants")


def job_rank_in_region(u: DataFrame, job_lines: DataFrame) -> DataFrame:
    """Dense rank of every job in its region by distinct users reached."""
    ranked = dense_rank_by_value(_job_users(u, job_lines, "users"), ["region_id"], "users")
    return ranked.select("region_id", "job_id", "users", F.col("dense_rank").cast("int").alias("dense_rank"))


def actions_by_region_name(u: DataFrame, schools: DataFrame, region_codes: DataFrame) -> DataFrame:
    """Lines, distinct users and schools per school region, for every region of the map."""
    pairs = u.groupBy("school_id", "user_id").agg(_count().alias("n"))
    lines = with_school_region(pairs, schools).where(F.col("region_code").isNotNull())
    per_region = lines.groupBy("region_code").agg(
        F.sum("n").cast("bigint").alias("actions"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("school_id").alias("schools"),
    )
    regions = region_codes.select("region_code", "region_name", "province")
    out = regions.join(per_region, "region_code", "left")
    return out.select(
        "region_code", "region_name", "province",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["actions", "users", "schools"]],
    )


def school_activity(u: DataFrame, schools: DataFrame) -> DataFrame:
    """Per school id of the log: volume, reach, applies, active span and current name."""
    per_school = u.groupBy("school_id").agg(
        _count().alias("actions"),
        F.count_distinct("user_id").alias("users"),
        F.count_if(F.col("action") == "apply").alias("applies"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )
    names = school_regions(schools).select("school_id", "name")
    return per_school.join(names, "school_id", "left").select(
        "school_id", "name", "actions", "users", "applies", "first_event", "last_event"
    )


def region_city_rollup(u: DataFrame, schools: DataFrame) -> DataFrame:
    """Lines and distinct users by (region, city), by region, and in total."""
    pairs = u.groupBy("school_id", "user_id").agg(_count().alias("n"))
    lines = with_school_region(pairs, schools)
    rolled = lines.rollup("region_code", "city_code").agg(
        F.grouping_id().alias("_gid"), F.sum("n").cast("bigint").alias("actions"),
        F.count_distinct("user_id").alias("users"),
    )
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2)
    return rolled.select("region_code", "city_code", level.cast("int").alias("level"), "actions", "users")


def action_cube(u: DataFrame, job_lines: DataFrame) -> DataFrame:
    """Lines over every combination of action and job region, with subtotals."""
    per_job = u.groupBy("job_id", "action").agg(_count().alias("n"))
    lines = with_job_region(per_job, job_lines)
    cubed = lines.cube("action", "region_id").agg(
        (F.grouping("action") == 1).alias("all_actions"),
        (F.grouping("region_id") == 1).alias("all_regions"),
        F.sum("n").cast("bigint").alias("actions"),
    )
    return cubed.select("action", "region_id", "all_actions", "all_regions", "actions")


def action_mix_pivot(u: DataFrame) -> DataFrame:
    """One row per day with a line count for each known action, others and the total."""
    a = F.col("action")
    return u.groupBy("event_date").agg(
        *[F.count_if(a == name).alias(name) for name in KNOWN_ACTIONS],
        F.count_if(~a.isin(KNOWN_ACTIONS)).alias("other"),
        _count().alias("total"),
    )


def rolling_7day_school_actions(u: DataFrame) -> DataFrame:
    """Daily lines per school and the sum over that day and the six before it.

    The window runs over one school's days (one row per active day), so its
    size is bounded by the calendar, not by the school's traffic.
    """
    from pyspark.sql import Window

    daily = u.groupBy("school_id", "event_date").agg(_count().alias("actions"))
    day = F.unix_date("event_date")
    w = Window.partitionBy("school_id").orderBy(day).rangeBetween(-6, 0)
    return daily.withColumn("actions_7d", F.sum("actions").over(w).cast("bigint"))


def cross_region_applications(
    u: DataFrame, job_lines: DataFrame, schools: DataFrame, region_codes: DataFrame
) -> DataFrame:
    """Applies per school region and how many go to jobs of another region.

    Apply lines are reduced to (job, school) counts before meeting the two
    dimensions; lines with either region unknown are left out.
    """
    applies = u.where(F.col("action") == "apply").groupBy("job_id", "school_id").agg(_count().alias("n"))
    codes = region_codes.select(F.col("region_id"), F.col("region_code").alias("job_region_code"))
    jobs = current_job_regions(job_lines).join(codes, "region_id", "inner").select("job_id", "job_region_code")
    lines = applies.join(jobs, "job_id", "inner").join(school_regions(schools), "school_id", "inner")
    lines = lines.where(F.col("region_code").isNotNull())
    return lines.groupBy("region_code").agg(
        F.sum("n").cast("bigint").alias("applies"),
        F.sum(F.when(F.col("job_region_code") != F.col("region_code"), F.col("n")).otherwise(0))
        .cast("bigint").alias("cross_region"),
    )


def user_primary_school(u: DataFrame) -> DataFrame:
    """Each user's school with most lines (smallest id on ties) and its share of the user's lines."""
    per_pair = u.groupBy("user_id", "school_id").agg(_count().alias("lines"))
    best = per_pair.groupBy("user_id").agg(
        F.max(F.struct(F.col("lines"), (-F.col("school_id")).alias("neg"))).alias("_b"),
        F.sum("lines").alias("_all"),
    )
    return best.select(
        "user_id", (-F.col("_b.neg")).alias("school_id"), F.col("_b.lines").alias("lines"),
        (F.col("_b.lines") / F.col("_all")).alias("share"),
    )


def _user_days(u: DataFrame) -> DataFrame:
    """Each user's active days with the first of them, from one scan of the log."""
    days = u.select("user_id", "event_date").distinct()
    return days.withColumn("first_date", F.min("event_date").over(Window.partitionBy("user_id")))


def retention_cohorts(u: DataFrame) -> DataFrame:
    """Users per first-active date and how many are active one and seven days later."""
    d = F.col("event_date")
    c = F.col("first_date")
    return _user_days(u).groupBy(c.alias("cohort_date")).agg(
        F.count_if(d == c).alias("users"),
        F.count_if(d == F.date_add(c, 1)).alias("day1"),
        F.count_if(d == F.date_add(c, 7)).alias("day7"),
    )


def new_vs_returning_daily(u: DataFrame) -> DataFrame:
    """Per day: active users seen for the first time and users seen before."""
    return _user_days(u).groupBy("event_date").agg(
        F.count_if(F.col("event_date") == F.col("first_date")).alias("new_users"),
        F.count_if(F.col("event_date") > F.col("first_date")).alias("returning_users"),
    )


def weekday_hour_heatmap(u: DataFrame) -> DataFrame:
    """Lines and distinct users by UTC weekday (1 Monday .. 7 Sunday) and hour of day."""
    weekday = (F.weekday("event_date") + 1).cast("int")
    hour = F.floor(F.pmod(F.unix_seconds("event_time"), F.lit(86400)) / 3600).cast("int")
    return u.groupBy(weekday.alias("weekday"), hour.alias("hour")).agg(
        _count().alias("actions"), F.count_distinct("user_id").alias("users")
    )


def late_arrivals(u: DataFrame) -> DataFrame:
    """Per event hour: lines, and lines landing more than 1, 6 and 24 hours after their event time."""
    late = F.unix_seconds("arrival_time") - F.unix_seconds("event_time")
    return u.groupBy(hour_start(F.col("event_time")).alias("event_hour")).agg(
        _count().alias("lines"),
        F.count_if(late > 3600).alias("late_1h"),
        F.count_if(late > 6 * 3600).alias("late_6h"),
        F.count_if(late > 24 * 3600).alias("late_24h"),
    )


def approx_distinct_users_by_region(u: DataFrame, job_lines: DataFrame, lg_k: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct users per job region.

    One sketch per job is built map-side (a few KB however many lines the job
    has), the sketches meet the job dimension, and the region's sketches are
    merged. lg_k = 14 gives about 0.8% relative standard error.
    """
    sketches = u.groupBy("job_id").agg(F.hll_sketch_agg("user_id", lg_k).alias("_hll"))
    merged = with_job_region(sketches, job_lines).groupBy("region_id").agg(F.hll_union_agg("_hll").alias("_hll"))
    return merged.select("region_id", F.hll_sketch_estimate("_hll").cast("double").alias("users_estimate"))


def approx_daily_active_users(u: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per day; sketches merge map-side."""
    return u.groupBy("event_date").agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("users_estimate"))


def approx_heavy_users(u: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Users holding at least ``min_share`` of the lines, with their line counts.

    Per-user counts are combined map-side; the memory of each task is bounded
    by the distinct users of its partition and spills beyond that. The share
    is taken against the total as a scalar subquery, which reuses the same
    shuffle. Counts are exact, which meets any estimate bound.
    """
    per_user = u.groupBy("user_id").agg(_count().alias("n"))
    total = per_user.select(F.sum("n")).scalar()
    return per_user.where(F.col("n") >= F.lit(min_share) * total).select(
        "user_id", F.col("n").cast("double").alias("actions_estimate")
    )


def approx_actions_per_user_quantiles(
    u: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999), accuracy: int = 10_000
) -> DataFrame:
    """Quantiles of lines per user from a mergeable sketch (rank error 1/accuracy)."""
    per_user = u.groupBy("user_id").agg(_count().alias("n"))
    qs = per_user.agg(F.percentile_approx("n", list(quantiles), accuracy).alias("v"))
    return qs.select(
        F.posexplode("v").alias("i", "value")
    ).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in quantiles]), F.col("i") + 1).alias("quantile"),
        F.col("value").cast("double").alias("value"),
    )


def sample_actions_by_action(u: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Keep each usable line independently with probability ``fraction``.

    The draw is a seeded hash of the line text, so each action type is sampled
    at the same rate and the sample does not depend on partitioning or retries.
    """
    scale = 1 << 53
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("value")), F.lit(scale)) / F.lit(float(scale))
    return u.where(draw < fraction).select("value", "action", "user_id", "event_time")


def user_sessions(u: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions of each user's lines, split where the gap exceeds ``gap_seconds``."""
    s = sessionize(u.select("user_id", "event_time", "action", "job_id"), "user_id", "event_time", gap_seconds)
    return s.groupBy("user_id", "session_start").agg(
        F.max("event_time").alias("session_end"),
        _count().alias("actions"),
        F.count_if(F.col("action") == "apply").alias("applies"),
        F.count_distinct("job_id").alias("jobs"),
    )


def session_summary_by_day(u: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Per UTC date of a session's first line: sessions, users, mean lines and length, apply sessions."""
    sessions = user_sessions(u, gap_seconds)
    seconds = F.unix_seconds("session_end") - F.unix_seconds("session_start")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("session_start") / 86400).cast("int"))
    return sessions.groupBy(day.alias("session_date")).agg(
        _count().alias("sessions"),
        F.count_distinct("user_id").alias("users"),
        F.avg("actions").alias("avg_actions"),
        F.avg(seconds).alias("avg_seconds"),
        F.count_if(F.col("applies") > 0).alias("apply_sessions"),
    )


# Runners taking (spark, tables_dir) -------------------------------------------


def run_daily_active_users(spark, d):
    return daily_active_users(_usable(spark, d))


def run_hourly_action_counts(spark, d):
    return hourly_action_counts(_usable(spark, d))


def run_user_activity_summary(spark, d):
    return user_activity_summary(_usable(spark, d))


def run_top_users(spark, d):
    return top_users(_usable(spark, d))


def run_suspected_bot_users(spark, d):
    return suspected_bot_users(_usable(spark, d))


def run_job_funnel(spark, d):
    return job_funnel(_usable(spark, d))


def run_action_counts_by_region(spark, d):
    return action_counts_by_region(_usable(spark, d), Tables(spark, d).job_lines())


def run_top_jobs_per_region(spark, d):
    return top_jobs_per_region(_usable(spark, d), Tables(spark, d).job_lines())


def run_job_rank_in_region(spark, d):
    return job_rank_in_region(_usable(spark, d), Tables(spark, d).job_lines())


def run_actions_by_region_name(spark, d):
    t = Tables(spark, d)
    return actions_by_region_name(_usable(spark, d), t.schools(), t.region_codes())


def run_school_activity(spark, d):
    return school_activity(_usable(spark, d), Tables(spark, d).schools())


def run_region_city_rollup(spark, d):
    return region_city_rollup(_usable(spark, d), Tables(spark, d).schools())


def run_action_cube(spark, d):
    return action_cube(_usable(spark, d), Tables(spark, d).job_lines())


def run_action_mix_pivot(spark, d):
    return action_mix_pivot(_usable(spark, d))


def run_rolling_7day_school_actions(spark, d):
    return rolling_7day_school_actions(_usable(spark, d))


def run_cross_region_applications(spark, d):
    t = Tables(spark, d)
    return cross_region_applications(_usable(spark, d), t.job_lines(), t.schools(), t.region_codes())


def run_user_primary_school(spark, d):
    return user_primary_school(_usable(spark, d))


def run_retention_cohorts(spark, d):
    return retention_cohorts(_usable(spark, d))


def run_new_vs_returning_daily(spark, d):
    return new_vs_returning_daily(_usable(spark, d))


def run_weekday_hour_heatmap(spark, d):
    return weekday_hour_heatmap(_usable(spark, d))


def run_late_arrivals(spark, d):
    return late_arrivals(_usable(spark, d))


def run_approx_distinct_users_by_region(spark, d):
    return approx_distinct_users_by_region(_usable(spark, d), Tables(spark, d).job_lines())


def run_approx_daily_active_users(spark, d):
    return approx_daily_active_users(_usable(spark, d))


def run_approx_heavy_users(spark, d):
    return approx_heavy_users(_usable(spark, d))


def run_approx_actions_per_user_quantiles(spark, d):
    return approx_actions_per_user_quantiles(_usable(spark, d))


def run_sample_actions_by_action(spark, d):
    return sample_actions_by_action(_usable(spark, d))


def run_user_sessions(spark, d):
    return user_sessions(_usable(spark, d))


def run_session_summary_by_day(spark, d):
    return session_summary_by_day(_usable(spark, d))


# DuckDB statements of the reports, each extending the usable-lines
# expressions; used to check the Spark plans on the same tables.
def _duck(body: str) -> str:
    from jobtrail.plans.actions import USABLE_ACTIONS_DUCKDB_CTE

    return USABLE_ACTIONS_DUCKDB_CTE + body


DAILY_ACTIVE_USERS_DUCKDB = _duck(
    "SELECT event_date, count(DISTINCT user_id) AS users, count(*) AS actions FROM usable GROUP BY 1"
)
HOURLY_ACTION_COUNTS_DUCKDB = _duck(
    "SELECT date_trunc('hour', event_time) AS event_hour, action, count(*) AS actions,"
    " count(DISTINCT user_id) AS users FROM usable GROUP BY 1, 2"
)
USER_ACTIVITY_SUMMARY_DUCKDB = _duck(
    "SELECT user_id, count(*) AS actions, count(*) FILTER (WHERE action = 'view') AS views,"
    " count(*) FILTER (WHERE action = 'click') AS clicks, count(*) FILTER (WHERE action = 'apply') AS applies,"
    " count(DISTINCT job_id) AS jobs, count(DISTINCT school_id) AS schools, min(event_time) AS first_event,"
    " max(event_time) AS last_event, count(DISTINCT event_date) AS active_days FROM usable GROUP BY 1"
)
TOP_USERS_DUCKDB = _duck(
    "SELECT CAST(row_number() OVER (ORDER BY actions DESC, user_id) AS INTEGER) AS rank, user_id, actions,"
    " actions / (SELECT count(*) FROM usable) AS share"
    " FROM (SELECT user_id, count(*) AS actions FROM usable GROUP BY 1) ORDER BY actions DESC, user_id LIMIT 100"
)
SUSPECTED_BOT_USERS_DUCKDB = _duck(
    "SELECT user_id, count(*) FILTER (WHERE n > 500) AS busy_hours, arg_max(hour, (n, -epoch(hour))) AS peak_hour,"
    " max(n) AS peak_actions, CAST(sum(n) AS BIGINT) AS actions"
    " FROM (SELECT user_id, date_trunc('hour', event_time) AS hour, count(*) AS n FROM usable GROUP BY 1, 2)"
    " GROUP BY 1 HAVING count(*) FILTER (WHERE n > 500) > 0"
)
JOB_FUNNEL_DUCKDB = _duck(
    "SELECT job_id, count(*) FILTER (WHERE action = 'view') AS views, count(*) FILTER (WHERE action = 'click') AS clicks,"
    " count(*) FILTER (WHERE action = 'favorite') AS favorites, count(*) FILTER (WHERE action = 'apply') AS applies,"
    " count(DISTINCT user_id) FILTER (WHERE action = 'apply') AS appliers,"
    " CAST(count(*) FILTER (WHERE action = 'apply') AS DOUBLE)"
    "   / nullif(count(*) FILTER (WHERE action = 'view'), 0) AS apply_rate FROM usable GROUP BY 1"
)
ACTION_COUNTS_BY_REGION_DUCKDB = _duck(
    "SELECT j.region_id, u.action, count(*) AS actions, count(DISTINCT u.user_id) AS users"
    " FROM usable u LEFT JOIN current_job j USING (job_id) GROUP BY 1, 2"
)
TOP_JOBS_PER_REGION_DUCKDB = _duck(
    "SELECT region_id, CAST(rank AS INTEGER) AS rank, job_id, applicants FROM ("
    " SELECT region_id, job_id, applicants,"
    "  row_number() OVER (PARTITION BY region_id ORDER BY applicants DESC, job_id) AS rank FROM ("
    "  SELECT j.region_id, u.job_id, count(DISTINCT u.user_id) AS applicants FROM usable u"
    "  JOIN current_job j USING (job_id) WHERE u.action = 'apply' AND j.region_id IS NOT NULL GROUP BY 1, 2))"
    " WHERE rank <= 10"
)
JOB_RANK_IN_REGION_DUCKDB = _duck(
    "SELECT region_id, job_id, users,"
    " CAST(dense_rank() OVER (PARTITION BY region_id ORDER BY users DESC) AS INTEGER) AS dense_rank FROM ("
    " SELECT j.region_id, u.job_id, count(DISTINCT u.user_id) AS users FROM usable u"
    " JOIN current_job j USING (job_id) WHERE j.region_id IS NOT NULL GROUP BY 1, 2)"
)
ACTIONS_BY_REGION_NAME_DUCKDB = _duck(
    "SELECT r.region_code, r.region_name, r.province, coalesce(a.actions, 0) AS actions,"
    " coalesce(a.users, 0) AS users, coalesce(a.schools, 0) AS schools FROM region_codes r LEFT JOIN ("
    " SELECT s.region_code, count(*) AS actions, count(DISTINCT u.user_id) AS users,"
    " count(DISTINCT u.school_id) AS schools FROM usable u JOIN current_school s USING (school_id)"
    " WHERE s.region_code IS NOT NULL GROUP BY 1) a USING (region_code)"
)
SCHOOL_ACTIVITY_DUCKDB = _duck(
    "SELECT u.school_id, s.name, count(*) AS actions, count(DISTINCT u.user_id) AS users,"
    " count(*) FILTER (WHERE u.action = 'apply') AS applies, min(u.event_time) AS first_event,"
    " max(u.event_time) AS last_event FROM usable u LEFT JOIN current_school s USING (school_id) GROUP BY 1, 2"
)
REGION_CITY_ROLLUP_DUCKDB = _duck(
    "SELECT s.region_code, s.city_code,"
    " CAST(CASE grouping(s.region_code, s.city_code) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,"
    " count(*) AS actions, count(DISTINCT u.user_id) AS users"
    " FROM usable u LEFT JOIN current_school s USING (school_id) GROUP BY ROLLUP (s.region_code, s.city_code)"
)
ACTION_CUBE_DUCKDB = _duck(
    "SELECT u.action, j.region_id, grouping(u.action) = 1 AS all_actions, grouping(j.region_id) = 1 AS all_regions,"
    " count(*) AS actions FROM usable u LEFT JOIN current_job j USING (job_id) GROUP BY CUBE (u.action, j.region_id)"
)
ACTION_MIX_PIVOT_DUCKDB = _duck(
    "SELECT event_date, "
    + ", ".join(f"count(*) FILTER (WHERE action = '{a}') AS {a}" for a in KNOWN_ACTIONS)
    + ", count(*) FILTER (WHERE action NOT IN ("
    + ", ".join(f"'{a}'" for a in KNOWN_ACTIONS)
    + ")) AS other, count(*) AS total FROM usable GROUP BY 1"
)
ROLLING_7DAY_SCHOOL_ACTIONS_DUCKDB = _duck(
    "SELECT school_id, event_date, actions, CAST(sum(actions) OVER (PARTITION BY school_id ORDER BY event_date"
    " RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS BIGINT) AS actions_7d"
    " FROM (SELECT school_id, event_date, count(*) AS actions FROM usable GROUP BY 1, 2)"
)
CROSS_REGION_APPLICATIONS_DUCKDB = _duck(
    "SELECT s.region_code, count(*) AS applies, count(*) FILTER (WHERE r.region_code <> s.region_code) AS cross_region"
    " FROM usable u JOIN current_job j USING (job_id) JOIN region_codes r ON r.region_id = j.region_id"
    " JOIN current_school s USING (school_id) WHERE u.action = 'apply' AND s.region_code IS NOT NULL GROUP BY 1"
)
USER_PRIMARY_SCHOOL_DUCKDB = _duck(
    "SELECT user_id, arg_max(school_id, (lines, -school_id)) AS school_id, max(lines) AS lines,"
    " max(lines) / sum(lines) AS share"
    " FROM (SELECT user_id, school_id, count(*) AS lines FROM usable GROUP BY 1, 2) GROUP BY 1"
)
RETENTION_COHORTS_DUCKDB = _duck(
    "SELECT f.first_date AS cohort_date, count(*) FILTER (WHERE d.event_date = f.first_date) AS users,"
    " count(*) FILTER (WHERE d.event_date = f.first_date + 1) AS day1,"
    " count(*) FILTER (WHERE d.event_date = f.first_date + 7) AS day7"
    " FROM (SELECT DISTINCT user_id, event_date FROM usable) d"
    " JOIN (SELECT user_id, min(event_date) AS first_date FROM usable GROUP BY 1) f USING (user_id) GROUP BY 1"
)
NEW_VS_RETURNING_DAILY_DUCKDB = _duck(
    "SELECT d.event_date, count(*) FILTER (WHERE d.event_date = f.first_date) AS new_users,"
    " count(*) FILTER (WHERE d.event_date > f.first_date) AS returning_users"
    " FROM (SELECT DISTINCT user_id, event_date FROM usable) d"
    " JOIN (SELECT user_id, min(event_date) AS first_date FROM usable GROUP BY 1) f USING (user_id) GROUP BY 1"
)
WEEKDAY_HOUR_HEATMAP_DUCKDB = _duck(
    "SELECT CAST(isodow(event_time) AS INTEGER) AS weekday, CAST(hour(event_time) AS INTEGER) AS hour,"
    " count(*) AS actions, count(DISTINCT user_id) AS users FROM usable GROUP BY 1, 2"
)
LATE_ARRIVALS_DUCKDB = _duck(
    "SELECT date_trunc('hour', event_time) AS event_hour, count(*) AS lines,"
    " count(*) FILTER (WHERE epoch(arrival_time) - epoch(event_time) > 3600) AS late_1h,"
    " count(*) FILTER (WHERE epoch(arrival_time) - epoch(event_time) > 21600) AS late_6h,"
    " count(*) FILTER (WHERE epoch(arrival_time) - epoch(event_time) > 86400) AS late_24h FROM usable GROUP BY 1"
)
_SESSIONS_SQL = (
    "SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS actions,"
    " count(*) FILTER (WHERE action = 'apply') AS applies, count(DISTINCT job_id) AS jobs FROM ("
    " SELECT *, sum(CASE WHEN prev IS NULL OR epoch(event_time) - epoch(prev) > 1800 THEN 1 ELSE 0 END)"
    "  OVER (PARTITION BY user_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS sid FROM ("
    "  SELECT *, lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS prev FROM usable))"
    " GROUP BY user_id, sid"
)
USER_SESSIONS_DUCKDB = _duck(_SESSIONS_SQL)
SESSION_SUMMARY_BY_DAY_DUCKDB = _duck(
    "SELECT CAST(session_start AS DATE) AS session_date, count(*) AS sessions, count(DISTINCT user_id) AS users,"
    " avg(actions) AS avg_actions, avg(epoch(session_end) - epoch(session_start)) AS avg_seconds,"
    " count(*) FILTER (WHERE applies > 0) AS apply_sessions FROM (" + _SESSIONS_SQL + ") GROUP BY 1"
)
