"""Streaming jobs: results after a stop and a restart equal the batch results."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from jobtrail.plans.actions import quarantine_action_lines, usable_actions
from jobtrail.plans.activity import hour_start, user_sessions
from jobtrail.sources.tables import Tables
from jobtrail.streaming import jobs


def _land(spark, tables_dir, landing, first_half):
    lines = Tables(spark, tables_dir).action_lines()
    day = F.date_format("arrival_time", "yyyy-MM-dd")
    days = sorted(r[0] for r in lines.select(day.alias("d")).distinct().collect())
    half = len(days) // 2
    chosen = days[:half] if first_half else days[half:]
    for d in chosen:
        lines.where(day == d).orderBy("arrival_time").coalesce(1).write.mode("append").parquet(landing)


@pytest.fixture()
def run_twice(spark, sf0001, tmp_path):
    """Run a stream job on the first half of the landed days, then on all of them."""

    def go(job):
        landing, out, ck = (str(tmp_path / n) for n in ("landing", "out", "ck"))
        _land(spark, sf0001, landing, True)
        job(landing, out, ck)
        _land(spark, sf0001, landing, False)
        job(landing, out, ck)
        return job(landing, out, ck)

    return go


def _rows(df):
    return sorted(tuple("" if v is None else str(v) for v in r) for r in df.collect())


def test_stream_dedup_keeps_earliest_copy(spark, sf0001, run_twice):
    got = run_twice(lambda l, o, c: jobs.stream_dedup_actions(spark, l, o, c))
    lines = Tables(spark, sf0001).action_lines()
    w = Window.partitionBy("value").orderBy("arrival_time", "file_name", "line_no")
    want = lines.withColumn("r", F.row_number().over(w)).where("r = 1").drop("r")
    assert _rows(got) == _rows(want.select("value", "file_name", "line_no", "arrival_time"))


def test_the_first_arrival_is_kept_whatever_lands_first(spark, tmp_path):
    def land(*copies):
        for file_name, line_no, minute in copies:
            line = spark.createDataFrame([("0\tview\t7\t2026-03-01 00:00:00\t1\t1", file_name, line_no)], "value string, file_name string, line_no long")
            line.withColumn("arrival_time", F.expr(f"timestamp'2026-03-01 00:00:00' + make_interval(0, 0, 0, 0, 0, {minute})")).write.mode(
                "append").parquet(str(tmp_path / "landing"))
        found = jobs.stream_dedup_actions(spark, *(str(tmp_path / n) for n in ("landing", "out", "ck"))).collect()
        hours = jobs.stream_hourly_action_counts(spark, *(str(tmp_path / n) for n in ("landing", "hours", "hours-ck"))).collect()
        return [(r.file_name, r.line_no) for r in found], [r.actions for r in hours]

    # several files in one micro-batch, the late copies first
    assert land(("a", 1, 600), ("c", 1, 30), ("b", 2, 30), ("b", 3, 30)) == ([("b", 2)], [1])
    assert land(("a", 0, 700)) == ([("b", 2)], [1])


def test_stream_quarantine_equals_batch(spark, sf0001, run_twice):
    got = run_twice(lambda l, o, c: jobs.stream_quarantine_lines(spark, l, o, c))
    want = quarantine_action_lines(Tables(spark, sf0001).action_lines()).select("file_name", "line_no", "value", "reason")
    assert _rows(got) == _rows(want)


def test_stream_school_daily_equals_batch(spark, sf0001, run_twice):
    got = run_twice(lambda l, o, c: jobs.stream_school_daily_upsert(spark, l, o, c))
    u = usable_actions(Tables(spark, sf0001).action_lines())
    want = u.groupBy("school_id", "event_date").agg(F.count(F.lit(1)).alias("actions"),
                                                     F.count_distinct("user_id").alias("users"))
    assert _rows(got) == _rows(want)


def test_stream_job_apply_totals_equals_batch(spark, sf0001, run_twice):
    got = run_twice(lambda l, o, c: jobs.stream_job_apply_totals(spark, l, o, c))
    u = usable_actions(Tables(spark, sf0001).action_lines()).where(F.col("action") == "apply")
    want = u.groupBy("job_id").agg(F.count(F.lit(1)).alias("applies"), F.count_distinct("user_id").alias("appliers"))
    assert _rows(got) == _rows(want)


def _in_time(u, limit_seconds):
    return u.where(F.unix_seconds("arrival_time") <= F.unix_seconds(hour_start(F.col("event_time"))) + limit_seconds)


def test_stream_hourly_counts_equal_batch(spark, sf0001, run_twice):
    got = run_twice(lambda l, o, c: jobs.stream_hourly_action_counts(spark, l, o, c))
    u = _in_time(usable_actions(Tables(spark, sf0001).action_lines()), 3 * 3600)
    want = u.groupBy(hour_start(F.col("event_time")).alias("event_hour"), "action").agg(F.count(F.lit(1)).alias("actions"))
    assert _rows(got) == _rows(want)


def test_stream_bot_alerts_equal_batch(spark, sf0001, run_twice):
    got = run_twice(lambda l, o, c: jobs.stream_bot_alerts(spark, l, o, c, max_per_hour=3))
    u = _in_time(usable_actions(Tables(spark, sf0001).action_lines()), 3 * 3600)
    want = u.groupBy("user_id", hour_start(F.col("event_time")).alias("event_hour")).agg(
        F.count(F.lit(1)).alias("actions")).where("actions > 3")
    assert want.count() > 0
    assert _rows(got) == _rows(want)


def test_emitted_bot_alerts_are_closed_hours_above_the_limit(spark, tmp_path):
    def land(minute_of_arrival, users):
        at = f"timestamp'2026-03-01 00:00:00' + make_interval(0, 0, 0, 0, 0, {minute_of_arrival})"
        rows = [(f"0\tview\t{u}\t2026-03-01 0{minute_of_arrival // 60}:00:{k:02d}\t1\t1", "f", k) for k, u in enumerate(users)]
        lines = spark.createDataFrame(rows, "value string, file_name string, line_no long").withColumn("arrival_time", F.expr(at))
        lines.coalesce(1).write.mode("append").parquet(str(tmp_path / "landing"))
        jobs.stream_bot_alerts(spark, *(str(tmp_path / n) for n in ("landing", "out", "ck")), max_per_hour=2)
        return [(r.user_id, r.actions) for r in spark.read.option("recursiveFileLookup", True).parquet(str(tmp_path / "out/emitted")).collect()]

    assert land(1, [7, 7, 7, 8]) == []
    assert land(2 * 60, [8]) == []
    assert land(5 * 60, [9]) == [(7, 3)]
    assert land(9 * 60, [9]) == [(7, 3)]


def test_stream_sessions_equal_batch(spark, sf0001, run_twice):
    got = run_twice(lambda l, o, c: jobs.stream_user_sessions(spark, l, o, c))
    u = usable_actions(Tables(spark, sf0001).action_lines())
    u = u.where(F.unix_seconds("arrival_time") - F.unix_seconds("event_time") <= 7200)
    want = user_sessions(u).select("user_id", "session_start", "session_end", "actions")
    assert _rows(got) == _rows(want)


def test_sessions_go_on_across_runs_and_end_once(spark, tmp_path):
    def land(*lines):
        """Lines as user, second of the event and second of arrival, and what the job returns and has emitted."""
        rows = [(f"0\tview\t{user}\t{datetime(2026, 3, 1) + timedelta(seconds=event)}\t1\t1", "f", k,
                 datetime(2026, 3, 1, tzinfo=timezone.utc) + timedelta(seconds=arrival))
                for k, (user, event, arrival) in enumerate(lines)]
        spark.createDataFrame(rows, jobs.ACTION_LINE_SCHEMA).write.mode("append").parquet(str(tmp_path / "landing"))
        found = jobs.stream_user_sessions(spark, *(str(tmp_path / n) for n in ("landing", "out", "ck")))
        found = found.select("user_id", F.unix_seconds("session_start") - start, F.unix_seconds("session_end") - start, "actions")
        return sorted(map(tuple, found.collect())), spark.read.parquet(str(tmp_path / "out/emitted")).count()

    start = int(datetime(2026, 3, 1, tzinfo=timezone.utc).timestamp())
    assert land() == ([], 0)
    # a gap of exactly half an hour joins, a second more parts
    assert land((7, 0, 9), (7, 1800, 1801), (7, 3601, 3601)) == ([(7, 0, 1800, 2), (7, 3601, 3601, 1)], 0)
    # lines may land two hours late, and join two sessions; one of a clock that runs a day ahead closes nothing
    assert land((7, 2000, 9200), (8, 2000, 9201), (8, 99_000, 9200)) == ([(7, 0, 3601, 4)], 0)
    assert land((9, 40_000, 40_000)) == ([(7, 0, 3601, 4), (9, 40_000, 40_000, 1)], 1)
    assert land((9, 41_000, 41_000)) == ([(7, 0, 3601, 4), (9, 40_000, 41_000, 2)], 1)


def test_seen_texts_are_kept_on_disk(spark, tmp_path):
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    # a log line made up for the test
    row = ("0\tapply\t7\t2026-03-01 00:00:00\t1\t1", "f", 1, datetime(2026, 3, 1, tzinfo=timezone.utc))
    spark.createDataFrame([row], jobs.ACTION_LINE_SCHEMA).write.parquet(str(tmp_path / "landing"))
    for k, job in enumerate([jobs.stream_job_apply_totals, jobs.stream_dedup_actions, jobs.stream_hourly_action_counts]):
        assert job(spark, str(tmp_path / "landing"), str(tmp_path / f"out{k}"), str(tmp_path / f"ck{k}")).count() == 1
        offsets = [p.read_text() for p in (tmp_path / f"ck{k}").rglob("offsets/0") if p.parts[-3] != "windows"]
        assert offsets and all("RocksDBStateStoreProvider" in text for text in offsets)
    assert spark.conf.get(provider) == before


@pytest.mark.parametrize("job, state", [(jobs.stream_bot_alerts, "ck/lines"), (jobs.stream_school_daily_upsert, "ck")])
def test_the_state_of_seen_texts_is_short_and_in_order_of_event_times(spark, tmp_path, job, state):
    # log lines made up for the test: longer texts come first, then later hours of other users
    texts = [f"0\tview\t{90 - hour}\t2026-03-01 {hour:02d}:00:00\t1\t1\t{'x' * (3000 - 100 * hour)}" for hour in range(20)]
    rows = [(text, "f", k, datetime(2026, 3, 1, k // 2, tzinfo=timezone.utc)) for k, text in enumerate(t for t in texts for _ in "ab")]
    spark.createDataFrame(rows, jobs.ACTION_LINE_SCHEMA).write.parquet(str(tmp_path / "landing"))
    job(spark, *(str(tmp_path / n) for n in ("landing", "out", "ck")))
    kept = spark.read.format("statestore").load(str(tmp_path / state)).select("key.*", "value.*").collect()
    keys = sorted(bytes(r[0]) for r in kept)
    assert len(keys) == 20 and {len(k) for k in keys} == {39}
    assert [k[:7].hex() for k in keys] == [f"20260301{hour:02d}0000" for hour in range(20)]
