"""Job and school dimensions: latest versions, merges and history."""

from pyspark.sql import functions as F

from jobtrail.plans.dimensions import current_jobs, current_schools, job_history, merge_current_jobs, quarantine_job_lines


def _line(job_id, updated, region="110100", title="t"):
    fields = [job_id, title, region, "1", updated, "8k-12k", "e", "x", "full-time", "d"] + [""] * 41
    return "\t".join(fields)


# Made-up job dump lines for the test.
DUMP = [
    _line("5000001", "2026-01-01 00:00:00", "110100", "a"),
    _line("05000001", "2026-02-01 00:00:00", "", "b"),
    _line("5000002", "2026-01-05 00:00:00", "110200", "c"),
    _line("5000002", "2026-01-05 00:00:00", "110300", "d"),
    _line("abc", "2026-01-01 00:00:00"),
    _line("5000003", "2026/01/01 00:00:00"),
    "\t".join(["5000004", "short"] + [""] * 40),
]


def _df(spark, lines):
    return spark.createDataFrame([(v,) for v in lines], "value string")


def test_current_jobs_latest_version_wins(spark):
    got = {r.job_id: r for r in current_jobs(_df(spark, DUMP)).collect()}
    assert sorted(got) == [5000001, 5000002]
    assert got[5000001].title == "b" and got[5000001].region_id is None
    assert got[5000002].title == "d"


def test_merge_is_idempotent_and_keeps_newer_rows(spark, tmp_path):
    table = str(tmp_path / "jobs")
    first = sorted(map(tuple, merge_current_jobs(spark, _df(spark, DUMP), table).collect()))
    again = sorted(map(tuple, merge_current_jobs(spark, _df(spark, DUMP), table).collect()))
    older = sorted(map(tuple, merge_current_jobs(spark, _df(spark, [_line("5000001", "2025-01-01 00:00:00")]), table).collect()))
    assert first == again == older
    newer = merge_current_jobs(spark, _df(spark, [_line("5000001", "2026-03-01 00:00:00", "120000", "z")]), table)
    assert newer.where(F.col("job_id") == 5000001).first().title == "z"


def test_job_history_intervals(spark):
    rows = job_history(_df(spark, DUMP)).orderBy("job_id", "valid_from").collect()
    j1 = [r for r in rows if r.job_id == 5000001]
    assert [r.title for r in j1] == ["a", "b"]
    assert j1[0].valid_to == j1[1].valid_from and j1[1].valid_to is None
    assert [r.is_current for r in j1] == [False, True]


def test_quarantine_job_lines_reasons(spark):
    lines = DUMP + [_line("5000005", "2026-01-01 00:00:00", "  ")]
    got = sorted(r.reason for r in quarantine_job_lines(_df(spark, lines)).collect())
    assert got == ["bad_id", "bad_time", "narrow", "no_region", "no_region"]


def test_current_schools(spark):
    rows = [(1, 10, "n1", "C1", "RG01", "public", "2025-01-01 00:00:00"),
            (1, 10, "n2", "C2", "rg02 ", "public", "2025-06-01 00:00:00"),
            (1, 10, "n2", "C2", "rg02 ", "public", "2025-06-01 00:00:00"),
            (2, None, None, None, None, "online", "2025-01-01 00:00:00")]
    df = spark.createDataFrame(rows, "id bigint, user_id bigint, name string, city_code string, region_code string, "
                                     "kind string, t string").withColumn("updated_at", F.to_timestamp("t")).drop("t")
    got = {r.id: r for r in current_schools(df).collect()}
    assert got[1].name == "n2" and got[1].region_code == "rg02 " and got[2].user_id is None
