"""Related jobs, application touches, as-of enrichment and merged job history on small made-up logs."""
from datetime import datetime, timedelta

import pytest
from jobtrail.plans import dimensions

START = datetime(2026, 3, 1)


def log_of(spark, actions):
    """Action lines of (user, action, seconds after the start, job), numbered so that no two texts are equal."""
    lines = [(f"0\t{action}\t{user}\t{START + timedelta(seconds=at)}\t7\t{job}\t{k}", START) for k, (user, action, at, job) in enumerate(actions)]
    return spark.createDataFrame(lines, "value string, arrival_time timestamp")


def job_line(job, region, day, title="t"):
    return ("\t".join([str(job), title, region, "c", f"2026-03-{day:02d} 00:00:00"] + ["x"] * 46),)


def test_history_keeps_what_a_new_dump_lacks(spark, tmp_path):
    table = str(tmp_path / "history")

    def merge(*lines):
        dump = spark.createDataFrame(lines, "value string")
        rows = dimensions.merge_job_history(spark, dump, table).collect()
        assert dimensions.merge_job_history(spark, dump, table).count() == len(rows)
        return {(r.job_id, r.valid_from.day): (r.valid_to and r.valid_to.day, r.is_current, r.region_id, r.title) for r in rows}

    assert merge(job_line(1, "A", 2), job_line(2, "B", 2)) == {(1, 2): (None, True, "A", "t"), (2, 2): (None, True, "B", "t")}
    assert merge(job_line(1, "", 5)) == {(1, 2): (5, False, "A", "t"), (1, 5): (None, True, None, "t"), (2, 2): (None, True, "B", "t")}
    # a version from between, and a greater text for a known one
    assert merge(job_line(1, "C", 3), job_line(2, "B", 2, "u"), job_line(2, "B", 2, "a")) == {
        (1, 2): (3, False, "A", "t"), (1, 3): (5, False, "C", "t"), (1, 5): (None, True, None, "t"), (2, 2): (None, True, "B", "u")}
    versions = len(dimensions._committed_versions(spark, table))
    merge(job_line(1, "C", 3))
    assert len(dimensions._committed_versions(spark, table)) == versions == 3
