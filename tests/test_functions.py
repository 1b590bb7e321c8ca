"""Text guards on edge cases, and action-line checks on hand-made lines."""

import math

import pytest
from pyspark.sql import functions as F

from jobtrail.functions.text import integer_value, is_zero_decimal, numeric_value, tab_field, truncated_decimal
from jobtrail.plans.actions import enrichable_lines, parse_action_lines, quarantine_action_lines, usable_actions

# (text, kept as group 0, read as a double)
GROUP_AND_NUMBER = [
    ("0", True, 0.0),
    ("-00", True, -0.0),
    (" +7 ", False, 7.0),
    ("99999999999999999999", False, 1e20),
    ("0.0", True, 0.0),
    ("0.9", True, 0.9),
    ("-.5", True, -0.5),
    ("1e3", False, 1000.0),
    ("0e0", False, 0.0),
    ("nan", False, float("nan")),
    ("-inf", False, float("-inf")),
    ("1d", False, 0.0),
    ("0x1p3", False, 0.0),
    ("1_0", False, 0.0),
    ("abc", False, 0.0),
    ("", False, 0.0),
    (".", False, 0.0),
    ("0.99999999999999999999", True, 1.0),
]


def test_group_and_numeric_guards(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in GROUP_AND_NUMBER], "t string")
    got = df.select("t", is_zero_decimal(F.col("t")).alias("z"), numeric_value(F.col("t")).alias("x")).collect()
    for (text, zero, number), row in zip(GROUP_AND_NUMBER, got):
        assert row.z == zero, text
        assert (math.isnan(row.x) and math.isnan(number)) or row.x == number, text


def test_integer_and_truncation(spark):
    rows = [(" 007 ",), ("+7",), ("-9223372036854775808",), ("9223372036854775808",), ("7.0",), ("",), ("0x1F",)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(integer_value(F.col("t"))).collect()]
    assert got == [7, 7, -9223372036854775808, None, None, None, None]
    dec = spark.createDataFrame([("-0.5",), ("12.9",), (" -3 ",), ("abc",)], "t string")
    assert [r[0] for r in dec.select(truncated_decimal(F.col("t"))).collect()] == [0, 12, -3, None]


def test_tab_field_keeps_empty_fields(spark):
    df = spark.createDataFrame([("a\t\tc\t",), ("x",)], "v string")
    got = df.select(*[tab_field(F.col("v"), i).alias(f"f{i}") for i in range(5)]).collect()
    assert tuple(got[0]) == ("a", "", "c", "", None)
    assert tuple(got[1]) == ("x", None, None, None, None)


def _lines(spark, values):
    rows = [(v, "actions/2026-03-01/00/collector-00-a.log", i + 1, None) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "value string, file_name string, line_no bigint, arrival_time timestamp")


# Made-up log lines for the test: one per check, in check order.
QUARANTINE_CASES = [
    ("0\tview\t1\t2026-03-01 00:00:00\t10", "short"),
    ("0\tview\tn/a\t2026-03-01 00:00:00\t10\t100", "bad_user"),
    ("0\tview\t1\t2026-03-01 00:00:00\t99999999999999999999\t100", "bad_school"),
    ("0\tview\t1\t2026-03-01 00:00:00\t10\t0x1F", "bad_job"),
    ("0\tview\t1\t2026-02-30 00:00:00\t10\t100", "bad_time"),
    ("0\tview\t1\t2026-03-01T00:00:00Z\t10\t100", "bad_time"),
    ("abc\tview\t1\t2026-03-01 00:00:00\t10\t100", "bad_group"),
    ("0\tview\t1\t2026-03-01 00:00:00\t10\t100\n", "bad_job"),
]


def test_every_line_is_parsed_or_quarantined_once(spark):
    good = ["0\tview\t1\t2026-03-01 00:00:00\t10\t100", " 1.5\t Click \t+2\t2026-03-01 00:00:01\t 010\t7\textra"]
    lines = _lines(spark, good + [v for v, _ in QUARANTINE_CASES])
    parsed = parse_action_lines(lines).collect()
    bad = quarantine_action_lines(lines).orderBy("line_no").collect()
    assert [r.reason for r in bad] == [r for _, r in QUARANTINE_CASES]
    assert len(parsed) == 2
    second = [r for r in parsed if r.line_no == 2][0]
    assert (second.bg, second.action, second.user_id, second.school_id, second.job_id) == (1, "click", 2, 10, 7)


def test_usable_lines_count_each_text_once(spark):
    v = "0\tapply\t5\t2026-03-01 10:00:00\t10\t100"
    rows = [(v, "a.log", 1, "2026-03-01 10:01:00"), (v, "a-retry.log", 1, "2026-03-01 12:00:00"),
            ("1\tapply\t5\t2026-03-01 10:00:00\t10\t100", "a.log", 2, "2026-03-01 10:01:00")]
    df = spark.createDataFrame(rows, "value string, file_name string, line_no bigint, arrival string").select(
        "value", "file_name", "line_no", F.to_timestamp("arrival").alias("arrival_time"))
    got = usable_actions(df).collect()
    assert len(got) == 1 and str(got[0].arrival_time) == "2026-03-01 10:01:00"


def test_enrichable_lines_keep_original_text(spark):
    lines = _lines(spark, ["0\tclick\t1\tx\t10\t100", "1\tclick\t2\tx\t10\t100", "0\tview\tabc\tx\t10\t100",
                           "0.9\tview\t6\tx\t10\t101", "0\tview\t8", "abc\tview\t9\tx\t10\t100",
                           "0\tview\t10\tx\t99999999999999999999\t100"])
    got = sorted(tuple(r) for r in enrichable_lines(lines).collect())
    assert got == sorted([("0", "1", "100", "10", "click"), ("0.9", "6", "101", "10", "view"),
                          ("0", "10", "100", "99999999999999999999", "view")])


@pytest.mark.parametrize("sep", ["\t", "|"])
def test_tab_field_other_separator(spark, sep):
    df = spark.createDataFrame([(f"a{sep}b",)], "v string")
    assert df.select(tab_field(F.col("v"), 1, sep)).first()[0] == "b"


def test_quarantine_job_writes_counts(spark, odd, tmp_path):
    from jobtrail.plans.actions import run_quarantine_action_lines

    out = str(tmp_path / "q")
    bad = run_quarantine_action_lines(spark, odd, out)
    counts = {r.reason: int(r.lines) for r in spark.read.option("header", True).csv(f"{out}/counts").collect()}
    assert sum(counts.values()) == bad.count() and set(counts) <= {"short", "bad_user", "bad_school", "bad_job",
                                                                    "bad_time", "bad_group"}
