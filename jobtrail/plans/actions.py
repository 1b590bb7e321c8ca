"""Validation and typing of the action log.

A log line is tab-separated: 0 business group, 1 action, 2 user id, 3 event
time, 4 school id, 5 job id, then optional extras. Three views of the log are
used by the jobs:

* well-formed lines, typed (``parse_action_lines``) and their complement with
  the first failed check (``quarantine_action_lines``);
* enrichable lines, the rule of the enrichment job: integer ids of
  any length and group 0, ids kept as the original text;
* usable lines, the base of every activity report: well-formed, group 0, and
  each distinct line text counted once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtrail.functions.text import (
    field_count,
    integer_value,
    raw_field,
    truncated_decimal,
    utc_timestamp_of,
    utc_timestamp_unchecked,
)
from jobtrail.sources.tables import Tables

MIN_ACTION_FIELDS = 6

PARSED_COLUMNS = [
    "file_name", "line_no", "bg", "action", "user_id", "event_time", "school_id", "job_id", "arrival_time",
]

# Quarantine reasons, in the order the checks run.
ACTION_REASONS = ["short", "bad_user", "bad_school", "bad_job", "bad_time", "bad_group"]


# Whole-line shapes, checked with one regular expression per line before any
# field is read. Fields: 0 group, 1 action, 2 user, 3 event time, 4 school,
# 5 job, then optional extras.
_GROUP_ANY = r"[ ]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)[ ]*"
_GROUP_ZERO = r"[ ]*[+-]?(0+[.]?[0-9]*|[.][0-9]+)[ ]*"
_ID = r"[ ]*[+-]?[0-9]+[ ]*"
_TIME = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
_ANY = r"[^\t]*"
_END = r"(\t|\z)"

WELL_FORMED_SHAPE = "^" + r"\t".join([_GROUP_ANY, _ANY, _ID, _TIME, _ID, _ID]) + _END
USABLE_SHAPE = "^" + r"\t".join([_GROUP_ZERO, _ANY, _ID, _TIME, _ID, _ID]) + _END
ENRICHABLE_SHAPE = "^" + r"\t".join([_GROUP_ZERO, _ANY, _ID, _ANY, _ID, _ID]) + _END


def _values_in_range(value: Column) -> Column:
    """Ids within 64 bits and a real calendar time, for a line of the right shape."""
    return (
        raw_field(value, 2).try_cast("bigint").isNotNull()
        & raw_field(value, 4).try_cast("bigint").isNotNull()
        & raw_field(value, 5).try_cast("bigint").isNotNull()
        & utc_timestamp_unchecked(raw_field(value, 3)).isNotNull()
    )


def is_well_formed(value: Column) -> Column:
    """Six or more fields, 64-bit integer ids, an exact UTC time, a decimal group."""
    return value.rlike(WELL_FORMED_SHAPE) & _values_in_range(value)


def is_usable(value: Column) -> Column:
    """Well-formed and in group 0."""
    return value.rlike(USABLE_SHAPE) & _values_in_range(value)


def failure_reason(value: Column) -> Column:
    """The first failed well-formedness check of an action line, or NULL."""
    return (
        F.when(is_well_formed(value), F.lit(None).cast("string"))
        .when(field_count(value) < MIN_ACTION_FIELDS, F.lit("short"))
        .when(integer_value(raw_field(value, 2)).isNull(), F.lit("bad_user"))
        .when(integer_value(raw_field(value, 4)).isNull(), F.lit("bad_school"))
        .when(integer_value(raw_field(value, 5)).isNull(), F.lit("bad_job"))
        .when(utc_timestamp_of(raw_field(value, 3)).isNull(), F.lit("bad_time"))
        .otherwise(F.lit("bad_group"))
    )


def typed_action_columns(value: Column) -> list[Column]:
    """Typed columns of a well-formed action line."""
    return [
        truncated_decimal(raw_field(value, 0)).alias("bg"),
        F.lower(F.trim(raw_field(value, 1))).alias("action"),
        raw_field(value, 2).try_cast("bigint").alias("user_id"),
        utc_timestamp_unchecked(raw_field(value, 3)).alias("event_time"),
        raw_field(value, 4).try_cast("bigint").alias("school_id"),
        raw_field(value, 5).try_cast("bigint").alias("job_id"),
    ]


def parse_action_lines(lines: DataFrame) -> DataFrame:
    """Typed rows of the well-formed lines, one per input row, for all groups."""
    v = F.col("value")
    ok = lines.where(is_well_formed(v))
    typed = ok.select("file_name", "line_no", "arrival_time", *typed_action_columns(v))
    return typed.select(*PARSED_COLUMNS)


def quarantine_action_lines(lines: DataFrame) -> DataFrame:
    """Every malformed line with the first check it fails, copied unchanged."""
    checked = lines.withColumn("reason", failure_reason(F.col("value")))
    return checked.where(F.col("reason").isNotNull()).select("file_name", "line_no", "arrival_time", "value", "reason")


def usable_actions(lines: DataFrame) -> DataFrame:
    """Well-formed group-0 lines, each distinct text once, typed.

    ``arrival_time`` is the earliest arrival of the text. Lines are filtered
    before the de-duplication shuffle, which carries only the text and the
    arrival and is combined map-side; the typed columns are derived from the
    surviving text.
    """
    v = F.col("value")
    ok = lines.select("value", "arrival_time").where(is_usable(v))
    distinct = ok.groupBy("value").agg(F.min("arrival_time").alias("arrival_time"))
    typed = distinct.select("value", "arrival_time", *typed_action_columns(v))
    return typed.select(
        "value", "action", "user_id", "school_id", "job_id", "event_time",
        F.to_date(F.substring(raw_field(v, 3), 1, 10)).alias("event_date"),
        "arrival_time",
    )


def enrichable_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Lines the enrichment keeps, as the original texts of their fields.

    At least six fields; user, school and job ids are integer text of any
    length; the group is plain decimal text truncating to 0. Repeats stay.
    """
    v = F.col("value")
    return lines.where(v.rlike(ENRICHABLE_SHAPE)).select(
        raw_field(v, 0).alias("bg"),
        raw_field(v, 2).alias("UserID"),
        raw_field(v, 5).alias("s_JobId"),
        raw_field(v, 4).alias("s_SchoolId"),
        raw_field(v, 1).alias("action"),
        *(keep or []),
    )


def run_parse_action_lines(spark, tables_dir: str) -> DataFrame:
    return parse_action_lines(Tables(spark, tables_dir).action_lines())


def run_quarantine_action_lines(spark, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write rejected lines to ``out/quarantine`` and their count per reason to
    ``out/counts`` (from the written rows), and return the rejected lines."""
    from jobtrail.session import run_folder

    out = out or run_folder(spark, "quarantine_action_lines")
    bad = quarantine_action_lines(Tables(spark, tables_dir).action_lines())
    bad.write.mode("overwrite").parquet(f"{out}/quarantine")
    written = spark.read.parquet(f"{out}/quarantine")
    quarantine_counts(written).coalesce(1).write.mode("overwrite").option("header", True).csv(f"{out}/counts")
    return written


def quarantine_counts(quarantined: DataFrame) -> DataFrame:
    """Rows per quarantine reason."""
    return quarantined.groupBy("reason").agg(F.count(F.lit(1)).alias("lines"))


# DuckDB statement of the usable lines and the current job and school
# dimensions, as common table expressions that report statements extend.
USABLE_ACTIONS_DUCKDB_CTE = r"""
WITH usable_split AS (
  SELECT value, arrival_time, string_split(value, chr(9)) AS f FROM action_lines
),
usable_text AS (
  SELECT value, min(arrival_time) AS arrival_time FROM usable_split
  WHERE len(f) >= 6
    AND TRY_CAST(regexp_extract(f[3], '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) IS NOT NULL
    AND TRY_CAST(regexp_extract(f[5], '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) IS NOT NULL
    AND TRY_CAST(regexp_extract(f[6], '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) IS NOT NULL
    AND regexp_matches(f[3], '^ *[+-]?[0-9]+ *$')
    AND regexp_matches(f[5], '^ *[+-]?[0-9]+ *$')
    AND regexp_matches(f[6], '^ *[+-]?[0-9]+ *$')
    AND regexp_matches(f[4], '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
    AND try_strptime(f[4], '%Y-%m-%d %H:%M:%S') IS NOT NULL
    AND regexp_matches(f[1], '^ *[+-]?(0+[.]?[0-9]*|[.][0-9]+) *$')
  GROUP BY value
),
usable AS (
  SELECT value, arrival_time,
         lower(trim(f[2], ' ')) AS action,
         CAST(regexp_extract(f[3], '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS user_id,
         CAST(regexp_extract(f[5], '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS school_id,
         CAST(regexp_extract(f[6], '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS job_id,
         strptime(f[4], '%Y-%m-%d %H:%M:%S') AS event_time,
         CAST(substr(f[4], 1, 10) AS DATE) AS event_date
  FROM (SELECT value, arrival_time, string_split(value, chr(9)) AS f FROM usable_text)
),
job_candidates AS (
  SELECT value, f,
         TRY_CAST(regexp_extract(f[1], '^ *([+-]?[0-9]+) *$', 1) AS BIGINT) AS job_id,
         try_strptime(f[5], '%Y-%m-%d %H:%M:%S') AS updated_at
  FROM (SELECT value, string_split(value, chr(9)) AS f FROM job_lines)
  WHERE len(f) >= 51 AND regexp_matches(f[1], '^ *[+-]?[0-9]+ *$')
    AND regexp_matches(f[5], '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
),
current_job AS (
  SELECT job_id, updated_at, value, f, CASE WHEN f[3] = '' THEN NULL ELSE f[3] END AS region_id
  FROM job_candidates
  WHERE job_id IS NOT NULL AND updated_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY updated_at DESC, value DESC) = 1
),
current_school AS (
  SELECT id AS school_id, name, city_code, upper(trim(region_code, ' ')) AS region_code
  FROM schools
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
)
"""


def run_quarantine_reason_counts(spark, tables_dir: str) -> DataFrame:
    return quarantine_counts(quarantine_action_lines(Tables(spark, tables_dir).action_lines()))


# DuckDB statements of the line checks over the raw table. ``_DUCK_OK`` is the
# well-formedness test of a split line ``f`` (1-based fields).
def _duck_int_ok(x: str) -> str:
    return f"(regexp_matches({x}, '^ *[+-]?[0-9]+ *$') AND TRY_CAST(trim({x}, ' ') AS BIGINT) IS NOT NULL)"


_DUCK_TIME_OK = (
    "(regexp_matches(f[4], '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')"
    " AND try_strptime(f[4], '%Y-%m-%d %H:%M:%S') IS NOT NULL)"
)
_DUCK_GROUP_OK = "regexp_matches(f[1], '^ *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+) *$')"
_DUCK_REASON = (
    "CASE WHEN len(f) < 6 THEN 'short'"
    f" WHEN NOT {_duck_int_ok('f[3]')} THEN 'bad_user'"
    f" WHEN NOT {_duck_int_ok('f[5]')} THEN 'bad_school'"
    f" WHEN NOT {_duck_int_ok('f[6]')} THEN 'bad_job'"
    f" WHEN NOT {_DUCK_TIME_OK} THEN 'bad_time'"
    f" WHEN NOT {_DUCK_GROUP_OK} THEN 'bad_group' END"
)
_DUCK_CHECKED = (
    "WITH checked AS (SELECT *, " + _DUCK_REASON + " AS reason"
    " FROM (SELECT *, string_split(value, chr(9)) AS f FROM action_lines))\n"
)

PARSED_ACTIONS_DUCKDB = _DUCK_CHECKED + (
    "SELECT file_name, line_no,"
    " TRY_CAST(regexp_extract(f[1], '^ *([+-]?)', 1) || CASE WHEN regexp_extract(f[1], '^ *[+-]?([0-9]*)', 1) = ''"
    "  THEN '0' ELSE regexp_extract(f[1], '^ *[+-]?([0-9]*)', 1) END AS BIGINT) AS bg,"
    " lower(trim(f[2], ' ')) AS action, CAST(trim(f[3], ' ') AS BIGINT) AS user_id,"
    " strptime(f[4], '%Y-%m-%d %H:%M:%S') AS event_time, CAST(trim(f[5], ' ') AS BIGINT) AS school_id,"
    " CAST(trim(f[6], ' ') AS BIGINT) AS job_id, arrival_time FROM checked WHERE reason IS NULL"
)
QUARANTINED_ACTIONS_DUCKDB = _DUCK_CHECKED + (
    "SELECT file_name, line_no, arrival_time, value, reason FROM checked WHERE reason IS NOT NULL"
)
QUARANTINE_REASON_COUNTS_DUCKDB = _DUCK_CHECKED + (
    "SELECT reason, count(*) AS lines FROM checked WHERE reason IS NOT NULL GROUP BY 1"
)


USABLE_SCHEMA = (
    "value string, action string, user_id bigint, school_id bigint, job_id bigint, "
    "event_time timestamp, arrival_time timestamp, event_date date"
)


def write_usable_actions(spark, lines: DataFrame, out: str) -> DataFrame:
    """Write the usable lines once as a table partitioned by event date.

    Reports can then read typed columns of the dates they need (partition
    pruning) instead of parsing and de-duplicating the raw log each time.
    Returns the written table.
    """
    usable_actions(lines).write.mode("overwrite").partitionBy("event_date").parquet(out)
    return spark.read.schema(USABLE_SCHEMA).parquet(out)


def run_usable_actions(spark, tables_dir: str) -> DataFrame:
    from jobtrail.session import run_folder

    return write_usable_actions(spark, Tables(spark, tables_dir).action_lines(), run_folder(spark, "usable_actions"))


USABLE_ACTIONS_DUCKDB = USABLE_ACTIONS_DUCKDB_CTE + (
    "SELECT value, action, user_id, school_id, job_id, event_time, arrival_time, event_date FROM usable"
)
