"""Job and school dimensions built from the job dump and the school table.

The job dump is tab-separated: 0 job id, 1 title, 2 region id, 3 company id,
4 updated at, 5 salary band, 6 education, 7 experience, 8 job type,
9 description, 10-50 tag codes. A job may appear in several versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobtrail.functions.text import field, fields_of, integer_value, utc_timestamp_of
from jobtrail.operators.records import filter_min_fields, project_fields
from jobtrail.session import committed_entries
from jobtrail.sources.tables import Tables

MIN_JOB_FIELDS = 51

JOB_REASONS = ["narrow", "bad_id", "bad_time", "no_region"]


def job_table(job_lines: DataFrame) -> DataFrame:
    """The job dimension as the enrichment reads it: JobId and regionId text.

    Lines narrower than 51 fields are dropped; nothing is trimmed, parsed or
    de-duplicated.
    """
    split = job_lines.select(fields_of(F.col("value")).alias("fields"))
    return project_fields(filter_min_fields(split, MIN_JOB_FIELDS), {"JobId": 0, "regionId": 2})


def _region_or_null(text: Column) -> Column:
    return F.when(text != "", text)


def job_candidates(job_lines: DataFrame) -> DataFrame:
    """Versioned job lines: 51+ fields, a 64-bit job id and an exact update time."""
    f = fields_of(F.col("value"))
    df = job_lines.select("value", f.alias("_f"))
    df = df.select(
        "value",
        integer_value(field(F.col("_f"), 0)).alias("job_id"),
        utc_timestamp_of(field(F.col("_f"), 4)).alias("updated_at"),
        F.size("_f").alias("_n"),
    )
    return df.where((F.col("_n") >= MIN_JOB_FIELDS) & F.col("job_id").isNotNull() & F.col("updated_at").isNotNull()).drop("_n")


def _job_columns(value: Column) -> list[Column]:
    f = fields_of(value)
    return [
        field(f, 1).alias("title"),
        _region_or_null(field(f, 2)).alias("region_id"),
        field(f, 5).alias("salary"),
        field(f, 8).alias("job_type"),
    ]


def latest_versions(candidates: DataFrame) -> DataFrame:
    """One row per job_id: the latest updated_at, ties to the greatest text.

    A grouped max over (updated_at, value) is combined map-side, so a job with
    many versions never gathers them in one task.
    """
    best = candidates.groupBy("job_id").agg(F.max(F.struct("updated_at", "value")).alias("_v"))
    return best.select("job_id", F.col("_v.updated_at").alias("updated_at"), F.col("_v.value").alias("value"))


def current_jobs(job_lines: DataFrame) -> DataFrame:
    """The current job table: one row per job, its latest version."""
    latest = latest_versions(job_candidates(job_lines))
    return latest.select("job_id", *_job_columns(F.col("value")), "updated_at").select(
        "job_id", "title", "region_id", "updated_at", "salary", "job_type"
    )


def current_job_regions(job_lines: DataFrame) -> DataFrame:
    """job_id and region_id (NULL when empty) of each job's current line."""
    latest = latest_versions(job_candidates(job_lines))
    return latest.select("job_id", _region_or_null(field(fields_of(F.col("value")), 2)).alias("region_id"))


def merge_current_jobs(spark: SparkSession, incoming: DataFrame, table: str) -> DataFrame:
    """Upsert a job dump into the current job table kept under ``table``.

    The table is a series of Parquet versions ``table/v=<n>``; a merge writes
    version n+1 from version n and the incoming lines, keeping the stored row
    unless the incoming version is newer (ties to the greater line text). A
    version folder counts only once its ``_SUCCESS`` marker exists, so a stop
    mid-write leaves the previous version current.
    """
    stored = read_latest_version(spark, table)
    fresh = latest_versions(job_candidates(incoming))
    if stored is not None:
        fresh = latest_versions(fresh.unionByName(stored.select("job_id", "updated_at", "value")))
    version = _next_version(spark, table)
    fresh.write.mode("overwrite").parquet(f"{table}/v={version}")
    return current_jobs_of_versions(spark.read.parquet(f"{table}/v={version}"))


def current_jobs_of_versions(latest: DataFrame) -> DataFrame:
    """The current job columns from stored latest versions."""
    return latest.select("job_id", *_job_columns(F.col("value")), "updated_at").select(
        "job_id", "title", "region_id", "updated_at", "salary", "job_type"
    )


def read_latest_version(spark: SparkSession, table: str) -> DataFrame | None:
    """The newest committed version of a versioned table, or None."""
    versions = _committed_versions(spark, table)
    return spark.read.parquet(f"{table}/v={max(versions)}") if versions else None


def _committed_versions(spark: SparkSession, table: str) -> list[int]:
    return [int(v) for v in committed_entries(spark, table, "v=")]


def _next_version(spark: SparkSession, table: str) -> int:
    versions = _committed_versions(spark, table)
    return (max(versions) + 1) if versions else 0


def job_history(job_lines: DataFrame) -> DataFrame:
    """Version history of each job with validity intervals.

    One row per (job_id, updated_at); valid_to is the next later version's
    updated_at. The window runs over versions of one job only, a handful of
    rows, after the same map-side reduction as ``latest_versions``.
    """
    versions = job_candidates(job_lines).groupBy("job_id", F.col("updated_at").alias("valid_from")).agg(F.max("value").alias("line"))
    return _intervals(versions).select(*HISTORY_COLUMNS)


HISTORY_COLUMNS = ["job_id", "valid_from", "valid_to", "is_current", "region_id", "title"]


def merge_job_history(spark: SparkSession, dump: DataFrame, table: str) -> DataFrame:
    """Merge a job dump into the version history kept under ``table`` and return the history.

    New versions close the interval that is open at their time. Versions and
    jobs that the dump lacks stay as they are; of two lines for the same job and
    time the greater text counts. Only the intervals of jobs in the dump are
    worked out again. The table is a series of Parquet versions as in
    ``merge_current_jobs``; a dump without news adds none, so merging it again
    changes nothing.
    """
    incoming = job_candidates(dump).groupBy("job_id", F.col("updated_at").alias("valid_from")).agg(F.max("value").alias("line"))
    stored = read_latest_version(spark, table)
    if stored is None:
        merged = _intervals(incoming)
    else:
        held = stored.select("job_id", "valid_from", F.col("line").alias("held"))
        news = incoming.join(held, ["job_id", "valid_from"], "left").where(F.col("held").isNull() | (F.col("line") > F.col("held"))).drop("held")
        if news.isEmpty():
            return stored.select(*HISTORY_COLUMNS)
        changed = news.select("job_id").distinct()
        known = stored.join(changed, "job_id", "left_semi").select("job_id", "valid_from", "line")
        versions = known.unionByName(news).groupBy("job_id", "valid_from").agg(F.max("line").alias("line"))
        merged = stored.join(changed, "job_id", "left_anti").unionByName(_intervals(versions))
    version = _next_version(spark, table)
    merged.write.mode("overwrite").parquet(f"{table}/v={version}")
    return spark.read.parquet(f"{table}/v={version}").select(*HISTORY_COLUMNS)


def _intervals(versions: DataFrame) -> DataFrame:
    """Validity intervals of job versions (job_id, valid_from, line); the last one of each job is open."""
    following = F.lead("valid_from").over(Window.partitionBy("job_id").orderBy("valid_from"))
    fields = fields_of(F.col("line"))
    return versions.withColumn("valid_to", following).select(
        "job_id", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"),
        _region_or_null(field(fields, 2)).alias("region_id"), field(fields, 1).alias("title"), "line")


def job_version_churn(job_lines: DataFrame) -> DataFrame:
    """How often each job moved to another region between its versions, for jobs that did.

    Versions without a region say nothing about it and are passed over.
    """
    versions = job_candidates(job_lines).groupBy("job_id", "updated_at").agg(F.max("value").alias("value"))
    regions = versions.select("job_id", "updated_at", field(fields_of(F.col("value")), 2).alias("region")).where("region != ''")
    before = F.lag("region").over(Window.partitionBy("job_id").orderBy("updated_at"))
    moves = regions.withColumn("moved", before != F.col("region")).groupBy("job_id").agg(F.count_if("moved").alias("changes"))
    return moves.where("changes > 0")


def run_job_version_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    return job_version_churn(Tables(spark, tables_dir).job_lines())


def quarantine_job_lines(job_lines: DataFrame) -> DataFrame:
    """Job lines the job dimension cannot use, with the first failed check."""
    f = fields_of(F.col("value"))
    df = job_lines.select("value", f.alias("_f"))
    ff = F.col("_f")
    reason = (
        F.when(F.size(ff) < MIN_JOB_FIELDS, F.lit("narrow"))
        .when(integer_value(field(ff, 0)).isNull(), F.lit("bad_id"))
        .when(utc_timestamp_of(field(ff, 4)).isNull(), F.lit("bad_time"))
        .when(F.trim(field(ff, 2)) == "", F.lit("no_region"))
    )
    out = df.select("value", F.size(ff).alias("fields"), reason.alias("reason"))
    return out.where(F.col("reason").isNotNull())


def current_schools(schools: DataFrame) -> DataFrame:
    """One row per school id: its latest version, all columns as stored.

    Rows equal in id and updated_at are equal in every column, so the grouped
    max over a struct led by updated_at picks one exact row.
    """
    cols = ["updated_at", "user_id", "name", "city_code", "region_code", "kind"]
    best = schools.groupBy("id").agg(F.max(F.struct(*cols)).alias("_s"))
    return best.select(
        "id", *[F.col(f"_s.{c}").alias(c) for c in ["user_id", "name", "city_code", "region_code", "kind", "updated_at"]]
    )


def school_regions(schools: DataFrame) -> DataFrame:
    """id, region_code (trimmed, upper case) and city_code of each current school."""
    cur = current_schools(schools)
    return cur.select(
        F.col("id").alias("school_id"),
        F.upper(F.trim("region_code")).alias("region_code"),
        "city_code",
        "name",
    )


def run_parse_job_lines(spark, tables_dir: str) -> DataFrame:
    return job_table(Tables(spark, tables_dir).job_lines())


def run_current_jobs(spark, tables_dir: str, table: str | None = None) -> DataFrame:
    """Merge the dump into the persistent current job table and return it."""
    from jobtrail.session import run_folder

    table = table or run_folder(spark, "current_jobs")
    return merge_current_jobs(spark, Tables(spark, tables_dir).job_lines(), table)


def run_job_history(spark, tables_dir: str) -> DataFrame:
    return job_history(Tables(spark, tables_dir).job_lines())


def run_current_schools(spark, tables_dir: str) -> DataFrame:
    return current_schools(Tables(spark, tables_dir).schools())


def run_quarantine_job_lines(spark, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write rejected job lines to a quarantine folder and return them."""
    from jobtrail.session import run_folder

    out = out or run_folder(spark, "quarantine_job_lines")
    quarantine_job_lines(Tables(spark, tables_dir).job_lines()).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# DuckDB statements of the dimensions, extending the shared expressions.
def _duck(body: str) -> str:
    from jobtrail.plans.actions import USABLE_ACTIONS_DUCKDB_CTE

    return USABLE_ACTIONS_DUCKDB_CTE + body


PARSE_JOB_LINES_DUCKDB = (
    "SELECT f[1] AS JobId, f[3] AS regionId FROM (SELECT string_split(value, chr(9)) AS f FROM job_lines)"
    " WHERE len(f) >= 51"
)
CURRENT_JOBS_DUCKDB = _duck(
    "SELECT job_id, f[2] AS title, region_id, updated_at, f[6] AS salary, f[9] AS job_type FROM current_job"
)
JOB_HISTORY_DUCKDB = _duck(
    "SELECT job_id, updated_at AS valid_from,"
    " lead(updated_at) OVER (PARTITION BY job_id ORDER BY updated_at) AS valid_to,"
    " lead(updated_at) OVER (PARTITION BY job_id ORDER BY updated_at) IS NULL AS is_current,"
    " CASE WHEN g[3] = '' THEN NULL ELSE g[3] END AS region_id, g[2] AS title FROM ("
    " SELECT job_id, updated_at, string_split(max(value), chr(9)) AS g FROM job_candidates"
    " WHERE job_id IS NOT NULL AND updated_at IS NOT NULL GROUP BY 1, 2)"
)
CURRENT_SCHOOLS_DUCKDB = (
    "SELECT id, user_id, name, city_code, region_code, kind, updated_at FROM schools"
    " QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1"
)
QUARANTINE_JOB_LINES_DUCKDB = (
    "SELECT value, CAST(len(f) AS INTEGER) AS fields, reason FROM ("
    " SELECT value, f, CASE WHEN len(f) < 51 THEN 'narrow'"
    "  WHEN NOT (regexp_matches(f[1], '^ *[+-]?[0-9]+ *$') AND TRY_CAST(trim(f[1], ' ') AS BIGINT) IS NOT NULL)"
    "   THEN 'bad_id'"
    "  WHEN NOT (regexp_matches(f[5], '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')"
    "   AND try_strptime(f[5], '%Y-%m-%d %H:%M:%S') IS NOT NULL) THEN 'bad_time'"
    "  WHEN trim(f[3], ' ') = '' THEN 'no_region' END AS reason"
    " FROM (SELECT value, string_split(value, chr(9)) AS f FROM job_lines)) WHERE reason IS NOT NULL"
)
