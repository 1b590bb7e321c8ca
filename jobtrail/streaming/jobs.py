"""Streaming jobs over the landing folder of the action log.

Every job reads the landed Parquet files with a declared schema, in arrival
order, and runs until the available files are consumed (``availableNow``);
started again later, it resumes from its checkpoint. Exactly-once output comes
from Spark's file sink (its metadata log) or from ``foreachBatch`` writes keyed
by the micro-batch id, which a replay overwrites with the same rows.

Lines are de-duplicated by their whole text in the state store, so a copy is
dropped however late it lands. Where the arrival matters, the one that arrived
first is kept of copies that land together. RocksDB keeps a digest of each text.

Hours and sessions take two queries: the first drops copies and lines that landed
too late, the second keeps windows in Spark's state store and emits each once the
watermark has passed it. The second takes all that the first has found in one
micro-batch, as lines of the same arrival day may lie in any of its files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobtrail.functions.text import raw_field
from jobtrail.plans.actions import enrichable_lines, failure_reason, is_usable, typed_action_columns
from jobtrail.plans.dimensions import job_table
from jobtrail.plans.enrichment import ENRICHED_COLUMNS, enrich, school_table
from jobtrail.sources.tables import Tables
from jobtrail.streaming.state import BatchLog

ACTION_LINE_SCHEMA = T.StructType([
    T.StructField("value", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("arrival_time", T.TimestampType()),
])

HOUR = 3600
LATENESS_SECONDS = 2 * HOUR
SESSION_GAP_SECONDS = 30 * 60
MOST_AHEAD_SECONDS = 10 * 60

# The state has a row for every line text, more than executors can keep in memory.
# RocksDB keeps it on their disks, and a micro-batch uploads only its changes.
_STATE_STORE = "spark.sql.streaming.stateStore"
STATE_ON_DISK = {
    f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE}.rocksdb.boundedMemoryUsage": "true",
    # counting the rows of the state would read each key once more
    f"{_STATE_STORE}.rocksdb.trackTotalNumberOfRows": "false",
}


def action_stream(spark: SparkSession, landing: str, files_per_trigger: int = 100) -> DataFrame:
    """The landed action-log files as a stream, oldest file first."""
    return (
        spark.readStream.schema(ACTION_LINE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(landing)
    )


def _text_key(value: Column) -> Column:
    """The digits of the event time, two a byte, and the SHA-256 digest of the whole text.

    New lines mostly have later event times than those before, so their keys
    follow the stored ones, and RocksDB seldom has to merge its files.
    """
    digits = F.translate(F.substring(raw_field(value, 3), 1, 19), "-: ", "")
    return F.concat(F.coalesce(F.unhex(digits), F.lit(bytearray())), F.unhex(F.sha2(value, 256)))


def first_copies(lines: DataFrame, *columns: str) -> DataFrame:
    """``columns`` of the first copy of each line text, in the micro-batch in which it lands.

    Of copies that land together, the one with the smallest columns is first.
    The state holds them per text, with the time of its first micro-batch; in
    any later one the text is known and nothing comes out. The query has to run
    in update mode.
    """
    first = F.min(F.struct("since", *columns)).alias("copy")
    texts = lines.select(_text_key(F.col("value")).alias("text"), *columns, F.current_timestamp().alias("since"))
    # for the least struct Spark sorts by key, the order in which RocksDB stores fastest
    seen = texts.groupBy("text").agg(first)
    return seen.where(F.col("copy.since") == F.current_timestamp()).select(*[f"copy.{c}" for c in columns])


def _run(spark: SparkSession, writer, checkpoint: str, settings: dict[str, str] = STATE_ON_DISK) -> None:
    """Consume the available files; ``settings`` of the session hold for this query only."""
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    query.awaitTermination()


def typed_stream(lines: DataFrame) -> DataFrame:
    """Usable lines with their typed columns and the UTC date and hour of the event."""
    v = F.col("value")
    typed = lines.select("value", "arrival_time", *typed_action_columns(v), F.to_date(F.substring(raw_field(v, 3), 1, 10)).alias("event_date"))
    return typed.withColumn("event_hour", F.timestamp_seconds(F.floor(F.unix_seconds("event_time") / HOUR) * HOUR))


# Enrichment -------------------------------------------------------------------


def stream_enrich_actions(spark: SparkSession, landing: str, tables_dir: str, sink: str, checkpoint: str) -> DataFrame:
    """Enrich lines as they land; the file sink commits each micro-batch once.

    The dimensions are static tables joined to each micro-batch.
    """
    tables = Tables(spark, tables_dir)
    sample = enrichable_lines(action_stream(spark, landing))
    rows = enrich(sample, job_table(tables.job_lines()), school_table(tables.schools()))
    _run(spark, rows.writeStream.format("parquet").option("path", sink).outputMode("append"), checkpoint)
    return spark.read.parquet(sink).select(*ENRICHED_COLUMNS)


def stream_dedup_actions(spark: SparkSession, landing: str, sink: str, checkpoint: str) -> DataFrame:
    """Keep each line text once: seen texts live in the checkpointed state store."""
    log = BatchLog(spark, sink, ACTION_LINE_SCHEMA)
    lines = first_copies(action_stream(spark, landing), "arrival_time", "file_name", "line_no", "value")
    _run(spark, lines.writeStream.outputMode("update").foreachBatch(log.write), checkpoint)
    return log.read()


QUARANTINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()), T.StructField("reason", T.StringType()),
])
PARSED_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("bg", T.LongType()), T.StructField("action", T.StringType()),
    T.StructField("user_id", T.LongType()), T.StructField("event_time", T.TimestampType()),
    T.StructField("school_id", T.LongType()), T.StructField("job_id", T.LongType()),
    T.StructField("arrival_time", T.TimestampType()),
])


def stream_quarantine_lines(spark: SparkSession, landing: str, out: str, checkpoint: str) -> DataFrame:
    """Split landing lines into a typed sink and a quarantine sink per micro-batch.

    Both sinks are written by batch id, so a replayed batch replaces its own
    output in both and neither sink ever holds a batch twice.
    """
    parsed_log = BatchLog(spark, f"{out}/parsed", PARSED_SCHEMA)
    bad_log = BatchLog(spark, f"{out}/quarantine", QUARANTINE_SCHEMA)
    lines = action_stream(spark, landing).withColumn("reason", failure_reason(F.col("value")))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        good = batch.where(F.col("reason").isNull()).select(
            "file_name", "line_no", "arrival_time", *typed_action_columns(F.col("value"))
        )
        parsed_log.write(good, batch_id)
        bad_log.write(batch.where(F.col("reason").isNotNull()), batch_id)
        batch.unpersist()

    _run(spark, lines.writeStream.foreachBatch(write), checkpoint)
    return bad_log.read()


# Windows that close ------------------------------------------------------------


def _lines_in_time(
    spark: SparkSession, landing: str, out: str, checkpoint: str, keys: list[T.StructField], close: Column,
) -> DataFrame:
    """Counts of the lines that landed in time, per ``keys``, as a stream for Spark's event-time windows.

    A line is in time if its first copy lands at ``close`` (epoch seconds) or
    before. All others are counted per event hour in ``out/dropped``, as are
    lines dated ``MOST_AHEAD_SECONDS`` or more after they landed: such a wrong
    clock would close all windows early. Each micro-batch stores its counts
    under its id, so a replay replaces them, and one hot key is few rows.
    """
    names = [k.name for k in keys]
    in_time = BatchLog(spark, f"{out}/in_time", T.StructType([*keys, T.StructField("n", T.LongType())]))
    dropped = BatchLog(spark, f"{out}/dropped", T.StructType([
        T.StructField("event_hour", T.TimestampType()), T.StructField("n", T.LongType())
    ]))
    landed = F.unix_seconds("arrival_time")
    counts = (landed <= close) & (F.unix_seconds("event_time") < landed + MOST_AHEAD_SECONDS)

    def write(batch: DataFrame, batch_id: int) -> None:
        # few or small rows are kept for the two writes, not the lines
        found = batch.groupBy(*batch.columns).agg(F.count(F.lit(1)).alias("n")).persist()
        in_time.write(found.where("_counts"), batch_id)
        dropped.write(found.where("not _counts").groupBy("event_hour").agg(F.sum("n").alias("n")), batch_id)
        found.unpersist()

    columns = dict.fromkeys(["arrival_time", "event_time", *names, "event_hour"])
    lines = first_copies(typed_stream(action_stream(spark, landing).where(is_usable(F.col("value")))), *columns)
    typed = lines.select(counts.alias("_counts"), *dict.fromkeys([*names, "event_hour"]))
    _run(spark, typed.writeStream.outputMode("update").foreachBatch(write), f"{checkpoint}/lines")
    return in_time.stream()


def _emit_closed(windows: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Write each window once, when the watermark has passed it; returns all windows written so far."""
    spark = windows.sparkSession
    # windows leave the state when they close, and are much slower in RocksDB
    _run(spark, windows.writeStream.format("parquet").option("path", f"{out}/emitted").outputMode("append"), f"{checkpoint}/windows", {})
    return spark.read.schema(windows.schema).parquet(f"{out}/emitted")


def _open_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The windows that can still change, from the state store of the query that emits them."""
    return spark.read.format("statestore").load(f"{checkpoint}/windows")


def _hourly_counts(
    spark: SparkSession, landing: str, out: str, checkpoint: str, key: T.StructField, above: int = 0,
) -> DataFrame:
    """Lines per event hour and ``key`` where more than ``above``: closed hours, then those still open."""
    hour = T.StructField("event_hour", T.TimestampType())
    close = F.unix_seconds("event_hour") + HOUR + LATENESS_SECONDS
    lines = _lines_in_time(spark, landing, out, checkpoint, [hour, key], close)
    windows = lines.withWatermark("event_hour", f"{LATENESS_SECONDS + MOST_AHEAD_SECONDS} seconds").groupBy(
        F.window("event_hour", f"{HOUR} seconds"), key.name).agg(F.sum("n").alias("actions"))
    closed = _emit_closed(windows.select(F.col("window.start").alias("event_hour"), key.name, "actions").where(F.col("actions") > above),
                          out, checkpoint)
    still_open = _open_windows(spark, checkpoint).select(
        F.col("key.window.start").alias("event_hour"), f"key.{key.name}", F.col("value.sum").alias("actions"))
    return closed.unionByName(still_open.where(F.col("actions") > above))


def stream_hourly_action_counts(spark: SparkSession, landing: str, out: str, checkpoint: str) -> DataFrame:
    """Lines per event hour and action; lines that land over two hours after the hour's end don't count.

    ``out/emitted`` gets each hour once, after it closes. The result adds the
    current counts of hours still open when the available files are consumed.
    Dropped lines are counted per event hour in ``out/dropped``.
    """
    counts = _hourly_counts(spark, landing, out, checkpoint, T.StructField("action", T.StringType()))
    return counts.select("event_hour", "action", "actions")


def stream_bot_alerts(spark: SparkSession, landing: str, out: str, checkpoint: str, max_per_hour: int = 500) -> DataFrame:
    """One alert per (user, event hour) above ``max_per_hour`` counted lines.

    ``out/emitted`` holds alerts only, each once, written when its hour closes.
    The result adds the hours still open at the end of the available files
    that are already above the limit; their counts can still grow.
    """
    counts = _hourly_counts(spark, landing, out, checkpoint, T.StructField("user_id", T.LongType()), max_per_hour)
    return counts.select("user_id", "event_hour", "actions")


def stream_user_sessions(spark: SparkSession, landing: str, out: str, checkpoint: str) -> DataFrame:
    """Sessions of each user; lines that land over two hours after their event time don't count.

    ``out/emitted`` gets each session once, when no counted line can extend it
    any more. The result adds the sessions still open when the available files
    are consumed.
    """
    keys = [T.StructField("user_id", T.LongType()), T.StructField("event_time", T.TimestampType())]
    lines = _lines_in_time(spark, landing, out, checkpoint, keys, F.unix_seconds("event_time") + LATENESS_SECONDS)
    # Spark joins a line that comes exactly one gap after the last one, too
    windows = lines.withWatermark("event_time", f"{LATENESS_SECONDS + MOST_AHEAD_SECONDS} seconds").groupBy(
        F.session_window("event_time", f"{SESSION_GAP_SECONDS} seconds").alias("window"), "user_id").agg(F.sum("n").alias("actions"))

    def session(window: str) -> list[Column]:
        last = F.col(f"{window}.end") - F.make_dt_interval(secs=F.lit(SESSION_GAP_SECONDS))
        return [F.col(f"{window}.start").alias("session_start"), last.alias("session_end")]

    closed = _emit_closed(windows.select("user_id", *session("window"), "actions"), out, checkpoint)
    still_open = _open_windows(spark, checkpoint).select("key.user_id", *session("value.session_window"), F.col("value.sum").alias("actions"))
    return closed.unionByName(still_open)


# Running totals -----------------------------------------------------------------


def _pair_totals(
    spark: SparkSession, landing: str, out: str, checkpoint: str, group: list[T.StructField], member: str,
    action: str | None = None,
) -> DataFrame:
    """Totals of lines and distinct members per group, up to date after every micro-batch.

    Each micro-batch stores only its own counts per group and member, and
    readers add them up. So its work doesn't grow with what came before, and a
    replayed batch replaces its own counts.
    """
    names = [g.name for g in group]
    log = BatchLog(spark, f"{out}/counts", T.StructType([*group, T.StructField(member, T.LongType()), T.StructField("lines", T.LongType())]))
    v = F.col("value")
    lines = action_stream(spark, landing)
    if action is not None:
        # first, as it is cheap and spares most lines the full check
        lines = lines.where(F.lower(F.trim(raw_field(v, 1))) == action)
    stream = first_copies(typed_stream(lines.where(is_usable(v))), *names, member)

    def write(batch: DataFrame, batch_id: int) -> None:
        log.write(batch.groupBy(*names, member).agg(F.count(F.lit(1)).alias("lines")), batch_id)

    _run(spark, stream.writeStream.outputMode("update").foreachBatch(write), checkpoint)
    members = log.read().groupBy(*names, member).agg(F.sum("lines").alias("lines"))
    return members.groupBy(*names).agg(F.sum("lines").alias("actions"), F.count(F.lit(1)).alias("members"))


def stream_job_apply_totals(spark: SparkSession, landing: str, out: str, checkpoint: str) -> DataFrame:
    """Running application lines and distinct applicants per job."""
    totals = _pair_totals(
        spark, landing, out, checkpoint, [T.StructField("job_id", T.LongType())], "user_id", "apply",
    )
    return totals.select("job_id", F.col("actions").alias("applies"), F.col("members").alias("appliers"))


def stream_school_daily_upsert(spark: SparkSession, landing: str, out: str, checkpoint: str) -> DataFrame:
    """Per-school daily lines and distinct users, merged by key each micro-batch.

    Late lines update their own day however late they land.
    """
    totals = _pair_totals(
        spark, landing, out, checkpoint,
        [T.StructField("school_id", T.LongType()), T.StructField("event_date", T.DateType())], "user_id",
    )
    return totals.select("school_id", "event_date", "actions", F.col("members").alias("users"))


# DuckDB statements of the final sink contents, over the raw table.
def _duck(body: str) -> str:
    from jobtrail.plans.actions import USABLE_ACTIONS_DUCKDB_CTE

    return USABLE_ACTIONS_DUCKDB_CTE + body


_DUCK_IN_TIME = "epoch(arrival_time) <= epoch(date_trunc('hour', event_time)) + 10800"

STREAM_DEDUP_ACTIONS_DUCKDB = (
    "SELECT value, file_name, line_no, arrival_time FROM action_lines"
    " QUALIFY row_number() OVER (PARTITION BY value ORDER BY arrival_time, file_name, line_no) = 1"
)
STREAM_HOURLY_ACTION_COUNTS_DUCKDB = _duck(
    "SELECT date_trunc('hour', event_time) AS event_hour, action, count(*) AS actions FROM usable"
    f" WHERE {_DUCK_IN_TIME} GROUP BY 1, 2"
)
STREAM_BOT_ALERTS_DUCKDB = _duck(
    "SELECT user_id, date_trunc('hour', event_time) AS event_hour, count(*) AS actions FROM usable"
    f" WHERE {_DUCK_IN_TIME} GROUP BY 1, 2 HAVING count(*) > 500"
)
STREAM_JOB_APPLY_TOTALS_DUCKDB = _duck(
    "SELECT job_id, count(*) AS applies, count(DISTINCT user_id) AS appliers FROM usable"
    " WHERE action = 'apply' GROUP BY 1"
)
STREAM_SCHOOL_DAILY_UPSERT_DUCKDB = _duck(
    "SELECT school_id, event_date, count(*) AS actions, count(DISTINCT user_id) AS users FROM usable GROUP BY 1, 2"
)
STREAM_USER_SESSIONS_DUCKDB = _duck(
    "SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS actions FROM ("
    " SELECT *, sum(CASE WHEN prev IS NULL OR epoch(event_time) - epoch(prev) > 1800 THEN 1 ELSE 0 END)"
    "  OVER (PARTITION BY user_id ORDER BY event_time ROWS UNBOUNDED PRECEDING) AS sid FROM ("
    "  SELECT *, lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS prev FROM usable"
    "  WHERE epoch(arrival_time) - epoch(event_time) <= 7200)) GROUP BY user_id, sid"
)


def _stream_quarantine_duckdb() -> str:
    from jobtrail.plans.actions import QUARANTINED_ACTIONS_DUCKDB

    return QUARANTINED_ACTIONS_DUCKDB.replace(
        "SELECT file_name, line_no, arrival_time, value, reason FROM checked",
        "SELECT file_name, line_no, value, reason FROM checked",
    )


STREAM_QUARANTINE_LINES_DUCKDB = _stream_quarantine_duckdb()
