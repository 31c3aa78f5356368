"""Jobs over the log topic (``log_topic``: the rows a Kafka source yields)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lograft.functions.headers import first_line, header_level, header_ts, parse_header
from lograft.functions.text import tokens, utf8_lenient, utf8_or_null
from lograft.operators import topics as t
from lograft.operators.ranking import with_running
from lograft.operators.sql_tables import sql_named_tables
from lograft.operators.words import print_line
from lograft.plans.streams import run
from lograft.session import work_dir
from lograft.sinks.console import print_lines
from lograft.sources.tables import read_table, stream_table
from lograft.streaming.common import start

APP_TOPIC = "app_logs"


def log_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_topic")


def read_topic_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The app topic, read as a stream from its start, as (seq, service, content) strings, replays included."""
    root = work_dir(spark, "keyed-topic")
    keyed = t.keyed_table(t.of_topic(stream_table(spark, data_dir, "log_topic"), APP_TOPIC))
    run(start(keyed, f"{root}/checkpoint", path=f"{root}/out"))
    return spark.read.schema(keyed.schema).parquet(f"{root}/out")


def topic_console_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed topic table printed as change rows: ``+I[service, content]``.  Returns what was printed."""
    keyed = read_topic_keyed(spark, data_dir)
    printed = keyed.select("seq", print_line(F.lit("+I"), F.col("service"), F.col("content")).alias("line"))
    print_lines(printed, "line")
    return printed


def topic_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every app-topic record rendered as 'Received message: ...', or flagged."""
    return t.tail_lines(t.of_topic(log_topic(spark, data_dir), APP_TOPIC))


def dedupe_topic_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per topic position, all seven columns as stored."""
    return t.dedupe_positions(log_topic(spark, data_dir)).select(*t.TOPIC_COLUMNS)


def quarantine_bad_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct positions whose record lacks a value, is not UTF-8 or lacks a key.

    :func:`clean_topic_records` passes the others on.  Records are checked
    before replays are removed, so only failing records carry their bytes
    through the shuffle.
    """
    df = log_topic(spark, data_dir)
    checked = df.withColumn("reason", t.problem(df)).filter(F.col("reason").isNotNull())
    return t.distinct_positions(checked, F.col("reason"), F.col("value").alias("raw")).select(
        "topic", "partition", "offset", "reason", "raw")


def clean_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct positions that pass every record check."""
    df = t.dedupe_positions(log_topic(spark, data_dir))
    return df.filter(t.problem(df).isNull()).select(*t.TOPIC_COLUMNS)


def partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: records, replays, offset range and late stamps.

    A record is late when its timestamp is more than 60 s before the largest
    timestamp of lower offsets in its partition: a running max computed with
    a segmented prefix scan, so a busy partition spans many tasks.
    """
    rows = log_topic(spark, data_dir).select("topic", "partition", "offset", "timestamp")
    per_position = rows.groupBy(*t.POSITION).agg(F.count(F.lit(1)).alias("_copies"),
                                                  F.first("timestamp").alias("timestamp"))
    ordered = with_running(per_position, ["topic", "partition"], ["offset"],
                           F.unix_micros("timestamp"), "_prev_max", how="max", exclusive=True)
    late = F.unix_micros("timestamp") < F.col("_prev_max") - F.lit(60_000_000)
    return (ordered.groupBy("topic", "partition")
            .agg(F.count(F.lit(1)).alias("records"),
                 (F.sum("_copies") - F.count(F.lit(1))).cast("long").alias("replays"),
                 F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
                 F.count_if(late).alias("late")))


def ingest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per topic and one-second window of record time."""
    df = t.dedupe_positions(log_topic(spark, data_dir).select(*t.POSITION, "timestamp"))
    return (df.groupBy("topic", F.window("timestamp", "1 second").alias("w"))
            .agg(F.count(F.lit(1)).alias("messages"))
            .select("topic", F.col("w.start").alias("window_start"), "messages"))


def usable_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct positions with a key and a valid UTF-8 value, decoded."""
    df = t.dedupe_positions(log_topic(spark, data_dir))
    return t.decoded(df.filter(F.col("key").isNotNull() & F.col("value").isNotNull())).filter(
        F.col("text").isNotNull())


def _usable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with a key and a valid UTF-8 value (replays not yet removed),
    with ``service`` and ``text`` decoded."""
    df = log_topic(spark, data_dir).filter(F.col("key").isNotNull() & F.col("value").isNotNull())
    return t.decoded(df).filter(F.col("text").isNotNull())


def is_error(text: Column) -> Column:
    """True when a decoded value is a bracket line of level ERROR or a kv
    line of level error (any case)."""
    # The level is NULL unless the text has one of the two forms (kv levels
    # are upper-cased), so the level alone decides.
    return F.coalesce(header_level(text) == "ERROR", F.lit(False))


def error_rate_per_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of error records per service in five-minute windows."""
    df = t.distinct_positions(_usable(spark, data_dir), F.col("service"), F.col("timestamp"),
                              is_error(F.col("text")).alias("_err"))
    return (df.groupBy("service", F.window("timestamp", "5 minutes").alias("w"))
            .agg(F.count(F.lit(1)).alias("records"), F.count_if("_err").alias("errors"))
            .select("service", F.col("w.start").alias("window_start"), "records", "errors",
                    (F.col("errors") / F.col("records")).cast("double").alias("error_rate")))


def error_burst_alerts(spark: SparkSession, data_dir: str, threshold: int = 3) -> DataFrame:
    """Services with at least ``threshold`` errors in a sliding ten-minute window."""
    errors = _usable(spark, data_dir).filter(is_error(F.col("text")))
    df = t.distinct_positions(errors, F.col("service"), F.col("timestamp"))
    return (df.groupBy("service", F.window("timestamp", "10 minutes", "1 minute").alias("w"))
            .agg(F.count(F.lit(1)).alias("errors"))
            .filter(F.col("errors") >= threshold)
            .select("service", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "errors"))


def record_delay_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per service, how far record times lag or lead the times in the lines."""
    rows = _usable(spark, data_dir).withColumn("_ts", header_ts(first_line("text")))
    delay = F.floor((F.unix_micros("timestamp") - F.unix_micros("_ts")) / 1000).cast("long")
    df = t.distinct_positions(rows.filter(F.col("_ts").isNotNull()), F.col("service"), delay.alias("d"))
    return (df.select("service", "d")
            .groupBy("service")
            .agg(F.count(F.lit(1)).alias("records"), F.min("d").alias("min_delay_ms"),
                 F.max("d").alias("max_delay_ms"), F.avg("d").cast("double").alias("avg_delay_ms"),
                 F.count_if(F.col("d") < -60000).alias("late_records")))


SERVICE_LINE_COUNTS_SQL = """
SELECT make_valid_utf8(CAST(key AS STRING)) AS service, count(*) AS records
FROM log_topic
GROUP BY 1
"""


def sql_service_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per service, answered in SQL over the topic registered by name."""
    return sql_named_tables(spark, {"log_topic": log_topic(spark, data_dir)}, SERVICE_LINE_COUNTS_SQL)


def running_count_per_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each app-topic record numbered within its service in topic order."""
    df = t.of_topic(log_topic(spark, data_dir), APP_TOPIC).select(
        t.topic_seq().alias("seq"), utf8_lenient("key").alias("service"))
    counted = with_running(df, ["service"], ["seq"], F.lit(1).cast("long"), "n")
    return counted.select("seq", "service", F.col("n").cast("long"))


def approx_heavy_words(spark: SparkSession, data_dir: str, phi: float = 0.001) -> DataFrame:
    """Tokens making up at least ``phi`` of all app-topic tokens, with counts.

    Counts are exact (partial counts are merged before the shuffle), which
    meets any error bound of an approximate answer.
    """
    df = t.dedupe_positions(t.of_topic(log_topic(spark, data_dir), APP_TOPIC).select(*t.POSITION, "value"))
    toks = df.select(F.explode(tokens(utf8_or_null("value"))).alias("word"))
    counts = toks.groupBy("word").agg(F.count(F.lit(1)).alias("count_estimate"))
    total = counts.agg(F.sum("count_estimate")).first()[0] or 0
    return counts.filter(F.col("count_estimate") >= F.lit(phi * total)).select("word", "count_estimate")


HEARTBEAT = "Heartbeat from "


def sessions(events: DataFrame, who: str, at: str, tie: list[str], gap_minutes: int) -> DataFrame:
    """Unbroken runs of ``events`` per ``who``: start, end, events and silence_ms since the run before.

    An event at most ``gap_minutes`` after the one before belongs to the same
    run.  ``tie`` orders events of the same time.  Events are compared with
    the one before across tasks, so one very busy ``who`` is spread over many.
    """
    order = [at, *tie]
    linked = with_running(events, [who], order, F.col(at), "previous", how="max", exclusive=True)
    gap = F.unix_micros(at) - F.unix_micros("previous")
    starts = F.coalesce(gap > gap_minutes * 60_000_000, F.lit(True))
    numbered = with_running(linked.withColumn("silence", F.when(starts, F.floor(gap / 1000))), [who], order,
                            starts.cast("long"), "run")
    return numbered.groupBy(who, "run").agg(F.min(at).alias("start"), F.max(at).alias("end"), F.count(F.lit(1)).alias("events"),
                                            F.max("silence").alias("silence_ms")).drop("run")


def host_heartbeat_sessions(spark: SparkSession, data_dir: str, gap_minutes: int = 10) -> DataFrame:
    """When each host was up, by its heartbeats, and how long it was silent before."""
    message = parse_header(first_line(utf8_or_null("value")))["message"]
    host = F.when(message.startswith(HEARTBEAT), message.substr(len(HEARTBEAT) + 1, 1 << 30))
    beats = t.distinct_positions(log_topic(spark, data_dir).withColumn("host", host).where(
        (F.size(tokens("host")) == 1) & (F.element_at(tokens("host"), 1) == F.col("host"))), F.col("host"), F.col("timestamp"))
    return sessions(beats, "host", "timestamp", t.POSITION, gap_minutes).select(
        "host", F.col("start").alias("session_start"), F.col("end").alias("session_end"), F.col("events").alias("heartbeats"),
        "silence_ms")
