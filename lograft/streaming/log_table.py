"""Lands a log topic as a parsed table with one partition per day.

Below its day, every micro-batch has a folder of its own.  A micro-batch that
is run again after a stop replaces exactly the folders it wrote before, so no
record is added twice, and a late record lands in its own day without touching
what is there.  Records that cannot be decoded go to a quarantine table, which
is written in the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lograft.functions.headers import first_line, parse_header
from lograft.functions.text import rstrip_ws, utf8_lenient, utf8_or_null
from lograft.operators import topics as t
from lograft.streaming.common import start

TABLE = "topic string, partition int, offset long, service string, ts timestamp, level string, thread string, logger string, " \
        "message string, details string, day date, batch long"
QUARANTINE = "topic string, partition int, offset long, reason string, key binary, value binary, batch long"


def utc_date(ts: Column | str) -> Column:
    """Date of a timestamp in UTC, whatever the time zone of the session."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


def parsed_records(rows: DataFrame) -> DataFrame:
    """Topic records as rows of the table; the header is read from the first line of the value.

    A first line without a header is the message itself.  What follows it,
    such as a stack trace, is in ``details``.
    """
    text = F.col("text")
    message = F.when(F.col("h.format").isNull(), rstrip_ws(first_line(text))).otherwise(F.col("h.message"))
    rest = F.when(F.contains(text, F.lit("\n")), rstrip_ws(text.substr(F.length(first_line(text)) + 2, F.length(text))))
    return (rows.withColumn("text", utf8_or_null("value")).withColumn("h", parse_header(first_line(text)))
            .select(*t.POSITION, utf8_lenient("key").alias("service"), "h.ts", "h.level", "h.thread", "h.logger",
                    message.alias("message"), F.when(rest != "", rest).alias("details"), utc_date("timestamp").alias("day")))


def start_log_table(topic_rows: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep the table and the quarantine in ``root`` up to date with a stream of topic records.

    Each topic position is stored once; copies that are delivered again are
    dropped.  Started again with the same folder, the job goes on where it
    stopped.  Read the results with :func:`log_table` and :func:`quarantine`.
    """
    def sink(batch: DataFrame, number: int) -> None:
        batch = batch.withColumn("reason", t.problem(batch)).withColumn("batch", F.lit(number).cast("long")).persist()
        unusable = F.coalesce(F.col("reason").isin("null value", "invalid utf-8"), F.lit(False))
        for rows, name, by in ((parsed_records(batch.where(~unusable)).withColumn("batch", F.lit(number).cast("long")),
                                "table", ["day", "batch"]),
                               (batch.where(unusable).select(*t.POSITION, "reason", "key", "value", "batch"),
                                "quarantine", ["batch"])):
            # One task writes a day unless that is large; then Spark splits it.
            (rows.hint("rebalance", *by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(*by).parquet(f"{root}/{name}"))
        batch.unpersist()

    return start(t.dedupe_positions(topic_rows), f"{root}/checkpoint", sink=sink, trigger=trigger)


def log_table(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(TABLE).parquet(f"{root}/table").select(
        *t.POSITION, "day", "service", "ts", "level", "thread", "logger", "message", "details")


def quarantine(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(QUARANTINE).parquet(f"{root}/quarantine").drop("batch")
