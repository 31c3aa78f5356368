"""Streams over topic records: replay removal, per-minute counts and
per-service running counters."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from lograft.functions.text import utf8_lenient, utf8_or_null
from lograft.operators import topics as t
from lograft.session import ship_package


def dedupe_stream(topic_rows: DataFrame) -> DataFrame:
    """Pass each (topic, partition, offset) on once; seen positions are state."""
    return t.dedupe_positions(topic_rows).select(*t.TOPIC_COLUMNS)


def minute_counts(topic_rows: DataFrame, topic: str | None = "app_logs", delay: str = "6 hours") -> DataFrame:
    """Records per service and minute of record time, emitted once the
    watermark (largest time seen minus ``delay``) closes the minute.

    Replayed copies count once.  Seen positions are kept until the watermark
    passes their time; later copies are dropped as late."""
    rows = t.of_topic(topic_rows, topic).select(utf8_lenient("key").alias("service"), "timestamp", "partition", "offset")
    return (rows.withWatermark("timestamp", delay).dropDuplicates(["partition", "offset", "timestamp"])
            .groupBy("service", F.window("timestamp", "1 minute").alias("w"))
            .agg(F.count(F.lit(1)).alias("records"))
            .select("service", F.col("w.start").alias("window_start"), "records"))


def _count_rows(key, pdfs: Iterator[pd.DataFrame], state):
    n = int(state.get[0]) if state.exists else 0
    frames = [p for p in pdfs if not p.empty]
    if not frames:
        return
    pdf = pd.concat(frames).sort_values("seq", kind="stable")
    counts = list(range(n + 1, n + len(pdf) + 1))
    state.update((n + len(pdf),))
    yield pd.DataFrame({"seq": pdf["seq"].to_numpy(), "service": [key[0]] * len(pdf), "n": counts})


def running_counts(topic_rows: DataFrame, topic: str | None = "app_logs") -> DataFrame:
    """Each record numbered within its service in seq order; the counter is
    state, so numbering continues across micro-batches and restarts."""
    ship_package(topic_rows.sparkSession)
    rows = t.of_topic(topic_rows, topic).select(t.topic_seq().alias("seq"), utf8_lenient("key").alias("service"))
    return rows.groupBy("service").applyInPandasWithState(
        _count_rows, "seq long, service string, n long", "n long", "append", GroupStateTimeout.NoTimeout)


def error_bursts(topic_rows: DataFrame, threshold: int = 3, delay: str = "6 hours") -> DataFrame:
    """Services with at least ``threshold`` error records in a sliding ten-minute
    window (every minute), emitted once the watermark closes the window."""
    from lograft.plans.topics import is_error

    rows = t.dedupe_positions(topic_rows.filter(F.col("key").isNotNull() & F.col("value").isNotNull()))
    errors = (rows.select(utf8_lenient("key").alias("service"), "timestamp",
                          utf8_or_null("value").alias("text"))
              .filter(F.col("text").isNotNull() & is_error(F.col("text"))))
    return (errors.withWatermark("timestamp", delay)
            .groupBy("service", F.window("timestamp", "10 minutes", "1 minute").alias("w"))
            .agg(F.count(F.lit(1)).alias("errors"))
            .filter(F.col("errors") >= threshold)
            .select("service", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "errors"))


def tail(topic_rows: DataFrame, topic: str | None = "app_logs") -> DataFrame:
    """(seq, message, error) per delivered record; run with a checkpoint, a
    restart resumes after the last committed position."""
    return t.tail_lines(t.of_topic(topic_rows, topic))
