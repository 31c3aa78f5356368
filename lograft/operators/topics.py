"""Operators over topic records (key, value, topic, partition, offset,
timestamp, timestampType), the row shape of a Kafka source.

They work the same on a batch table and on a streaming DataFrame unless
noted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lograft.functions.text import utf8_lenient, utf8_or_null

POSITION = ["topic", "partition", "offset"]
TOPIC_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]
# Topic order: offsets rise within a partition; partitions interleave.
SEQ_PARTITION_SLOTS = 65536


def topic_seq() -> Column:
    """A total order over one topic: offset * 65536 + partition."""
    return (F.col("offset") * SEQ_PARTITION_SLOTS + F.col("partition")).cast("long")


def of_topic(df: DataFrame, topic: str | None) -> DataFrame:
    return df if topic is None else df.filter(F.col("topic") == topic)


def dedupe_positions(df: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): replayed copies are dropped.

    In batch this is a hash aggregate with map-side partial dedupe; on a
    stream the seen positions are kept as state in the state store.
    """
    return df.dropDuplicates(POSITION)


def distinct_positions(df: DataFrame, *columns: Column) -> DataFrame:
    """One row per topic position holding only ``columns`` (plus the position).

    Copies of a position are identical rows, so columns derived from one row
    are computed before the dedupe: the shuffle then carries these few
    columns instead of whole record values.
    """
    return df.select(*[F.col(c) for c in POSITION], *columns).dropDuplicates(POSITION)


def problem(df: DataFrame) -> Column:
    """Why a record cannot be used: 'null value', 'invalid utf-8', 'null key' or NULL."""
    return (F.when(F.col("value").isNull(), F.lit("null value"))
            .when(utf8_or_null("value").isNull(), F.lit("invalid utf-8"))
            .when(F.col("key").isNull(), F.lit("null key")))


def decoded(df: DataFrame) -> DataFrame:
    """Add ``seq``, ``service`` (key as UTF-8) and ``text`` (value as UTF-8,
    NULL when missing or not valid UTF-8)."""
    return (df.withColumn("seq", topic_seq())
            .withColumn("service", utf8_lenient("key"))
            .withColumn("text", utf8_or_null("value")))


def keyed_table(df: DataFrame) -> DataFrame:
    """(seq, service, content): key and value decoded, invalid bytes as U+FFFD."""
    return df.select(topic_seq().alias("seq"), utf8_lenient("key").alias("service"),
                     utf8_lenient("value").alias("content"))


def tail_lines(df: DataFrame) -> DataFrame:
    """(seq, message, error): each record rendered as a received message."""
    text = utf8_or_null("value")
    err = (F.when(F.col("value").isNull(), F.lit("null value"))
           .when(text.isNull(), F.lit("invalid utf-8")))
    return df.select(topic_seq().alias("seq"),
                     F.when(err.isNull(), F.concat(F.lit("Received message: "), text)).alias("message"),
                     err.alias("error"))
