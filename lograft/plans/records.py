"""Jobs over structured log records (``log_data``) and the customer table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lograft.functions.headers import hour_start
from lograft.functions.text import rstrip_ws
from lograft.session import work_dir
from lograft.sinks.topics import write_topic
from lograft.sources.tables import read_table

RECORD_FIELDS = ["timestamp", "service", "serviceInstance", "endpoint", "body", "traceContext", "tags", "layer"]


def log_data(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_data")


def tag_value(tags: Column, key: str) -> Column:
    """Value of the first tag pair whose key is exactly ``key`` (NULL if none)."""
    hits = F.filter(tags.getField("data"), lambda p: p.getField("key") == key)
    return F.get(hits, 0).getField("value")


def event_time(ms: Column) -> Column:
    """Epoch milliseconds as a timestamp; 0 (unset) gives NULL."""
    return F.when(ms != 0, F.timestamp_millis(ms))


def flatten_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One flat row per nested record, with level, logger and thread pulled out of the tags."""
    tags = F.col("tags")
    return log_data(spark, data_dir).select(
        event_time(F.col("timestamp")).alias("ts"), "service",
        F.col("serviceInstance").alias("instance"), "endpoint", "layer",
        F.col("traceContext.traceId").alias("trace_id"), F.col("traceContext.spanId").alias("span_id"),
        tag_value(tags, "level").alias("level"), tag_value(tags, "logger").alias("logger"),
        tag_value(tags, "thread").alias("thread"),
        rstrip_ws(F.col("body.text.text")).alias("text"))


def level_counts_per_service_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per service, UTC hour and upper-cased level tag ('UNKNOWN' when absent)."""
    df = log_data(spark, data_dir).filter(F.col("timestamp") != 0)
    level = F.coalesce(F.upper(tag_value(F.col("tags"), "level")), F.lit("UNKNOWN"))
    return (df.groupBy("service", hour_start(event_time(F.col("timestamp"))).alias("hour"), level.alias("level"))
            .agg(F.count(F.lit(1)).alias("records")))


def trace_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trace: records, services, time span and error records."""
    df = log_data(spark, data_dir).filter(F.col("traceContext.traceId").isNotNull())
    ms = F.when(F.col("timestamp") != 0, F.col("timestamp"))
    is_err = F.coalesce(F.upper(tag_value(F.col("tags"), "level")) == "ERROR", F.lit(False))
    return (df.groupBy(F.col("traceContext.traceId").alias("traceId"))
            .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("service").alias("services"),
                 F.min(ms).alias("first_ms"), F.max(ms).alias("last_ms"),
                 F.count_if(is_err).alias("errors")))


def log_records_to_json_topic(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Records published to a topic: key the service, value the record as one JSON object.

    The topic is kept in ``folder``, a new one by default; returned is what
    the topic in that folder then holds.
    """
    folder = folder or work_dir(spark, "json-topic")
    js = F.to_json(F.struct(*RECORD_FIELDS), {"ignoreNullFields": "false"})
    write_topic(log_data(spark, data_dir).select(F.encode("service", "UTF-8").alias("key"), F.encode(js, "UTF-8").alias("value")),
                "log_records", folder=folder)
    return spark.read.parquet(folder).select("key", "value")


def filter_upper_increment(spark: SparkSession, data_dir: str, threshold: int = 18) -> DataFrame:
    """Customers whose age-like number exceeds ``threshold``: name upper-cased, number plus one."""
    c = read_table(spark, data_dir, "customer")
    return c.filter(F.col("c_nationkey") > threshold).select(
        "c_custkey", F.upper("c_name").alias("name"), (F.col("c_nationkey") + 1).cast("int").alias("age"))
