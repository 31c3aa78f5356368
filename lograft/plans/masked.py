"""Catalogs of masked message templates per service.

A masked template is a header-stripped message after the ordered masking
rules, so messages that differ only in IPs, ids, dates and numbers share one
entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lograft.functions.headers import day_start, header_ts
from lograft.functions.text import service_of_path
from lograft.operators.upserts import MergedTable
from lograft.plans.lines import masked_messages

CATALOG_SCHEMA = T.StructType([
    T.StructField("service", T.StringType()), T.StructField("template", T.StringType()),
    T.StructField("lines", T.LongType()), T.StructField("first_seen", T.TimestampType()),
    T.StructField("last_seen", T.TimestampType()),
])


def masked_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with a log time: path, line_no, service, ts and template (the masked message)."""
    return (masked_messages(spark, data_dir)
            .select("path", "line_no", service_of_path("path").alias("service"),
                    header_ts("line").alias("ts"), F.col("masked").alias("template"))
            .filter(F.col("ts").isNotNull()))


class TemplateCatalog(MergedTable):
    """Stored (service, template) -> lines, first_seen, last_seen; one batch per UTC day."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, ["service", "template"],
                         {"lines": "sum", "first_seen": "min", "last_seen": "max"}, CATALOG_SCHEMA)

    def merge_lines(self, lines: DataFrame) -> None:
        """Merge lines (service, template, ts); days already merged are skipped."""
        per_day = (lines.withColumn("day", F.date_format(day_start("ts"), "yyyy-MM-dd"))
                   .groupBy("day", "service", "template")
                   .agg(F.count(F.lit(1)).alias("lines"), F.min("ts").alias("first_seen"),
                        F.max("ts").alias("last_seen")))
        self.merge(per_day, "day")


def masked_template_catalog_upsert(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """The stored catalog after merging the lines, one UTC day per batch."""
    from lograft.session import work_dir

    catalog = TemplateCatalog(spark, store_dir or work_dir(spark, "masked-catalog"))
    catalog.merge_lines(masked_lines(spark, data_dir))
    return catalog.table()


def new_template_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """First appearance of each masked template per service: the earliest
    line by time, ties by (path, line_no)."""
    first = (masked_lines(spark, data_dir)
             .groupBy("service", "template")
             .agg(F.min(F.struct("ts", "path", "line_no")).alias("f")))
    return first.select("service", "template", F.col("f.ts").alias("first_seen"),
                        F.col("f.path").alias("path"), F.col("f.line_no").alias("line_no"))


def new_template_alert_stream(lines: DataFrame) -> DataFrame:
    """Streaming form: emit each (service, template) once, when first seen.

    ``lines`` is a stream of (path, line_no, service, ts, template); with
    lines arriving in time order the emitted line is the earliest one.
    """
    return lines.dropDuplicates(["service", "template"]).select(
        "service", "template", F.col("ts").alias("first_seen"), "path", "line_no")
