"""Jobs over downloaded log archives (``log_archives``: path, content, ...)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lograft.functions.text import strip_log_header
from lograft.operators.mining import mine_templates
from lograft.operators.ranking import with_global_rank, with_running
from lograft.sources import archives as arc
from lograft.sources.tables import read_table


def log_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_archives")


def archive_format_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each archive's real format and whether it reads to the end."""
    return arc.archive_formats(log_archives(spark, data_dir)).select("path", "format", "readable")


def archive_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives that yield no lines, with the reason."""
    return (arc.archive_formats(log_archives(spark, data_dir))
            .filter(~F.col("readable")).select("path", "reason"))


def archive_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of every readable archive; :func:`archive_errors` lists the rest."""
    return arc.archive_lines(log_archives(spark, data_dir))


def archive_member_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members of readable archives with their size and line count."""
    return arc.archive_members(log_archives(spark, data_dir))


def archive_template_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final template clusters of each archive, mined as its own data set.

    Lines are numbered over (archive, member, line_no), so the order inside
    an archive is (member, line_no); each archive gets its own model.
    """
    lines = with_global_rank(archive_ingest(spark, data_dir), ["archive", "member", "line_no"], "seq")
    mined = mine_templates(lines.withColumn("message", strip_log_header("line")), "seq", "message",
                           group=["archive"])
    final = (mined.groupBy("archive", "cluster_key")
             .agg(F.count(F.lit(1)).alias("size"), F.max_by("template", "seq").alias("template")))
    numbered = with_running(final, ["archive"], ["cluster_key"], F.lit(1).cast("long"), "cluster_id")
    return numbered.select("archive", F.col("cluster_id").cast("long"), "size", "template")

