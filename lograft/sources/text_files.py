"""Plain-text log files as one row per line.

In batch, lines are numbered within their file: each file split is read in
order, and a line's number is its position in the split plus the lines of
the earlier splits of the same file (prefix sums over a table with one row
per split).  Streams of files carry no line numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lograft.operators.joins import broadcast_if_small
from lograft.session import materialize


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """(path, line_no, line) for every line of the files at ``path`` (a glob).

    ``line`` is the text between line feeds; a carriage return or trailing
    spaces stay.
    """
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
        F.col("value").alias("line"))
    # Pin the physical numbering before it is used twice.
    raw = materialize(raw.withColumn("_idx", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)))
    splits = raw.groupBy("path", "_split").agg(F.count(F.lit(1)).alias("_n"), F.min("_idx").alias("_first"))
    before = Window.partitionBy("path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("path", "_split", "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    # One row per file split: small next to the lines it numbers.
    return (raw.join(broadcast_if_small(offsets), ["path", "_split"])
            .select("path", (F.col("_off") + F.col("_idx") - F.col("_first") + 1).cast("long").alias("line_no"),
                    "line"))


def stream_text_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """(path, line) for every line of files arriving at ``path``."""
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path).select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("line"))
