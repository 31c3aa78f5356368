"""Log files stored as templates and the values that vary.

A line is cut into its head (up to the first ': '), its message and the white
space at its end.  Of the message only the tokens at the variable positions of
its template are stored, and its white space only where it is not one plain
space between tokens.  ``root/templates`` holds each template once,
``root/lines`` the rest, and both together give back every line exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lograft.functions.text import HEADER_SEPARATOR, TOKEN_PATTERN, rstrip_ws, tokens
from lograft.operators.joins import broadcast_if_small
from lograft.operators.mining import WILDCARD
from lograft.plans.lines import log_lines
from lograft.plans.mining import final_clusters, mined_lines
from lograft.session import work_dir


def compact_lines(lines: DataFrame, templates: DataFrame) -> DataFrame:
    """Lines (path, line_no, line, cluster_key) without what their templates (cluster_key, template) already say."""
    body = lines.select("path", "line_no", "line", "cluster_key", rstrip_ws("line").alias("body"))
    colon = F.locate(HEADER_SEPARATOR, F.col("body"))
    cut = body.select(
        "path", "line_no", "cluster_key", F.expr("substring(line, length(body) + 1)").alias("tail"),
        F.when(colon > 0, F.substring("body", F.lit(1), colon + 1)).otherwise(F.col("body")).alias("head"),
        F.when(colon > 0, F.substring("body", colon + 2, F.length("body"))).otherwise("").alias("message"))
    parts = broadcast_if_small(templates.select("cluster_key", F.split("template", " ").alias("parts")))
    words = cut.withColumn("words", tokens("message")).join(parts, "cluster_key")
    spaces = F.slice(F.split("message", TOKEN_PATTERN), F.lit(1), F.size("words"))
    return words.select(
        "path", "line_no", "head", "cluster_key",
        F.filter("words", lambda word, i: F.get("parts", i) == WILDCARD).alias("params"),
        F.when(F.col("message") != F.array_join("words", " "), spaces).alias("gaps"), "tail")


def restored_lines(compact: DataFrame, templates: DataFrame) -> DataFrame:
    """The lines (path, line_no, line) that :func:`compact_lines` was given."""
    parts = templates.select("cluster_key", F.posexplode(F.split("template", " ")).alias("at", "part"))
    variable = F.col("part") == WILDCARD
    before = Window.partitionBy("cluster_key").orderBy("at")
    # For each position of a template, the number of its value, or 0 if the token is fixed.
    number = F.when(variable, F.count_if(variable).over(before)).otherwise(0).cast("int")
    numbered = (parts.select("cluster_key", F.struct("at", "part", number.alias("value_no")).alias("place"))
                .groupBy("cluster_key").agg(F.array_sort(F.collect_list("place")).alias("places"))
                .select("cluster_key", F.col("places.part").alias("parts"), F.col("places.value_no").alias("value_no")))
    message = F.expr("array_join(transform(parts, (part, i) -> concat("
                     "coalesce(get(gaps, i), if(i = 0, '', ' ')), "
                     "if(value_no[i] > 0, get(params, value_no[i] - 1), part))), '')")
    return (compact.join(broadcast_if_small(numbered), "cluster_key")
            .select("path", "line_no", F.concat("head", message, "tail").alias("line")))


def _content(lines: DataFrame) -> tuple:
    """Count and checksums of a set of lines; they do not depend on the order of the rows."""
    sums = [F.sum(F.xxhash64(F.lit(seed), "path", "line_no", "line").cast("decimal(20,0)")) for seed in (1, 2)]
    return tuple(lines.agg(F.count(F.lit(1)), *sums).first())


def compact_log_store(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Store ``log_lines`` compactly below ``root``, a new folder by default, and return the stored lines.

    All lines are restored from what was written and checked against the
    input by count and checksums; a difference is an error.
    """
    root = root or work_dir(spark, "compact-logs")
    final_clusters(spark, data_dir).select("cluster_key", "template").write.parquet(f"{root}/templates")
    templates = spark.read.parquet(f"{root}/templates")
    compact_lines(mined_lines(spark, data_dir), templates).write.option("compression", "zstd").parquet(f"{root}/lines")
    compact = spark.read.parquet(f"{root}/lines")
    if _content(restored_lines(compact, templates)) != _content(log_lines(spark, data_dir)):
        raise ValueError(f"the lines stored in {root} differ from the log files")
    return compact
