"""Jobs over plain-text log files (the ``log_lines`` table: path, line_no, line)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lograft.functions.blocks import block_ids
from lograft.functions.headers import first_line, header_format, header_level, header_ts, hour_start, parse_header
from lograft.functions.text import mask_dates as mask_dates_col
from lograft.functions.text import service_of_path, strip_log_header as strip_header_col
from lograft.functions.text import host_of_path, tokens
from lograft.operators import words
from lograft.operators.masking import apply_rules, load_rules
from lograft.operators.ranking import with_global_rank, with_global_running_sum, with_running
from lograft.plans.store import stored
from lograft.session import work_dir
from lograft.sinks.topics import write_topic
from lograft.sources.tables import read_table, table_path


def log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_lines")


def numbered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with ``seq``, the 1-based rank of (path, line_no), stored once."""
    return stored(spark, ("numbered_lines",), table_path(data_dir, "log_lines"), lambda: with_global_rank(
        log_lines(spark, data_dir).select("path", "line_no", "line"), ["path", "line_no"], "seq"))


def scan_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of a fixed file set, numbered in one total order."""
    return numbered_lines(spark, data_dir).select("seq", "path", "line")


def split_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per white-space token of every line."""
    return words.split_words(log_lines(spark, data_dir), "line", keep=["path", "line_no"])


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each white-space token occurs across all lines."""
    return words.word_count(log_lines(spark, data_dir), "line")


def strip_log_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message of each line: the text after the first ': '."""
    return log_lines(spark, data_dir).select(
        "path", "line_no", strip_header_col("line").alias("message"))


def mask_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line with its date-shaped substrings replaced by '<DATETIME>'."""
    return log_lines(spark, data_dir).select(
        "path", "line_no", mask_dates_col("line").alias("masked"))


def masked_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with ``masked``: the message after the ordered masking rules."""
    rules = load_rules(read_table(spark, data_dir, "mask_rules"))
    return log_lines(spark, data_dir).withColumn(
        "masked", apply_rules(strip_header_col("line"), rules))


def apply_mask_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages with IPs, blocks, dates, hex ids, users and numbers masked."""
    return masked_messages(spark, data_dir).select("path", "line_no", "masked")


def parse_log_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time, level, thread, logger and message of each line."""
    return log_lines(spark, data_dir).select(
        "path", "line_no", parse_header("line").alias("h")).select("path", "line_no", "h.*")


def block_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per storage block a line mentions (a table function over lines)."""
    return (log_lines(spark, data_dir)
            .select("path", "line_no", F.posexplode(block_ids("line")).alias("_pos", "block_id"))
            .select("path", "line_no", (F.col("_pos") + 1).cast("int").alias("pos"), "block_id"))


def log_volume_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: lines, bytes, empty lines, unparsed lines and header time span."""
    h = parse_header("line")
    return (log_lines(spark, data_dir)
            .select("path", "line", h.alias("h"))
            .groupBy("path")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.coalesce(F.sum(F.octet_length("line")), F.lit(0)).cast("long").alias("bytes"),
                 F.count_if(F.length("line") == 0).alias("empty_lines"),
                 F.count_if(F.col("h.format").isNull()).alias("unparsed"),
                 F.min("h.ts").alias("first_ts"),
                 F.max("h.ts").alias("last_ts")))


def join_stack_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-line entries (a header line and its continuation lines) as one row.

    An entry number is the running count of header lines along
    (path, line_no), computed with range-partitioned prefix sums so a huge
    file is spread over many tasks.
    """
    lines = log_lines(spark, data_dir).select(
        "path", "line_no", "line",
        header_format("line").isNotNull().alias("_starts"))
    numbered = with_global_running_sum(
        lines, ["path", "line_no"], F.col("_starts").cast("long"), "_entry")
    parts = F.array_sort(F.collect_list(F.struct("line_no", "line")))
    return (numbered.groupBy("path", "_entry")
            .agg(F.min("line_no").alias("first_line_no"),
                 F.max("line_no").alias("last_line_no"),
                 F.count(F.lit(1)).alias("n_lines"),
                 F.array_join(F.transform(parts, lambda p: p["line"]), "\n").alias("text"))
            .drop("_entry"))


def error_context(spark: SparkSession, data_dir: str, entries_before: int = 5) -> DataFrame:
    """Each error entry of the log files with the entries directly before it in its file, oldest first.

    Entries are numbered within their file by many tasks at once.  An error
    then asks for the numbers it needs, so only errors and their context are
    brought together.
    """
    entries = with_running(join_stack_traces(spark, data_dir).select("path", "first_line_no", "text"), ["path"],
                           ["first_line_no"], F.lit(1).cast("long"), "number")
    entries = entries.select(F.col("path").alias("of"), "number", "first_line_no", "text")
    wanted = entries.where(header_level(first_line("text")) == "ERROR").select(
        F.col("of").alias("path"), F.col("number").alias("error"),
        F.explode(F.sequence(F.greatest(F.lit(1), F.col("number") - entries_before), "number")).alias("asked"))
    found = F.array_sort(F.collect_list(F.struct("number", "first_line_no", "text")))  # six at most; the last is the error
    return (wanted.join(entries, (F.col("path") == F.col("of")) & (F.col("asked") == F.col("number")))
            .groupBy("path", "error").agg(found.alias("found"))
            .select("path", F.element_at("found", -1)["first_line_no"].alias("first_line_no"),
                    F.element_at("found", -1)["text"].alias("text"),
                    F.transform(F.slice("found", 1, F.size("found") - 1), lambda e: e["text"]).alias("before")))


def service_timeline(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The log files of all hosts of a service merged in order of time, to follow an incident across hosts.

    An entry without a time takes that of the entry before it in its file.
    Each service's merged log is also written to ``out_dir/text/service=NAME``, by
    default a new folder, as text files that follow each other in order of
    their names.  Only keys and times are put in order over all tasks; texts
    join them once.
    """
    entries = join_stack_traces(spark, data_dir).select("path", "first_line_no", "text")
    timed = entries.select("path", "first_line_no", header_ts(first_line("text")).alias("own"))
    latest = F.when(F.col("own").isNotNull(), F.struct("first_line_no", "own"))
    carried = with_running(timed, ["path"], ["first_line_no"], latest, "latest", how="max").select(
        service_of_path("path").alias("service"), F.col("latest.own").alias("time"), "path", "first_line_no")
    placed = with_running(carried, ["service"], ["time", "path", "first_line_no"], F.lit(1).cast("long"), "position")
    root = out_dir or work_dir(spark, "service-timeline")
    merged = placed.join(entries, ["path", "first_line_no"]).select("service", "position", "time", "path", "first_line_no", "text")
    merged.write.mode("overwrite").parquet(f"{root}/entries")
    merged = spark.read.parquet(f"{root}/entries")
    (merged.select("service", "position", "text").repartitionByRange("service", "position")
     .sortWithinPartitions("service", "position").select("service", "text")
     .write.mode("overwrite").partitionBy("service").text(f"{root}/text"))
    return merged


def on_time_per_hour(times: DataFrame) -> DataFrame:
    """Lines per file and hour, on time or late, for (path, line_no, ts).

    Time is trusted to rise within a file, so the largest time of its earlier
    lines is its watermark.  Spark's own watermark is one for all files; here
    each file has its own, found by a running maximum that is carried from task
    to task.  A line is late once the watermark has reached the end of its hour.
    """
    marked = with_running(times, ["path"], ["line_no"], F.col("ts"), "watermark", how="max", exclusive=True)
    late = F.coalesce(F.col("watermark") >= F.col("hour") + F.expr("INTERVAL 1 HOUR"), F.lit(False))
    return (marked.withColumn("hour", hour_start("ts")).groupBy("path", "hour")
            .agg(F.count_if(~late).alias("on_time"), F.count_if(late).alias("late")))


def _tag(key: str, value) -> Column:
    return F.struct(F.lit(key).alias("key"), value.alias("value"))


def wrap_log_records(spark: SparkSession, data_dir: str, endpoint: str = "",
                     layer: str = "GENERAL") -> DataFrame:
    """Plain lines enriched into nested log records for a structured topic."""
    h = parse_header("line")
    lines = log_lines(spark, data_dir).select("path", "line_no", "line", h.alias("h"))
    return lines.select(
        "path", "line_no",
        F.coalesce(F.unix_millis("h.ts"), F.lit(0)).cast("long").alias("timestamp"),
        service_of_path("path").alias("service"),
        host_of_path("path").alias("serviceInstance"),
        F.lit(endpoint).alias("endpoint"),
        F.struct(F.lit("text").alias("type"), F.struct(F.col("line").alias("text")).alias("text")).alias("body"),
        F.lit(None).cast("struct<traceId:string,traceSegmentId:string,spanId:int>").alias("traceContext"),
        F.struct(F.array(_tag("level", F.col("h.level")), _tag("logger", F.col("h.logger")),
                         _tag("thread", F.col("h.thread"))).alias("data")).alias("tags"),
        F.lit(layer).alias("layer"),
    )


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct tokens (HyperLogLog++, about 0.4% error)."""
    toks = log_lines(spark, data_dir).select(F.explode(tokens("line")).alias("w"))
    return toks.agg(F.approx_count_distinct("w", 0.004).cast("long").alias("distinct_words"))


def approx_distinct_words_per_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated vocabulary size of each service's messages."""
    toks = log_lines(spark, data_dir).select(
        service_of_path("path").alias("service"),
        F.explode(tokens(strip_header_col("line"))).alias("w"))
    return toks.groupBy("service").agg(
        F.approx_count_distinct("w", 0.01).cast("long").alias("distinct_words"))


def approx_line_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line length per service."""
    q = F.percentile_approx(F.length("line"), [0.5, 0.9, 0.99], 10000)
    return (log_lines(spark, data_dir)
            .groupBy(service_of_path("path").alias("service"))
            .agg(q.alias("q"))
            .select("service", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99")))


def approx_distinct_blocks_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct storage blocks mentioned per UTC hour of log time."""
    lines = log_lines(spark, data_dir).select(
        hour_start(header_ts("line")).alias("hour"),
        F.explode(block_ids("line")).alias("block_id"))
    return (lines.filter(F.col("hour").isNotNull()).groupBy("hour")
            .agg(F.approx_count_distinct("block_id", 0.01).cast("long").alias("distinct_blocks")))


def top_words_per_service(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most frequent message tokens of each service, ties by word."""
    from pyspark.sql import Window

    counts = (log_lines(spark, data_dir)
              .select(service_of_path("path").alias("service"),
                      F.explode(tokens(strip_header_col("line"))).alias("word"))
              .groupBy("service", "word").agg(F.count(F.lit(1)).alias("count")))
    w = Window.partitionBy("service").orderBy(F.desc("count"), F.asc("word"))
    return (counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
            .select("service", F.col("rank").cast("int"), "word", "count"))


def log_file_publish(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Every line published to a topic of ten partitions, chosen by key.

    The topic is kept in ``folder``, a new one by default.  Returns the
    published records with the file and line they come from.
    """
    records = line_records(spark, data_dir)
    write_topic(records, "log_lines", folder=folder or work_dir(spark, "line-topic"), partitions=10, order="seq")
    return records


def line_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """A topic record for every line: key the service, value the raw line."""
    return numbered_lines(spark, data_dir).select(
        "seq", "path", "line_no",
        F.encode(service_of_path("path"), "UTF-8").alias("key"),
        F.encode("line", "UTF-8").alias("value"))
