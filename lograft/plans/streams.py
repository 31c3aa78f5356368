"""Streaming jobs over the topic and the word files, run to completion.

Each job reads its table as a file stream (one table file is one
micro-batch; a Kafka source works the same), runs the streaming query with
``availableNow`` into a fresh folder below the checkpoint root, and returns
the final result read back from what the query wrote.  The checkpoint holds
read positions and operator state, so running the query again with the same
folder resumes instead of starting over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lograft.functions.text import rstrip_ws, tokens, utf8_or_null
from lograft.operators import topics as t
from lograft.session import work_dir
from lograft.sinks import rolling_text
from lograft.sinks.topics import write_topic_batch
from lograft.sources.tables import read_table, stream_table
from lograft.streaming import mining as mining_stream
from lograft.streaming import mining_batches
from lograft.streaming import topic_streams, word_counts
from lograft.streaming.common import start

APP_TOPIC = "app_logs"
MINED_COLUMNS = ["seq", "change_type", "cluster_key", "cluster_size", "template", "n_tokens", "route"]


def run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts of the CSV word records kept current while records arrive."""
    root = work_dir(spark, "word-count-stream")
    updates = word_counts.word_updates(stream_table(spark, data_dir, "word_csv"))
    run(word_counts.start_word_count(updates, f"{root}/table", f"{root}/checkpoint"))
    return word_counts.count_table(spark, f"{root}/table").table()


def word_count_changelog_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every insert, retraction and update of the running word counts, as a stream."""
    root = work_dir(spark, "word-count-changelog")
    updates = word_counts.word_updates(stream_table(spark, data_dir, "word_csv"))
    run(word_counts.start_word_count_changelog(updates, f"{root}/out", f"{root}/checkpoint"))
    return word_counts.read_changelog(spark, f"{root}/out")


def topic_word_count_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of every message token of the app topic, each position once."""
    root = work_dir(spark, "topic-word-count")
    updates = word_counts.topic_word_updates(stream_table(spark, data_dir, "log_topic"), APP_TOPIC)
    run(word_counts.start_word_count(updates, f"{root}/table", f"{root}/checkpoint"))
    return word_counts.count_table(spark, f"{root}/table").table()


def dedupe_topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic with replayed deliveries dropped as they arrive."""
    root = work_dir(spark, "dedupe-stream")
    src = stream_table(spark, data_dir, "log_topic")
    run(start(topic_streams.dedupe_stream(src), f"{root}/checkpoint", path=f"{root}/out"))
    return spark.read.schema(src.schema).parquet(f"{root}/out").select(*t.TOPIC_COLUMNS)


def minute_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed per-minute record counts per service, each emitted once."""
    root = work_dir(spark, "minute-counts")
    counts = topic_streams.minute_counts(stream_table(spark, data_dir, "log_topic"), APP_TOPIC)
    run(start(counts, f"{root}/checkpoint", path=f"{root}/out"))
    return spark.read.schema(counts.schema).parquet(f"{root}/out")


def mine_templates_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header-stripped templates mined online from the app topic with one model.

    Leaves are mined in parallel in every micro-batch; the model lives in
    stored tables next to the query checkpoint.
    """
    root = work_dir(spark, "mine-stream")
    msgs = mining_stream.topic_messages(stream_table(spark, data_dir, "log_topic"), APP_TOPIC)
    run(mining_batches.start_mine_stream(msgs.drop("n_tokens"), root, f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/results").select(*MINED_COLUMNS)


def mine_topic(src: DataFrame, root: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Topic to miner to topic: each record's result, keyed by service, is
    published as JSON; undecodable records go to an error folder.

    ``src`` is a stream of topic records.  Results, published records, errors,
    the model and the read positions are kept in ``root``; started again with
    the same folder, the job goes on where it stopped.  Returns the queries for
    errors and for mining, which run side by side.
    """
    msgs = mining_stream.topic_messages(src, APP_TOPIC, strip_header=False).drop("n_tokens")

    def publish(results: DataFrame, batch_id: str) -> None:
        value = F.to_json(F.struct("seq", "change_type", "cluster_key", "cluster_size", "template"),
                          {"ignoreNullFields": "false"})
        out = results.select(F.encode("service", "UTF-8").alias("key"), F.encode(value, "UTF-8").alias("value"),
                             "seq")
        write_topic_batch(out, "mined_templates", f"{root}/output_topic", int(batch_id), order="seq")

    errors = (t.dedupe_positions(t.of_topic(src, APP_TOPIC))
              .withColumn("error", t.problem(src))
              .filter(F.col("error").isin("null value", "invalid utf-8"))
              .select(*t.POSITION, "value", "error"))
    return [start(errors, f"{root}/errors_checkpoint", path=f"{root}/errors", trigger=trigger),
            mining_batches.start_mine_stream(msgs, root, f"{root}/checkpoint", carry=["service"], trigger=trigger,
                                             on_batch=publish)]


def topic_template_mining_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Templates of the app topic, mined and published by :func:`mine_topic`.

    ``root`` is the job's folder, a new one by default.
    """
    root = root or work_dir(spark, "topic-mining-job")
    for query in mine_topic(stream_table(spark, data_dir, "log_topic"), root):
        run(query)
    return (spark.read.parquet(f"{root}/results")
            .select("seq", "service", "change_type", "cluster_key", "cluster_size", "template"))


def _written_records(rows: DataFrame) -> DataFrame:
    """Each app-topic position once, value valid UTF-8: (seq, text) with
    trailing white space removed."""
    rows = t.dedupe_positions(t.of_topic(rows, APP_TOPIC))
    return (rows.select(t.topic_seq().alias("seq"), rstrip_ws(utf8_or_null("value")).alias("text"))
            .filter(F.col("text").isNotNull()))


def topic_to_rolling_files(spark: SparkSession, data_dir: str, prefix: str = "part", suffix: str = ".log",
                           max_records: int = 100000) -> DataFrame:
    """Decoded topic records written to rolling text files, one record per line.

    Returns the records the files hold (seq, text).
    """
    rolling_text.register(spark)
    root = work_dir(spark, "rolling-files")
    records = _written_records(stream_table(spark, data_dir, "log_topic"))

    def sink(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        (batch.select("text").write.format(rolling_text.FORMAT_NAME).mode("append")
         .option("path", f"{root}/files").option("prefix", prefix).option("suffix", suffix)
         .option("max_records", str(max_records)).option("batch_id", f"{epoch:06d}").save())
        batch.write.mode("overwrite").parquet(f"{root}/written/batch={epoch}")
        batch.unpersist()

    run(start(records, f"{root}/checkpoint", sink=sink))
    return spark.read.schema("seq long, text string").parquet(f"{root}/written").select("seq", "text")


def topic_tokens(spark: SparkSession, data_dir: str, tasks: int = 20) -> DataFrame:
    """(seq, pos, token) of every app-topic record, tokenized over ``tasks`` tasks."""
    rows = t.dedupe_positions(t.of_topic(read_table(spark, data_dir, "log_topic"), APP_TOPIC))
    spread = rows.select(t.topic_seq().alias("seq"), utf8_or_null("value").alias("text")).repartition(tasks)
    return (spread.select("seq", F.posexplode(tokens("text")).alias("_p", "token"))
            .select("seq", (F.col("_p") + 1).cast("int").alias("pos"), "token"))


def topic_tokenize_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Tokens of the app topic, written to rolling text files in ``out_dir``, by default a new folder."""
    write_topic_tokens(spark, data_dir, out_dir or work_dir(spark, "topic-tokens"))
    return topic_tokens(spark, data_dir)


def write_topic_tokens(spark: SparkSession, data_dir: str, out_dir: str, prefix: str = "part",
                       suffix: str = ".log", max_records: int = 100000) -> None:
    """Write the topic's tokens, one per line, to rolling text files from 20 tasks."""
    rolling_text.register(spark)
    (topic_tokens(spark, data_dir).select("token").write.format(rolling_text.FORMAT_NAME).mode("append")
     .option("path", out_dir).option("prefix", prefix).option("suffix", suffix)
     .option("max_records", str(max_records)).save())
