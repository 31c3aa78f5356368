"""Streaming word counts over word records and topic messages, and the
streaming word-count changelog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lograft.functions.text import strip_log_header, utf8_or_null
from lograft.operators import topics as t
from lograft.operators import words
from lograft.sources.csv_words import valid_words
from lograft.streaming.common import merge_updates, running_totals, start


def word_updates(records: DataFrame) -> DataFrame:
    """Running (word, count) over the valid one-field CSV ``record`` column."""
    return words.word_count(valid_words(records), "word")


def topic_word_updates(topic_rows: DataFrame, topic: str | None = "app_logs") -> DataFrame:
    """Running (word, count) over header-stripped messages of a topic, each
    topic position counted once."""
    rows = t.dedupe_positions(t.of_topic(topic_rows, topic).select(*t.POSITION, "value"))
    return words.word_count(rows.select(strip_log_header(utf8_or_null("value")).alias("m")), "m")


def count_table(spark, root: str):
    return running_totals(spark, root, ["word"], "count", {"word": T.StringType()})


def start_word_count(updates: DataFrame, store_dir: str, checkpoint: str,
                     trigger: dict | None = None) -> StreamingQuery:
    """Keep (word, count) current in a stored table; updated counts are
    merged after every micro-batch."""
    table = count_table(updates.sparkSession, store_dir)
    return start(updates, checkpoint, sink=merge_updates(table), mode="update", trigger=trigger)


def start_word_count_changelog(updates: DataFrame, out_dir: str, checkpoint: str,
                               trigger: dict | None = None) -> StreamingQuery:
    """Append every change of every running count to ``out_dir``.

    Each micro-batch joins the words it updated with the totals already
    emitted (kept in ``out_dir/totals``), expands the steps in between, and
    writes them as rows (``out_dir/rows``) and JSON change events
    (``out_dir/events``) under the batch id before merging the new totals.
    A batch already in the totals' ledger is skipped, so retries never
    emit a change twice.
    """
    spark = updates.sparkSession
    totals = count_table(spark, f"{out_dir}/totals")

    def sink(batch: DataFrame, epoch: int) -> None:
        bid = str(epoch)
        if totals.ledger().filter(F.col("batch_id") == bid).limit(1).count():
            return
        prev = totals.table().withColumnRenamed("count", "_prev")
        joined = batch.join(prev, "word", "left")
        changes = words.changelog(joined, previous="_prev").persist()
        changes.write.mode("overwrite").parquet(f"{out_dir}/rows/batch={bid}")
        from lograft.plans.word_files import change_events

        change_events(changes).write.mode("overwrite").text(f"{out_dir}/events/batch={bid}")
        changes.unpersist()
        totals.merge(batch.withColumn("_batch", F.lit(bid)), "_batch")

    return start(updates, checkpoint, sink=sink, mode="update", trigger=trigger)


def read_changelog(spark, out_dir: str) -> DataFrame:
    """All change rows written by :func:`start_word_count_changelog`."""
    schema = "word string, step long, op string, count long"
    return spark.read.schema(schema).parquet(f"{out_dir}/rows").select("word", "step", "op", "count")
