"""Append records to a topic.

With ``bootstrap_servers`` the records go to Kafka through Spark's Kafka sink
(the ``spark-sql-kafka`` package must be on the classpath).  With ``folder``
they are appended to a parquet folder holding the rows a Kafka source would
yield (key, value, topic, partition, offset, timestamp, timestampType), which
is how jobs are run where no broker is reachable.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lograft.operators.ranking import with_running

# Producer settings of the log publisher: wait up to 100 ms to fill a batch,
# one broker acknowledgement, batches of up to 100,000 bytes.
PUBLISH_PRODUCER_OPTIONS = {"linger.ms": "100", "acks": "1", "batch.size": "100000"}


def _stored(spark: SparkSession, folder: str, topic: str) -> DataFrame | None:
    """Positions of ``topic`` already in ``folder``; None if there is no such folder."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return None
    # The schema is given, since a write that broke off may have left a folder without files.
    return (spark.read.schema("topic string, partition int, offset long, batch long").parquet(folder)
            .where(F.col("topic") == topic))


def write_topic_batch(df: DataFrame, topic: str, folder: str, batch: int, order: str | None = None) -> None:
    """Write one micro-batch to its own folder below ``folder``, after the offsets of earlier ones.

    A retried batch replaces its own records.
    """
    earlier = _stored(df.sparkSession, folder, topic)
    write_topic(df, topic, folder=f"{folder}/batch={batch}", order=order, mode="overwrite",
                after=None if earlier is None else earlier.where(F.col("batch") < batch))


def write_topic(df: DataFrame, topic: str, *, bootstrap_servers: str | None = None,
                folder: str | None = None, partitions: int = 10, order: str | None = None,
                producer_options: Mapping[str, str] = PUBLISH_PRODUCER_OPTIONS, mode: str = "append",
                after: DataFrame | None = None) -> None:
    """Append ``df``'s ``key`` and ``value`` columns to ``topic``.

    Records with the same key go to the same partition, so each key keeps its
    order (``order`` names the column giving it) within its partition.  For
    the folder transport, ``mode="overwrite"`` on a folder per micro-batch
    makes a retried batch replace its own output instead of adding to it.
    Offsets continue per partition after the records in ``after``, by default
    those in the folder that is appended to.
    """
    records = df.select("key", "value", *([order] if order else []))
    if bootstrap_servers:
        writer = (records.select("key", "value").write.format("kafka")
                  .option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic))
        for k, v in producer_options.items():
            writer = writer.option(f"kafka.{k}", v)
        writer.save()
        return
    if not folder:
        raise ValueError("give bootstrap_servers or folder")
    part = F.when(F.col("key").isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64("key"), F.lit(partitions)))
    staged = records.withColumn("partition", part.cast("int"))
    by = [order] if order else [F.monotonically_increasing_id()]
    if not order:
        staged = staged.withColumn("_order", by[0])
        order = "_order"
    numbered = with_running(staged, ["partition"], [order], F.lit(1).cast("long"), "_n")
    if after is None and mode == "append":
        after = _stored(df.sparkSession, folder, topic)
    start = F.lit(0)
    if after is not None:
        # One row per topic partition.
        taken = {r.partition: r.last + 1 for r in after.groupBy("partition").agg(F.max("offset").alias("last")).collect()}
        for number, first in taken.items():
            start = F.when(F.col("partition") == number, F.lit(first)).otherwise(start)
    (numbered.select("key", "value", F.lit(topic).alias("topic"), "partition",
                     (start + F.col("_n") - 1).alias("offset"), F.current_timestamp().alias("timestamp"),
                     F.lit(1).alias("timestampType"))
     .write.mode(mode).parquet(folder))


def start_topic_sink(stream: DataFrame, topic: str, checkpoint: str, *, bootstrap_servers: str | None = None,
                     folder: str | None = None, order: str | None = None, trigger: dict | None = None):
    """Append a stream of (key, value) records to ``topic`` as it runs.

    Kafka's sink is at-least-once; the folder transport writes one folder per
    micro-batch and replaces it when the batch is retried.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint).trigger(
        **(trigger or {"availableNow": True}))
    if bootstrap_servers:
        return (writer.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
                .option("topic", topic).start())

    def sink(batch: DataFrame, epoch: int) -> None:
        write_topic_batch(batch, topic, folder, epoch, order)

    return writer.foreachBatch(sink).start()
