"""Appends to a topic folder continue its offsets."""

from datetime import datetime

from lograft.operators.topics import dedupe_positions
from lograft.plans.streams import mine_topic
from lograft.sinks.topics import write_topic


def test_appends_keep_positions_apart(spark, scratch):
    folder = f"{scratch}/topic"
    for values in (["a", "b", "c"], ["d", "e", "f"]):
        rows = [(None if v == "a" else b"k", v.encode()) for v in values]
        write_topic(spark.createDataFrame(rows, "key binary, value binary"), "out", folder=folder)
    stored = spark.read.parquet(folder)
    assert stored.dropDuplicates(["topic", "partition", "offset"]).count() == 6


def test_published_micro_batches_keep_positions_apart(spark, scratch):
    schema = ("key binary, value binary, topic string, partition int, offset long, timestamp timestamp, "
              "timestampType int")
    for piece in range(2):
        # Log lines made up for the test.
        rows = [(b"svc", f"job {i} done".encode(), "app_logs", 0, i, datetime(2024, 1, 1), 0)
                for i in range(3 * piece, 3 * piece + 3)]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch}/inbox/piece-{piece}")
    source = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/inbox/piece-*")
    for query in mine_topic(source, f"{scratch}/job"):
        query.awaitTermination()
    published = spark.read.parquet(f"{scratch}/job/output_topic")
    assert published.select("batch").distinct().count() == 2
    assert dedupe_positions(published).count() == 6
