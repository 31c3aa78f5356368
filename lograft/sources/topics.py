"""Topic sources with the transport as a parameter.

``bootstrap_servers`` reads Kafka through Spark's Kafka source (the
``spark-sql-kafka`` package must be on the classpath) from the earliest
offset; Spark tracks positions in the query checkpoint, so the consumer-group
settings of a plain client are not forwarded.  ``folder`` reads a parquet
folder holding the same columns (key, value, topic, partition, offset,
timestamp, timestampType).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lograft.operators.topics import TOPIC_COLUMNS


def read_topic(spark: SparkSession, topic: str, *, bootstrap_servers: str | None = None,
               folder: str | None = None, streaming: bool = True, min_partitions: int | None = None,
               max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Rows of ``topic`` as a Kafka source yields them."""
    if bootstrap_servers:
        reader = spark.readStream if streaming else spark.read
        reader = (reader.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
                  .option("subscribe", topic).option("startingOffsets", "earliest"))
        if min_partitions:
            reader = reader.option("minPartitions", min_partitions)
        if max_offsets_per_trigger and streaming:
            reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
        return reader.load().select(*TOPIC_COLUMNS)
    if not folder:
        raise ValueError("give bootstrap_servers or folder")
    schema = spark.read.parquet(folder).schema
    if streaming:
        rows = spark.readStream.schema(schema).parquet(folder)
    else:
        rows = spark.read.parquet(folder)
    return rows.filter(F.col("topic") == topic).select(*TOPIC_COLUMNS)
