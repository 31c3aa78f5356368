"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lograft.operators.upserts import MergedTable


def start(df: DataFrame, checkpoint: str, *, sink: Callable | None = None, path: str | None = None,
          fmt: str = "parquet", mode: str = "append", trigger: dict | None = None,
          name: str | None = None) -> StreamingQuery:
    """Start ``df`` into ``foreachBatch(sink)`` or a file sink at ``path``.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (default: process
    what is available, then stop).
    """
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    if name:
        writer = writer.queryName(name)
    if sink is not None:
        return writer.foreachBatch(sink).start()
    return writer.format(fmt).option("path", path).start()


def running_totals(spark, root: str, keys: list[str], value: str, key_types: dict[str, T.DataType]) -> MergedTable:
    """A stored table of running totals that only grow (merged with max)."""
    schema = T.StructType([T.StructField(k, key_types[k]) for k in keys] + [T.StructField(value, T.LongType())])
    return MergedTable(spark, root, keys, {value: "max"}, schema)


def merge_updates(table: MergedTable) -> Callable[[DataFrame, int], None]:
    """foreachBatch sink merging update-mode rows into ``table`` once per batch."""
    def sink(batch: DataFrame, epoch: int) -> None:
        table.merge_batch(batch, str(epoch))
    return sink


def monotonic_watermark(df: DataFrame, ts: str) -> DataFrame:
    """A watermark for event times that only rise: no allowed lateness."""
    return df.withWatermark(ts, "0 seconds")
