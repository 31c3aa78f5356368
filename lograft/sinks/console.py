"""Print sinks: rows rendered as text lines on the standard output of the
tasks that hold them, as a print sink does; nothing is gathered on the
driver."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def print_lines(df: DataFrame, column: str) -> None:
    """Print one text column of a batch DataFrame, one line per row."""
    def show(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                print("\n".join(map(str, batch.column(0).to_pylist())))
        yield from ()

    df.select(column).mapInArrow(show, "printed string").write.format("noop").mode("overwrite").save()


class _LinePrinter:
    def open(self, partition_id, epoch_id):
        return True

    def process(self, row):
        print(row[0])

    def close(self, error):
        return None


def start_print(stream: DataFrame, column: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Print one text column of a stream as rows arrive (append mode)."""
    writer = (stream.select(column).writeStream.outputMode("append")
              .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})))
    return writer.foreach(_LinePrinter()).start()
