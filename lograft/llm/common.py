"""Helpers shared by the corpus jobs."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lograft.session import work_dir
from lograft.sources.tables import table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def utf8(column: str) -> Column:
    """The text as UTF-8 bytes; NULL counts as empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


# Two characters that Unicode keeps out of texts; they stand for a genuine U+FFFD for a moment.
_STAND_IN = "\ufdd0\ufdd1"


def valid_text(column: str) -> Column:
    """UTF-8 bytes as text, without the bytes that belong to no whole character."""
    kept = F.replace(F.col(column).cast("string"), F.lit("\ufffd"), F.lit(_STAND_IN))
    return F.replace(F.replace(F.make_valid_utf8(kept), F.lit("\ufffd"), F.lit("")), F.lit(_STAND_IN), F.lit("\ufffd"))


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared work folder and read it back.

    Cuts lineage like a checkpoint, but later readers only load the columns they use.
    """
    folder = work_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def id_remainder(column: str, divisor: int) -> Column:
    """CRC-32 of the id's decimal digits, modulo ``divisor``: a stable way to deal rows into folds."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")), F.lit(0)) % divisor


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, min_rows: int = 100_000) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` so that no run of equal keys is cut.

    Pieces hold at least ``min_rows`` rows, except the last, and grow beyond
    that only by the run that crosses the border.
    """
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        last = batch.column(key)[-1]
        if rows >= min_rows and (held[-1].column(key)[-1] != last or batch.column(key)[0] != last):
            values = batch.column(key)
            start = held[-1].column(key)[-1]
            cut = next((i for i in range(batch.num_rows) if values[i] != start), batch.num_rows)
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held, rows, batch = [], 0, batch.slice(cut)
        held.append(batch)
        rows += batch.num_rows
    if held:
        yield pa.Table.from_batches(held)
