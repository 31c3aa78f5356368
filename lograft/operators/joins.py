"""Joins against sides whose size is checked before they are broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in bytes, that is shipped to every executor.
BROADCAST_BYTES = 32 << 20


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Broadcast ``df`` only if its rows, written as JSON, take at most ``max_bytes``.

    A larger side is returned as is, and Spark chooses the join.
    """
    row = F.octet_length(F.to_json(F.struct(*df.columns)))
    return F.broadcast(df) if (df.agg(F.sum(row)).first()[0] or 0) <= max_bytes else df
