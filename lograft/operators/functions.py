"""User functions applied to whole tables and streams.

Both run a user's Python function inside Arrow-batched pandas stages that
Spark partitions: a table function turns each row into zero or more rows; a
stateful function keeps a value per key between rows (in the state store
when streaming, so it survives restarts).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupStateTimeout

from lograft.session import ship_package


def apply_table_function(df: DataFrame, fn: Callable[..., Iterable[tuple]], schema: str,
                         columns: list[str]) -> DataFrame:
    """Rows produced by ``fn(*row[columns])`` for every input row."""
    ship_package(df.sparkSession)
    names = [f.strip().split(" ")[0] for f in schema.split(",")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = [tuple(r) for values in zip(*[pdf[c].tolist() for c in columns]) for r in fn(*values)]
            yield pd.DataFrame(out, columns=names)

    return df.select(*columns).mapInPandas(run, schema)


def apply_stateful_function(df: DataFrame, key: str, seq: str, init: Callable[[], Any],
                            step: Callable[[Any, Any], tuple[Any, Any]], value: str,
                            result_type: str = "string") -> DataFrame:
    """(key, seq, result) where ``step(state, value) -> (state, result)`` runs
    per key in ``seq`` order, starting from ``init()``.

    On a stream the state lives in the state store, so it carries across
    micro-batches and restarts; state values must be JSON-serializable.
    In batch each key's rows are one group.
    """
    import json

    ship_package(df.sparkSession)
    out_schema = f"{key} string, {seq} long, result {result_type}"

    def fold(k, rows: pd.DataFrame, state):
        rows = rows.sort_values(seq, kind="stable")
        results = []
        for v in rows[value].tolist():
            state, r = step(state, v)
            results.append(r)
        return pd.DataFrame({key: [k] * len(rows), seq: rows[seq].to_numpy(), "result": results}), state

    if not df.isStreaming:
        def batch(pdf: pd.DataFrame) -> pd.DataFrame:
            frame, _ = fold(pdf[key].iloc[0], pdf, init())
            return frame

        return df.select(key, seq, value).groupBy(key).applyInPandas(batch, out_schema)

    def streaming(k, pdfs, st):
        current = json.loads(st.get[0]) if st.exists else init()
        frames = [p for p in pdfs if not p.empty]
        if not frames:
            return
        frame, current = fold(k[0], pd.concat(frames), current)
        st.update((json.dumps(current),))
        yield frame

    return df.select(key, seq, value).groupBy(key).applyInPandasWithState(
        streaming, out_schema, "state string", "append", GroupStateTimeout.NoTimeout)
