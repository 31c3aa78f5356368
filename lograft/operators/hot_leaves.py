"""Exact parallel mining of very large leaves.

Mining within a leaf is order-dependent, so a leaf is normally one serial
task.  A leaf holding a large share of all lines (one message shape can be a
third of a log) would then bound the whole run.  Such a leaf is cut into
chunks of consecutive lines and mined speculatively:

* Each round mines the next chunks in parallel, every chunk starting from the
  state at the end of the last exact chunk.
* The first remaining chunk is always exact.  Every later chunk is exact as
  long as no chunk before it changed the state (created a cluster or
  changed a template), because its true starting state is then the same.
  So a round accepts all chunks up to and including the first chunk with a
  change, and the next round starts from that chunk's final state.
* A round tries one chunk at first, and 16 times as many whenever all that it
  tried were exact, so a leaf whose templates have settled, as those of real
  logs do quickly, takes few rounds.  A leaf that keeps changing goes on chunk
  by chunk; no task ever holds more than one chunk of it.

Starting states travel as rows: they are joined to every chunk and sorted
ahead of its lines, so nothing passes through the driver.  Chunk numbers
come from range-partitioned prefix counts, so a leaf of any size is numbered
by many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import count

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lograft.operators.joins import broadcast_if_small
from lograft.operators.mining import RESULT_FIELDS, UNCHANGED, LeafMiner, MinerConfig
from lograft.operators.ranking import with_running
from lograft.session import materialize, ship_package

_LINE, _STATE, _CHUNK = "line", "state", "chunk"


def _chunk_udf(leaf_cols: list[str], seq: str, message: str, out_cols: list[str], config: MinerConfig):
    """Mine (leaf, chunk) groups; state rows of a group come before its lines.

    Emits the mined lines, then per group one summary row (did the state
    change?) and its final clusters as state rows.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, miner, changed = None, None, False
        summary: list[dict] = []

        def close(key):
            nonlocal miner
            if miner is None:
                miner = LeafMiner.restore(config, *pending)
            base = dict(zip(leaf_cols, key[:-1]))
            summary.append({**base, "_chunk": key[-1], "_kind": _CHUNK, "_changed": changed})
            for age, (k, tpl, size) in enumerate(zip(miner.keys, miner.templates, miner.sizes)):
                summary.append({**base, "_chunk": key[-1], "_kind": _STATE, "cluster_key": k,
                                "_tpl": list(tpl), "cluster_size": size, "_age": age})

        pending: list[list] = [[], [], []]
        for pdf in batches:
            if pdf.empty:
                continue
            group_keys = list(zip(*[pdf[c].tolist() for c in [*leaf_cols, "_chunk"]]))
            kinds = pdf["_kind"].tolist()
            seqs, msgs = pdf[seq].tolist(), pdf[message].tolist()
            ckeys, tpls, sizes = pdf["cluster_key"].tolist(), pdf["_tpl"].tolist(), pdf["cluster_size"].tolist()
            keep, res = [], []
            for i, k in enumerate(group_keys):
                if k != current:
                    if current is not None:
                        close(current)
                    current, changed, miner = k, False, None
                    pending = [[], [], []]
                if kinds[i] == _STATE:
                    pending[0].append(int(ckeys[i]))
                    pending[1].append(list(tpls[i]))
                    pending[2].append(int(sizes[i]))
                    continue
                if miner is None:
                    miner = LeafMiner.restore(config, *pending)
                msg = msgs[i]
                c, ck, cs, tpl = miner.add(seqs[i], msg.split() if msg else [])
                changed = changed or c != UNCHANGED
                keep.append(i)
                res.append((c, ck, cs, tpl))
            if keep:
                out = pdf.iloc[keep].copy()
                out["_kind"] = _LINE
                out["change_type"] = [r[0] for r in res]
                out["cluster_key"] = [r[1] for r in res]
                out["cluster_size"] = [r[2] for r in res]
                out["template"] = [r[3] for r in res]
                out["_tpl"] = None
                out["_changed"] = None
                yield out.reindex(columns=out_cols)
        if current is not None:
            if miner is None:
                miner = LeafMiner.restore(config, *pending)
            close(current)
        if summary:
            frame = pd.DataFrame(summary).reindex(columns=out_cols).astype(object)
            yield frame.where(frame.notna(), None)

    return run


def mine_hot_leaves(hot: DataFrame, group: Sequence[str], seq: str, message: str, carry: Sequence[str],
                    config: MinerConfig, num_partitions: int, initial_states: DataFrame | None = None,
                    return_states: bool = False):
    """Mine the lines of very large leaves (columns: group, n_tokens, route,
    seq, message, carry) and return what the serial miner returns.

    ``initial_states`` (leaf columns, cluster_key, cluster_size, _tpl and _age, the order of founding) gives
    leaves clusters to start from; with ``return_states`` the final clusters
    of every mined leaf are returned as well, in the same shape.
    """
    ship_package(hot.sparkSession)
    leaf_cols = [*group, "n_tokens", "route"]
    carry = [c for c in carry if c != message]
    ranked = with_running(hot, leaf_cols, [seq], F.lit(1).cast("long"), "_rank")
    lines = ranked.withColumn("_chunk", ((F.col("_rank") - 1) / F.lit(config.chunk_lines)).cast("long"))
    lines = materialize(lines.drop("_rank").withColumn("_kind", F.lit(_LINE))
                        .withColumn("cluster_key", F.lit(None).cast("long"))
                        .withColumn("cluster_size", F.lit(None).cast("long"))
                        .withColumn("_tpl", F.lit(None).cast("array<string>")).withColumn("_age", F.lit(None).cast("int")))
    base = [T.StructField(f.name, f.dataType, True) for f in lines.schema.fields]
    out_schema = T.StructType(
        [f for f in base if f.name not in ("cluster_key", "cluster_size")]
        + [T.StructField("change_type", T.StringType()), T.StructField("cluster_key", T.LongType()),
           T.StructField("cluster_size", T.LongType()), T.StructField("template", T.StringType()),
           T.StructField("_changed", T.BooleanType())])
    out_cols = out_schema.fieldNames()
    fn = _chunk_udf(leaf_cols, seq, message, out_cols, config)
    result_cols = [*leaf_cols, seq, *carry, message, *[f.name for f in RESULT_FIELDS]]

    def mine(todo: DataFrame, states: DataFrame | None) -> DataFrame:
        rows = todo.withColumn("_order", F.lit(1))
        if states is not None:
            targets = todo.select(*leaf_cols, "_chunk").distinct()
            copies = states.join(targets, leaf_cols).select(
                *[F.col(c) for c in leaf_cols], "_chunk",
                *[F.lit(None).cast(f.dataType).alias(f.name) for f in base
                  if f.name not in (*leaf_cols, "_chunk", "_kind", "cluster_key", "cluster_size", "_tpl", "_age")],
                F.lit(_STATE).alias("_kind"), "cluster_key", "cluster_size", "_tpl", "_age",
                F.lit(0).alias("_order"))
            rows = rows.unionByName(copies)
        return materialize(rows.repartition(num_partitions, *leaf_cols, "_chunk")
                           .sortWithinPartitions(*leaf_cols, "_chunk", "_order", "_age", seq)
                           .drop("_order").mapInPandas(fn, out_schema))

    accepted: list[DataFrame] = []
    finals: list[DataFrame] = []
    # Last exact chunk per hot leaf; a hot leaf holds millions of lines, so there are few.
    done = materialize(lines.select(*leaf_cols).distinct().withColumn("_upto", F.lit(-1).cast("long")))
    states, ahead = initial_states, 1
    for round_no in count():
        todo = lines.join(F.broadcast(done), leaf_cols).filter(
            (F.col("_chunk") > F.col("_upto")) & (F.col("_chunk") <= F.col("_upto") + ahead)).drop("_upto")
        if todo.isEmpty():
            break
        mined = mine(todo, states)
        cut = materialize(
            mined.filter(F.col("_kind") == _CHUNK).groupBy(*leaf_cols)
            .agg(F.coalesce(F.min(F.when(F.col("_changed"), F.col("_chunk"))), F.max("_chunk")).alias("_upto"),
                 F.max("_chunk").alias("_tried")))
        ahead = ahead * 16 if cut.filter(F.col("_upto") < F.col("_tried")).isEmpty() else 1
        cut = cut.drop("_tried")
        with_cut = mined.join(F.broadcast(cut), leaf_cols)
        kept = with_cut.filter((F.col("_kind") == _LINE) & (F.col("_chunk") <= F.col("_upto")))
        # Every chunk of a round started from the same sizes; add the lines
        # each cluster gained in the earlier accepted chunks of the round.
        gained = kept.groupBy(*leaf_cols, "_chunk", "cluster_key").agg(F.count(F.lit(1)).alias("_n"))
        earlier = Window.partitionBy(*leaf_cols, "cluster_key").orderBy("_chunk").rowsBetween(
            Window.unboundedPreceding, -1)
        offsets = gained.select(*leaf_cols, "_chunk", "cluster_key",
                                F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_plus"))
        offsets = broadcast_if_small(materialize(offsets))
        key = [*leaf_cols, "_chunk", "cluster_key"]
        accepted.append(kept.join(offsets, key, "left")
                        .withColumn("cluster_size", F.col("cluster_size") + F.coalesce("_plus", F.lit(0)))
                        .select(*result_cols))
        ends = with_cut.filter((F.col("_kind") == _STATE) & (F.col("_chunk") == F.col("_upto")))
        states = materialize(ends.join(offsets, key, "left")
                             .withColumn("cluster_size", F.col("cluster_size") + F.coalesce("_plus", F.lit(0)))
                             .select(*leaf_cols, "cluster_key", "cluster_size", "_tpl", "_age"))
        finals.append(states.withColumn("_round", F.lit(round_no)))
        done = materialize(done.unionByName(cut).groupBy(*leaf_cols).agg(F.max("_upto").alias("_upto")))
    out = accepted[0]
    for df in accepted[1:]:
        out = out.unionByName(df)
    if not return_states:
        return out
    every = finals[0]
    for df in finals[1:]:
        every = every.unionByName(df)
    last = every.groupBy(*leaf_cols).agg(F.max("_round").alias("_last"))
    final = (every.join(last, leaf_cols).filter(F.col("_round") == F.col("_last"))
             .select(*leaf_cols, "cluster_key", "cluster_size", "_tpl", "_age"))
    return out, final


def mine_with_states(rows: DataFrame, group: Sequence[str], seq: str, message: str, carry: Sequence[str],
                     config: MinerConfig, num_partitions: int,
                     initial_states: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Mine whole leaves in one pass, each starting from its stored clusters.

    Returns (mined lines, final clusters per mined leaf); the shapes are
    those of :func:`mine_hot_leaves`.  Meant for leaves of ordinary size.
    """
    ship_package(rows.sparkSession)
    leaf_cols = [*group, "n_tokens", "route"]
    carry = [c for c in carry if c != message]
    lines = (rows.select(*leaf_cols, seq, message, *carry)
             .withColumn("_chunk", F.lit(0).cast("long")).withColumn("_kind", F.lit(_LINE))
             .withColumn("cluster_key", F.lit(None).cast("long"))
             .withColumn("cluster_size", F.lit(None).cast("long"))
             .withColumn("_tpl", F.lit(None).cast("array<string>")).withColumn("_age", F.lit(None).cast("int")))
    base = [T.StructField(f.name, f.dataType, True) for f in lines.schema.fields]
    out_schema = T.StructType(
        [f for f in base if f.name not in ("cluster_key", "cluster_size")]
        + [T.StructField("change_type", T.StringType()), T.StructField("cluster_key", T.LongType()),
           T.StructField("cluster_size", T.LongType()), T.StructField("template", T.StringType()),
           T.StructField("_changed", T.BooleanType())])
    fn = _chunk_udf(leaf_cols, seq, message, out_schema.fieldNames(), config)
    staged = lines.withColumn("_order", F.lit(1))
    if initial_states is not None:
        targets = lines.select(*leaf_cols).distinct()
        copies = initial_states.join(targets, leaf_cols, "left_semi").select(
            *leaf_cols, F.lit(0).cast("long").alias("_chunk"),
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in base
              if f.name not in (*leaf_cols, "_chunk", "_kind", "cluster_key", "cluster_size", "_tpl", "_age")],
            F.lit(_STATE).alias("_kind"), "cluster_key", "cluster_size", "_tpl", "_age", F.lit(0).alias("_order"))
        staged = staged.unionByName(copies)
    mined = materialize(staged.repartition(num_partitions, *leaf_cols)
                        .sortWithinPartitions(*leaf_cols, "_order", "_age", seq)
                        .drop("_order").mapInPandas(fn, out_schema))
    result_cols = [*leaf_cols, seq, *carry, message, *[f.name for f in RESULT_FIELDS]]
    out = mined.filter(F.col("_kind") == _LINE).select(*result_cols)
    final = mined.filter(F.col("_kind") == _STATE).select(*leaf_cols, "cluster_key", "cluster_size", "_tpl", "_age")
    return out, final
