"""Log template mining with a fixed-depth prefix tree.

Each message, in ``seq`` order, is tokenized and routed to a leaf: its token
count ``n_tokens`` and a ``route`` made from its first token.  The route is
the first token itself, or ``<*>`` when that token holds an ASCII digit, is
``<*>``, or is new while its length already has ``max_routes`` literal
routes; empty messages take the route ``''``.  Within the leaf every cluster
scores the share of positions where its template holds the message's token
(``<*>`` never matches; empty messages score 1).  The best cluster, ties to
the oldest, is joined when the score reaches ``similarity``: positions that
differ become ``<*>``.  Otherwise the message founds a new cluster.

Distribution: a message only ever meets clusters of its own leaf, so leaves
are independent.  Route admission is the only cross-leaf state and depends
only on the first appearance of each first token per length, so it is
computed relationally first.  Leaves are then hash-partitioned, sorted by
``seq`` and mined by a small state machine that carries its state across
Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from operator import eq

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lograft.functions.text import tokens
from lograft.operators.joins import broadcast_if_small
from lograft.session import materialize, ship_package

WILDCARD = "<*>"
CREATED = "cluster_created"
CHANGED = "cluster_template_changed"
UNCHANGED = "none"


@dataclass(frozen=True)
class MinerConfig:
    """Settings of the miner; the defaults are the documented ones."""

    similarity: float = 0.4
    max_routes: int = 100
    # A leaf holding more lines than both of these is mined in parallel
    # chunks (see lograft.operators.hot_leaves); fair share is the line count
    # divided by the number of partitions.
    hot_leaf_min_lines: int = 2_000_000
    chunk_lines: int = 500_000

    def threshold(self) -> Fraction:
        return Fraction(str(self.similarity))


class LeafMiner:
    """The clusters of one leaf, oldest first.

    Clusters are filed under each (position, token) of their templates.  A
    cluster that a message may join shares at least ``need`` of its ``n``
    tokens, so it shares one of any ``n - need + 1`` of them.  Only the
    clusters filed under the least shared tokens are compared, and the time
    for a message does not grow with the clusters that look different.
    """

    __slots__ = ("keys", "templates", "sizes", "joined", "exact", "literal", "filed", "num", "den")

    def __init__(self, config: MinerConfig = MinerConfig()):
        self.keys: list[int] = []
        self.templates: list[list[str]] = []
        self.sizes: list[int] = []
        self.joined: list[str] = []
        # All-literal templates: a message equal to one scores 1, the unique best.
        self.exact: dict[tuple, int] = {}
        self.literal: list[tuple | None] = []
        self.filed: dict[tuple[int, str], set[int]] = {}
        t = config.threshold()
        self.num, self.den = t.numerator, t.denominator

    @classmethod
    def restore(cls, config: MinerConfig, keys, templates, sizes) -> "LeafMiner":
        """Rebuild a leaf from stored clusters (oldest first)."""
        leaf = cls(config)
        for key, tpl, size in zip(keys, templates, sizes):
            leaf._found(int(key), list(tpl), int(size))
        return leaf

    def _found(self, key: int, tpl: list[str], size: int) -> None:
        number = len(self.keys)
        self.keys.append(key)
        self.templates.append(tpl)
        self.sizes.append(size)
        self.joined.append(" ".join(tpl))
        self.literal.append(tuple(tpl) if tpl and WILDCARD not in tpl else None)
        if self.literal[-1] is not None:
            self.exact[self.literal[-1]] = number
        for place in enumerate(tpl):
            if place[1] != WILDCARD:
                self.filed.setdefault(place, set()).add(number)

    def _best(self, toks: list[str]) -> int | None:
        """The cluster that a message joins: most equal tokens, then the oldest."""
        need = -(-self.num * len(toks) // self.den)
        if need <= 0 or len(self.keys) <= 8:  # looking up tokens costs as much as comparing a few clusters
            near = range(len(self.keys))
        else:
            filed = sorted((self.filed.get(place, ()) for place in enumerate(toks) if place[1] != WILDCARD), key=len)
            near = set().union(*filed[:max(len(filed) - need + 1, 0)])
        if WILDCARD in toks:
            toks = [None if t == WILDCARD else t for t in toks]
        best, most = None, need - 1
        for i in near:
            same = sum(map(eq, self.templates[i], toks))
            if same > most or same == most and best is not None and i < best:
                best, most = i, same
        return best

    def add(self, seq: int, toks: list[str]) -> tuple[str, int, int, str]:
        """Mine one message; returns (change_type, cluster_key, size, template)."""
        best = self.exact.get(tuple(toks)) if toks else None
        if best is None:
            best = self._best(toks)
            if best is None:
                self._found(seq, list(toks), 1)
                return CREATED, seq, 1, self.joined[-1]
            tpl = self.templates[best]
            differing = [i for i, (a, b) in enumerate(zip(tpl, toks)) if a != b and a != WILDCARD]
            if differing:
                for i in differing:
                    self.filed[i, tpl[i]].discard(best)
                    tpl[i] = WILDCARD
                if self.literal[best] is not None:
                    del self.exact[self.literal[best]]
                    self.literal[best] = None
                self.joined[best] = " ".join(tpl)
                self.sizes[best] += 1
                return CHANGED, self.keys[best], self.sizes[best], self.joined[best]
        self.sizes[best] += 1
        return UNCHANGED, self.keys[best], self.sizes[best], self.joined[best]


RESULT_FIELDS = [
    T.StructField("change_type", T.StringType()),
    T.StructField("cluster_key", T.LongType()),
    T.StructField("cluster_size", T.LongType()),
    T.StructField("template", T.StringType()),
]


class RouteTable:
    """Literal first-token routes admitted per token count, in admission order."""

    def __init__(self, config: MinerConfig = MinerConfig(), admitted: dict[int, list[str]] | None = None):
        self.config = config
        self.admitted: dict[int, list[str]] = {n: list(v) for n, v in (admitted or {}).items()}
        self._sets = {n: set(v) for n, v in self.admitted.items()}

    def route(self, toks: list[str]) -> str:
        n = len(toks)
        if n == 0:
            return ""
        first = toks[0]
        if first == WILDCARD or any("0" <= ch <= "9" for ch in first):
            return WILDCARD
        known = self._sets.setdefault(n, set())
        if first in known:
            return first
        if len(known) < self.config.max_routes:
            known.add(first)
            self.admitted.setdefault(n, []).append(first)
            return first
        return WILDCARD


def _route_plan(df: DataFrame, seq: str, message: str, group: Sequence[str], config: MinerConfig):
    """(staged lines, admitted routes, leaf sizes).

    First tokens are bucketed per (group, length): eligible tokens as
    themselves, others as ``<*>``, empty messages as ``''``.  One partial
    aggregation over the lines gives, per bucket, the first appearance and
    the line count; admission ranks the eligible buckets (a partial top-k)
    and leaf sizes sum the buckets.  Both results are small and stored, so
    neither a size check nor a broadcast recomputes the messages.
    """
    staged = (df.withColumn("_toks", tokens(F.coalesce(F.col(message), F.lit(""))))
              .withColumn("n_tokens", F.size("_toks").cast("int"))
              .withColumn("_first", F.get(F.col("_toks"), 0))
              .drop("_toks"))
    eligible = (F.col("n_tokens") > 0) & ~F.col("_first").rlike("[0-9]") & (F.col("_first") != WILDCARD)
    bucket = (F.when(F.col("n_tokens") == 0, F.lit(""))
              .when(eligible, F.col("_first")).otherwise(F.lit(WILDCARD)))
    keys = [*group, "n_tokens"]
    buckets = materialize(staged.groupBy(*keys, bucket.alias("_bucket"))
                          .agg(F.min(seq).alias("_first_seq"), F.count(F.lit(1)).alias("_lines")))
    candidates = buckets.filter((F.col("n_tokens") > 0) & (F.col("_bucket") != WILDCARD))
    w = Window.partitionBy(*keys).orderBy("_first_seq", "_bucket")
    admitted = materialize(candidates.withColumn("_rn", F.row_number().over(w))
                           .filter(F.col("_rn") <= config.max_routes)
                           .select(*keys, F.col("_bucket").alias("_first"), F.lit(True).alias("_admitted")))
    leaves = (buckets.join(admitted.withColumnRenamed("_first", "_bucket"), [*keys, "_bucket"], "left")
              .select(*keys,
                      F.when(F.col("_admitted"), F.col("_bucket"))
                      .when(F.col("n_tokens") == 0, F.lit("")).otherwise(F.lit(WILDCARD)).alias("route"),
                      "_lines")
              .groupBy(*keys, "route").agg(F.sum("_lines").alias("_lines")))
    return staged, admitted, leaves


def with_routes(df: DataFrame, seq: str, message: str, group: Sequence[str] = (),
                config: MinerConfig = MinerConfig()) -> DataFrame:
    """Add ``n_tokens`` and ``route`` (the leaf) to a table of messages.

    Literal routes per (group, length) are the first ``max_routes`` eligible
    first tokens by first appearance.
    """
    staged, admitted, _ = _route_plan(df, seq, message, group, config)
    return _apply_routes(staged, admitted, group)


def _apply_routes(staged: DataFrame, admitted: DataFrame, group: Sequence[str]) -> DataFrame:
    keys = [*group, "n_tokens"]
    routed = staged.join(broadcast_if_small(admitted), [*keys, "_first"], "left")
    route = (F.when(F.col("n_tokens") == 0, F.lit(""))
             .when(F.col("_admitted"), F.col("_first"))
             .otherwise(F.lit(WILDCARD)))
    return routed.withColumn("route", route).drop("_first", "_admitted")


def _miner_udf(group: Sequence[str], seq: str, message: str, carry: Sequence[str],
               config: MinerConfig):
    group = list(group)
    carry = list(carry)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        leaf = None
        miner = None
        for pdf in batches:
            if pdf.empty:
                continue
            leaf_keys = list(zip(*[pdf[c].tolist() for c in [*group, "n_tokens", "route"]]))
            seqs = pdf[seq].tolist()
            msgs = pdf[message].tolist()
            change, key, size, tmpl = [], [], [], []
            for k, s, msg in zip(leaf_keys, seqs, msgs):
                if k != leaf:
                    leaf = k
                    miner = LeafMiner(config)
                c, ck, cs, t = miner.add(s, msg.split() if msg else [])
                change.append(c)
                key.append(ck)
                size.append(cs)
                tmpl.append(t)
            out = pdf[[*group, seq, *carry, "n_tokens", "route"]].copy()
            out["change_type"] = change
            out["cluster_key"] = key
            out["cluster_size"] = size
            out["template"] = tmpl
            yield out

    return run


def group_codes(group: Sequence[str]) -> dict[str, Column]:
    """Columns that stand for ``group`` in joins, where NULL must equal NULL."""
    return {f"_group{i}": F.coalesce(F.concat(F.lit("="), F.col(g).cast("string")), F.lit("")) for i, g in enumerate(group)}


def mine_templates(df: DataFrame, seq: str = "seq", message: str = "message",
                   group: Sequence[str] = (), carry: Sequence[str] = (),
                   config: MinerConfig = MinerConfig(),
                   num_partitions: int | None = None) -> DataFrame:
    """Mine a table of messages in ``seq`` order.

    ``group`` columns give each group its own model (a line only meets
    clusters and routes of its group; NULL is a group of its own).  ``carry``
    columns pass through.
    Returns group, seq, carry, n_tokens, route, change_type, cluster_key,
    cluster_size and template (after the line).
    """
    group = list(group)
    carry = [c for c in carry if c not in (seq, *group)]
    codes = group_codes(group)
    mined = _mine_groups(df.withColumns(codes) if codes else df, seq, message, list(codes), [*group, *carry], config,
                         num_partitions)
    return mined.select(*group, seq, *carry, "n_tokens", "route", *[f.name for f in RESULT_FIELDS])


def _mine_groups(df: DataFrame, seq: str, message: str, group: list[str], carry: list[str], config: MinerConfig,
                 num_partitions: int | None) -> DataFrame:
    ship_package(df.sparkSession)
    inputs = [*group, seq, message, *[c for c in carry if c != message]]
    staged, admitted, leaf_sizes = _route_plan(df.select(*inputs), seq, message, group, config)
    routed = _apply_routes(staged, admitted, group)
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    leaf = [*group, "n_tokens", "route"]
    sharded = routed.repartition(n, *leaf).sortWithinPartitions(*leaf, seq)
    in_schema = routed.schema
    fields = [in_schema[c] for c in [*group, seq, *carry]]
    out_schema = T.StructType(
        fields + [T.StructField("n_tokens", T.IntegerType()), T.StructField("route", T.StringType())]
        + RESULT_FIELDS)
    hot = _hot_leaves(leaf_sizes, leaf, config, n)
    if hot is None:
        return sharded.mapInPandas(_miner_udf(group, seq, message, carry, config), out_schema)
    from lograft.operators.hot_leaves import mine_hot_leaves

    routed = materialize(routed)
    is_hot = routed.join(F.broadcast(hot), leaf, "left").withColumn("_hot", F.col("_hot").isNotNull())
    cold = (is_hot.filter(~F.col("_hot")).drop("_hot").repartition(n, *leaf).sortWithinPartitions(*leaf, seq)
            .mapInPandas(_miner_udf(group, seq, message, carry, config), out_schema))
    mined_hot = mine_hot_leaves(is_hot.filter(F.col("_hot")).drop("_hot"), group, seq, message, carry, config, n)
    return cold.unionByName(mined_hot.select(*out_schema.fieldNames()))


def _hot_leaves(sizes: DataFrame, leaf: list[str], config: MinerConfig, partitions: int) -> DataFrame | None:
    """Leaves larger than both ``hot_leaf_min_lines`` and the fair share of a
    partition, or None when there are none (one row per hot leaf).

    ``sizes`` holds one stored row per leaf with its line count ``_lines``.
    """
    stats = sizes.agg(F.sum("_lines").alias("total"), F.max("_lines").alias("largest")).first()
    total, largest = stats["total"] or 0, stats["largest"] or 0
    bound = max(config.hot_leaf_min_lines, total // max(partitions, 1))
    if largest <= bound:
        return None
    return materialize(sizes.filter(F.col("_lines") > bound).select(*leaf, F.lit(True).alias("_hot")))
