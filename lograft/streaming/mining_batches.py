"""Online template mining, leaf-parallel, with the model in stored tables.

Each micro-batch is mined by the batch miner starting from the stored model,
so leaves are mined in parallel (and very large leaves in chunks) instead of
one task per token count.  The model is two tables: admitted routes
(group, n_tokens, token, first_seq) and clusters (group, n_tokens, route,
cluster_key, cluster_size, template tokens).  Every micro-batch writes a new
version of both, together with the ledger of mined batch ids, and makes it
visible with a commit marker; a batch id already in the ledger is skipped,
so a retried micro-batch is never mined twice.  Within a micro-batch rows
are mined in ``seq`` order, as in batch mining.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lograft.functions.text import tokens
from lograft.operators.hot_leaves import mine_hot_leaves, mine_with_states
from lograft.operators.joins import broadcast_if_small
from lograft.operators.mining import WILDCARD, MinerConfig, group_codes
from lograft.operators.upserts import _MARKER, _fs
from lograft.session import materialize, work_dir
from lograft.streaming.common import start


class MinerStore:
    """Versioned folders holding the model of one stream."""

    def __init__(self, spark: SparkSession, root: str, group_fields: Sequence[T.StructField] = ()):
        self.spark, self.root = spark, root.rstrip("/")
        self.group = [f.name for f in group_fields]
        g = list(group_fields)
        self.routes_schema = T.StructType(g + [T.StructField("n_tokens", T.IntegerType()),
                                               T.StructField("_first", T.StringType()),
                                               T.StructField("_first_seq", T.LongType())])
        self.clusters_schema = T.StructType(g + [
            T.StructField("n_tokens", T.IntegerType()), T.StructField("route", T.StringType()),
            T.StructField("cluster_key", T.LongType()), T.StructField("cluster_size", T.LongType()),
            T.StructField("_tpl", T.ArrayType(T.StringType())),
            T.StructField("_age", T.IntegerType())])

    def _latest(self) -> int:
        fs, p, jvm = _fs(self.spark, self.root)
        if not fs.exists(p):
            return 0
        found = [int(st.getPath().getName()[1:]) for st in fs.listStatus(p)
                 if st.getPath().getName()[1:].isdigit()
                 and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), _MARKER))]
        return max(found, default=0)

    def _read(self, part: str, schema: T.StructType) -> DataFrame:
        v = self._latest()
        if v == 0:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/v{v:06d}/{part}")

    def routes(self) -> DataFrame:
        return self._read("routes", self.routes_schema)

    def clusters(self) -> DataFrame:
        return self._read("clusters", self.clusters_schema)

    def has_batch(self, batch_id: str) -> bool:
        ledger = self._read("ledger", T.StructType([T.StructField("batch_id", T.StringType())]))
        return ledger.filter(F.col("batch_id") == batch_id).limit(1).count() > 0

    def commit(self, batch_id: str, routes: DataFrame, clusters: DataFrame) -> None:
        ledger = self._read("ledger", T.StructType([T.StructField("batch_id", T.StringType())]))
        target = f"{self.root}/v{self._latest() + 1:06d}"
        routes.write.mode("overwrite").parquet(f"{target}/routes")
        clusters.write.mode("overwrite").parquet(f"{target}/clusters")
        ledger.unionByName(self.spark.createDataFrame([(batch_id,)], "batch_id string")).write.mode(
            "overwrite").parquet(f"{target}/ledger")
        fs, _, jvm = _fs(self.spark, target)
        fs.create(jvm.org.apache.hadoop.fs.Path(f"{target}/{_MARKER}")).close()


def mine_micro_batch(batch: DataFrame, store: MinerStore, seq: str, message: str, carry: Sequence[str],
                     config: MinerConfig, num_partitions: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Mine one batch from the stored model: (mined rows, new routes, new clusters)."""
    group = store.group
    keys = [*group, "n_tokens"]
    staged = (batch.withColumn("_toks", tokens(F.coalesce(F.col(message), F.lit(""))))
              .withColumn("n_tokens", F.size("_toks").cast("int"))
              .withColumn("_first", F.get(F.col("_toks"), 0)).drop("_toks"))
    # Stored by column: routes and leaf sizes are found without reading the messages again.
    folder = work_dir(store.spark, "micro-batch")
    staged.write.parquet(folder)
    staged = store.spark.read.schema(staged.schema).parquet(folder)
    old_routes = store.routes()
    eligible = (F.col("n_tokens") > 0) & ~F.col("_first").rlike("[0-9]") & (F.col("_first") != WILDCARD)
    seen = (staged.filter(eligible).groupBy(*keys, "_first").agg(F.min(seq).alias("_first_seq"))
            .join(old_routes.select(*keys, "_first"), [*keys, "_first"], "left_anti"))
    taken = old_routes.groupBy(*keys).agg(F.count(F.lit(1)).alias("_taken"))
    w = Window.partitionBy(*keys).orderBy("_first_seq", "_first")
    fresh = (seen.join(taken, keys, "left")
             .withColumn("_rank", F.row_number().over(w))
             .filter(F.col("_rank") + F.coalesce("_taken", F.lit(0)) <= config.max_routes)
             .select(*keys, "_first", "_first_seq"))
    routes = materialize(old_routes.unionByName(fresh))
    admitted = broadcast_if_small(routes.select(*keys, "_first", F.lit(True).alias("_admitted")))
    route = (F.when(F.col("n_tokens") == 0, F.lit(""))
             .when(F.col("_admitted"), F.col("_first")).otherwise(F.lit(WILDCARD)))
    routed = staged.join(admitted, [*keys, "_first"], "left").withColumn("route", route).drop("_first", "_admitted")
    leaf = [*keys, "route"]
    old = store.clusters()
    touched = routed.select(*leaf).distinct()
    start_states = old.join(touched, leaf, "left_semi")
    carry = [c for c in carry if c not in (seq, message, *group)]
    rows = routed.select(*leaf, seq, message, *carry)
    sizes = rows.groupBy(*leaf).agg(F.count(F.lit(1)).alias("_n"))
    total = sizes.agg(F.sum("_n")).first()[0] or 0
    bound = max(config.hot_leaf_min_lines, total // max(num_partitions, 1))
    hot = materialize(sizes.filter(F.col("_n") > bound).select(*leaf))
    cold_rows = rows.join(F.broadcast(hot), leaf, "left_anti")
    lines, final = mine_with_states(cold_rows, group, seq, message, [*carry, message], config, num_partitions,
                                    initial_states=start_states)
    if hot.limit(1).count():
        hot_lines, hot_final = mine_hot_leaves(
            rows.join(F.broadcast(hot), leaf, "left_semi"), group, seq, message, [*carry, message], config,
            num_partitions, initial_states=start_states.join(F.broadcast(hot), leaf, "left_semi"),
            return_states=True)
        lines = lines.unionByName(hot_lines)
        final = final.unionByName(hot_final)
    clusters = old.join(touched, leaf, "left_anti").unionByName(final.select(*old.columns))
    return lines, routes, clusters


def start_mine_stream(messages: DataFrame, root: str, checkpoint: str, seq: str = "seq",
                      message: str = "message", carry: Sequence[str] = (), group: Sequence[str] = (),
                      config: MinerConfig | None = None, trigger: dict | None = None,
                      on_batch: Callable[[DataFrame, str], None] | None = None,
                      prepare: Callable[[DataFrame, int], DataFrame] | None = None) -> StreamingQuery:
    """Mine a stream of messages; results go to ``root/results/batch=<id>``
    and the model to ``root/model``.  ``on_batch(results, batch_id)`` runs
    after the results are written and before the model is committed, so it
    is retried with them; it must replace, not add to, its own output.
    ``prepare(batch, number)`` turns the rows of a micro-batch into messages,
    where that needs more than a stream can do; it is retried too.  ``group``
    columns give each group, NULL included, a model of its own."""
    spark = messages.sparkSession
    cfg = config or MinerConfig(hot_leaf_min_lines=1_000_000, chunk_lines=250_000)
    codes = group_codes(group)
    store = MinerStore(spark, f"{root}/model", [T.StructField(c, T.StringType()) for c in codes])
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))

    def sink(batch: DataFrame, epoch: int) -> None:
        bid = str(epoch)
        if store.has_batch(bid):
            # Mined, but stopped before the commit: only the stream's own state is still to be written.
            batch.write.format("noop").mode("overwrite").save()
            return
        if prepare is not None:
            batch = prepare(batch, epoch)
        lines, routes, clusters = mine_micro_batch(batch.withColumns(codes) if codes else batch, store, seq, message,
                                                   [*group, *carry], cfg, partitions)
        lines.drop(*codes).write.mode("overwrite").parquet(f"{root}/results/batch={bid}")
        if on_batch is not None:
            on_batch(spark.read.parquet(f"{root}/results/batch={bid}"), bid)
        store.commit(bid, routes, clusters)

    return start(messages, checkpoint, sink=sink, trigger=trigger)
