"""Storage-block jobs: block event sequences, label coverage and anomaly scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lograft.functions.blocks import block_ids
from lograft.operators.joins import broadcast_if_small
from lograft.plans.mining import final_clusters, mined_lines
from lograft.sources.tables import read_table


def block_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per block mention: block_id, seq, pos and the line's cluster_key."""
    mined = mined_lines(spark, data_dir).select("seq", "line", "cluster_key")
    return mined.select("seq", "cluster_key", F.posexplode(block_ids("line")).alias("pos", "block_id"))


def block_event_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per block: its mentions' clusters in line order (then mention order)."""
    ev = block_events(spark, data_dir)
    ordered = F.array_sort(F.collect_list(F.struct("seq", "pos", "cluster_key")))
    return (ev.groupBy("block_id")
            .agg(F.count(F.lit(1)).alias("n_events"), ordered.alias("_ev"))
            .select("block_id", "n_events", F.transform("_ev", lambda e: e["cluster_key"]).alias("events")))


def block_mention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "log_lines")
    return (lines.select(F.explode(block_ids("line")).alias("block_id"))
            .groupBy("block_id").agg(F.count(F.lit(1)).alias("mentions")))


def block_label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label (and NULL for unlabelled mentioned blocks): blocks, mentioned blocks, mentions."""
    labels = read_table(spark, data_dir, "block_labels").select("block_id", "label")
    counts = block_mention_counts(spark, data_dir)
    both = labels.join(counts, "block_id", "full_outer")
    summary = both.groupBy("label").agg(
        F.count(F.lit(1)).alias("blocks"),
        F.count_if(F.col("mentions").isNotNull()).alias("mentioned"),
        F.coalesce(F.sum("mentions"), F.lit(0)).cast("long").alias("mentions"))
    keys = labels.select("label").distinct().unionByName(
        summary.sparkSession.createDataFrame([(None,)], "label string"))
    return (keys.join(summary, keys["label"].eqNullSafe(summary["label"]), "left")
            .select(keys["label"], F.coalesce("blocks", F.lit(0)).alias("blocks"),
                    F.coalesce("mentioned", F.lit(0)).alias("mentioned"),
                    F.coalesce(summary["mentions"], F.lit(0)).alias("mentions")))


def _counts_vector(size: int):
    """A column function: (feature, n) pairs in order of feature as a sparse vector."""
    from pyspark.ml.linalg import SparseVector, VectorUDT

    @F.udf(VectorUDT())
    def build(pairs):
        pairs = pairs or []
        return SparseVector(size, [p["feature"] for p in pairs], [float(p["n"]) for p in pairs])

    return build


def train_block_model(spark: SparkSession, data_dir: str, model_dir: str) -> DataFrame:
    """Learn from the labelled blocks to tell anomalous ones by the templates that mention them.

    Every final template cluster is a feature of its own, and a block's value
    is how often the cluster occurs among its events.  A class-weighted
    logistic regression learns from blocks whose id mod 5 is not 0.  Saved are
    the regression in ``model_dir/regression`` and, for scoring new lines
    without the old ones, each template with its ``points`` (millionths of
    log odds that one mention adds) in ``model_dir/templates``.

    Counts per (block, cluster) are merged before the shuffle, so a block with
    a huge number of mentions yields one row per cluster.  Returns the blocks
    held out from learning: block_id, label and features.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import vector_to_array

    from lograft.session import ship_package

    ship_package(spark)
    clusters = final_clusters(spark, data_dir).select("cluster_key", "template", (F.col("cluster_id") - 1).cast("int").alias("feature"))
    vector = _counts_vector(max(clusters.count(), 1))
    counts = block_events(spark, data_dir).groupBy("block_id", "cluster_key").agg(F.count(F.lit(1)).alias("n"))
    pairs = (counts.join(broadcast_if_small(clusters.drop("template")), "cluster_key").groupBy("block_id")
             .agg(F.array_sort(F.collect_list(F.struct("feature", "n"))).alias("pairs")))
    blocks = (read_table(spark, data_dir, "block_labels").select("block_id", "label").join(pairs, "block_id", "left")
              .select("block_id", "label", vector("pairs").alias("features")))
    held_out = F.pmod("block_id", F.lit(5)) == 0
    train = blocks.where(~held_out).withColumn("y", (F.col("label") == "Anomaly").cast("double"))
    share = min(max(train.agg(F.avg("y")).first()[0] or 0.5, 1e-6), 1 - 1e-6)
    # Half way (in log odds) between equal weight for each class, which raises false alarms, and for each block.
    weighted = train.withColumn("w", F.when(F.col("y") == 1, ((1 - share) / share) ** 0.5).otherwise(1.0))
    model = LogisticRegression(labelCol="y", weightCol="w", maxIter=100, regParam=0.01).fit(weighted)
    model.write().overwrite().save(f"{model_dir}/regression")
    # A block with a single mention shows what that mention adds.
    one = clusters.withColumn("features", vector(F.array(F.struct("feature", F.lit(1).alias("n")))))
    added = vector_to_array("rawPrediction")[1] - F.lit(float(model.intercept))
    (model.transform(one).select("cluster_key", "template", F.round(added * 1_000_000).cast("long").alias("points"))
     .write.mode("overwrite").parquet(f"{model_dir}/templates"))
    return blocks.where(held_out)


def block_anomaly_classifier(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Scores held-out labelled blocks with the model of :func:`train_block_model`, saved to ``model_dir``."""
    from pyspark.ml.classification import LogisticRegressionModel
    from pyspark.ml.functions import vector_to_array

    from lograft.session import work_dir

    model_dir = model_dir or work_dir(spark, "block-anomaly-model")
    held_out = train_block_model(spark, data_dir, model_dir)
    scored = LogisticRegressionModel.load(f"{model_dir}/regression").transform(held_out)
    score = vector_to_array("probability")[1]
    return scored.select("block_id", "label", score.alias("score"),
                         F.when(score >= 0.5, "Anomaly").otherwise("Normal").alias("predicted"))


def block_anomaly_unsupervised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores every mentioned block by how rare its templates are, without labels.

    A cluster's rarity is -log of its share of all block events; a block's
    score is the largest rarity among its events, scaled to [0, 1].
    """
    ev = block_events(spark, data_dir)
    freq = ev.groupBy("cluster_key").agg(F.count(F.lit(1)).alias("n"))
    total = freq.agg(F.sum("n")).first()[0] or 1
    rarity = freq.select("cluster_key", (-F.log(F.col("n") / F.lit(total))).alias("rarity"))
    top = F.log(F.lit(float(total)))
    scored = (ev.join(broadcast_if_small(rarity), "cluster_key")
              .groupBy("block_id")
              .agg(F.count(F.lit(1)).alias("n_events"), F.max("rarity").alias("_r")))
    return scored.select("block_id", "n_events",
                         F.when(top > 0, F.col("_r") / top).otherwise(F.lit(0.0)).alias("score"))


def block_lifecycle_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per mentioned block: first and last mention time, how long it lived,
    its mentions, and the templates of its first and last mention (by log
    time, ties by line order).  Mentions in lines without a log time count
    but carry no time.
    """
    from lograft.functions.headers import header_ts

    mined = mined_lines(spark, data_dir).select("seq", "line", "cluster_key")
    ev = mined.select("seq", "cluster_key", header_ts("line").alias("ts"),
                      F.posexplode(block_ids("line")).alias("pos", "block_id"))
    timed = F.when(F.col("ts").isNotNull(), F.struct("ts", "seq", "pos", "cluster_key"))
    per = ev.groupBy("block_id").agg(F.count(F.lit(1)).alias("mentions"),
                                     F.min(timed).alias("_first"), F.max(timed).alias("_last"))
    return per.select(
        "block_id", "mentions", F.col("_first.ts").alias("first_ts"), F.col("_last.ts").alias("last_ts"),
        ((F.unix_micros("_last.ts") - F.unix_micros("_first.ts")) / 1000).cast("long").alias("duration_ms"),
        F.col("_first.cluster_key").alias("first_cluster_key"),
        F.col("_last.cluster_key").alias("last_cluster_key"))
