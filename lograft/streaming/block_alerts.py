"""Scores storage blocks while a topic mentions them, and raises one alert per block.

A first stream recognizes the template of each record that mentions a block
and writes down what the mention adds to the block's log odds.  A second one
sums this per block in the state store.  The sums are whole numbers, so
neither the order of the records nor the size of the micro-batches changes a
score.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lograft.functions.blocks import block_ids
from lograft.functions.headers import first_line, parse_header
from lograft.functions.text import utf8_or_null
from lograft.operators import topics as t
from lograft.operators.joins import broadcast_if_small
from lograft.streaming.common import start
from lograft.streaming.template_match import INDEX, match_templates, template_index

MENTIONS = "seq long, block_id long, n long, points long"
SCORES = "block_id long, mentions long, score double"


def _write_mentions(records: DataFrame, root: str, model_dir: str):
    spark = records.sparkSession
    template_index(spark.read.parquet(f"{model_dir}/templates")).write.mode("ignore").parquet(f"{root}/index")
    text = utf8_or_null("value")
    messages = records.select(t.topic_seq().alias("seq"), parse_header(first_line(text))["message"].alias("message"),
                              block_ids(text).alias("blocks")).where(F.size("blocks") > 0)

    def sink(batch: DataFrame, number: int) -> None:
        batch = batch.dropDuplicates(["seq"]).persist()
        index = spark.read.schema(INDEX).parquet(f"{root}/index")
        points = spark.read.parquet(f"{model_dir}/templates").select("cluster_key", "points")
        matched = match_templates(batch, index, ["seq"]).join(broadcast_if_small(points), "cluster_key", "left")
        each = batch.select("seq", F.explode("blocks").alias("block_id")).groupBy("seq", "block_id").agg(F.count(F.lit(1)).alias("n"))
        (each.join(matched, "seq").select("seq", "block_id", "n", (F.col("n") * F.coalesce("points", F.lit(0))).alias("points"))
         .write.mode("overwrite").parquet(f"{root}/mentions/batch={number}"))
        batch.unpersist()

    return start(messages, f"{root}/mentions_checkpoint", sink=sink)


def _score_blocks(spark: SparkSession, root: str, model_dir: str):
    intercept = LogisticRegressionModel.load(f"{model_dir}/regression").intercept
    mentions = spark.readStream.schema(MENTIONS).parquet(f"{root}/mentions").dropDuplicates(["seq", "block_id"])
    sums = mentions.groupBy("block_id").agg(F.sum("n").alias("mentions"), F.sum("points").alias("points"))
    score = 1 / (1 + F.exp(-(F.lit(float(intercept)) + F.col("points") / 1_000_000)))

    def sink(batch: DataFrame, number: int) -> None:
        batch.select("block_id", "mentions", score.alias("score")).write.mode("overwrite").parquet(f"{root}/scores/batch={number}")
        scored = spark.read.schema(SCORES).parquet(f"{root}/scores/batch={number}")
        high = scored.where("score >= 0.5")
        if number:
            raised = spark.read.schema(f"{SCORES}, batch long").parquet(f"{root}/alerts").where(F.col("batch") < number)
            high = high.join(raised.select("block_id"), "block_id", "left_anti")
        high.write.mode("overwrite").parquet(f"{root}/alerts/batch={number}")

    return start(sums, f"{root}/scores_checkpoint", sink=sink, mode="update")


def watch_blocks(records: DataFrame, root: str, model_dir: str) -> None:
    """Score the blocks that a stream of topic records mentions, until all available records are done.

    ``model_dir`` holds a saved block model.  ``root/scores`` gets a block's
    new score whenever it is mentioned, and ``root/alerts`` one row per block,
    when its score first reaches 0.5.  Called again with the same ``root``, the
    job goes on where it stopped and repeats no alert.  Scoring only starts
    once all mentions are written, so it never reads a batch that is written again.
    """
    _write_mentions(records, root, model_dir).awaitTermination()
    _score_blocks(records.sparkSession, root, model_dir).awaitTermination()


def block_scores(spark: SparkSession, root: str) -> DataFrame:
    """The last score of every block: block_id, mentions, score and predicted."""
    scores = spark.read.schema(SCORES).parquet(f"{root}/scores")
    last = scores.groupBy("block_id").agg(F.max("mentions").alias("mentions"), F.max_by("score", "mentions").alias("score"))
    return last.withColumn("predicted", F.when(F.col("score") >= 0.5, "Anomaly").otherwise("Normal"))
