"""Streams that mine templates with one model per service.

Services are told by the record key, so each has its records in one topic
partition, in order.  The models are kept by
:mod:`lograft.streaming.mining_batches`; what else has to survive a restart is
written per micro-batch, so a batch that is run again replaces its own figures.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lograft.functions.text import strip_log_header, utf8_lenient, utf8_or_null
from lograft.operators import topics as t
from lograft.operators.joins import broadcast_if_small
from lograft.operators.mining import MinerConfig
from lograft.operators.ranking import with_running
from lograft.sinks.topics import write_topic_batch
from lograft.streaming.log_table import utc_date
from lograft.streaming.mining_batches import start_mine_stream

RESULT = "service string, record_no long, change_type string, cluster_no long, cluster_size long, template string"


def start_service_miner(topic_rows: DataFrame, root: str, out_topic: str, trigger: dict | None = None) -> StreamingQuery:
    """Mine each service's records in offset order and publish the results to ``out_topic``.

    Records are numbered within their service, and clusters are named by the
    number of the record that founded them, so neither micro-batches nor the
    assignment of services to partitions change a result.  The results, JSON
    objects keyed by service, go to the topic folder ``root/topic``.
    """
    spark = topic_rows.sparkSession
    counted = "service string, records long"

    def number(batch: DataFrame, epoch: int) -> DataFrame:
        rows = batch.select(utf8_lenient("key").alias("service"), utf8_lenient("value").alias("message"), "partition", "offset")
        before = (spark.read.schema(counted).parquet(f"{root}/counted/batch={epoch - 1}") if epoch
                  else spark.createDataFrame([], counted))
        new = rows.groupBy("service").agg(F.count(F.lit(1)).alias("records"))
        (before.union(new).groupBy("service").agg(F.sum("records").alias("records"))
         .write.mode("overwrite").parquet(f"{root}/counted/batch={epoch}"))
        ranked = with_running(rows, ["service"], ["partition", "offset"], F.lit(1).cast("long"), "rank")
        earlier = broadcast_if_small(before.select(F.col("service").alias("counted"), "records"))
        return (ranked.join(earlier, F.col("service").eqNullSafe(F.col("counted")), "left")
                .select((F.col("rank") + F.coalesce("records", F.lit(0))).alias("record_no"), "service", "message"))

    def publish(results: DataFrame, epoch: str) -> None:
        value = F.to_json(F.struct("service", "record_no", "change_type", F.col("cluster_key").alias("cluster_no"),
                                   "cluster_size", "template"), {"ignoreNullFields": "false"})
        write_topic_batch(results.select(F.encode("service", "UTF-8").alias("key"), F.encode(value, "UTF-8").alias("value"),
                                         "record_no"), out_topic, f"{root}/topic", int(epoch), order="record_no")

    return start_mine_stream(t.dedupe_positions(topic_rows), root, f"{root}/checkpoint", seq="record_no", group=["service"],
                             trigger=trigger, prepare=number, on_batch=publish)


def start_drift_alerts(topic_rows: DataFrame, root: str, factor: int = 2, patience: timedelta = timedelta(hours=6),
                       config: MinerConfig | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Alert when a template's share of its service's records of a day is more than ``factor`` times that of the day before.

    A day is judged once, in the micro-batch in which the largest record time
    read is ``patience`` past its end.  Alerts go to ``root/alerts``.  Only the
    figures per day and template of each micro-batch are kept, and only those of
    the days that are judged, and of the days before them, are read again.
    """
    spark = topic_rows.sparkSession
    daily = "service string, cluster_key long, records long, last_seq long, template string, day date, batch long"

    def messages(batch: DataFrame, epoch: int) -> DataFrame:
        batch.agg(F.max("timestamp").alias("latest")).write.mode("overwrite").parquet(f"{root}/clock/batch={epoch}")
        return batch.select(t.topic_seq().alias("seq"), utf8_lenient("key").alias("service"),
                            strip_log_header(utf8_or_null("value")).alias("message"),
                            utc_date("timestamp").alias("day")).where("message IS NOT NULL")

    def judge(results: DataFrame, batch: str) -> None:
        epoch = int(batch)
        (results.groupBy("service", "cluster_key", "day")
         .agg(F.count(F.lit(1)).alias("records"), F.max("seq").alias("last_seq"), F.max_by("template", "seq").alias("template"))
         .withColumn("batch", F.lit(epoch).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch").parquet(f"{root}/daily"))
        clock = spark.read.schema("latest timestamp, batch long").parquet(f"{root}/clock")
        now, before = clock.agg(F.max(F.when(F.col("batch") <= epoch, F.col("latest"))),
                                F.max(F.when(F.col("batch") < epoch, F.col("latest")))).first()
        # The last day that is over for good at a time, as a date in UTC.
        over, judged = (F.date_sub(utc_date(F.lit(x).cast("timestamp") - F.expr(f"INTERVAL {int(patience.total_seconds())} SECONDS")), 1)
                        for x in (now, before))
        figures = spark.read.schema(daily).parquet(f"{root}/daily").where(F.col("batch") <= epoch)
        figures = figures.where((F.col("day") <= over) & (F.col("day") >= F.coalesce(judged, F.lit("0001-01-01").cast("date"))))
        days = figures.groupBy("service", "cluster_key", "day").agg(
            F.sum("records").alias("records"), F.max_by("template", "last_seq").alias("template"))
        totals = days.groupBy(F.col("service").alias("of"), F.col("day").alias("on")).agg(F.sum("records").alias("total"))
        shares = (days.join(totals, F.col("service").eqNullSafe(F.col("of")) & (F.col("day") == F.col("on")))
                  .select("service", "cluster_key", "day", "template", "records", "total"))
        earlier = shares.select(F.col("cluster_key").alias("same"), F.date_add("day", 1).alias("next"),
                                F.col("records").alias("earlier"), F.col("total").alias("earlier_total"))
        rises = F.col("records").cast("decimal(38,0)") * F.col("earlier_total") > F.col("earlier").cast("decimal(38,0)") * F.col("total") * factor
        (shares.join(earlier, (F.col("cluster_key") == F.col("same")) & (F.col("day") == F.col("next")))
         .where(rises & (F.col("day") > F.coalesce(judged, F.lit("0001-01-01").cast("date"))))
         .select("cluster_key", "day", "service", "template", "records", (F.col("records") / F.col("total")).alias("share"),
                 (F.col("earlier") / F.col("earlier_total")).alias("previous_share"))
         .write.mode("overwrite").parquet(f"{root}/alerts/batch={epoch}"))

    return start_mine_stream(t.dedupe_positions(topic_rows), root, f"{root}/checkpoint", group=["service"], carry=["day"],
                             config=config, trigger=trigger, prepare=messages, on_batch=judge)
