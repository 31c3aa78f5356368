"""Streaming jobs: several micro-batches and a restart give the batch result."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from lograft.operators import topics as t
from lograft.operators.mining import MinerConfig
from lograft.plans import masked, streams, topics, word_files
from lograft.sinks import rolling_text
from lograft.sinks.topics import write_topic
from lograft.streaming import mining_batches, topic_streams, word_counts
from lograft.streaming.common import start

PIECES = 3


def _stage_topic(spark, sf001, folder, pieces):
    """Write the given pieces of the topic, split by seq into thirds."""
    rows = spark.read.parquet(f"{sf001}/log_topic.parquet").withColumn("_seq", t.topic_seq())
    bounds = rows.approxQuantile("_seq", [1 / 3, 2 / 3], 0.0)
    piece = F.when(F.col("_seq") <= bounds[0], 0).when(F.col("_seq") <= bounds[1], 1).otherwise(2)
    staged = rows.withColumn("_piece", piece)
    for i in pieces:
        (staged.filter(F.col("_piece") == i).drop("_seq", "_piece").coalesce(1)
         .write.parquet(f"{folder}/piece-{i}"))


def _stage_topic_in_time_order(spark, sf001, folder, pieces):
    """Write the given thirds of the topic split by record time."""
    rows = spark.read.parquet(f"{sf001}/log_topic.parquet")
    bounds = rows.select(F.unix_micros("timestamp").alias("t")).approxQuantile("t", [1 / 3, 2 / 3], 0.0)
    t = F.unix_micros("timestamp")
    staged = rows.withColumn("_piece", F.when(t <= bounds[0], 0).when(t <= bounds[1], 1).otherwise(2))
    for i in pieces:
        staged.filter(F.col("_piece") == i).drop("_piece").coalesce(1).write.parquet(f"{folder}/piece-{i}")


@pytest.fixture(scope="module")
def topic_files(spark, sf001, tmp_path_factory):
    """The topic split by seq into files that arrive one per micro-batch."""
    folder = str(tmp_path_factory.mktemp("topic-inbox"))
    _stage_topic(spark, sf001, folder, range(PIECES))
    return folder


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/piece-*")


def _topic_schema(spark, sf001):
    return spark.read.parquet(f"{sf001}/log_topic.parquet").schema


def test_running_counts_and_dedupe_over_micro_batches(spark, sf001, topic_files, scratch):
    schema = _topic_schema(spark, sf001)
    counts = topic_streams.running_counts(_stream(spark, topic_files, schema))
    start(counts, f"{scratch}/c1", path=f"{scratch}/counts").awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/counts").select("seq", "service", "n").collect())
    want = sorted(tuple(r) for r in topics.running_count_per_service(spark, sf001).collect())
    assert got == want
    dd = topic_streams.dedupe_stream(_stream(spark, topic_files, schema))
    start(dd, f"{scratch}/c2", path=f"{scratch}/dedupe").awaitTermination()
    assert spark.read.parquet(f"{scratch}/dedupe").count() == topics.dedupe_topic_replays(spark, sf001).count()


def test_topic_word_count_stream_equals_batch(spark, sf001, topic_files, scratch):
    schema = _topic_schema(spark, sf001)
    updates = word_counts.topic_word_updates(_stream(spark, topic_files, schema))
    word_counts.start_word_count(updates, f"{scratch}/table", f"{scratch}/ckpt").awaitTermination()
    got = sorted(tuple(r) for r in word_counts.count_table(spark, f"{scratch}/table").table().collect())
    batch = word_counts.topic_word_updates(spark.read.parquet(f"{sf001}/log_topic.parquet"))
    assert got == sorted(tuple(r) for r in batch.collect())


def test_changelog_stream_over_micro_batches_equals_batch(spark, sf001, scratch):
    rows = spark.read.parquet(f"{sf001}/word_csv.parquet")
    inbox = f"{scratch}/words"
    for i, part in enumerate(rows.randomSplit([1.0, 1.0, 1.0], seed=7)):
        part.coalesce(1).write.parquet(f"{inbox}/piece-{i}")
    src = spark.readStream.schema(rows.schema).option("maxFilesPerTrigger", 1).parquet(f"{inbox}/piece-*")
    word_counts.start_word_count_changelog(word_counts.word_updates(src), f"{scratch}/out",
                                           f"{scratch}/ckpt").awaitTermination()
    got = sorted(tuple(r) for r in word_counts.read_changelog(spark, f"{scratch}/out").collect())
    want = sorted(tuple(r) for r in word_files.word_count_changelog_job(spark, sf001).collect())
    assert got == want
    events = spark.read.text(f"{scratch}/out/events").count()
    assert events == len(want)


def test_rolling_files_names_and_sizes(spark, sf001, scratch):
    rolling_text.register(spark)
    df = spark.range(0, 2500).select(F.format_string("row %d", "id").alias("text")).repartition(2)
    (df.write.format(rolling_text.FORMAT_NAME).mode("append").option("path", f"{scratch}/files")
     .option("prefix", "part").option("suffix", ".log").option("max_records", "1000").save())
    files = sorted(glob.glob(f"{scratch}/files/*.log"))
    assert files and all(os.path.basename(f).startswith("part") for f in files)
    lines = []
    for f in files:
        with open(f, encoding="utf-8") as fh:
            got = fh.read().splitlines()
        assert len(got) <= 1000
        lines += got
    assert sorted(lines) == sorted(f"row {i}" for i in range(2500))
    assert not glob.glob(f"{scratch}/files/_staging/*")


def test_topic_to_rolling_files_job(spark, sf001):
    written = streams.topic_to_rolling_files(spark, sf001)
    want = (t.dedupe_positions(t.of_topic(spark.read.parquet(f"{sf001}/log_topic.parquet"), "app_logs"))
            .filter(F.col("value").isNotNull() & F.try_validate_utf8(F.col("value").cast("string")).isNotNull()))
    assert written.count() == want.count()


def test_catalog_merges_per_day_and_skips_repeats(spark, sf001, scratch):
    lines = masked.masked_lines(spark, sf001).cache()
    days = sorted(r[0] for r in lines.select(F.to_date("ts")).distinct().collect())
    store = masked.TemplateCatalog(spark, f"{scratch}/catalog")
    for d in days:
        store.merge_lines(lines.filter(F.to_date("ts") == F.lit(d)))
    store.merge_lines(lines.filter(F.to_date("ts") == F.lit(days[0])))
    got = sorted(tuple(r) for r in store.table().collect())
    single = (lines.groupBy("service", "template")
              .agg(F.count(F.lit(1)).alias("lines"), F.min("ts"), F.max("ts")))
    assert got == sorted(tuple(r) for r in single.collect())
    alerts = {(r["service"], r["template"]): r["first_seen"] for r in masked.new_template_alerts(spark, sf001).collect()}
    assert alerts == {(r[0], r[1]): r[3] for r in got}


def test_topic_sink_folder_round_trip(spark, sf001, scratch):
    from lograft.plans import lines

    records = lines.log_file_publish(spark, sf001)
    write_topic(records, "logs", folder=f"{scratch}/topic", partitions=10, order="seq")
    back = spark.read.parquet(f"{scratch}/topic")
    assert back.count() == records.count()
    per_key = back.groupBy("key").agg(F.countDistinct("partition").alias("p")).filter("p > 1").count()
    assert per_key == 0
    decoded = back.select(F.col("value").cast("string").alias("line"))
    assert decoded.exceptAll(spark.read.parquet(f"{sf001}/log_lines.parquet").select("line")).count() == 0


def test_error_bursts_stream_equals_batch(spark, sf001, topic_files, scratch):
    schema = _topic_schema(spark, sf001)
    alerts = topic_streams.error_bursts(_stream(spark, topic_files, schema), threshold=1)
    start(alerts, f"{scratch}/ckpt", path=f"{scratch}/alerts").awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/alerts").collect())
    errors = topics.usable_records(spark, sf001).filter(topics.is_error(F.col("text")))
    closed = errors.agg(F.max("timestamp") - F.expr("INTERVAL 6 HOURS")).first()[0]
    batch = topics.error_burst_alerts(spark, sf001, threshold=1).filter(F.col("window_end") <= F.lit(closed))
    assert got == sorted(tuple(r) for r in batch.collect()) and got


def test_tail_resumes_after_restart(spark, sf001, scratch):
    schema = _topic_schema(spark, sf001)
    inbox = f"{scratch}/inbox"
    _stage_topic(spark, sf001, inbox, range(1))
    start(topic_streams.tail(_stream(spark, inbox, schema)), f"{scratch}/ckpt", path=f"{scratch}/out").awaitTermination()
    _stage_topic(spark, sf001, inbox, range(1, PIECES))
    start(topic_streams.tail(_stream(spark, inbox, schema)), f"{scratch}/ckpt", path=f"{scratch}/out").awaitTermination()
    got = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/out").collect())
    assert got == sorted(tuple(r) for r in topics.topic_tail(spark, sf001).collect())


def test_strict_word_validation_and_quarantine(spark, sf001, scratch):
    good = word_files.validate_word_records(spark, sf001, f"{scratch}/q")
    bad = spark.read.parquet(f"{scratch}/q")
    assert bad.count() > 0 and set(r[0] for r in bad.select("error").distinct().collect()) <= {
        "wrong field count", "malformed quote"}
    assert good.count() + bad.count() == word_files.csv_word_validation(spark, sf001).count()
    with pytest.raises(word_files.MalformedRecordError):
        word_files.validate_word_records(spark, sf001, f"{scratch}/q2", strict=True)


@pytest.mark.parametrize("job", ["dedupe", "minutes", "words", "counter"])
def test_stream_state_survives_restart(spark, sf001, scratch, job):
    schema = _topic_schema(spark, sf001)
    inbox = f"{scratch}/inbox"

    def run():
        src = _stream(spark, inbox, schema)
        if job == "words":
            word_counts.start_word_count(word_counts.topic_word_updates(src), f"{scratch}/table",
                                         f"{scratch}/ckpt").awaitTermination()
            return
        df = {"dedupe": topic_streams.dedupe_stream, "minutes": topic_streams.minute_counts,
              "counter": topic_streams.running_counts}[job](src)
        start(df, f"{scratch}/ckpt", path=f"{scratch}/out").awaitTermination()

    # Staged in time order, no record reaches the query after the watermark
    # passed it, so open windows must carry over the restart unchanged.
    stage = _stage_topic_in_time_order if job == "minutes" else _stage_topic
    stage(spark, sf001, inbox, range(1))
    run()
    stage(spark, sf001, inbox, range(1, PIECES))
    run()
    if job == "words":
        got = sorted(tuple(r) for r in word_counts.count_table(spark, f"{scratch}/table").table().collect())
        want = sorted(tuple(r) for r in word_counts.topic_word_updates(
            spark.read.parquet(f"{sf001}/log_topic.parquet")).collect())
        assert got == want
        return
    got = spark.read.parquet(f"{scratch}/out")
    if job == "dedupe":
        assert got.count() == topics.dedupe_topic_replays(spark, sf001).count()
        assert got.groupBy("topic", "partition", "offset").count().filter("count > 1").count() == 0
    elif job == "counter":
        from collections import Counter

        want = Counter(tuple(r) for r in topics.running_count_per_service(spark, sf001).collect())
        assert Counter(tuple(r) for r in got.select("seq", "service", "n").collect()) == want
    else:
        rows = got.groupBy("service", "window_start").count()
        assert rows.filter("count > 1").count() == 0
        app = (spark.read.parquet(f"{sf001}/log_topic.parquet").filter("topic = 'app_logs'")
               .dropDuplicates(["partition", "offset"]))
        closed = app.agg(F.max("timestamp") - F.expr("INTERVAL 6 HOURS")).first()[0]
        want = (app.groupBy(F.col("key").cast("string").alias("service"), F.window("timestamp", "1 minute").alias("w"))
                .count().filter(F.col("w.end") <= F.lit(closed)))
        from collections import Counter

        assert Counter((r[0], r[1], r[2]) for r in got.collect()) == Counter(
            (r["service"], r["w"]["start"], r["count"]) for r in want.collect())


def test_changelog_job_writes_events_and_quarantine(spark, sf001, scratch):
    import json

    word_files.write_word_count_changelog(spark, sf001, f"{scratch}/events", f"{scratch}/quarantine")
    events = [json.loads(r["value"]) for r in spark.read.text(f"{scratch}/events").collect()]
    log = word_files.word_count_changelog_job(spark, sf001)
    assert len(events) == log.count()
    net = {}
    for e in events:
        w = e["data"][0]["word"]
        net[w] = net.get(w, 0) + (1 if e["type"] == "INSERT" else -1)
    assert set(net.values()) == {1}
    q = spark.read.parquet(f"{scratch}/quarantine")
    assert q.columns == ["path", "row_no", "record", "error"] and q.count() > 0


def test_publishing_miner_goes_on_after_a_restart(spark, sf001, scratch):
    schema, inbox, root = _topic_schema(spark, sf001), f"{scratch}/inbox", f"{scratch}/job"
    _stage_topic(spark, sf001, inbox, range(2))
    # Made up for the test: a record whose key is not valid UTF-8.
    odd = (spark.read.parquet(f"{inbox}/piece-1").where("topic = 'app_logs'").limit(1)
           .withColumn("offset", F.lit(10**9).cast("long")).withColumn("key", F.lit(b"svc\xff"))
           .withColumn("value", F.lit(b"odd key")))
    odd.select(*schema.names).write.parquet(f"{inbox}/piece-odd")

    def run():
        for query in streams.mine_topic(_stream(spark, inbox, schema), root):
            query.awaitTermination()

    run()
    _stage_topic(spark, sf001, inbox, range(2, PIECES))
    run()
    got = spark.read.parquet(f"{root}/results")
    texts = (t.dedupe_positions(t.of_topic(spark.read.schema(schema).parquet(f"{inbox}/piece-*"), "app_logs"))
             .where("value is not null and is_valid_utf8(cast(value as string))"))
    assert got.count() == got.select("seq").distinct().count() == texts.count()
    assert [r.service for r in got.where(F.col("seq") >= 10**9 * 65536).collect()] == ["svc\ufffd"]
    # A cluster founded before the restart keeps growing after it.
    sizes = got.groupBy("cluster_key").agg(F.max("cluster_size").alias("largest"), F.count("*").alias("n"))
    assert sizes.where("largest <> n").count() == 0 and got.where("change_type = 'none'").count() > 0


def test_messages_of_a_micro_batch_are_stored_by_column(spark, tmp_path, monkeypatch):
    cut = []
    monkeypatch.setattr(mining_batches, "materialize", lambda df: cut.append(df.columns) or df.localCheckpoint())
    batch = spark.createDataFrame([(i, f"took {i} ms", "web") for i in range(9)], "seq long, message string, service string")
    store = mining_batches.MinerStore(spark, str(tmp_path / "model"))
    lines, _, clusters = mining_batches.mine_micro_batch(batch, store, "seq", "message", ["service"], MinerConfig(), 2)
    assert [r.cluster_size for r in lines.orderBy("seq").collect()] == list(range(1, 10))
    assert [r._tpl for r in clusters.collect()] == [["took", "<*>", "ms"]]
    assert cut and not any("message" in columns for columns in cut)
