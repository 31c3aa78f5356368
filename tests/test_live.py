"""Live jobs against plain restatements, in several micro-batches, with restarts and repeated batches."""

from __future__ import annotations

import glob
import os
import re
import time
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from lograft.operators import topics as t
from lograft.operators.mining import mine_templates
from lograft.streaming import log_table, mining_batches, service_templates

from tests.brute import mine, parse_header
from tests.test_streams import PIECES, _stage_topic, _stage_topic_in_time_order, _stream, _topic_schema


def utf8(value):
    try:
        return None if value is None else bytes(value).decode()
    except UnicodeDecodeError:
        return None


def positions(spark, folder, topic=None):
    """The topic's records by position, copies once."""
    rows = spark.read.parquet(f"{folder}/log_topic.parquet").collect()
    return {(r.topic, r.partition, r.offset): r for r in rows if topic in (None, r.topic)}


def repeat_last_batch(checkpoint):
    """Take back the last commit, as if the job had stopped between its writes and the commit."""
    last = max(glob.glob(f"{checkpoint}/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    os.remove(last)
    os.remove(f"{checkpoint}/commits/.{os.path.basename(last)}.crc")


def test_log_table_holds_every_position_once(spark, sf001, scratch):
    schema, inbox, root = _topic_schema(spark, sf001), f"{scratch}/inbox", f"{scratch}/job"
    _stage_topic(spark, sf001, inbox, range(2))
    log_table.start_log_table(_stream(spark, inbox, schema), root).awaitTermination()
    repeat_last_batch(f"{root}/checkpoint")
    log_table.start_log_table(_stream(spark, inbox, schema), root).awaitTermination()
    _stage_topic(spark, sf001, inbox, range(2, PIECES))
    log_table.start_log_table(_stream(spark, inbox, schema), root).awaitTermination()
    want, bad = Counter(), Counter()
    for at, r in positions(spark, sf001).items():
        text = utf8(r.value)
        if text is None:
            bad[(*at, "null value" if r.value is None else "invalid utf-8")] += 1
            continue
        first, _, rest = text.partition("\n")
        form, level, thread, logger, message = parse_header(first)
        want[(*at, r.timestamp.date(), None if r.key is None else bytes(r.key).decode(errors="replace"), level, thread, logger,
              message if form else first.rstrip(), rest.rstrip() or None)] += 1
    got = log_table.log_table(spark, root).drop("ts").collect()
    assert Counter(map(tuple, got)) == want
    assert Counter((r.topic, r.partition, r.offset, r.reason) for r in log_table.quarantine(spark, root).collect()) == bad
    assert {os.path.basename(p) for p in glob.glob(f"{root}/table/day=*")} == {f"day={w[3]}" for w in want}


def best_template(message, clusters):
    words = message.split()
    fits = [(parts.count("<*>"), key, " ".join(parts)) for key, parts in clusters
            if len(parts) == len(words) and all(a in ("<*>", b) for a, b in zip(parts, words))]
    return min(fits, default=(0, None, None))[1:]


def test_drift_alerts_come_once(spark, sf001, scratch):
    schema, inbox, root = _topic_schema(spark, sf001), f"{scratch}/inbox", f"{scratch}/job"

    def go():
        service_templates.start_drift_alerts(t.of_topic(_stream(spark, inbox, schema), "app_logs"), root).awaitTermination()

    _stage_topic_in_time_order(spark, sf001, inbox, range(2))
    go()
    repeat_last_batch(f"{root}/checkpoint")
    _stage_topic_in_time_order(spark, sf001, inbox, range(2, PIECES))
    go()
    results = spark.read.parquet(f"{root}/results").collect()
    latest = max(r.timestamp for r in positions(spark, sf001, "app_logs").values())
    days = defaultdict(Counter)
    for r in results:
        days[r.service, r.day][r.cluster_key] += 1
    want = set()
    for (service, day), own in days.items():
        before = days.get((service, day - timedelta(1)), {})
        over = (latest - timedelta(hours=6)).date() > day
        want |= {(k, day, service, n) for k, n in own.items()
                 if over and before and before[k] and n * sum(before.values()) > 2 * before[k] * sum(own.values())}
    alerts = spark.read.parquet(f"{root}/alerts").collect()
    assert want and len(alerts) == len(want) and {(r.cluster_key, r.day, r.service, r.records) for r in alerts} == want
    texts = {(r.service, r.cluster_key, r.seq): r.template for r in results}
    last = {}
    for r in results:
        last[r.cluster_key, r.day] = max(last.get((r.cluster_key, r.day), 0), r.seq)
    assert all(r.template == texts[r.service, r.cluster_key, last[r.cluster_key, r.day]] for r in alerts)


def test_lines_without_service_have_a_model_of_their_own(spark):
    texts = ["open a b", "shut a b", "open a c", "open a b", "shut x y"]
    rows = [(i, m, s) for i, (m, s) in enumerate(((m, s) for s in (None, "x", "") for m in texts), 1)]
    want = [w for s in (None, "x", "") for w in mine([m for _, m, g in rows if g == s], [i for i, _, g in rows if g == s])]
    got = mine_templates(spark.createDataFrame(rows, "seq long, message string, service string"), group=["service"]).collect()
    assert {(r.seq, r.cluster_key, r.template, r.service) for r in got} == {
        (w["seq"], w["cluster_key"], w["template"], rows[w["seq"] - 1][2]) for w in want}


def test_ties_go_to_the_cluster_founded_first(spark, scratch):
    schema = "seq long, message string"
    # The record with seq 50 arrives late and founds a younger cluster.
    for i, rows in enumerate([[(100, "put a b c d")], [(50, "put e f g h")], [(200, "put a f x y")]]):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch}/in/piece-{i}")
        stream = _stream(spark, f"{scratch}/in", schema)
        mining_batches.start_mine_stream(stream, f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
    got = {r.seq: r.cluster_key for r in spark.read.parquet(f"{scratch}/out/results").collect()}
    assert got == {100: 100, 50: 50, 200: 100}
