"""Storage-block jobs: event sequences, coverage and held-out anomaly accuracy."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lograft.plans import blocks, lines, mining

from tests.conftest import data_root


def test_event_sequences_follow_line_order(spark, sf001):
    mentions = lines.block_mentions(spark, sf001)
    mined = mining.mine_templates_job(spark, sf001).select("seq", "cluster_key")
    seqs = lines.numbered_lines(spark, sf001).select("seq", "path", "line_no").join(mined, "seq")
    expected = {}
    for r in mentions.join(seqs, ["path", "line_no"]).orderBy("seq", "pos").collect():
        expected.setdefault(r["block_id"], []).append(r["cluster_key"])
    got = {r["block_id"]: list(r["events"]) for r in blocks.block_event_sequences(spark, sf001).collect()}
    assert got == expected
    assert all(r["n_events"] == len(r["events"]) for r in blocks.block_event_sequences(spark, sf001).collect())


def test_label_coverage_adds_up(spark, sf001):
    rows = {r["label"]: r for r in blocks.block_label_coverage(spark, sf001).collect()}
    assert None in rows
    labels = Counter(r["label"] for r in spark.read.parquet(f"{sf001}/block_labels.parquet").collect())
    for label, n in labels.items():
        assert rows[label]["blocks"] == n
    total = lines.block_mentions(spark, sf001).count()
    assert sum(r["mentions"] for r in rows.values()) == total


def test_classifier_holds_out_and_meets_quality(spark):
    sf = os.path.join(data_root(), "sf0.1")
    if not os.path.isdir(sf):
        pytest.skip("no sf0.1 folder")
    rows = blocks.block_anomaly_classifier(spark, sf).collect()
    assert rows and all(r["block_id"] % 5 == 0 for r in rows)
    assert all(0.0 <= r["score"] <= 1.0 for r in rows)
    tp = sum(1 for r in rows if r["label"] == "Anomaly" and r["predicted"] == "Anomaly")
    fn = sum(1 for r in rows if r["label"] == "Anomaly" and r["predicted"] != "Anomaly")
    fp = sum(1 for r in rows if r["label"] != "Anomaly" and r["predicted"] == "Anomaly")
    assert tp / (tp + fn) >= 0.6 and tp / (tp + fp) >= 0.3


def test_unsupervised_scores_every_mentioned_block(spark, sf001):
    scores = blocks.block_anomaly_unsupervised(spark, sf001)
    mentioned = lines.block_mentions(spark, sf001).select("block_id").distinct().count()
    assert scores.count() == mentioned
    assert scores.filter((F.col("score") < 0) | (F.col("score") > 1)).count() == 0


def test_block_lifecycle(spark, sf001):
    life = blocks.block_lifecycle_durations(spark, sf001).collect()
    seqs = {r["block_id"]: r["n_events"] for r in blocks.block_event_sequences(spark, sf001).collect()}
    assert {r["block_id"]: r["mentions"] for r in life} == seqs
    for r in life:
        if r["first_ts"] is not None:
            assert r["duration_ms"] >= 0 and r["last_ts"] >= r["first_ts"]


def test_template_drift_shares(spark, sf001):
    drift = mining.template_drift_per_day(spark, sf001)
    sums = drift.groupBy("service", "day").agg(F.sum("share").alias("s")).collect()
    assert sums and all(abs(r["s"] - 1.0) < 1e-9 for r in sums)
    firsts = drift.filter(F.col("previous_share").isNull()).count()
    assert firsts == drift.select("service", "cluster_key").distinct().count()
