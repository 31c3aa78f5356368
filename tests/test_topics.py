"""Topic jobs: compared with SQL statements, and decoding checked in Python."""

from __future__ import annotations

import pytest

from lograft.plans import topics, topics_sql

from tests.compare import duck, norm, same_rows

CHECKS = [
    (topics.dedupe_topic_replays, topics_sql.DEDUPE_TOPIC_REPLAYS_SQL),
    (topics.quarantine_bad_topic_records, topics_sql.QUARANTINE_BAD_TOPIC_RECORDS_SQL),
    (topics.partition_health, topics_sql.PARTITION_HEALTH_SQL),
    (topics.ingest_rate, topics_sql.INGEST_RATE_SQL),
    (topics.error_rate_per_service, topics_sql.ERROR_RATE_PER_SERVICE_SQL),
    (topics.error_burst_alerts, topics_sql.ERROR_BURST_ALERTS_SQL),
    (topics.record_delay_stats, topics_sql.RECORD_DELAY_STATS_SQL),
    (topics.sql_service_line_counts, topics_sql.SQL_SERVICE_LINE_COUNTS_SQL),
    (topics.running_count_per_service, topics_sql.RUNNING_COUNT_PER_SERVICE_SQL),
    (topics.approx_heavy_words, topics_sql.APPROX_HEAVY_WORDS_SQL),
]


@pytest.mark.parametrize("job,sql", CHECKS, ids=[c[0].__name__ for c in CHECKS])
def test_topic_job_matches_sql(spark, odd_dir, job, sql):
    ok, why = same_rows(job(spark, odd_dir), sql, odd_dir)
    assert ok, why


def _topic_rows(data_dir):
    return duck(data_dir).execute(
        "SELECT key, value, topic, partition, \"offset\" FROM log_topic WHERE topic = 'app_logs'").fetchall()


def test_keyed_table_and_tail_decode_like_python(spark, odd_dir):
    rows = _topic_rows(odd_dir)

    def dec(b):
        return None if b is None else bytes(b).decode("utf-8", "replace")

    want_keyed = sorted((o * 65536 + p, dec(k), dec(v)) for k, v, _, p, o in rows)
    got_keyed = sorted(norm(tuple(r)) for r in topics.read_topic_keyed(spark, odd_dir).collect())
    assert got_keyed == want_keyed

    def tail(v):
        if v is None:
            return None, "null value"
        try:
            return "Received message: " + bytes(v).decode("utf-8"), None
        except UnicodeDecodeError:
            return None, "invalid utf-8"

    want_tail = sorted((o * 65536 + p, *tail(v)) for k, v, _, p, o in rows)
    got_tail = sorted(tuple(r) for r in topics.topic_tail(spark, odd_dir).collect())
    assert got_tail == want_tail
    lines = topics.topic_console_lines(spark, odd_dir).collect()
    assert len(lines) == len(rows)
    assert all(r["line"].startswith("+I[") and r["line"].endswith("]") for r in lines)
