"""Structured-record and customer jobs compared with SQL statements."""

from __future__ import annotations

import json

import pytest

from lograft.plans import records, records_sql

from tests.compare import duck, same_rows

CHECKS = [
    (records.flatten_log_records, records_sql.FLATTEN_LOG_RECORDS_SQL),
    (records.level_counts_per_service_hour, records_sql.LEVEL_COUNTS_PER_SERVICE_HOUR_SQL),
    (records.trace_log_summary, records_sql.TRACE_LOG_SUMMARY_SQL),
    (records.filter_upper_increment, records_sql.FILTER_UPPER_INCREMENT_SQL),
]


@pytest.mark.parametrize("job,sql", CHECKS, ids=[c[0].__name__ for c in CHECKS])
def test_record_job_matches_sql(spark, odd_dir, job, sql):
    ok, why = same_rows(job(spark, odd_dir), sql, odd_dir)
    assert ok, why


def test_json_topic_round_trip(spark, odd_dir):
    got = records.log_records_to_json_topic(spark, odd_dir).collect()
    rows = duck(odd_dir).execute("SELECT service, to_json(log_data) FROM log_data").fetchall()
    assert len(got) == len(rows)
    want = sorted(json.dumps(json.loads(r[1]), sort_keys=True) for r in rows)
    have = sorted(json.dumps(json.loads(bytes(r["value"]).decode()), sort_keys=True) for r in got)
    assert have == want
    assert all(json.loads(bytes(r["value"]).decode())["service"] == bytes(r["key"]).decode() for r in got)
