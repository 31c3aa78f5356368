"""SQL statements of what the structured-record jobs return, for checking them on DuckDB."""

from lograft.plans.lines_sql import WS

_LEVEL = "(list_filter(tags.data, lambda p: p.key = 'level'))[1].value"

FLATTEN_LOG_RECORDS_SQL = f"""
SELECT CASE WHEN timestamp <> 0 THEN make_timestamp(timestamp * 1000) END AS ts,
       service, serviceInstance AS instance, endpoint, layer,
       traceContext.traceId AS trace_id, traceContext.spanId AS span_id,
       {_LEVEL} AS level,
       (list_filter(tags.data, lambda p: p.key = 'logger'))[1].value AS logger,
       (list_filter(tags.data, lambda p: p.key = 'thread'))[1].value AS thread,
       regexp_replace(body.text.text, '[{WS}]+$', '') AS text
FROM log_data
"""

LEVEL_COUNTS_PER_SERVICE_HOUR_SQL = f"""
SELECT service, make_timestamp(CAST(floor(timestamp / 3600000) AS BIGINT) * 3600000000) AS hour,
       coalesce(upper({_LEVEL}), 'UNKNOWN') AS level, count(*) AS records
FROM log_data WHERE timestamp <> 0
GROUP BY ALL
"""

TRACE_LOG_SUMMARY_SQL = f"""
SELECT traceContext.traceId AS traceId, count(*) AS records, count(DISTINCT service) AS services,
       min(CASE WHEN timestamp <> 0 THEN timestamp END) AS first_ms,
       max(CASE WHEN timestamp <> 0 THEN timestamp END) AS last_ms,
       count(*) FILTER (WHERE upper({_LEVEL}) = 'ERROR') AS errors
FROM log_data WHERE traceContext.traceId IS NOT NULL
GROUP BY 1
"""

FILTER_UPPER_INCREMENT_SQL = """
SELECT c_custkey, upper(c_name) AS name, CAST(c_nationkey + 1 AS INTEGER) AS age
FROM customer WHERE c_nationkey > 18
"""
