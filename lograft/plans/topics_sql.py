"""SQL statements of what the topic jobs return, for checking the jobs.

They run on DuckDB over the same parquet tables registered as views under
their table names; ``try(decode(value))`` is NULL for bytes that are not
valid UTF-8.
"""

from lograft.plans.lines_sql import _BRACKET, _KV, WS

DEDUPE_TOPIC_REPLAYS_SQL = """
SELECT key, value, topic, partition, "offset", timezone('UTC', timestamp) AS timestamp, timestampType
FROM (SELECT DISTINCT * FROM log_topic)
"""

QUARANTINE_BAD_TOPIC_RECORDS_SQL = """
SELECT topic, partition, "offset", reason, CASE WHEN reason = 'null value' THEN NULL ELSE value END AS raw
FROM (SELECT DISTINCT topic, partition, "offset", value,
             CASE WHEN value IS NULL THEN 'null value'
                  WHEN try(decode(value)) IS NULL THEN 'invalid utf-8'
                  WHEN key IS NULL THEN 'null key' END AS reason
      FROM log_topic)
WHERE reason IS NOT NULL
"""

PARTITION_HEALTH_SQL = """
WITH p AS (SELECT topic, partition, "offset", count(*) AS copies, min(timestamp) AS ts
           FROM log_topic GROUP BY ALL),
     r AS (SELECT *, max(ts) OVER (PARTITION BY topic, partition ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
           FROM p)
SELECT topic, partition, count(*) AS records, sum(copies) - count(*) AS replays,
       min("offset") AS min_offset, max("offset") AS max_offset,
       count(*) FILTER (WHERE epoch_us(ts) < epoch_us(prev_max) - 60000000) AS late
FROM r GROUP BY topic, partition
"""

INGEST_RATE_SQL = """
SELECT topic, make_timestamp(CAST(floor(epoch_us(timestamp) / 1000000) AS BIGINT) * 1000000) AS window_start,
       count(*) AS messages
FROM (SELECT DISTINCT topic, partition, "offset", timestamp FROM log_topic)
GROUP BY ALL
"""

_USABLE = f"""
SELECT decode(key) AS service, timestamp, s,
       CASE WHEN regexp_matches(s, '{_BRACKET}') THEN regexp_extract(s, '{_BRACKET}', 2) = 'ERROR'
            WHEN regexp_matches(s, '{_KV}') THEN upper(regexp_extract(s, '{_KV}', 2)) = 'ERROR'
            ELSE false END AS is_error,
       text
FROM (SELECT key, timestamp, try(decode(value)) AS text,
             regexp_replace(try(decode(value)), '[{WS}]+$', '') AS s
      FROM (SELECT DISTINCT * FROM log_topic)
      WHERE key IS NOT NULL AND value IS NOT NULL AND try(decode(value)) IS NOT NULL)
"""

ERROR_RATE_PER_SERVICE_SQL = f"""
SELECT service, make_timestamp(CAST(floor(epoch_us(timestamp) / 300000000) AS BIGINT) * 300000000) AS window_start,
       count(*) AS records, count(*) FILTER (WHERE is_error) AS errors,
       CAST(count(*) FILTER (WHERE is_error) AS DOUBLE) / count(*) AS error_rate
FROM ({_USABLE})
GROUP BY ALL
"""

ERROR_BURST_ALERTS_SQL = f"""
WITH e AS (SELECT service, CAST(floor(epoch_us(timestamp) / 60000000) AS BIGINT) AS minute
           FROM ({_USABLE}) WHERE is_error),
     w AS (SELECT service, minute - k AS start_minute FROM e, range(0, 10) AS r(k))
SELECT service, make_timestamp(start_minute * 60000000) AS window_start,
       make_timestamp((start_minute + 10) * 60000000) AS window_end, count(*) AS errors
FROM w GROUP BY ALL HAVING count(*) >= 3
"""

RECORD_DELAY_STATS_SQL = f"""
WITH f AS (SELECT service, timestamp,
                  regexp_replace(split_part(text, chr(10), 1), '[{WS}]+$', '') AS s1
           FROM ({_USABLE})),
     p AS (SELECT service, timestamp,
                  CASE WHEN regexp_matches(s1, '{_BRACKET}')
                       THEN try_strptime(regexp_extract(s1, '{_BRACKET}', 1), '%Y-%m-%d %H:%M:%S,%g')
                       WHEN regexp_matches(s1, '{_KV}')
                       THEN try_strptime(regexp_extract(s1, '{_KV}', 1), '%Y-%m-%dT%H:%M:%S.%gZ') END AS ts
           FROM f),
     d AS (SELECT service, CAST(floor((epoch_us(timestamp) - epoch_us(ts)) / 1000) AS BIGINT) AS d
           FROM p WHERE ts IS NOT NULL)
SELECT service, count(*) AS records, min(d) AS min_delay_ms, max(d) AS max_delay_ms,
       avg(d) AS avg_delay_ms, count(*) FILTER (WHERE d < -60000) AS late_records
FROM d GROUP BY service
"""

SQL_SERVICE_LINE_COUNTS_SQL = """
SELECT decode(key) AS service, count(*) AS records FROM log_topic GROUP BY 1
"""

RUNNING_COUNT_PER_SERVICE_SQL = """
SELECT seq, service, row_number() OVER (PARTITION BY service ORDER BY seq) AS n
FROM (SELECT "offset" * 65536 + partition AS seq, decode(key) AS service FROM log_topic WHERE topic = 'app_logs')
"""

APPROX_HEAVY_WORDS_SQL = f"""
WITH t AS (SELECT unnest(regexp_extract_all(try(decode(value)), '[^{WS}]+')) AS word
           FROM (SELECT DISTINCT topic, partition, "offset", value FROM log_topic WHERE topic = 'app_logs')),
     c AS (SELECT word, count(*) AS count_estimate FROM t GROUP BY word)
SELECT word, count_estimate FROM c WHERE count_estimate >= 0.001 * (SELECT sum(count_estimate) FROM c)
"""

TOPIC_TAIL_SQL = """
SELECT "offset" * 65536 + partition AS seq,
       CASE WHEN value IS NOT NULL AND try(decode(value)) IS NOT NULL
            THEN 'Received message: ' || decode(value) END AS message,
       CASE WHEN value IS NULL THEN 'null value'
            WHEN try(decode(value)) IS NULL THEN 'invalid utf-8' END AS error
FROM log_topic WHERE topic = 'app_logs'
"""

TOPIC_TOKENIZE_JOB_SQL = f"""
SELECT seq, CAST(pos AS INTEGER) AS pos, token
FROM (SELECT seq, unnest(t) AS token, unnest(generate_series(1, len(t))) AS pos
      FROM (SELECT DISTINCT "offset" * 65536 + partition AS seq,
                   regexp_extract_all(try(decode(value)), '[^{WS}]+') AS t
            FROM log_topic WHERE topic = 'app_logs' AND value IS NOT NULL))
"""
