"""SQL statements of what the log-line jobs return, for checking the jobs.

They run on DuckDB over the same parquet tables registered as views under
their table names.  ``WS`` is the white-space class of the tokenizer.
"""

WS = "\\t-\\r\\x1c-\\x20\\x85\\xa0\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}"

WORD_COUNT_SQL = f"""
SELECT w AS word, count(*) AS count
FROM (SELECT unnest(regexp_extract_all(line, '[^{WS}]+')) AS w FROM log_lines)
GROUP BY w
"""

SPLIT_WORDS_SQL = f"""
SELECT path, line_no, CAST(pos AS INTEGER) AS pos, token
FROM (SELECT path, line_no, unnest(t) AS token, unnest(generate_series(1, len(t))) AS pos
      FROM (SELECT path, line_no, regexp_extract_all(line, '[^{WS}]+') AS t FROM log_lines))
"""

MESSAGE_EXPR = f"""
CASE WHEN strpos(regexp_replace(line, '[{WS}]+$', ''), ': ') > 0
     THEN substr(regexp_replace(line, '[{WS}]+$', ''),
                 strpos(regexp_replace(line, '[{WS}]+$', ''), ': ') + 2)
     ELSE '' END
"""

STRIP_LOG_HEADER_SQL = f"SELECT path, line_no, {MESSAGE_EXPR} AS message FROM log_lines"

MASK_DATES_SQL = """
SELECT path, line_no, regexp_replace(line, '[0-9]{4}-[0-9]{2}-[0-9]{2}', '<DATETIME>', 'g') AS masked
FROM log_lines
"""

SCAN_TEXT_LINES_SQL = """
SELECT row_number() OVER (ORDER BY path, line_no) AS seq, path, line FROM log_lines
"""

BLOCK_MENTIONS_SQL = """
SELECT path, line_no, CAST(pos AS INTEGER) AS pos, block_id
FROM (SELECT path, line_no, unnest(b) AS block_id, unnest(generate_series(1, len(b))) AS pos
      FROM (SELECT path, line_no,
                   list_filter(list_transform(
                       regexp_extract_all(line, '(?:^|[^A-Za-z0-9_])blk_(-?[0-9]+)', 1),
                       lambda x: TRY_CAST(x AS BIGINT)), lambda x: x IS NOT NULL) AS b
            FROM log_lines)
      WHERE len(b) > 0)
"""

_BRACKET = ("(?s)^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}) "
            "([^ ]+) \\[([^\\]]*)\\] ([^ ]+):(?: (.*))?$")
_KV = ("(?s)^ts=([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\\.[0-9]{3}Z) "
       "level=([^ ]+) logger=([^ ]+) msg=\"(.*)$")

PARSED_LINES_SQL = f"""
SELECT path, line_no, line, s,
       CASE WHEN regexp_matches(s, '{_BRACKET}') THEN 'bracket'
            WHEN regexp_matches(s, '{_KV}') THEN 'kv' END AS format
FROM (SELECT path, line_no, line, regexp_replace(line, '[{WS}]+$', '') AS s FROM log_lines)
"""

PARSE_LOG_HEADER_SQL = f"""
SELECT path, line_no, format,
       CASE format
         WHEN 'bracket' THEN try_strptime(regexp_extract(s, '{_BRACKET}', 1), '%Y-%m-%d %H:%M:%S,%g')
         WHEN 'kv' THEN try_strptime(regexp_extract(s, '{_KV}', 1), '%Y-%m-%dT%H:%M:%S.%gZ') END AS ts,
       CASE format WHEN 'bracket' THEN regexp_extract(s, '{_BRACKET}', 2)
                   WHEN 'kv' THEN upper(regexp_extract(s, '{_KV}', 2)) END AS level,
       CASE format WHEN 'bracket' THEN regexp_extract(s, '{_BRACKET}', 3) END AS thread,
       CASE format WHEN 'bracket' THEN regexp_extract(s, '{_BRACKET}', 4)
                   WHEN 'kv' THEN regexp_extract(s, '{_KV}', 3) END AS logger,
       CASE format WHEN 'bracket' THEN regexp_extract(s, '{_BRACKET}', 5)
                   WHEN 'kv' THEN regexp_replace(regexp_extract(s, '{_KV}', 4), '"$', '') END AS message
FROM ({PARSED_LINES_SQL})
"""

LOG_VOLUME_PER_FILE_SQL = f"""
SELECT path, count(*) AS lines, sum(octet_length(encode(line))) AS bytes,
       count(*) FILTER (WHERE length(line) = 0) AS empty_lines,
       count(*) FILTER (WHERE format IS NULL) AS unparsed,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT p.*, l.line FROM ({PARSE_LOG_HEADER_SQL}) p JOIN log_lines l USING (path, line_no))
GROUP BY path
"""

TOP_WORDS_PER_SERVICE_SQL = f"""
SELECT service, CAST(rank AS INTEGER) AS rank, word, count
FROM (SELECT service, word, count,
             row_number() OVER (PARTITION BY service ORDER BY count DESC, word) AS rank
      FROM (SELECT service, word, count(*) AS count
            FROM (SELECT regexp_extract(path, '/var/log/([^/]+)', 1) AS service,
                         unnest(regexp_extract_all({MESSAGE_EXPR}, '[^{WS}]+')) AS word
                  FROM log_lines)
            GROUP BY service, word))
WHERE rank <= 10
"""

LOG_FILE_PUBLISH_SQL = """
SELECT row_number() OVER (ORDER BY path, line_no) AS seq, path, line_no,
       encode(regexp_extract(path, '/var/log/([^/]+)', 1)) AS key, encode(line) AS value
FROM log_lines
"""

BLOCK_LABEL_COVERAGE_SQL = f"""
WITH m AS (SELECT block_id, count(*) AS mentions FROM ({BLOCK_MENTIONS_SQL}) GROUP BY block_id),
     j AS (SELECT l.label, m.mentions FROM block_labels l FULL OUTER JOIN m USING (block_id)),
     s AS (SELECT label, count(*) AS blocks, count(mentions) AS mentioned, coalesce(sum(mentions), 0) AS mentions
           FROM j GROUP BY label),
     k AS (SELECT DISTINCT label FROM block_labels UNION ALL SELECT NULL)
SELECT k.label, coalesce(s.blocks, 0) AS blocks, coalesce(s.mentioned, 0) AS mentioned,
       CAST(coalesce(s.mentions, 0) AS BIGINT) AS mentions
FROM k LEFT JOIN s ON k.label IS NOT DISTINCT FROM s.label
"""

JOIN_STACK_TRACES_SQL = f"""
WITH p AS ({PARSED_LINES_SQL}),
     e AS (SELECT path, line_no, line,
                  sum(CASE WHEN format IS NOT NULL THEN 1 ELSE 0 END)
                      OVER (PARTITION BY path ORDER BY line_no) AS entry
           FROM p)
SELECT path, min(line_no) AS first_line_no, max(line_no) AS last_line_no, count(*) AS n_lines,
       string_agg(line, chr(10) ORDER BY line_no) AS text
FROM e GROUP BY path, entry
"""
