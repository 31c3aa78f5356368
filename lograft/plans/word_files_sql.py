"""SQL statements of what the word-file jobs return, for checking them on DuckDB."""

_FIELD = '(?:"(?:[^"]|"")*"|[^,"]*)'

CSV_WORD_VALIDATION_SQL = f"""
SELECT path, row_no,
       CASE WHEN regexp_matches(record, '^"((?:[^"]|"")*)"$')
            THEN replace(regexp_extract(record, '^"((?:[^"]|"")*)"$', 1), '""', '"')
            WHEN regexp_matches(record, '^[^,"]*$') THEN record END AS word,
       CASE WHEN regexp_matches(record, '^"((?:[^"]|"")*)"$') OR regexp_matches(record, '^[^,"]*$') THEN NULL
            WHEN regexp_matches(record, '^{_FIELD}(?:,{_FIELD})*$') THEN 'wrong field count'
            ELSE 'malformed quote' END AS error
FROM word_csv WHERE length(record) > 0
"""

_WS = "\\t-\\r\\x1c-\\x20\\x85\\xa0\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}"

VALID_WORD_TOKENS_SQL = f"""
SELECT path, unnest(regexp_extract_all(word, '[^{_WS}]+')) AS token
FROM ({CSV_WORD_VALIDATION_SQL}) WHERE error IS NULL
"""

WORD_COUNTS_SQL = f"""
SELECT token AS word, count(*) AS count FROM ({VALID_WORD_TOKENS_SQL}) GROUP BY token
"""

WORD_COUNT_UPSERT_SQL = f"""
SELECT token AS word, count(*) AS count, count(DISTINCT path) AS files
FROM ({VALID_WORD_TOKENS_SQL}) GROUP BY token
"""

WORD_COUNT_CHANGELOG_SQL = f"""
SELECT word, step,
       CASE WHEN step = 1 THEN '+I' WHEN step % 2 = 0 THEN '-U' ELSE '+U' END AS op,
       CASE WHEN step % 2 = 0 THEN step // 2 ELSE (step + 1) // 2 END AS count
FROM (SELECT word, unnest(generate_series(1, 2 * count - 1)) AS step FROM ({WORD_COUNTS_SQL}))
"""

WORD_COUNT_PRINT_LINES_SQL = f"""
SELECT word, step, op || '[' || word || ', ' || CAST(count AS VARCHAR) || ']' AS line
FROM ({WORD_COUNT_CHANGELOG_SQL})
"""
