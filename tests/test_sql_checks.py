"""Jobs compared with SQL statements of what they return (run on DuckDB)."""

from __future__ import annotations

import pytest

from lograft.plans import blocks, lines, lines_sql, streams, topics, topics_sql, word_files, word_files_sql

from tests.compare import same_rows

CHECKS = [
    (lines.word_count, lines_sql.WORD_COUNT_SQL),
    (lines.split_words, lines_sql.SPLIT_WORDS_SQL),
    (lines.strip_log_header, lines_sql.STRIP_LOG_HEADER_SQL),
    (lines.mask_dates, lines_sql.MASK_DATES_SQL),
    (lines.scan_text_lines, lines_sql.SCAN_TEXT_LINES_SQL),
    (lines.block_mentions, lines_sql.BLOCK_MENTIONS_SQL),
    (lines.parse_log_header, lines_sql.PARSE_LOG_HEADER_SQL),
    (lines.log_volume_per_file, lines_sql.LOG_VOLUME_PER_FILE_SQL),
    (lines.top_words_per_service, lines_sql.TOP_WORDS_PER_SERVICE_SQL),
    (lines.log_file_publish, lines_sql.LOG_FILE_PUBLISH_SQL),
    (blocks.block_label_coverage, lines_sql.BLOCK_LABEL_COVERAGE_SQL),
    (topics.topic_tail, topics_sql.TOPIC_TAIL_SQL),
    (word_files.csv_word_validation, word_files_sql.CSV_WORD_VALIDATION_SQL),
    (lines.join_stack_traces, lines_sql.JOIN_STACK_TRACES_SQL),
    (streams.topic_tokenize_job, topics_sql.TOPIC_TOKENIZE_JOB_SQL),
    (word_files.word_count_changelog_job, word_files_sql.WORD_COUNT_CHANGELOG_SQL),
    (word_files.word_count_print_lines, word_files_sql.WORD_COUNT_PRINT_LINES_SQL),
    (word_files.word_count_upsert, word_files_sql.WORD_COUNT_UPSERT_SQL),
    (streams.word_count_stream, word_files_sql.WORD_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CHECKS, ids=[c[0].__name__ for c in CHECKS])
def test_job_matches_sql(spark, sf001, job, sql):
    ok, why = same_rows(job(spark, sf001), sql, sf001)
    assert ok, why


@pytest.mark.parametrize("job,sql", CHECKS, ids=[c[0].__name__ for c in CHECKS])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    ok, why = same_rows(job(spark, odd_dir), sql, odd_dir)
    assert ok, why
