"""Ordered masking rules agree with Python's re applied rule by rule."""

from __future__ import annotations

import re

import duckdb

from lograft.plans import lines

from tests.brute import strip_header


def test_mask_rules_match_python_re(spark, odd_dir):
    rules = duckdb.sql(f"select pattern, replacement from '{odd_dir}/mask_rules.parquet' order by rule_no").fetchall()
    rows = duckdb.sql(f"select path, line_no, line from '{odd_dir}/log_lines.parquet'").fetchall()

    def mask(text):
        for pattern, replacement in rules:
            text = re.sub(pattern, lambda _m, r=replacement: r, text)
        return text

    want = {(p, n): mask(strip_header(line)) for p, n, line in rows}
    got = {(r["path"], r["line_no"]): r["masked"] for r in lines.apply_mask_rules(spark, odd_dir).collect()}
    assert got == want
