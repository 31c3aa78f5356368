"""Tokens, header stripping, date masking and header parsing on hand-made rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from lograft.functions.headers import parse_header
from lograft.functions.text import mask_dates, strip_log_header, tokens

from tests.brute import split_ws, strip_header


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "s string").select(expr(F.col("s")).alias("r")).first()["r"]


def test_tokens_follow_python_split(spark):
    samples = [" a  b\n", "a b", "", None, "x　y z", "tab\tsep\x1cfs", "​zero-width"]
    rows = spark.createDataFrame([(s,) for s in samples], "s string").select(
        "s", tokens("s").alias("t")).collect()
    for r in rows:
        if r["s"] is None:
            assert r["t"] is None
        else:
            assert list(r["t"]) == split_ws(r["s"])


def test_strip_header_examples(spark):
    cases = {"h: a: b \n": "a: b", "h:  y ": " y", "nosep": "", "h: \n": "", "a: b\r": "b", "": ""}
    for line, want in cases.items():
        assert _one(spark, strip_log_header, line) == want == strip_header(line)


def test_mask_dates_examples(spark):
    assert _one(spark, mask_dates, "2024-01-02T03:04") == "<DATETIME>T03:04"
    assert _one(spark, mask_dates, "12024-01-015 9999-99-99 081109") == "1<DATETIME>5 <DATETIME> 081109"


def test_parse_header_forms(spark):
    rows = [
        "2024-03-01 00:01:19,567 INFO [pool-4-thread-31] store.Replicator: Deleting block",
        "2024-03-01 00:01:19,567 WARN [t] a.B:",
        '2024-03-01 00:01:19,567 ERROR [t x] a.B: msg: with "colon"  ',
        'ts=2024-03-01T00:09:03.224Z level=info logger=net.X msg="Receiving block"\n',
        'ts=2024-03-01T00:09:03.224Z level=warn logger=net.X msg="no closing',
        "2024-02-30 00:01:19,567 INFO [t] a.B: bad day",
        "\tat org.example.X.run(X.java:1)",
        "",
    ]
    got = spark.createDataFrame([(r,) for r in rows], "s string").select(
        parse_header("s").alias("h")).select("h.*").collect()
    assert got[0]["format"] == "bracket" and got[0]["level"] == "INFO"
    assert got[0]["thread"] == "pool-4-thread-31" and got[0]["logger"] == "store.Replicator"
    assert got[0]["message"] == "Deleting block"
    assert got[0]["ts"].replace(tzinfo=None) == dt.datetime(2024, 3, 1, 0, 1, 19, 567000)
    assert got[1]["message"] == "" and got[1]["logger"] == "a.B"
    assert got[2]["thread"] == "t x" and got[2]["message"] == 'msg: with "colon"'
    assert got[3]["format"] == "kv" and got[3]["level"] == "INFO" and got[3]["thread"] is None
    assert got[3]["message"] == "Receiving block" and got[3]["logger"] == "net.X"
    assert got[4]["message"] == "no closing" and got[4]["level"] == "WARN"
    assert got[5]["format"] == "bracket" and got[5]["ts"] is None and got[5]["level"] == "INFO"
    for r in got[6:]:
        assert all(r[k] is None for k in ("format", "ts", "level", "thread", "logger", "message"))


def test_parse_header_field_names(spark):
    df = spark.createDataFrame([("2024-03-01 00:01:19,567 INFO [t] a.B: m",)], "s string")
    out = df.select(parse_header("s").alias("h")).select("h.*", F.col("h.ts").alias("again"))
    assert out.columns == ["format", "ts", "level", "thread", "logger", "message", "again"]
