"""CSV word records, changelogs and stored running totals."""

from __future__ import annotations

import csv
import io
from collections import Counter

from pyspark.sql import functions as F

from lograft.operators import words
from lograft.operators.upserts import WordTotals
from lograft.plans import word_files
from lograft.sources.csv_words import parse_word_records
from lograft.streaming.common import merge_updates
from lograft.streaming.word_counts import count_table


def _parse(spark, records):
    df = spark.createDataFrame([("f", i + 1, r) for i, r in enumerate(records)], "path string, row_no long, record string")
    return {r["row_no"]: (r["word"], r["error"]) for r in parse_word_records(df).collect()}


def test_csv_records_classified(spark):
    records = ["alpha", "", '"alpha, more"', "12,alpha", '"unterminated delta', 'say ""hi""',
               '"say ""hi"""', "tab\t", '"a",b', "Straße naïve 数据", ","]
    got = _parse(spark, records)
    assert got[1] == ("alpha", None)
    assert 2 not in got
    assert got[3] == ("alpha, more", None)
    assert got[4] == (None, "wrong field count")
    assert got[5] == (None, "malformed quote")
    assert got[7] == ('say "hi"', None)
    assert got[8] == ("tab\t", None)
    assert got[9] == (None, "wrong field count")
    assert got[10] == ("Straße naïve 数据", None)
    assert got[11] == (None, "wrong field count")


def test_single_field_records_agree_with_python_csv(spark, sf01):
    import duckdb

    rows = duckdb.sql(f"select path, row_no, record from '{sf01}/word_csv.parquet'").fetchall()
    got = {(r["path"], r["row_no"]): r for r in word_files.csv_word_validation(spark, sf01).collect()}
    for path, row_no, record in rows:
        if record == "":
            assert (path, row_no) not in got
            continue
        r = got[(path, row_no)]
        if r["error"] is None:
            assert list(csv.reader(io.StringIO(record))) == [[r["word"]]]
        elif r["error"] == "wrong field count":
            assert len(next(csv.reader(io.StringIO(record)))) > 1


def test_changelog_replays_to_counts(spark):
    counts = spark.createDataFrame([("a", 3), ("b", 1)], "word string, count long")
    rows = sorted((r["word"], r["step"], r["op"], r["count"]) for r in words.changelog(counts).collect())
    assert rows == [("a", 1, "+I", 1), ("a", 2, "-U", 1), ("a", 3, "+U", 2), ("a", 4, "-U", 2),
                    ("a", 5, "+U", 3), ("b", 1, "+I", 1)]


def test_changelog_chunks_large_counts(spark, monkeypatch):
    monkeypatch.setattr(words, "CHANGELOG_CHUNK", 4)
    counts = spark.createDataFrame([("a", 7)], "word string, count long")
    rows = words.changelog(counts).orderBy("step").collect()
    assert [r["step"] for r in rows] == list(range(1, 14))
    net = sum(1 if r["op"] != "-U" else -1 for r in rows)
    assert net == 1 and rows[-1]["count"] == 7


def test_change_events_and_print_lines(spark, sf001):
    log = word_files.word_count_changelog_job(spark, sf001)
    counts = {r["word"]: r["count"] for r in word_files.word_counts(spark, sf001).collect()}
    last = log.groupBy("word").agg(F.max_by("count", "step").alias("c")).collect()
    assert {r["word"]: r["c"] for r in last} == counts
    assert log.count() == sum(2 * c - 1 for c in counts.values())
    import json

    ev = [json.loads(r["value"]) for r in word_files.change_events(log).limit(5).collect()]
    assert all(e["type"] in ("INSERT", "DELETE") and len(e["data"]) == 1 for e in ev)
    lines = word_files.word_count_print_lines(spark, sf001).filter("step = 1").collect()
    assert all(r["line"] == f"+I[{r['word']}, 1]" for r in lines)


def test_word_totals_merge_is_idempotent(spark, scratch):
    store = WordTotals(spark, f"{scratch}/totals")
    a = spark.createDataFrame([("p1", "x y x"), ("p1", "z")], "path string, word string")
    b = spark.createDataFrame([("p2", "x w")], "path string, word string")
    store.merge(a)
    store.merge(b)
    store.merge(a)
    got = {r["word"]: (r["count"], r["files"]) for r in store.table().collect()}
    assert got == {"x": (3, 2), "y": (1, 1), "z": (1, 1), "w": (1, 1)}
    assert Counter(r["batch_id"] for r in store.ledger().collect()) == Counter({"p1": 1, "p2": 1})


def test_few_words_are_expanded_by_many_tasks(spark):
    counts = spark.createDataFrame([(f"w{i}", 50) for i in range(40)], "word string, count long")
    sizes = words.changelog(counts).groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) > 1 and sum(r["count"] for r in sizes) == 40 * 99


def test_a_micro_batch_is_computed_once(spark, tmp_path):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def noted(word):
        computed.add(1)
        return word is not None

    counts = spark.createDataFrame([("a", 1), ("b", 2)], "word string, count long").where(noted("word"))
    table = count_table(spark, str(tmp_path / "totals"))
    for times in (1, 2):  # a retried batch only brings the stream's state up to date
        merge_updates(table)(counts, 0)
        assert computed.value == 2 * times
        assert sorted(map(tuple, table.table().collect())) == [("a", 1), ("b", 2)]
