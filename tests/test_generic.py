"""Generic sources, sinks and user-function wrappers."""

from __future__ import annotations

import os


from lograft.operators.functions import apply_stateful_function, apply_table_function
from lograft.sinks.topics import start_topic_sink, write_topic
from lograft.sources.text_files import read_text_lines, stream_text_lines
from lograft.sources.topics import read_topic


def test_text_lines_numbered_per_file(spark, scratch):
    # Made-up log files of different sizes, one with a trailing empty line.
    files = {"a.log": ["x: 1", "", "y: 2\r"], "b.log": [f"line {i}" for i in range(5000)]}
    for name, rows in files.items():
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(rows) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        got = sorted((os.path.basename(r["path"]), r["line_no"], r["line"])
                     for r in read_text_lines(spark, f"{scratch}/*.log").collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = sorted((n, i + 1, line) for n, rows in files.items() for i, line in enumerate(rows))
    assert got == want
    stream = stream_text_lines(spark, f"{scratch}/*.log")
    assert stream.isStreaming and stream.columns == ["path", "line"]


def test_topic_folder_source_and_stream_sink(spark, scratch):
    rows = spark.createDataFrame([(b"k", b"v1", 1), (b"k", b"v2", 2), (None, b"v3", 3)],
                                 "key binary, value binary, seq long")
    write_topic(rows, "t", folder=f"{scratch}/topic", order="seq")
    batch = read_topic(spark, "t", folder=f"{scratch}/topic", streaming=False)
    assert batch.count() == 3
    stream = read_topic(spark, "t", folder=f"{scratch}/topic").select("key", "value", "offset")
    q = start_topic_sink(stream.withColumnRenamed("offset", "seq"), "copy", f"{scratch}/ckpt",
                         folder=f"{scratch}/copy", order="seq")
    q.awaitTermination()
    copied = spark.read.parquet(f"{scratch}/copy")
    assert sorted(bytes(r["value"]) for r in copied.collect()) == [b"v1", b"v2", b"v3"]


def test_table_and_stateful_functions(spark):
    df = spark.createDataFrame([("a", 1, "x y"), ("a", 2, "z"), ("b", 1, "")], "k string, s long, text string")
    out = apply_table_function(df, lambda k, t: [(k, w) for w in t.split()], "k string, word string", ["k", "text"])
    assert sorted(tuple(r) for r in out.collect()) == [("a", "x"), ("a", "y"), ("a", "z")]
    counts = apply_stateful_function(df, "k", "s", lambda: 0, lambda st, v: (st + 1, str(st + 1)), "text")
    assert sorted(tuple(r) for r in counts.collect()) == [("a", 1, "1"), ("a", 2, "2"), ("b", 1, "1")]


def test_stateful_function_on_a_stream_with_restart(spark, scratch):
    from lograft.streaming.common import start

    rows = [("a", i, f"v{i}") for i in range(1, 7)] + [("b", i, f"w{i}") for i in range(1, 4)]
    schema = "k string, s long, text string"
    for i, part in enumerate([rows[:4], rows[4:7], rows[7:]]):
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(f"{scratch}/in/p{i}")

    def run():
        src = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in/p*")
        out = apply_stateful_function(src, "k", "s", lambda: 0, lambda st, v: (st + 1, str(st + 1)), "text")
        start(out, f"{scratch}/ckpt", path=f"{scratch}/out").awaitTermination()

    run()
    spark.createDataFrame([("a", 7, "v7")], schema).coalesce(1).write.parquet(f"{scratch}/in/p3")
    run()
    got = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/out").collect())
    assert got == sorted([("a", i, str(i)) for i in range(1, 8)] + [("b", i, str(i)) for i in range(1, 4)])
