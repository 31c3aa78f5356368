"""What the jobs write to topics, files and the console, read back."""

from __future__ import annotations

import glob
import json
import os
import subprocess
import sys
from collections import Counter

from lograft.plans import lines, records, streams


def test_tokens_fill_rolling_files(spark, sf001, scratch):
    tokens = Counter(r.token for r in streams.topic_tokenize_job(spark, sf001, scratch).collect())
    written = Counter()
    for path in glob.glob(f"{scratch}/part-*.log"):
        written.update(open(path, encoding="utf-8", newline="\n").read().split("\n")[:-1])
    assert written == tokens


def test_published_lines_keep_their_order_by_key(spark, sf001, scratch):
    sent = lines.log_file_publish(spark, sf001, f"{scratch}/topic").orderBy("seq").collect()
    topic = spark.read.parquet(f"{scratch}/topic").orderBy("partition", "offset").collect()
    for key in {r.key for r in sent}:
        got = [r for r in topic if r.key == key]
        assert [r.value for r in got] == [r.value for r in sent if r.key == key]
        assert len({r.partition for r in got}) == 1
    assert len(topic) == len(sent) and {r.partition for r in topic} <= set(range(10))


def test_json_records_are_appended(spark, sf001, scratch):
    once = records.log_records_to_json_topic(spark, sf001, f"{scratch}/topic").count()
    twice = records.log_records_to_json_topic(spark, sf001, f"{scratch}/topic").collect()
    source = spark.read.parquet(f"{sf001}/log_data.parquet").collect()
    assert once == len(source) and len(twice) == 2 * once
    assert Counter((bytes(r.key).decode(), json.loads(r.value)["timestamp"]) for r in twice) == Counter(
        {k: 2 * n for k, n in Counter((r.service, r.timestamp) for r in source).items()})


def test_changes_reach_the_console(sf001):
    job = ("import sys; from lograft.session import build_session; from lograft.plans.word_files import word_count_print_lines\n"
           "spark = build_session(master='local[2]', shuffle_partitions=2)\n"
           "for r in word_count_print_lines(spark, sys.argv[1]).collect(): print('returned ' + r.line)")
    done = subprocess.run([sys.executable, "-c", job, sf001], stdout=subprocess.PIPE, stderr=subprocess.STDOUT, timeout=120,
                          cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))), check=True)
    out = done.stdout.decode().split("\n")
    returned = Counter(x.removeprefix("returned ") for x in out if x.startswith("returned "))
    printed = Counter(x for x in out if x.startswith(("+I[", "-U[", "+U[")))
    assert returned and printed == returned
