"""Reports over log history on rows made up for the tests, against plain loops."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from lograft.plans import lines, mining
from lograft.sources.tables import table_path

START = datetime(2024, 3, 1, 23, 30)


def stamp(ts):
    return f"{ts:%Y-%m-%d %H:%M:%S},{ts.microsecond // 1000:03d}"


@pytest.fixture(scope="module")
def log_dir(spark, tmp_path_factory):
    """One large file and two small ones, with stack traces, lines without header and times that fall."""
    rng, rows, folder = random.Random(3), [], str(tmp_path_factory.mktemp("history"))
    for path, n in (("/var/log/a/h/app.log.1", 900), ("/var/log/a/h/app.log.2", 12), ("/var/log/b/h/app.log.1", 3)):
        ts = START
        for i in range(1, n + 1):
            ts += timedelta(seconds=rng.choice([1, 30, 200, -5_000 if rng.random() < 0.1 else 60]))
            level = rng.choice(["INFO", "WARN", "ERROR"])
            line = f"\tat line {i}" if rng.random() < 0.3 else f"{stamp(ts)} {level} [t] x.Y: took {rng.choice(['-3', '4.5', '7', 'x1', '1e5'])} ms"
            rows.append((path, i, line))
    rng.shuffle(rows)
    spark.createDataFrame(rows, "path string, line_no long, line string").repartition(5).write.parquet(table_path(folder, "log_lines"))
    return folder


def files(spark, folder):
    own = defaultdict(list)
    for r in spark.read.parquet(table_path(folder, "log_lines")).collect():
        own[r.path].append((r.line_no, r.line))
    return {path: sorted(rows) for path, rows in own.items()}


def test_errors_have_the_entries_before_them(spark, log_dir):
    want = {}
    for path, rows in files(spark, log_dir).items():
        entries = []
        for number, line in rows:
            if line.startswith("\t") and entries:
                entries[-1][1] += "\n" + line
            else:
                entries.append([number, line])
        for i, (number, text) in enumerate(entries):
            if " ERROR [" in text.split("\n")[0]:
                want[path, number] = (text, [e[1] for e in entries[max(0, i - 5):i]])
    got = lines.error_context(spark, log_dir).collect()
    assert len(got) == len(want) and {(r.path, r.first_line_no): (r.text, r.before) for r in got} == want


def test_value_profile(spark, log_dir):
    values = defaultdict(list)
    for r in mining.template_parameters(spark, log_dir).collect():
        values[r.cluster_key, r.pos].append(r.value)
    got = {(r.cluster_key, r.pos): r for r in mining.template_value_profile(spark, log_dir).collect()}
    assert set(got) == set(values)
    for key, own in values.items():
        numbers = sorted(float(v) for v in own if v in ("-3", "4.5", "7") or v.isdigit())
        r = got[key]
        assert (r.lines, r.distinct_values, r.numbers) == (len(own), len(set(own)), len(numbers))
        assert (r.min_number, r.max_number) == ((numbers[0], numbers[-1]) if numbers else (None, None))
        for q, found in ((0.5, r.median_number), (0.99, r.p99_number)):
            if numbers:
                assert sum(n < found for n in numbers) <= (q + 0.01) * len(numbers)
                assert sum(n <= found for n in numbers) >= (q - 0.01) * len(numbers)
