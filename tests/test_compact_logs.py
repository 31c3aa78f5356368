"""Compact storage of log files, families of templates and leaves with many clusters, against plain loops."""

from __future__ import annotations

import random
import re
import time

import pytest

from lograft.operators.mining import LeafMiner, MinerConfig
from lograft.plans import compact_logs, mining

from tests.brute import WILD, mine, strip_header


def test_stored_lines_hold_only_what_varies(spark, sf001, scratch):
    got = compact_logs.compact_log_store(spark, sf001, f"{scratch}/store")
    templates = dict(spark.read.parquet(f"{scratch}/store/templates").collect())
    lines = {(r.path, r.line_no): r for r in mining.mined_lines(spark, sf001).collect()}
    for r in got.collect():
        line = lines.pop((r.path, r.line_no)).line
        message = strip_header(line)
        words = message.split()
        assert r.params == [w for w, part in zip(words, templates[r.cluster_key].split()) if part == WILD]
        assert r.gaps == (None if message == " ".join(words) else re.findall(r"(\s*)\S+", message))
        assert line == r.head + message + r.tail and r.tail == line[len(line.rstrip()):]
    assert not lines


def test_odd_lines_are_restored_exactly(spark):
    # Made-up lines: white space of all kinds, no header, no message, values that look like wildcards.
    odd = ["", "   ", "error: ", "error:", "a: b: c", ": x", "t:  two  spaces here \r", "t: two spaces there now", "t: <*> <*> x",
           "t: 1 <*> x", "t: \tx", "no header at all", "t: 漢字　𝒳 é ", "t: a 漢字　𝒳 é"]
    mined = mine([strip_header(line) for line in odd])
    final = {m["cluster_key"]: m["template"] for m in mined}
    lines = spark.createDataFrame([("f", i, line, m["cluster_key"]) for i, (line, m) in enumerate(zip(odd, mined))],
                                  "path string, line_no long, line string, cluster_key long")
    templates = spark.createDataFrame(list(final.items()), "cluster_key long, template string")
    compact = compact_logs.compact_lines(lines, templates)
    back = compact_logs.restored_lines(compact, templates)
    assert [r.line for r in back.orderBy("line_no").collect()] == odd
    assert [r.head for r in compact.orderBy("line_no").collect()][:6] == ["", "", "error:", "error:", "a: ", ": "]


def _families(clusters, percent):
    words = {k: set(t.split()) - {WILD} for k, _, t in clusters}
    family = {k: k for k in words}
    changed = True
    while changed:
        changed = False
        for a in words:
            for b in words:
                alike = 100 * len(words[a] & words[b]) >= percent * len(words[a] | words[b]) and bool(words[a]) == bool(words[b])
                if alike and family[a] > family[b]:
                    family[a] = family[b]
                    changed = True
    return family


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_families_equal_comparing_all_pairs(spark, percent):
    # Made-up templates of few different words, so that long chains of similar ones appear.
    rng = random.Random(percent)
    clusters = [(i, rng.randint(1, 9), " ".join(rng.choice("abcdefghijk" + "*") for _ in range(rng.randint(0, 9))).replace("*", WILD))
                for i in range(1, 150)]
    got = mining.family_members(spark.createDataFrame(clusters, "cluster_key long, size long, template string"), percent).collect()
    want = _families(clusters, percent)
    assert {r.cluster_key: r.family_key for r in got} == want
    for r in got:
        own = [c for c in clusters if want[c[0]] == r.family_key]
        assert (r.family_clusters, r.family_lines) == (len(own), sum(c[1] for c in own))


def test_families_cover_all_lines(spark, sf001):
    rows = mining.template_families(spark, sf001).collect()
    clusters = [(r.cluster_key, r.size, r.template) for r in mining.final_clusters(spark, sf001).collect()]
    assert {r.cluster_key: r.family_key for r in rows} == _families(clusters, 80)
    assert sum({r.family_key: r.family_lines for r in rows}.values()) == sum(c[1] for c in clusters)


@pytest.mark.parametrize("similarity", [0, 0.4, 0.5, 1])
def test_leaf_of_many_clusters_equals_trying_each(similarity):
    # Made-up messages of one length, with few and with many different words.
    rng = random.Random(5)
    for variety in (4, 60):
        messages = [" ".join(["go", *(rng.choice([WILD, *map(str, range(variety))]) for _ in range(6))]) for _ in range(1200)]
        leaf = LeafMiner(MinerConfig(similarity=similarity))
        got = [leaf.add(i, m.split()) for i, m in enumerate(messages, 1)]
        assert got == [(w["change_type"], w["cluster_key"], w["cluster_size"], w["template"])
                       for w in mine(messages, similarity=similarity)]


def test_long_templates_are_restored_in_little_time(spark):
    words = [[WILD if i % 7 == k % 7 else f"w{i}" for i in range(3000)] for k in range(40)]
    templates = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(words)], "cluster_key long, template string")
    text = ["t: " + " ".join(f"v{i}" if w == WILD else w for i, w in enumerate(t)) for t in words]
    lines = spark.createDataFrame([("f", k, line, k) for k, line in enumerate(text)], "path string, line_no long, line string, cluster_key long")
    started = time.monotonic()
    back = compact_logs.restored_lines(compact_logs.compact_lines(lines, templates), templates).collect()
    assert {r.line_no: r.line for r in back} == dict(enumerate(text))
    assert time.monotonic() - started < 30
