"""Jobs that follow incidents through the log files, against plain loops over the same lines."""

from __future__ import annotations

import glob
from collections import Counter, defaultdict
from math import comb

import pytest
from lograft.plans import lines, mining

from tests.brute import mine, parse_header, strip_header


def test_warning_signs_equal_a_plain_loop(spark, sf001):
    files = defaultdict(list)
    for r in mining.mined_lines(spark, sf001).orderBy("path", "line_no").collect():
        form, level = parse_header(r.line)[:2]
        if form or not files[r.path]:
            files[r.path].append((r.cluster_key, level == "ERROR"))
    errors, preceded, seen, total = Counter(), Counter(), Counter(), 0
    for entries in files.values():
        for i, (kind, is_error) in enumerate(entries):
            signs = {k for k, _ in entries[max(0, i - 10):i]}
            total += 1
            seen.update(signs)
            if is_error:
                errors[kind] += 1
                preceded.update((kind, s) for s in signs)
    got = {(r.error_key, r.sign_key): r for r in mining.error_warning_signs(spark, sf001).collect()}
    assert {k: (r.errors, r.preceded) for k, r in got.items()} == {k: (errors[k[0]], n) for k, n in preceded.items()}
    for (error, sign), r in got.items():
        assert r.base_share == pytest.approx(seen[sign] / total)
        assert r.lift == pytest.approx(preceded[error, sign] / errors[error] / (seen[sign] / total))


def test_timeline_merges_files_in_order_of_time(spark, sf001, scratch):
    want, by_path = defaultdict(list), defaultdict(list)
    for r in lines.join_stack_traces(spark, sf001).select("path", "first_line_no", "text", lines.header_ts(
            lines.first_line("text")).alias("ts")).collect():
        by_path[r.path].append((r.first_line_no, r.ts, r.text))
    for path, entries in by_path.items():
        last = None
        for number, ts, text in sorted(entries, key=lambda e: e[0]):
            last = ts or last
            want[path.split("/")[3]].append((last is not None, last, path, number, text))
    got = defaultdict(list)
    for r in lines.service_timeline(spark, sf001, scratch).orderBy("service", "position").collect():
        got[r.service].append((r.time is not None, r.time, r.path, r.first_line_no, r.text))
        assert r.position == len(got[r.service])
    assert got == {s: sorted(e, key=lambda e: (e[0], e[1].timestamp() if e[0] else 0, e[2].encode(), e[3])) for s, e in want.items()}
    for service, entries in got.items():
        written = b"".join(open(p, "rb").read() for p in sorted(glob.glob(f"{scratch}/text/service={service}/part-*")))
        assert written == "".join(e[4] + "\n" for e in entries).encode()


def test_configurations_equal_the_plain_miner(spark, sf001):
    rows = (lines.masked_messages(spark, sf001).join(lines.numbered_lines(spark, sf001).select("seq", "path", "line_no"),
                                                     ["path", "line_no"]).orderBy("seq").collect())
    forms = {False: [strip_header(r.line) for r in rows], True: [r.masked for r in rows]}
    usual = [m["cluster_key"] for m in mine(forms[False])]

    def pairs(keys):
        return sum(comb(n, 2) for n in Counter(keys).values())

    want = set()
    for masked, messages in forms.items():
        for percent in (30, 60):
            keys = [m["cluster_key"] for m in mine(messages, similarity=percent / 100)]
            want.add((percent, masked, len(set(keys)), list(Counter(keys).values()).count(1), pairs(keys), pairs(zip(keys, usual))))
    got = mining.mining_config_comparison(spark, sf001, (30, 60)).select(
        "similarity_pct", "masked", "clusters", "single_lines", "pairs", "common_pairs")
    assert set(map(tuple, got.collect())) == want


def test_lines_are_masked_once_for_all_thresholds(spark, sf001, capsys):
    mining.mining_config_comparison(spark, sf001, (40, 50)).explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "regexp_replace" not in plan
