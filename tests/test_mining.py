"""The distributed miner against hand-made traces and a serial brute force."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lograft.operators.mining import MinerConfig, mine_templates
from lograft.plans import mining

from tests.brute import mine, strip_header

TRACE = [
    ("open file a.txt mode read", "cluster_created", 1, 1, "open file a.txt mode read"),
    ("open file b.txt mode read", "cluster_template_changed", 1, 2, "open file <*> mode read"),
    ("open file c.txt mode read", "none", 1, 3, "open file <*> mode read"),
    ("close handle 7", "cluster_created", 4, 1, "close handle 7"),
    ("open socket to remote peer", "cluster_created", 5, 1, "open socket to remote peer"),
    ("open file d.txt mode write", "cluster_template_changed", 1, 4, "open file <*> mode <*>"),
    ("", "cluster_created", 7, 1, ""),
    ("17 blocks replicated", "cluster_created", 8, 1, "17 blocks replicated"),
    ("42 blocks replicated", "cluster_template_changed", 8, 2, "<*> blocks replicated"),
    ("", "none", 7, 2, ""),
]

THRESHOLD = [
    ("x a b c d", 1, "x a b c d"),
    ("x a p q r", 1, "x a <*> <*> <*>"),
    ("x z b c d", 3, "x z b c d"),
    ("x a b c d", 3, "x <*> b c d"),
]


def _mine_rows(spark, messages, config=MinerConfig(), partitions=4, groups=None):
    rows = [(i + 1, m, None if groups is None else groups[i]) for i, m in enumerate(messages)]
    df = spark.createDataFrame(rows, "seq long, message string, g string")
    group = [] if groups is None else ["g"]
    out = mine_templates(df, "seq", "message", group=group, config=config, num_partitions=partitions)
    return sorted(out.collect(), key=lambda r: r["seq"])


def test_golden_trace(spark):
    got = _mine_rows(spark, [t[0] for t in TRACE])
    for r, (msg, kind, key, size, tpl) in zip(got, TRACE):
        assert (r["change_type"], r["cluster_key"], r["cluster_size"], r["template"]) == (kind, key, size, tpl)


def test_threshold_and_repeated_lines(spark):
    got = _mine_rows(spark, [t[0] for t in THRESHOLD])
    assert [(r["cluster_key"], r["template"]) for r in got] == [(k, t) for _, k, t in THRESHOLD]


def test_route_overflow_and_wildcard_tokens(spark):
    # Made-up messages: many distinct first words of one length overflow the route table.
    msgs = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)} x y" for i in range(40)]
    msgs += ["<*> x y", "a1 x y", "<*> x z", "   ", "word"]
    cfg = MinerConfig(max_routes=5)
    got = _mine_rows(spark, msgs, config=cfg)
    want = mine(msgs, max_routes=5)
    for r, w in zip(got, want):
        assert (r["change_type"], r["cluster_key"], r["cluster_size"], r["template"], r["n_tokens"], r["route"]) == (
            w["change_type"], w["cluster_key"], w["cluster_size"], w["template"], w["n_tokens"], w["route"])


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_result_independent_of_partitioning(spark, partitions):
    msgs = ["a b c", "a b d", "a x y", "q b c", "a b c", "1 2 3", "a b", "a c", "", "z"] * 7
    got = _mine_rows(spark, msgs, partitions=partitions)
    want = mine(msgs)
    assert [(r["cluster_key"], r["cluster_size"], r["template"]) for r in got] == [
        (w["cluster_key"], w["cluster_size"], w["template"]) for w in want]


def test_groups_have_their_own_models(spark):
    msgs = ["a b c", "a b d", "a b c", "a x d"]
    groups = ["s1", "s2", "s2", "s1"]
    got = _mine_rows(spark, msgs, groups=groups)
    want = mine(msgs, groups=groups)
    assert [(r["cluster_key"], r["template"]) for r in got] == [(w["cluster_key"], w["template"]) for w in want]


def _log_rows(data_dir):
    import duckdb

    return duckdb.sql(
        f"select path, line_no, line from '{data_dir}/log_lines.parquet' order by path, line_no").fetchall()


def test_mined_log_lines_equal_serial_miner(spark, sf001):
    rows = _log_rows(sf001)
    want = mine([strip_header(r[2]) for r in rows])
    got = mining.mine_templates_job(spark, sf001).orderBy("seq").collect()
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g.asDict() == {k: w[k] for k in mining.MINED_COLUMNS}


def test_reports_follow_laws(spark, sf001):
    mined = mining.mine_templates_job(spark, sf001)
    catalog = mining.template_catalog(spark, sf001).collect()
    summary = mining.mining_summary(spark, sf001).first()
    assert sum(r["size"] for r in catalog) == summary["lines"] == mined.count()
    assert len(catalog) == summary["clusters"]
    sizes = [(r["size"], -r["cluster_id"]) for r in catalog]
    assert sizes == sorted(sizes, reverse=True)
    created = mined.filter(F.col("change_type") == "cluster_created").count()
    assert created == summary["clusters"]
    examples = mining.template_examples(spark, sf001).filter("example_no = 1").collect()
    assert all(r["seq"] == r["cluster_key"] for r in examples)


def test_changes_report_running_cluster_count(spark, sf001):
    import json

    rows = _log_rows(sf001)
    want = mine([strip_header(r[2]) for r in rows])
    founders = sorted(w["seq"] for w in want if w["change_type"] == "cluster_created")
    rank = {k: i + 1 for i, k in enumerate(founders)}
    expect = {}
    for w in want:
        if w["change_type"] != "none":
            expect[w["seq"]] = {
                "change_type": w["change_type"], "cluster_id": rank[w["cluster_key"]],
                "cluster_size": w["cluster_size"], "template_mined": w["template"],
                "cluster_count": sum(1 for f in founders if f <= w["seq"])}
    got = {r["line_no"]: json.loads(r["result"]) for r in mining.template_changes(spark, sf001).collect()}
    assert got == expect


@pytest.mark.parametrize("chunk", [7, 25, 40])
def test_hot_leaf_chunks_equal_serial(spark, chunk):
    # Made-up messages: one big leaf whose templates keep changing late, plus small leaves.
    msgs = []
    for i in range(300):
        if i % 37 == 0:
            msgs.append(f"job {i % 5} ended code {i % 3} now")
        elif i % 11 == 0:
            msgs.append("disk full")
        else:
            msgs.append(f"job alpha ended code {i % 4 if i > 150 else 0} now")
    cfg = MinerConfig(hot_leaf_min_lines=20, chunk_lines=chunk)
    got = _mine_rows(spark, msgs, config=cfg, partitions=4)
    want = mine(msgs)
    assert [(r["seq"], r["change_type"], r["cluster_key"], r["cluster_size"], r["template"]) for r in got] == [
        (w["seq"], w["change_type"], w["cluster_key"], w["cluster_size"], w["template"]) for w in want]


def test_hot_leaves_on_log_lines_equal_serial(spark, sf001):
    from lograft.functions.text import strip_log_header
    from lograft.plans.lines import numbered_lines

    rows = _log_rows(sf001)
    want = mine([strip_header(r[2]) for r in rows])
    lines = numbered_lines(spark, sf001).withColumn("message", strip_log_header("line"))
    cfg = MinerConfig(hot_leaf_min_lines=30, chunk_lines=20)
    got = mine_templates(lines, "seq", "message", config=cfg, num_partitions=4).orderBy("seq").collect()
    assert [(g["seq"], g["change_type"], g["cluster_key"], g["cluster_size"], g["template"]) for g in got] == [
        (w["seq"], w["change_type"], w["cluster_key"], w["cluster_size"], w["template"]) for w in want]


def test_messages_are_cut_into_tokens_once(spark, sf001, capsys):
    mining.template_parameters(spark, sf001).explain("extended")
    plan = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    after_explode = plan.split("Generate ")[0]
    assert "Generate " in plan and "translate(" not in after_explode
