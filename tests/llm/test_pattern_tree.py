"""Ranked search over the document tree against scoring every document, on texts made up for the tests."""

import math
import random
import re
from collections import Counter

import pytest

from lograft.llm import pattern_tree
from lograft.llm.pattern_tree import best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, terms string, score int"  # the last two clash with inner names


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def ranked(docs, queries, k=10):
    counts = [(i, Counter(terms(t))) for i, t, *_ in docs]
    n_docs, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    found_in = Counter(t for _, c in counts for t in c)
    rows = []
    for item, text in queries:
        own = set(terms(text))
        scores = []
        for i, c in counts:
            m = 10 + 90 * sum(c.values()) * n_docs // total if total else 0
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * found_in[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in own if c[t])
            if score > 0:
                scores.append((-score, i is None, i or 0, i))
        rows += [(item, r, s[3], -s[0]) for r, s in enumerate(sorted(scores)[:k], 1)]
    return sorted(map(str, rows))


def made_up_docs(n):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(300)] + ["été", "Ünï", "数据", "A1b"]
    rows = []
    for i in range(n):
        own = rng.choices(words, [1 / (r + 1) for r in range(len(words))], k=rng.choice([1, 5, 20, 200]))
        rows.append((i, rng.choice([" ", "\n", "-", "_"]).join(own), "x", 1))
    return rows + [(10_000 + i, *rng.choice(rows)[1:]) for i in range(n // 2)]


@pytest.mark.parametrize("tree_docs, first_look", [(8_192, 256), (50, 3)])
def test_ranks_equal_scoring_all(spark, monkeypatch, tree_docs, first_look):
    monkeypatch.setattr(pattern_tree, "TREE_DOCS", tree_docs)
    monkeypatch.setattr(pattern_tree, "FIRST_LOOK", first_look)
    monkeypatch.setattr(pattern_tree, "QUERY_BYTES", 400)
    docs = made_up_docs(600) + [(None, "w7 w8 w9", None, None), (-1, None, None, None), (-2, "", None, None), (-3, "?!\x7f", None, None),
                                (3, "w7 w8", None, None), (3, "w7 w8", None, None), (-4, "w250 " * 90_000, None, None)]
    queries = [(i, t) for i, t, *_ in made_up_docs(40)[:40]] + [(900, "w7 w8 w9 W9"), (901, None), (902, "unknown"), (None, "w250 w251"),
                                                               (900, "w299")]
    got = best_documents(spark.createDataFrame(docs, SCHEMA), spark.createDataFrame(queries, "item_id long, text string")).collect()
    assert sorted(str(tuple(r)) for r in got) == ranked(docs, queries)


def test_empty_tables(spark):
    docs, queries = spark.createDataFrame([(1, "a", None, None)], SCHEMA), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert best_documents(docs.limit(0), queries).count() == 0
    assert best_documents(docs, queries.limit(0)).count() == 0
    assert best_documents(docs, queries).count() == 1
