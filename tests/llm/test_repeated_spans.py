"""Removal of repeats against a search of every string in every earlier document."""

import random

import pytest

from lograft.llm import repeated_spans
from lograft.llm.repeated_spans import remove_repeats


def brute(rows, length):
    out = []
    for doc, text in rows:
        data = (text or "").encode()
        key = -1 if doc is None else doc
        earlier = [(t or "").encode() for d, t in rows if (-1 if d is None else d) < key]
        gone = [False] * len(data)
        for i in range(len(data) - length + 1):
            if any(data[i:i + length] in e for e in earlier):
                gone[i:i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)))
    return out


def key(row):
    return (-1 if row[0] is None else row[0], row[4])


@pytest.mark.parametrize("frequent", [1_000_000, 1])
def test_equals_brute_force(spark, frequent, monkeypatch):
    monkeypatch.setattr(repeated_spans, "_COUNTED", 1)
    rng = random.Random(7)
    words = ["the", "of", "straße", "ing", "数据", "aaaa", "b"]
    passages = [" ".join(rng.choices(words, k=rng.randint(8, 40))) for _ in range(12)]
    rows = [(i, " ".join(rng.choice(passages)[rng.randint(0, 30):] if rng.random() < 0.6 else
                         " ".join(rng.choices(words, k=9)) for _ in range(rng.randint(1, 6)))) for i in range(60)]
    rows += [(3, passages[0] * 2), (3, passages[0] * 2), (None, passages[1]), (70, None), (71, ""), (72, "x" * 400),
             (73, "x" * 90), (74, passages[1]), (75, rows[5][1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = sorted((tuple(r[:4]) + (bytes(r.kept),) for r in remove_repeats(docs, 50, frequent).collect()), key=key)
    assert got == sorted(brute(rows, 50), key=key)


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
