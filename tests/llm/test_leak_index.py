"""Leak scores don't depend on how many indexes the items are split into."""

import random

from lograft.llm import decontamination


def test_scores_are_equal_for_split_items(spark, monkeypatch):
    rng = random.Random(6)
    items = [(i, " ".join(f"w{int(rng.paretovariate(0.6)) % 500}" for _ in range(20)) + "?") for i in range(60)]
    docs = [(i, " ".join(w for w in t.strip("?").split() if rng.random() < 0.95), None) for i, t in items]
    docs, items = spark.createDataFrame(docs, "doc_id long, text string, leaked string"), spark.createDataFrame(items, "item_id long, text string")

    def scores():
        return sorted((r.doc_id, r.item_id, round(r.score, 9)) for r in decontamination.find_leaks(docs, items, 0.5, 0.1).collect())

    whole = scores()
    monkeypatch.setattr(decontamination, "INDEX_ITEMS", 7)
    assert len(whole) >= 50 and scores() == whole
    assert decontamination.remove_leaks(docs, items).columns == docs.columns
