"""Pipeline stages on rows made up for the tests, with missing ids and columns that clash with inner names."""

import random

from corpus_pipeline import cut_repeated_passages, drop_benchmark_leaks, keep_one_of_near_duplicates, pack

SCHEMA = "doc_id long, text string, own_id int, text_crc32 int, left_text string, leaked string, row int, n_chars long"


def words(seed, n=200):
    rng = random.Random(seed)
    return [f"w{rng.randrange(5_000)}" for _ in range(n)]


def table(spark, rows):
    return spark.createDataFrame([(i, t, 1, 2, "x", "y", 3, len(t or "")) for i, t in rows], SCHEMA)


def test_one_of_near_duplicates_stays(spark):
    base, other, third = words(1), words(2), words(3)
    changed = [*(base * 5)[:500], "new", *(base * 5)[501:]]
    long = [" ".join(x) for x in (base * 5, changed, other * 5, third * 5)]
    docs = table(spark, [(None, long[0]), (None, long[1]), (None, long[2]), (7, long[3]), (None, long[3]), (3, long[3]), (3, long[3])])
    got = keep_one_of_near_duplicates(spark, docs, "")
    assert got.columns == docs.columns
    left = sorted((str(r.doc_id), r.text) for r in got.collect())
    assert len(left) == 3 and ("3", long[3]) in left and ("None", long[2]) in left


def test_repeated_passages_are_cut_and_marks_stay(spark):
    shared = " ".join(words(4, 60))
    docs = table(spark, [(1, "First � " + shared), (2, "Second � text é" + shared + "é end"), (3, shared), (None, None)])
    got = cut_repeated_passages(spark, docs, "")
    assert got.columns == docs.columns
    left = {r.doc_id: r for r in got.collect()}
    assert set(left) == {1, 2} and left[2].text.startswith("Second � text é") and left[2].n_chars == len(left[2].text)
    assert left[2].text.endswith("é end") and shared not in left[2].text and left[1].text == "First � " + shared


def test_leaks_go_and_the_rest_is_packed(spark, sf001):
    item = spark.read.parquet(f"{sf001}/benchmark.parquet").where("length(text) > 100").first().text
    docs = table(spark, [(1, f"Before. {item} After."), (2, " ".join(words(5))), (None, "short"), (4, None)])
    kept = drop_benchmark_leaks(spark, docs, sf001)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {2, None, 4}
    assert {r.doc_id for r in pack(spark, kept, "").collect()} >= {2, None}
