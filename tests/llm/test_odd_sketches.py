"""Near duplicates by odd sketches against all pairs, on rows made up for the tests."""

import itertools
import random

import numpy as np
import pytest

from lograft.llm import odd_sketches
from lograft.llm.odd_sketches import min_hashes, odd_sketch, shingle_set, similar_documents

SCHEMA = "doc_id long, text string, source string, digest int, component_id string"  # the last three clash with inner names


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 2]) for i in range(max(1, len(words) - 1))} if words else set()


def groups_by_all_pairs(rows):
    sets, group = [shingles(r[1]) for r in rows], list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
            group = [group[a] if g == group[b] else g for g in group]
    least = [min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group]
    return sorted((str(r[0]), len(s), str(c), r[0] == c) for r, s, c in zip(rows, sets, least))


def made_up_rows():
    rng = random.Random(5)
    rows = []
    for size in (3, 8, 25, 60, 200):
        for _ in range(3):
            base = [f"w{rng.randrange(400)}" for _ in range(size)]
            for _ in range(14):
                words = list(base)
                for _ in range(rng.randint(0, max(1, size // 14))):
                    words[rng.randrange(size)] = f"w{rng.randrange(400)}"
                rows.append((100 + len(rows), " ".join(words), "s", 1, None))
    rng.shuffle(rows)
    return rows + [(None, "no id here", None, None, None), (1, None, None, 0, "x"), (2, "", None, 0, "x"), (3, " \n\t", None, 0, "x"),
                   (4, "One", None, 0, "x"), (5, "one", None, 0, "x"), (6, "same words", None, 0, "x"),
                   (6, "same words", None, 0, "x"), (7, "long " * 90_000, None, 0, "x"), (8, "LONG\x0blong long", None, 0, "x")]


@pytest.mark.parametrize("tile_rows", [20_000, 5])
def test_groups_equal_all_pairs(spark, monkeypatch, tile_rows):
    monkeypatch.setattr(odd_sketches, "TILE_ROWS", tile_rows)
    rows = made_up_rows()
    got = similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id), r.kept) for r in got) == groups_by_all_pairs(rows)


def test_sketches_tell_how_similar_sets_are():
    rng = np.random.default_rng(1)
    drawn = rng.integers(0, 2**64, 1_200, np.uint64)
    near, far = [(np.frombuffer(odd_sketch(min_hashes(x)), np.uint8)) for x in (drawn[:1_000], drawn[200:])]
    same = np.frombuffer(odd_sketch(min_hashes(drawn[:1_000][::-1])), np.uint8)
    assert np.bitwise_count(near ^ same).sum() == 0
    assert 110 < np.bitwise_count(near ^ far).sum() < 180  # similarity 2/3: about 200 of 600 samples are left
    assert len(shingle_set(b"a b a b a")) == 2


def test_close_pairs_stop_at_the_limit_and_say_so():
    keys, groups, sketches = np.zeros(6, np.int64), np.arange(6), np.zeros((6, 8), np.uint64)
    bands = np.zeros((6, odd_sketches.BANDS), np.int32), np.zeros(6, np.int32)
    a, b, more = odd_sketches.close_pairs(keys, groups, sketches, np.full(6, 9), 80, 2, *bands)
    assert sorted(zip(a, b)) == [(0, 1), (0, 2), (1, 2), (1, 3), (2, 3), (2, 4), (3, 4), (3, 5), (4, 5)]
    assert set(a[more]) == {0, 1, 2}
    a, b, _ = odd_sketches.close_pairs(keys, groups, sketches, np.array([10, 8, 7, 20, 25, 31]), 80, 9, *bands)
    assert sorted(zip(a, b)) == [(0, 1), (1, 2), (3, 4), (4, 5)]  # the others differ too much in size


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_sets_that_share_buckets_are_a_pair_in_the_first_of_them():
    tags = np.arange(3 * odd_sketches.BANDS, dtype=np.int32).reshape(3, -1)
    tags[:2, 4], tags[:, 7] = -5, -8  # the first two share buckets 4 and 7, the third only bucket 7
    found = {}
    for band, rows in ((4, 2), (7, 3)):
        a, b, _ = odd_sketches.close_pairs(np.zeros(rows, np.int64), np.arange(rows), np.zeros((rows, 8), np.uint64), np.full(rows, 9),
                                           80, 9, tags[:rows], tags[:rows, band])
        found[band] = sorted(zip(a.tolist(), b.tolist()))
    assert found == {4: [(0, 1)], 7: [(0, 2), (1, 2)]}


@pytest.mark.parametrize("tile_shingles", [1 << 19, 300])
def test_number_of_jobs_does_not_grow_with_chains(spark, monkeypatch, tile_shingles):
    monkeypatch.setattr(odd_sketches, "TILE_SHINGLES", tile_shingles)
    components, calls = odd_sketches.connected_components, []
    monkeypatch.setattr(odd_sketches, "connected_components", lambda links: calls.append(1) or components(links))
    # Made up: windows over one long text, each similar to the next ones only, so most groups meet through others.
    words = [f"w{i}" for i in range(500)]
    rows = [(i * 37 % 101, " ".join(words[4 * i:4 * i + 100]), None, None, None) for i in range(100)]
    got = similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id), r.kept) for r in got) == groups_by_all_pairs(rows)
    assert len(calls) == 3


def test_links_join_all_close_groups_once():
    places, groups = np.array([0, 1, 2, 10, 11, 30, 12, 50]), np.array([7, 7, 5, 4, 3, 3, 9, 8])
    links = odd_sketches.links_between(groups, lambda row, others: abs(places[others] - places[row]) <= 1)
    assert sorted(sorted(map(int, link)) for link in links) in ([[3, 4], [3, 9], [5, 7]], [[3, 4], [4, 9], [5, 7]])
