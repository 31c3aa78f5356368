"""The prefix trie against a dictionary of all beginnings; the chat turns are made up for the tests."""

import hashlib
import random

import pytest

from lograft.llm.conversation_trie import ZFastTrie, prefix_trie, two_fattest

SCHEMA = "conv_id long, turns array<struct<role string, text string>>, path string, n int"  # the last two clash with inner names


def nodes_of(rows):
    members, ends = {}, {}
    for conv_id, turns, *_ in rows:
        whole = tuple((r or "", t or "") for r, t in turns or [])
        for depth in range(len(whole) + 1):
            members.setdefault(whole[:depth], []).append(conv_id)
        ends.setdefault(whole, []).append(conv_id)

    def least(key):
        return min((i for i in members[key] if i is not None), default=None)

    children = {key: [] for key in members}
    for key in members:
        if key:
            children[key[:-1]].append(key)
    leaves, tokens = {}, {}
    for key in sorted(members, key=len, reverse=True):
        leaves[key] = sum(leaves[c] for c in children[key]) if children[key] else 1
        tokens[key] = sum(tokens[c] for c in children[key]) + ((len(members[key]) - 1) * len(key[-1][1]) if key else 0)
    return sorted(map(str, ((
        least(key), len(key), least(key[:-1]) if key else None, len(members[key]), len(children[key]), leaves[key], tokens[key],
        hashlib.sha256(",".join(str(i) for i in sorted(i for i in ends.get(key, []) if i is not None)).encode()).hexdigest())
        for key in members)))


def made_up_rows(n, seed=2):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        turns = [("user" if d % 2 else "bot", rng.choice(["hi", "yes", "no öä"][:1 if rng.random() < 0.6 else 3]))
                 for d in range(rng.choice([0, 1, 2, 5, 9, 17]))]
        rows.append((i, turns, "x", 1))
    return rows


ODD = [(None, [("a", "b")], None, None), (None, None, None, None), (-5, None, None, None), (7, [], None, None),
       (7, [(None, None), ("", "")], None, None), (7, [(None, None), ("", "")], None, None), (9, [("ab", "c"), ("a", "bc")], None, None),
       (10, [("a", "bc"), ("ab", "c")], None, None), (11, [("user", "long " * 50_000)] * 300, None, None)]


@pytest.mark.parametrize("tasks", [1, 4, 40])
def test_nodes_equal_all_beginnings(spark, tasks):
    rows = made_up_rows(400) + ODD + [(1_000 + i, [("bot", "hi"), ("user", "hi")], None, None) for i in range(300)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", tasks)
    try:
        got = prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(str(tuple(r)) for r in got) == nodes_of(rows)


def test_locate_finds_the_deepest_node():
    rng = random.Random(4)
    paths = [b"".join(bytes([rng.randrange(2)]) * 16 for _ in range(rng.randrange(40))) for _ in range(300)]
    trie = ZFastTrie()
    for i in range(0, 300, 70):
        trie.insert([(p, [1] * (len(p) // 16)) for p in paths[i:i + 70]])
    nodes = trie.top_down()
    assert {n.path[:n.depth * 16] for n in nodes} >= set(paths)
    for path in paths + [p[:160] + b"\2" * 32 for p in paths]:
        assert trie.locate(path).depth == max(n.depth for n in nodes if path.startswith(n.path[:n.depth * 16]))


def test_two_fattest():
    for low in range(40):
        for high in range(low + 1, 41):
            assert two_fattest(low, high) == max(range(low + 1, high + 1), key=lambda x: x & -x)


def test_empty_table(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
