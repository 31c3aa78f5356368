"""Chunk fingerprints against a byte-by-byte restatement of their rules."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from lograft.llm import fingerprints as f


def _chunks(text):
    """The distinct chunks of a text, cut where the top bits of a rolling hash are zero."""
    data, out, at, rolling = text.encode(), set(), 0, 0
    for end, byte in enumerate(data, 1):
        rolling = (2 * rolling + int(f.GEAR[byte])) % 2**32
        bits = f.STRICT_BITS if end - at < f.USUAL else f.LOOSE_BITS
        if end == len(data) or end - at == f.LONGEST or end - at >= f.SHORTEST and rolling < 2 ** (32 - bits):
            out.add(data[at:end])
            at = end
    return out


def _likeness(a, b):
    total = sum(map(len, a)) + sum(map(len, b))
    return 2 * sum(map(len, a & b)) / total if total else 1.0


def test_fingerprints_equal_a_plain_loop(spark):
    # Made-up texts: copies, shifted copies, other scripts, empty and missing ones.
    rng = random.Random(4)
    base = " ".join(rng.choice(["river", "stone", "größer", "漢字", "𝒳", "a"]) for _ in range(900))
    texts = [base, base, "shifted " + base, None, "", "x", base[:300] + "new" + base[300:], "tiny text", base * 5, None, base[2000:]]
    texts += [" ".join(rng.choices(base.split(), k=rng.randint(0, 200))) for _ in range(40)]
    rows = list(zip(rng.sample(range(10_000), len(texts)), texts))
    got = {r.doc_id: r for r in f.fingerprint_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(got) == len(rows)
    ordered = sorted((i, t or "") for i, t in rows)
    sets = {}
    for (doc_id, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1]):
        quarter = len(text) // 4
        edited = text[:len(text) - quarter] + following[:quarter]
        r, own = got[doc_id], _chunks(text)
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert r.near_edited == pytest.approx(_likeness(own, _chunks(edited)))
        assert r.near_next == pytest.approx(_likeness(own, _chunks(following)))
        assert len(r.fingerprint) == 16 * len(own)
        sets.setdefault(frozenset(own), set()).add(r.fingerprint)
    assert Counter(map(len, sets.values())) == {1: len(sets)} and len(set.union(*sets.values())) == len(sets)
