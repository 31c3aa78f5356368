"""Text scores: word counts against a plain recount, the model against its own training form."""

import itertools
import math
import tracemalloc
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lograft.llm import attention_lm
from lograft.llm.attention_lm import (COPY, STEP, WINDOW, WordTable, code_texts, count_words, fit_to_all, outer_sum, pack_blocks, score_texts,
                                      sums_by_number, train, unpacked_rows, windows, with_copies, word_scores)
from lograft.llm.tokens import shared_encoder, tokenizer_file


@pytest.mark.parametrize("length", [1, STEP - 1, STEP, STEP + 1, 5 * STEP + 3])
def test_windows_score_each_token_once_and_see_what_precedes_it(length):
    ids = np.arange(100, 101 + length)
    inputs, targets = windows(ids, 7)
    assert targets[targets >= 0].tolist() == ids[1:].tolist()
    for row, aims in zip(inputs, targets):
        for place, aim in zip(range(WINDOW - STEP, WINDOW), aims):
            assert aim < 0 or row[place] == aim - 1


def test_scoring_tables_equal_the_trained_model_and_sum_to_one():
    rng = np.random.default_rng(0)
    texts = [np.concatenate([[19], rng.integers(0, 19, 30), [19]]) for _ in range(20)]
    model = train(texts, np.bincount(np.concatenate(texts), minlength=20).astype(float), steps=60, batch=32)
    inputs, targets = windows(texts[0], 20)
    shares = model.forward(inputs)["shares"]
    want = np.log10((shares * model.mixed[targets]).sum(-1))
    got = model.scorer().log10_probabilities(inputs, targets)
    assert np.allclose(got[targets >= 0], want[targets >= 0], atol=1e-4)
    every = sum(10 ** model.scorer().log10_probabilities(inputs, np.full_like(targets, i)) for i in range(20))
    assert np.allclose(every, 1, atol=1e-3)


def test_all_texts_are_learned_from(spark):
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as f:
        tokenizer = f.read()
    encoder, text = shared_encoder(tokenizer), "the cat sat on the mat and " * 20
    size = Tokenizer.from_str(tokenizer).get_vocab_size()
    end = np.array([size - 1])
    ids = np.concatenate([end, *(np.frombuffer(encoder[w], "<u4").astype(np.int64) for w in text.split()), end])
    corpus = np.bincount(ids[1:], minlength=size) * 400.0
    start = train([], corpus)  # has learned from no text
    texts = spark.createDataFrame([(text.encode(),)] * 400, "text binary").repartition(3)
    fitted = fit_to_all(start, texts, tokenizer, corpus, rounds=3, batch=64)
    before, after = (m.scorer().log10_probabilities(*windows(ids, size)).sum() for m in (start, fitted))
    assert after > 0.8 * before


def test_word_table_spells_words_in_order():
    table = WordTable.of(np.array([3, 0, 1]), [np.array(i, "<u4").tobytes() for i in ([5, 6], [], [9])])
    assert table.spell(np.array([2, 0, 1, 0])).tolist() == [9, 5, 6, 5, 6]


def test_copies_of_earlier_words():
    texts = [np.array([4, 2, 4, 4, 9]), np.array([4, 9])]
    scores = np.log10([0.1, 0.2, 0.1, 0.1, 0.3, 0.1, 0.3])
    copied = [None, 0, 1 / 2, 2 / 3, 0, None, 0]
    want = [10 ** s if c is None else (1 - COPY) * 10 ** s + COPY * c for s, c in zip(scores, copied)]
    assert np.allclose(10 ** with_copies(texts, scores), want)


def test_scores_of_small_and_odd_rows(spark):
    # Made-up texts: empty, NULL, white space only, repeated rows, a control character as a word, a very long word.
    texts = [(1, "The cat sat. the CAT"), (2, None), (3, ""), (4, " \t\n"), (5, "the cat sat."), (5, "the cat sat."),
             (6, "\x00 the"), (7, "x" * 20_000), (8, "unseen words here"), (None, "the Été")]
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumn("block", F.lit("own"))
    held = F.coalesce(F.col("doc_id") == 8, F.lit(False))
    rows = score_texts(docs, held, tokenizer_file("word_bpe_49k.json")).collect()
    split = [(i, [w.decode() for w in (x or "").encode().lower().split()] + [None]) for i, x in texts]
    counts = Counter(w for i, words in split if i != 8 for w in words)
    total, scale = sum(counts.values()), math.log10(sum(counts.values()) + len(counts) + 1)
    want = sorted((i or 0, len(words), sum(counts[w] > 0 for w in words),
                   round(sum(math.log10(counts[w] + 1) - scale for w in words), 6)) for i, words in split)
    assert sorted((r.doc_id or 0, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in rows) == want
    assert {r.train_tokens for r in rows} == {total} and [r.doc_id for r in rows if r.held_out] == [8]
    assert all(math.isfinite(r.score) and r.score < 0 for r in rows)


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert score_texts(docs, F.lit(False), tokenizer_file("word_bpe_49k.json")).count() == 0


def test_words_of_all_sizes_have_at_most_probability_one():
    size = 6  # the last id ends a text
    rng = np.random.default_rng(3)
    scorer = train([np.concatenate([[5], rng.integers(0, 5, 20), [5]]) for _ in range(9)], np.ones(size), steps=20, batch=16).scorer()
    spelled = [ids for n in (1, 2, 3) for ids in itertools.product(range(5), repeat=n)]
    counts = np.array([(i * 7) % 4 for i in range(len(spelled))])
    table = WordTable.of(np.append(counts, 3), [np.array(i, "<u4").tobytes() for i in [*spelled, (5,)]])
    begun, kinds, by_size = np.zeros(size), np.zeros(size), np.zeros(9)
    for ids, n in [*zip(spelled, counts), ((5,), 3)]:
        begun[ids[0]] += n
        kinds[ids[0]] += n > 0
        by_size[len(ids)] += n > 0
    total = sum(10 ** word_scores([np.array([w])], table, scorer, begun, kinds, by_size, int(begun.sum()))[0]
                for w in range(len(spelled) + 1))
    assert 0.9 < total <= 1 + 1e-6


def test_slopes_of_repeated_ids_are_summed():
    rng = np.random.default_rng(5)
    numbers, rows = rng.integers(0, 4, (6, 3)), rng.normal(size=(6, 3, 2)).astype(np.float32)
    want = np.zeros((5, 2))
    np.add.at(want, numbers, rows)
    assert np.allclose(sums_by_number(numbers, rows, 5), want, atol=1e-5)
    assert np.allclose(outer_sum(rows, rows), np.einsum("nsi,nsj->ij", rows, rows), atol=1e-5)


def test_texts_are_not_held_while_their_block_fills(monkeypatch):
    monkeypatch.setattr(attention_lm, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as f:
        tokenizer = f.read()
    shared_encoder(tokenizer)
    text = b"the cat sat " + b" " * 12_000  # made up: far more bytes than words

    def batches():
        for i in range(20):
            yield pa.RecordBatch.from_pydict({"doc_id": range(i * 50, i * 50 + 50), "text": [text] * 50, "held_out": [i == 0] * 50})

    tracemalloc.start()
    rows = [r for b in code_texts(batches(), tokenizer) for r in b.to_pylist()]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    words, texts = ([r for r in rows if r[c] is not None] for c in ("word", "codes"))
    assert {r["word"]: r["n"] for r in words} == dict.fromkeys(("the", "cat", "sat"), 950)
    spelled = b"".join(r["ids"] for r in words)
    assert [r["ids"] for r in texts] == [None] * 50 + [spelled] * 950
    assert peak < 6_000_000  # of 12 MB of text


def test_stored_words_are_small_and_counted_over_all_blocks(monkeypatch):
    monkeypatch.setattr(attention_lm, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    monkeypatch.setattr(attention_lm, "BLOCK_BYTES", 1 << 20)
    monkeypatch.setattr(attention_lm, "WORD_PARTS", 3)
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as f:
        tokenizer = f.read()
    # Made-up words, each of three syllables.
    syllables = [a + b for a in "bdfgklmnprst" for b in "aeiou"]
    rng = np.random.default_rng(1)
    texts = [" ".join("".join(w) for w in rng.choice(syllables, (500, 3))).encode() for _ in range(900)]
    batch = pa.RecordBatch.from_pydict({"doc_id": range(900), "text": texts, "held_out": [i % 7 == 0 for i in range(900)]})
    plain = list(code_texts(iter([batch]), tokenizer))
    stored = pa.Table.from_batches(pack_blocks(iter(plain)))
    assert len(set(stored["block"].to_pylist())) > 2
    packed = sum(len(v) for c in ("words", "texts") for v in stored[c].drop_null().to_pylist())
    assert packed < 0.6 * sum(rows.column(c).nbytes for rows in plain for c in ("word", "at", "n", "codes"))
    want = Counter(w for i, t in enumerate(texts) if i % 7 for w in t.split())
    different = 0
    for part in range(3):
        rows = stored.filter(pa.compute.equal(stored["part"], part))
        counted = count_words(rows)["counts"]
        different += len(unpacked_rows(counted[0]))
        for words, counts in zip(rows["words"], counted[1:]):
            found = zip(unpacked_rows(words)["word"].to_pylist(), unpacked_rows(counts)["n"].to_pylist())
            assert all(want[w.encode()] == n for w, n in found)
    assert different == len(want)
