"""Benchmark items that leaked into training documents.

Test items are indexed once: BM25 weights per word, scaled so that an item's
own text scores 1.  Every document is cut into overlapping passages, and each
passage is a query.  As in block-max WAND, a passage whose words could not
reach the threshold even with their largest weights is skipped, then every
block of items whose largest weights could not; only what is left is scored.
Items above the threshold are then verified: five-word shingles of both the
question and the answer must occur in the document.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lograft.llm.common import read_documents
from lograft.session import ship_package
from lograft.sources.tables import table_path

K1, B = 1.2, 0.75
BLOCK_ITEMS = 64
# Passages times blocks that are summed up at a time.
TABLE_CELLS = 2_000_000
SHINGLE = 5
# Items of one index; a larger benchmark is searched for in several turns.
INDEX_ITEMS = 50_000
WORD = re.compile(r"\w+")


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def question_and_answer(text: str) -> tuple[list[str], list[str]]:
    """Words up to the last question mark, or else up to the last sentence, and the words after.

    An item of one sentence is all question.
    """
    ends = [m.end() for m in re.finditer(r"[.!?]+\s+(?=\S)", text)]
    asked = [e for e in ends if "?" in text[:e].rstrip()[-1:]]
    cut = (asked or ends or [len(text)])[-1]
    return words_of(text[:cut]), words_of(text[cut:])


def shingles(words: list[str]) -> set[tuple[str, ...]]:
    """Runs of five words; a shorter text is one run."""
    return {tuple(words[i:i + SHINGLE]) for i in range(max(1, len(words) - SHINGLE + 1))} if words else set()


class Postings:
    """Weights by word: for word t, ``entries[start[t]:start[t + 1]]`` hold its weights."""

    def __init__(self, terms: np.ndarray, entries: np.ndarray, weights: np.ndarray, size: int):
        order = np.argsort(terms, kind="stable")
        self.entries, self.weights = entries[order], weights[order]
        self.start = np.searchsorted(terms[order], np.arange(size + 1))

    def expand(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each position in ``terms`` all its postings: (position, entry, weight)."""
        counts = self.start[terms + 1] - self.start[terms]
        position = np.repeat(np.arange(len(terms)), counts)
        at = np.arange(len(position)) - np.repeat(np.cumsum(counts) - counts, counts) + self.start[terms][position]
        return position, self.entries[at], self.weights[at]


@dataclass
class ItemCounts:
    """What word weights depend on, over all items with a word, however many indexes they are split into."""

    items: int = 0
    words: int = 0
    found_in: Counter = field(default_factory=Counter)

    def add(self, texts: Iterable[str | None]) -> ItemCounts:
        for words in map(words_of, texts):
            self.items += bool(words)
            self.words += len(words)
            self.found_in.update(set(words))
        return self


class ItemIndex:
    def __init__(self, items: list[tuple[int, str]], counts: ItemCounts):
        self.items = [(i, question_and_answer(text)) for i, text in items if words_of(text)]
        texts = [Counter(q + a) for _, (q, a) in self.items]
        self.terms = {w: t for t, w in enumerate(sorted(set(chain.from_iterable(texts))))}
        sizes = np.array([sum(c.values()) for c in texts], float)
        self.longest = int(max(sizes, default=0))
        item = np.repeat(np.arange(len(texts)), [len(c) for c in texts])
        term = np.fromiter((self.terms[w] for w in chain.from_iterable(texts)), np.int64, len(item))
        count = np.fromiter(chain.from_iterable(c.values() for c in texts), float, len(item))
        found_in = np.array([counts.found_in[w] for w in self.terms], float)
        rarity = np.log1p((counts.items - found_in + 0.5) / (found_in + 0.5))
        length = K1 * (1 - B + B * sizes * counts.items / max(counts.words, 1))[item]
        weight = rarity[term] * count * (K1 + 1) / (count + length)
        weight /= np.bincount(item, weight, len(texts))[item]
        self.by_item = Postings(term, item, weight, len(self.terms))
        blocks, which = np.unique(np.stack([term, item // BLOCK_ITEMS]), axis=1, return_inverse=True)
        most = np.zeros(blocks.shape[1])
        np.maximum.at(most, which.ravel(), weight)
        self.by_block = Postings(blocks[0], blocks[1], most, len(self.terms))
        self.most = np.zeros(len(self.terms))
        np.maximum.at(self.most, term, weight)

    def _open_cells(self, passage: np.ndarray, term: np.ndarray, blocks: int, least: float) -> np.ndarray:
        """``passage * blocks + block`` wherever the block's largest weights reach ``least``; passages ascend."""
        starts = np.flatnonzero(np.diff(passage, prepend=-1))
        names = passage[starts]
        step, found = max(1, TABLE_CELLS // blocks), [np.zeros(0, np.int64)]
        for i in range(0, len(names), step):
            own = slice(starts[i], starts[i + step] if i + step < len(names) else None)
            position, block, weight = self.by_block.expand(term[own])
            row = np.cumsum(np.diff(passage[own], prepend=passage[own][:1]) > 0)[position]
            cells = np.flatnonzero(np.bincount(row * blocks + block, weight) >= least)
            found.append(names[i + cells // blocks] * blocks + cells % blocks)
        return np.concatenate(found)

    def search(self, texts: list[list[str]], least: float) -> Iterator[tuple[int, int, float]]:
        """(text number, item number, best score) of the items that a passage of the text scores ``least`` for."""
        step = max(self.longest, 32)  # passages are twice as long, so any item lies whole in one
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        term = np.fromiter(map(self.terms.get, chain.from_iterable(texts), repeat(-1)), np.int64, sizes.sum())
        text = np.repeat(np.arange(len(texts)), sizes)
        place = np.arange(len(term)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        first = np.cumsum(sizes // step + 1) - (sizes // step + 1)
        passage = first[text] + place // step
        known = term >= 0
        term, passage, place = term[known], passage[known], place[known]
        passage = np.concatenate([passage, passage[place >= step] - 1])
        term = np.concatenate([term, term[place >= step]])
        # A word counts once per passage; only passages that could reach the threshold are sorted out so.
        total = int((sizes // step + 1).sum())
        keep = np.bincount(passage, self.most[term], total)[passage] >= least
        pairs = np.sort(passage[keep] * len(self.terms) + term[keep])
        passage, term = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], max(len(self.terms), 1))
        keep = np.bincount(passage, self.most[term], total)[passage] >= least
        passage, term = passage[keep], term[keep]
        blocks = len(self.items) // BLOCK_ITEMS + 1
        open_cells = self._open_cells(passage, term, blocks, least)
        keep = np.isin(passage, open_cells // blocks)
        passage, term = passage[keep], term[keep]
        position, item, weight = self.by_item.expand(term)
        at = passage[position] * blocks + item // BLOCK_ITEMS
        keep = np.isin(at, open_cells)
        cells, cell = np.unique(passage[position][keep] * len(self.items) + item[keep], return_inverse=True)
        score = np.bincount(cell, weight[keep], len(cells))
        best: dict[tuple[int, int], float] = {}
        for c, s in zip(cells[score >= least].tolist(), score[score >= least].tolist()):
            found, number = divmod(c, len(self.items))
            key = int(np.searchsorted(first, found, "right")) - 1, number
            best[key] = max(best.get(key, 0.0), s)
        yield from ((t, i, s) for (t, i), s in best.items())


def find_leaks(docs: DataFrame, items: DataFrame, least_score: float = 0.6, overlap: float = 0.8) -> DataFrame:
    """Benchmark items contained in documents.

    ``docs`` needs doc_id and text, ``items`` item_id and text.  Returns one row
    per row of ``docs`` and item found in it: doc_id, item_id, score (1: all of the
    item's words), question_overlap and answer_overlap (share of their shingles
    in the document; 1 for an item without answer).  Texts that are NULL or have
    no word match nothing.
    """
    spark = docs.sparkSession
    ship_package(spark)
    schema = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"
    turns = -(-items.count() // INDEX_ITEMS)
    found, counts = spark.createDataFrame([], schema), ItemCounts()

    def part(turn: int) -> list[tuple[int, str]]:
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(turns)) == turn)
        return [(r.item_id, r.text) for r in own.select("item_id", "text").collect()]

    for turn in range(turns):
        counts.add(text for _, text in part(turn))
    for turn in range(turns):
        index = spark.sparkContext.broadcast(ItemIndex(part(turn), counts))

        def search(frames: Iterator[pd.DataFrame], index=index) -> Iterator[pd.DataFrame]:
            for frame in frames:
                rows = []
                for i in range(0, len(frame), 500):
                    texts = [words_of(t) for t in frame.text[i:i + 500]]
                    ids = frame.doc_id[i:i + 500].tolist()
                    for t, n, score in index.value.search(texts, least_score):
                        item_id, parts = index.value.items[n]
                        inside = {k: shingles(texts[t]) if k == SHINGLE else
                                  {tuple(texts[t][j:j + k]) for j in range(len(texts[t]) - k + 1)}
                                  for k in {min(SHINGLE, len(p)) for p in parts if p}}
                        shares = [len((s := shingles(p)) & inside[min(SHINGLE, len(p))]) / len(s) if p else 1.0
                                  for p in parts]
                        if min(shares) >= overlap:
                            rows.append((ids[t], item_id, score, *shares))
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

        found = found.union(docs.select("doc_id", "text").mapInPandas(search, schema))
    return found


def remove_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item."""
    # Ids may be missing or repeated, so a document is told by its id and text.
    own = F.xxhash64("doc_id", "text")
    leaked = find_leaks(docs.select(own.alias("doc_id"), "text"), items).select(F.col("doc_id").alias("leaked")).distinct()
    whole = docs.select(own.alias("own"), F.struct("*").alias("row"))  # a column of docs may have the same name
    return whole.join(leaked, F.col("own") == F.col("leaked"), "left_anti").select("row.*")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of ``benchmark`` contained in ``documents``."""
    return find_leaks(read_documents(spark, data_dir), spark.read.parquet(table_path(data_dir, "benchmark")))
