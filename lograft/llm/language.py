"""Language identification by unigrams over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.
A word's probability is the sum over all ways to cut it into pieces, found by
a forward pass over its characters; a text's is the product over its words.
The piece probabilities are learned by expectation maximisation from the
word counts of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lograft.llm.common import id_remainder, read_documents
from lograft.llm.tokens import CACHED_WORDS, tokenizer_file
from lograft.session import materialize, ship_package

UNDETERMINED = "und"
WORD_START = "▁"
# Up to this many characters, words of one length are summed up together; longer ones one by one.
# In training, longer words are learned from in parts.
PART_CHARS = 24


def vocabulary_pieces(model_path: str) -> list[str]:
    """The pieces of a SentencePiece model in lower case, each once."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    usual = (i for i in range(model.get_piece_size())
             if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    return sorted({model.id_to_piece(i).lower() for i in usual})


@lru_cache(maxsize=None)
def _spans(length: int, longest: int) -> list[tuple[int, int]]:
    """All (start, end) of pieces in a part of ``length`` characters, by end."""
    return [(i, j) for j in range(1, length + 1) for i in range(max(0, j - longest), j)]


@dataclass
class Lattice:
    """Looks up the pieces at every span of words, for words of one length at a time."""

    pieces: list[str]
    index: dict[str, int] = field(init=False)
    longest: int = field(init=False)
    sizes: list[int] = field(init=False)

    def __post_init__(self):
        self.index = {p: i for i, p in enumerate(self.pieces)}
        self.sizes = sorted(set(map(len, self.pieces)) | {1})
        self.longest = min(PART_CHARS, self.sizes[-1])

    @property
    def unknown(self) -> int:
        """Stands for any single character outside the vocabulary."""
        return len(self.pieces)

    def parts(self, words: list[str]) -> Iterator[tuple[np.ndarray, list[tuple[int, int]], np.ndarray]]:
        """Yields (word numbers, spans, piece ids[word, span]); id -1 marks a span that is no piece."""
        by_length: dict[int, list[tuple[int, str]]] = {}
        for n, word in enumerate(words):
            marked = WORD_START + word
            for i in range(0, len(marked), PART_CHARS):
                part = marked[i:i + PART_CHARS]
                by_length.setdefault(len(part), []).append((n, part))
        for length, rows in by_length.items():
            spans, find = _spans(length, self.longest), self.index.get
            ids = np.array([[find(part[i:j], -1) for i, j in spans] for _, part in rows], np.int32)
            single = np.array([j - i == 1 for i, j in spans])
            ids[(ids < 0) & single] = self.unknown
            yield np.array([n for n, _ in rows]), spans, ids


@dataclass
class LanguageModel:
    languages: list[str]
    pieces: list[str]
    # Probability of each piece (row; then one for unknown characters) in each language (column).
    table: np.ndarray

    def word_scores(self, lattice: Lattice, words: list[str]) -> np.ndarray:
        """Log probability of each word in each language, summed over its segmentations."""
        scores = np.zeros((len(words), len(self.languages)))
        table = np.vstack([self.table, np.zeros(len(self.languages))])
        short = np.array([i for i, w in enumerate(words) if len(w) < PART_CHARS], np.int64)
        for i in set(range(len(words))).difference(short.tolist()):
            scores[i] = self._long_word_score(lattice, WORD_START + words[i])
        for rows, spans, ids in lattice.parts([words[i] for i in short]):
            reach = np.zeros((spans[-1][1] + 1, len(rows), len(self.languages)))
            reach[0] = 1
            for s, (i, j) in enumerate(spans):
                reach[j] += reach[i] * table[ids[:, s]]
            scores[short[rows]] = np.log(reach[-1])
        return scores

    def _long_word_score(self, lattice: Lattice, word: str) -> np.ndarray:
        """The same for a word of any length; only sums within reach of the longest piece are kept."""
        find, widest, log_scale = lattice.index.get, lattice.sizes[-1], np.zeros(len(self.languages))
        sums = [np.ones(len(self.languages))]
        for end in range(1, len(word) + 1):
            ids = ((n, find(word[end - n:end], lattice.unknown if n == 1 else -1)) for n in lattice.sizes if n <= end)
            sums.append(sum(sums[-n] * self.table[i] for n, i in ids if i >= 0))
            del sums[:-widest]
            if end % 16 == 0:  # keeps the products from vanishing
                scale = sums[-1]
                log_scale += np.log(scale)
                sums = [s / scale for s in sums]
        return log_scale + np.log(sums[-1])


def expected_pieces(lattice: Lattice, words: list[str], counts: np.ndarray, table: np.ndarray) -> np.ndarray:
    """How often each piece is expected in ``words``, over all segmentations by their probability."""
    total = np.zeros(lattice.unknown + 1)
    table = np.append(table, 0.0)
    for rows, spans, ids in lattice.parts(words):
        size = spans[-1][1]
        p = table[ids]
        ahead, behind = np.zeros((size + 1, len(rows))), np.zeros((size + 1, len(rows)))
        ahead[0] = behind[size] = 1
        for s, (i, j) in enumerate(spans):
            ahead[j] += ahead[i] * p[:, s]
        for s, (i, j) in reversed(list(enumerate(spans))):
            behind[i] += behind[j] * p[:, s]
        weight = counts[rows] / ahead[size]
        for s, (i, j) in enumerate(spans):
            used = ids[:, s] >= 0
            total += np.bincount(ids[used, s], (ahead[i] * p[:, s] * behind[j] * weight)[used], len(total))
    return total


def train(examples: DataFrame, vocabulary: str | None = None, per_language: int = 2000,
          rounds: int = 3, smoothing: float = 0.05) -> LanguageModel:
    """Learn piece probabilities from ``examples`` (doc_id, text, lang).

    Rows without text or lang are ignored.  About ``per_language`` texts of
    each language are used, chosen by a hash of doc_id and text; that bounds
    the training whatever the input size.  ``vocabulary`` is a SentencePiece
    model file.  Without any labelled text the model has no language and finds
    every text undetermined.
    """
    spark = examples.sparkSession
    ship_package(spark)
    lattice = Lattice(vocabulary_pieces(vocabulary or tokenizer_file("piece_bpe_32k.model")))
    labelled = examples.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], lattice.pieces, np.zeros((lattice.unknown + 1, 0)))
    share = F.create_map(*chain.from_iterable((F.lit(k), F.lit(min(1.0, per_language / n))) for k, n in sizes.items()))
    drawn = labelled.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
    words = materialize(drawn.select("lang", F.explode(F.split(F.lower("text"), r"\s+")).alias("word"))
                        .where("word <> ''").groupBy("lang", "word").count())
    table = np.full((lattice.unknown + 1, len(languages)), 1 / (lattice.unknown + 1))
    for _ in range(rounds):
        current = table

        def expect(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            sums = np.zeros_like(current)
            for frame in frames:
                for k, language in enumerate(languages):
                    own = frame[frame.lang == language]
                    sums[:, k] += expected_pieces(lattice, own.word.tolist(), own["count"].to_numpy(), current[:, k])
            piece, k = np.nonzero(sums)
            yield pd.DataFrame({"piece": piece, "k": k, "n": sums[piece, k]})

        table = np.full_like(table, smoothing)
        # At most one row per piece of the vocabulary and language.
        for r in words.mapInPandas(expect, "piece long, k long, n double").groupBy("piece", "k").sum("n").collect():
            table[r.piece, r.k] += r[2]
        table /= table.sum(0)
    return LanguageModel(languages, lattice.pieces, table)


class LanguageScorer:
    """Scores texts with a model; remembers the scores of words."""

    def __init__(self, model: LanguageModel):
        self.model, self.lattice = model, Lattice(model.pieces)
        self._forget()

    def _forget(self) -> None:
        # The empty word closes every text, so that no text is without words.
        self.index, self.rows = {"": 0}, np.zeros((1, len(self.model.languages)))

    def __call__(self, texts: list[str | None]) -> list[tuple[str, float]]:
        split = [[*(t or "").lower().split(), ""] for t in texts]
        new = set(chain.from_iterable(split)).difference(self.index)
        if len(self.index) + len(new) > CACHED_WORDS:
            self._forget()
            new = set(chain.from_iterable(split)) - {""}
        words = list(new)
        self.index.update(zip(words, range(len(self.rows), len(self.rows) + len(words))))
        self.rows = np.vstack([self.rows, self.model.word_scores(self.lattice, words)])
        sizes = np.fromiter(map(len, split), np.int64, len(split))
        flat = np.fromiter(map(self.index.__getitem__, chain.from_iterable(split)), np.int64, sizes.sum())
        sums = np.add.reduceat(self.rows[flat], np.cumsum(sizes) - sizes)
        chance = np.exp(sums - sums.max(1, keepdims=True))
        chance /= chance.sum(1, keepdims=True)
        best = chance.argmax(1)
        return [(self.model.languages[k], float(c[k])) if t and any(map(str.isalpha, t)) else (UNDETERMINED, 0.0)
                for t, k, c in zip(texts, best, chance)]


# The scorer of this worker process, kept from task to task.
_SCORERS: dict[str, LanguageScorer] = {}


def language_of(text: Column, model: LanguageModel) -> Column:
    """struct(lang, score): the likeliest language and its probability among those learned.

    Texts that are NULL or have no letter are ``und`` with score 0.
    """
    key = xxhash.xxh64_hexdigest(model.table.tobytes())

    @F.pandas_udf("lang string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        if not model.languages:
            return pd.DataFrame({"lang": [UNDETERMINED] * len(texts), "score": 0.0})
        if key not in _SCORERS:
            _SCORERS.clear()
            _SCORERS[key] = LanguageScorer(model)
        found = chain.from_iterable(_SCORERS[key](texts[i:i + 500].tolist()) for i in range(0, len(texts), 500))
        return pd.DataFrame(list(found), columns=["lang", "score"])

    return identify(text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labels.

    Returns doc_id, held_out (the document's label was not learned from),
    lang_pred and score.
    """
    docs = read_documents(spark, data_dir)
    held_out = id_remainder("doc_id", 4) == 2
    model = train(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), language_of(F.col("text"), model).alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"))
