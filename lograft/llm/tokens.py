"""Subword ids of texts, encoded word by word with a cache.

Public tokenizers that split at spaces encode a text as its space-separated
parts in turn.  Most words recur, so their ids are looked up and only new
words go through the ``tokenizers`` library.
"""

from __future__ import annotations

import os
import unicodedata
from array import array

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Python workers keep these words from task to task; they take about 50 MB.
CACHED_WORDS = 300_000
MARKS = (".", ",")
# Letters of European scripts. The capital sigma is left out: its small form depends on its place.
LETTERS = "".join(c for c in map(chr, range(0x500)) if c.isalpha() and c.lower().isalpha() and c != "Σ")
# Byte-level tokenizers write these bytes as other characters, to have a visible one for each.
BYTE_CHARS = {128 + i: 290 + i for i in range(33)} | {173: 323}


def as_bytes(word: str) -> str:
    """A word without marks, digits or white space as byte-level tokenizers write it."""
    return word.encode().decode("latin-1").translate(BYTE_CHARS)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the TOKENIZER_DIR variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordIds(dict):
    """Words to their subword ids, packed as ``dtype`` (2 or 4 bytes, unsigned).

    A word is encoded when first looked up.  At ``limit`` words all are
    forgotten; the common ones soon come back.  The tokenizer must drop white
    space and split letters from other characters.
    """

    def __init__(self, tokenizer_json: str, dtype: str, limit: int = CACHED_WORDS):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer, self.limit = Tokenizer.from_str(tokenizer_json), limit
        self.code = {2: "H", 4: "I"}[np.dtype(dtype).itemsize]
        self.lowers = self.tokenizer.normalizer.normalize_str("A") == "a"
        small = unicodedata.normalize("NFC", LETTERS).lower()
        pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(small) if self.tokenizer.pre_tokenizer else []
        self.accents = self.tokenizer.normalizer.normalize_str(LETTERS) == small and [p for p, _ in pieces] == [as_bytes(small)]
        self.marks = {m: self.encode(m) for m in MARKS}

    def letters(self, word: str) -> str | None:
        """A word of letters only, as the tokenizer's model reads it; None if the tokenizer has to normalise or split it."""
        if word.isascii():
            return (word.lower() if self.lowers else word) if word.isalpha() else None
        if self.accents and "Σ" not in word:
            small = unicodedata.normalize("NFC", word).lower()
            if small.isalpha() and max(small) < "\u0500":
                return as_bytes(small)
        return None

    def encode(self, word: str) -> bytes:
        letters = self.letters(word)
        if letters is not None:
            ids = [t.id for t in self.tokenizer.model.tokenize(letters)]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return array(self.code, ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        # Letters never share a piece with the mark after them, so "word," is "word" and ",".
        if word[-1:] in self.marks and self.letters(word[:-1]) is not None:
            ids = self[word[:-1]] + self.marks[word[-1]]
        else:
            ids = self.encode(word)
        self[word] = ids
        return ids


_ENCODERS: dict[tuple[int, str], WordIds] = {}


def shared_encoder(tokenizer_json: str, dtype: str = "<u4") -> WordIds:
    """The encoder of this worker process, kept from task to task."""
    key = (hash(tokenizer_json), dtype)
    if key not in _ENCODERS:
        _ENCODERS[key] = WordIds(tokenizer_json, dtype)
    return _ENCODERS[key]


def space_parts(text: str | None) -> list[str]:
    """The parts of a text between spaces and line feeds; none for NULL."""
    return text.replace("\n", " ").split(" ") if text else []


def token_count(text: Column, tokenizer_path: str) -> Column:
    """Number of subword ids of each text; 0 for NULL."""
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer_json = f.read()

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        ids = shared_encoder(tokenizer_json).__getitem__
        return pd.Series([sum(map(len, map(ids, space_parts(t)))) // 4 for t in texts], dtype="int64")

    return count(text)
