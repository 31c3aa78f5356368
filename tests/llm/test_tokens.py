"""Token files and counts against encoding whole texts."""

import zlib

import numpy as np
import pytest

from lograft.llm.arrow_sequences import read_documents_back, write_sequences
from lograft.llm.tokens import WordIds, space_parts, tokenizer_file
from lograft.session import work_dir

# Made up for the test: odd spacing, marks, scripts and strings that look like special tokens.
TEXTS = ["The quick, brown fox. Jumps!", "", None, "a\n\n b\t c  d ", "Straße İstanbul ΣΑΣ naïve 数据 été ,.",
         "don't stop... 3,5 (x), foo.bar <|endoftext|> x", "Ünïcode, words. " * 300, "  　x\x1cy", "I'll we're ''s GELDİ. İ, été.", "١٢٣ a1b2"]


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))


def test_words_give_the_ids_of_whole_texts(tokenizer):
    encoder = WordIds(tokenizer.to_str(), "<u4")
    for text in TEXTS:
        parts = space_parts(text)
        found = np.frombuffer(b"".join(map(encoder.__getitem__, parts)), "<u4").tolist()
        assert found == tokenizer.encode(text or "", add_special_tokens=False).ids, text


def test_letters_of_all_european_scripts(tokenizer):
    encoder = WordIds(tokenizer.to_str(), "<u4")
    for letter in filter(str.isalpha, map(chr, range(0x80, 0x600))):
        for word in (letter, f"a{letter}e", f"{letter}{letter}.", f"e\u0301{letter},"):
            assert np.frombuffer(encoder[word], "<u4").tolist() == tokenizer.encode(word, add_special_tokens=False).ids, word


def test_files_give_documents_back(spark, tokenizer):
    rows = [(i * 3 % 31, t) for i, t in enumerate(TEXTS)] + [(None, "no id"), (3, TEXTS[0])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    path = tokenizer_file("word_bpe_49k.json")
    got = read_documents_back(write_sequences(docs, work_dir(spark, "test"), path, length=8)).collect()
    expected, start = [], 0
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, got), key=lambda r: r[1]) == expected


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    files = write_sequences(docs, work_dir(spark, "test"), tokenizer_file("word_bpe_49k.json"))
    assert read_documents_back(files).count() == 0
