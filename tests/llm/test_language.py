"""Language scores against a sum over all segmentations, on a small made-up vocabulary."""

from functools import lru_cache

import numpy as np
import pytest

from lograft.llm.language import WORD_START, LanguageModel, Lattice


@pytest.mark.parametrize("word", ["ab", "abcab" * 12, "x" * 23, "abcabcabcabcabcabcabcab", "zz" + "abc" * 40])
def test_words_of_any_length_sum_over_all_segmentations(word):
    pieces = [WORD_START, WORD_START + "a", "a", "b", "c", "ab", "bc", "abc", "cabcab", "abc" * 10]
    table = np.random.default_rng(1).uniform(0.01, 0.2, (len(pieces) + 1, 2))
    marked = WORD_START + word

    @lru_cache(None)
    def ahead(end, language):
        if not end:
            return 1.0
        total = 0.0
        for start in range(end):
            piece = marked[start:end]
            if piece in pieces or end - start == 1:
                row = pieces.index(piece) if piece in pieces else len(pieces)
                total += ahead(start, language) * table[row, language]
        return total

    got = LanguageModel(["a", "b"], pieces, table).word_scores(Lattice(pieces), ["a", word, "b"])[1]
    assert np.allclose(got, [np.log(ahead(len(marked), k)) for k in (0, 1)])
