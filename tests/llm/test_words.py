from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from meteospark.llm.arrays import text_slices
from meteospark.llm.queries import TOKENIZER_FILE
from meteospark.llm.tokens import read_vocabulary
from meteospark.llm.words import Words
from tests.llm.corpora import shingles, tokenize_words

WORD_PARTS = ["a", "é", "\x00", " ", "\n", "\x1c", " ", "seven77", "x" * 16]
TOKEN_PARTS = [
    " ",
    "\t",
    " ",
    " ",
    "\x1f",
    "a",
    "The",
    "J",
    "̌",
    "é",
    "İ",
    "Σ",
    "ß",
    "'s",
    "'",
    ".",
    ",!",
    "—",
    "7",
    "😀",
    "한",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "</w>",
    "<",
    "̸",
]


def texts_strategy(parts: list[str]) -> st.SearchStrategy:
    return st.lists(
        st.none() | st.lists(st.sampled_from(parts), max_size=25).map("".join),
        min_size=1,
        max_size=6,
    )


@settings(deadline=None, database=None)
@given(texts_strategy(WORD_PARTS), st.integers(1, 4))
def test_word_and_shingle_hashes_are_consistent_and_collision_free(texts, shingle_size):
    words = Words.split(pa.array(["left out", *texts], pa.string())[1:])
    tokenized_texts = [tokenize_words(text or "") for text in texts]
    expected_words = [word for text_words in tokenized_texts for word in text_words]
    assert [
        words.data[start:end].decode() for start, end in zip(words.starts, words.ends)
    ] == expected_words
    assert (
        len(set(zip(expected_words, words.hashes)))
        == len(set(expected_words))
        == len(set(words.hashes))
    )

    hashes, offsets = words.shingle_sets(shingle_size)
    actual = [set(hashes[start:end]) for start, end in pairwise(offsets)]
    expected = [shingles(w, shingle_size) for w in tokenized_texts]
    assert np.diff(offsets).tolist() == list(map(len, expected))
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_text_slices_cover_all_rows_without_splitting_texts():
    texts = pa.array(["a" * 4, None, "b" * 30, "c", "d" * 12, ""])
    assert [
        (row_slice.start, row_slice.stop) for row_slice in text_slices(texts, 10)
    ] == [(0, 3), (3, 5), (5, 6)]
    assert list(text_slices(texts[:0])) == []


@pytest.mark.parametrize(
    ("by_word", "specials_as_text"), [(True, False), (True, True), (False, False)]
)
def test_encoders_match_reference_tokenizer(by_word, specials_as_text):
    vocabulary = read_vocabulary(
        TOKENIZER_FILE, by_word=by_word, specials_as_text=specials_as_text
    )
    encoder = vocabulary.encoder()
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    tokenizer.encode_special_tokens = specials_as_text

    @settings(deadline=None, database=None, max_examples=200)
    @given(texts_strategy(TOKEN_PARTS) | st.lists(st.text(), min_size=1, max_size=4))
    def assert_token_ids_match(texts):
        token_ids, offsets = encoder.encode(
            pa.array(["left out", *texts], pa.string())[1:], end_id=0
        )
        expected = [
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
            for text in texts
        ]
        assert [
            token_ids[start:end].tolist() for start, end in pairwise(offsets)
        ] == expected

    assert_token_ids_match()
