"""Encode texts as token ids with a pretrained tokenizer."""

import os
import string
from dataclasses import dataclass
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from meteospark.errors import ConfigurationError
from meteospark.llm.arrays import from_binary, to_binary

ID_TYPE = "<u4"

# Texts are encoded in slices of this size; each distinct word is looked up once per slice.
ENCODING_BYTES = 3 << 20

_WORD_CACHE_SIZE = 1_000_000
_WORDS_PER_CALL = 200


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON definition and encoding options, serialized with each task.

    ``by_word`` is for lowercasing BPE tokenizers that drop whitespace, split letters from punctuation and use an
    end-of-word suffix. Each distinct word is then encoded once per task, which gives the same ids many times faster.
    With ``specials_as_text``, special tokens in the input are encoded as plain text and never produce their own ids.
    """

    definition: str
    by_word: bool = False
    specials_as_text: bool = False

    def encoder(self) -> "Encoder":
        return WordEncoder(self) if self.by_word else Encoder(self)


def read_vocabulary(
    file_name: str,
    directory: str | None = None,
    *,
    by_word: bool = False,
    specials_as_text: bool = False,
) -> Vocabulary:
    """Read a ``tokenizers`` JSON file from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ConfigurationError(
            "Name the folder of the tokenizer, or set TOKENIZER_DIR."
        )
    return Vocabulary(
        Path(directory, file_name).read_text(encoding="utf-8"),
        by_word,
        specials_as_text,
    )


class Encoder:
    """Encodes texts within one task. Tokenizer parallelism is off by default because a task has one core."""

    def __init__(self, vocabulary: Vocabulary):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = vocabulary.specials_as_text

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the offsets of the texts."""
        ids, offsets = self._encode_texts(texts.fill_null(""))
        pa.default_memory_pool().release_unused()
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return from_binary(self._one_by_one(texts.to_pylist()), ID_TYPE)

    def _one_by_one(self, texts: list[str]) -> pa.Array:
        return pa.array([self._ids(text).tobytes() for text in texts], pa.binary())

    def _ids(self, text: str) -> np.ndarray:
        [encoding] = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, ID_TYPE)


class WordEncoder(Encoder):
    """Encodes a text by concatenating the cached token ids of its words."""

    def __init__(self, vocabulary: Vocabulary):
        super().__init__(vocabulary)
        suffix = self._tokenizer.model.end_of_word_suffix
        self._ends_word = np.zeros(self._tokenizer.get_vocab_size(), bool)
        self._ends_word[
            [
                id_
                for token, id_ in self._tokenizer.get_vocab().items()
                if token.endswith(suffix)
            ]
        ] = True
        self._forget()

    def _forget(self) -> None:
        self._known, self._known_ids = pa.array([], pa.string()), pa.array(
            [], pa.binary()
        )

    def _encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = pc.ascii_split_whitespace(texts)
        dict_array = words.flatten().dictionary_encode()
        part_ids, part_offsets = from_binary(
            self._look_up(_split_trailing_punctuation(dict_array.dictionary)), ID_TYPE
        )
        ids, word_offsets = from_binary(
            to_binary(part_ids, part_offsets[::2]).take(dict_array.indices), ID_TYPE
        )
        return ids, word_offsets[words.offsets.to_numpy()]

    def _look_up(self, parts: pa.Array) -> pa.Array:
        if len(self._known) > _WORD_CACHE_SIZE:
            self._forget()
        num_cached = len(self._known)
        dict_array = pa.concat_arrays([self._known, parts]).dictionary_encode()
        self._known = dict_array.dictionary
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._encode_new(self._known[num_cached:])]
        )
        return self._known_ids.take(dict_array.indices[num_cached:])

    def _encode_new(self, parts: pa.Array) -> pa.Array:
        is_alpha = pc.utf8_is_alpha(parts).to_numpy(zero_copy_only=False)
        texts = parts.to_numpy(zero_copy_only=False)
        alpha_ids = [
            self._encode_plain(words)
            for words in batched(texts[is_alpha], _WORDS_PER_CALL)
        ]
        combined_ids = pa.concat_arrays(
            [self._one_by_one(texts[~is_alpha]), *alpha_ids]
        )
        return combined_ids.take(np.argsort(np.argsort(is_alpha, kind="stable")))

    def _encode_plain(self, words: tuple[str, ...]) -> pa.Array:
        """Encode alphabetic words as one text and split the ids at end-of-word tokens.

        Falls back to encoding each word separately if the number of end-of-word tokens differs from the word count.
        """
        ids = self._ids(" ".join(words))
        offsets = np.flatnonzero(np.concatenate([[True], self._ends_word[ids]]))
        return (
            to_binary(ids, offsets)
            if len(offsets) == len(words) + 1
            else self._one_by_one(list(words))
        )


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each word into lowercased letters and trailing punctuation: "Word," becomes "word" and ",".

    A word that does not match this pattern is returned unchanged, followed by "".
    """
    trimmed = pc.ascii_rtrim(words, string.punctuation)
    is_alpha = pc.utf8_is_alpha(trimmed)
    content, offsets = from_binary(
        pc.if_else(is_alpha, pc.ascii_lower(words), words), np.uint8
    )
    splits = (
        offsets[:-1]
        + pc.if_else(
            is_alpha, pc.binary_length(trimmed), pc.binary_length(words)
        ).to_numpy()
    )
    return to_binary(
        content, np.append(np.column_stack([offsets[:-1], splits]), offsets[-1])
    ).cast(pa.string())
