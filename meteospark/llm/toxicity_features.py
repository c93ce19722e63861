"""Dense feature extraction for the toxicity classifier."""

import string
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meteospark.llm.arrays import HashIndex
from meteospark.llm.words import SPLIT_DROP_PUNCTUATION, Words, concat_text_bytes

# Common abusive English terms, by category. Corpus-specific terms are learned from the labels.
ENGLISH_LEXICONS = {
    "insult": (
        "creep",
        "disgusting",
        "dumb",
        "fool",
        "freak",
        "idiot",
        "idiots",
        "imbecile",
        "jerk",
        "liar",
        "loser",
        "losers",
        "moron",
        "morons",
        "pathetic",
        "scum",
        "stupid",
        "ugly",
        "vermin",
        "worthless",
    ),
    "profanity": (
        "ass",
        "asshole",
        "bastard",
        "bitch",
        "bullshit",
        "crap",
        "damn",
        "fuck",
        "fucking",
        "shit",
    ),
    "threat": (
        "choke",
        "destroy",
        "hate",
        "hurt",
        "kill",
        "murder",
        "punch",
        "shoot",
        "stab",
        "strangle",
    ),
}

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = (
    "you",
    "your",
    "yours",
    "yourself",
    "u",
    "ur",
    "du",
    "dich",
    "dir",
    "dein",
    "euch",
    "tu",
    "toi",
    "vous",
    "tú",
    "usted",
    "ustedes",
)

# An abusive word counts as targeting the reader if a second-person pronoun occurs within this many words.
PROXIMITY_WINDOW_WORDS = 5

# Obfuscation (leetspeak) characters used inside words, and the letters they replace. An asterisk can mask any letter.
_DISGUISES, _MEANINGS = "013457@$!*", "oieastasiu"
_DEOBFUSCATION_TABLE = np.frombuffer(
    bytes.maketrans(_DISGUISES.encode(), _MEANINGS.encode()), np.uint8
)

# A learned term is a whole word, or a prefix of one of these lengths so that it covers inflected forms.
_STEM_BYTES = (4, 6)

_LETTER, _CAPITAL, _PUNCTUATION, _EMPHASIS, _DISGUISE = (1 << bit for bit in range(5))
_CHARS_BY_FLAG = {
    _LETTER: string.ascii_letters + "".join(map(chr, range(128, 256))),
    _CAPITAL: string.ascii_uppercase,
    _PUNCTUATION: string.punctuation,
    _EMPHASIS: "!?",
    _DISGUISE: _DISGUISES,
}
_BYTE_FLAGS = bytes(
    sum(flag for flag, chars in _CHARS_BY_FLAG.items() if chr(byte) in chars)
    for byte in range(256)
)


def _classify_bytes(content: np.ndarray) -> np.ndarray:
    return np.frombuffer(content.tobytes().translate(_BYTE_FLAGS), np.uint8)


def _count_per_segment(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(positions, offsets))


def normalize_words(texts: pa.Array) -> tuple[Words, np.ndarray]:
    """Return the lowercased, deobfuscated words and the number of characters replaced in each text."""
    content, offsets = concat_text_bytes(pc.utf8_lower(texts))
    flags = _classify_bytes(content)
    candidates = np.flatnonzero(flags & _DISGUISE != 0)
    obfuscated = candidates[
        flags[candidates - 1] & flags[candidates + 1] & _LETTER != 0
    ]
    normalized = content.copy()
    normalized[obfuscated] = _DEOBFUSCATION_TABLE[content[obfuscated]]
    return Words.split_bytes(
        normalized, offsets, SPLIT_DROP_PUNCTUATION
    ), _count_per_segment(offsets, obfuscated)


def term_hashes(words: Words) -> list[np.ndarray]:
    """Return one array of per-word hashes for each term type: whole words, then each prefix length."""
    return [
        words.hashes,
        *(words.stems(size) + np.uint64(size) for size in _STEM_BYTES),
    ]


@dataclass(frozen=True)
class LearnedLexicon:
    """Sorted term hashes and their toxicity weights."""

    terms: np.ndarray
    weights: np.ndarray


class FeatureExtractor:
    def __init__(
        self, lexicons: Mapping[str, Sequence[str]], learned_lexicon: LearnedLexicon
    ):
        self._lexicons = {
            name: self._index(entries) for name, entries in lexicons.items()
        }
        self._second_person = self._index(SECOND_PERSON)
        self._learned = HashIndex(learned_lexicon.terms)
        self._learned_weights = learned_lexicon.weights

    def matrix(self, texts: pa.Array) -> pa.Array:
        """Return the values of ``features`` as one list per text."""
        values = np.column_stack(list(self.features(texts).values())).astype(np.float64)
        return pa.FixedSizeListArray.from_arrays(values.ravel(), values.shape[1]).cast(
            pa.list_(pa.float64())
        )

    def features(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Compute the features of each full text, keyed by name. All are 0 for a null or empty text."""
        words, obfuscation_counts = normalize_words(texts)
        hits = {
            name: index.find(words.hashes)[0] for name, index in self._lexicons.items()
        }
        weights = self._word_weights(words)
        hits["learned"] = learned_hits = np.flatnonzero(weights > 0)
        abusive_hits = np.unique(np.concatenate(list(hits.values())))
        hits["second_person"] = self._second_person.find(words.hashes)[0]
        hits["aimed"] = self._near(abusive_hits, hits["second_person"], words)

        word_counts = np.maximum(words.counts, 1)
        hit_counts = {
            name: _count_per_segment(words.bounds, positions)
            for name, positions in hits.items()
        }
        max_weights = np.zeros(len(texts))
        np.maximum.at(max_weights, words.owners[learned_hits], weights[learned_hits])
        return {
            **{f"{name}_count": count for name, count in hit_counts.items()},
            **{
                f"{name}_density": count / word_counts
                for name, count in hit_counts.items()
            },
            "learned_strongest": max_weights,
            "learned_weight": np.bincount(
                words.owners[learned_hits], weights[learned_hits], len(texts)
            ),
            "log_words": np.log1p(words.counts),
            "disguise_rate": obfuscation_counts / word_counts,
            **self._character_rates(texts),
        }

    def _word_weights(self, words: Words) -> np.ndarray:
        weights = np.zeros(len(words.starts))
        for terms in term_hashes(words):
            word_indices, term_indices = self._learned.find(terms)
            weights[word_indices] = np.maximum(
                weights[word_indices], self._learned_weights[term_indices]
            )
        return weights

    @staticmethod
    def _index(entries: Sequence[str]) -> HashIndex:
        return HashIndex(
            np.unique(normalize_words(pa.array(entries, pa.string()))[0].hashes)
        )

    @staticmethod
    def _near(
        positions: np.ndarray, other_positions: np.ndarray, words: Words
    ) -> np.ndarray:
        text_ids = words.owners[positions]
        window_start = np.maximum(
            positions - PROXIMITY_WINDOW_WORDS, words.bounds[text_ids]
        )
        window_end = np.minimum(
            positions + PROXIMITY_WINDOW_WORDS + 1, words.bounds[text_ids + 1]
        )
        return positions[
            np.searchsorted(other_positions, window_start)
            < np.searchsorted(other_positions, window_end)
        ]

    @staticmethod
    def _character_rates(texts: pa.Array) -> dict[str, np.ndarray]:
        content, offsets = concat_text_bytes(texts)
        flags = _classify_bytes(content)
        is_repeat = content[1:] == content[:-1]
        masks = {
            "capital_rate": flags & _CAPITAL != 0,
            "punctuation_rate": flags & _PUNCTUATION != 0,
            "emphasis_rate": flags & _EMPHASIS != 0,
            "stretch_rate": is_repeat[1:]
            & is_repeat[:-1]
            & (flags[:-2] & _LETTER != 0),
        }
        return {
            name: _count_per_segment(offsets, np.flatnonzero(mask)) / np.diff(offsets)
            for name, mask in masks.items()
        }
