"""A trie of ordered sets for batched set similarity search."""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np

from meteospark.llm.arrays import sizes_to_offsets, offsets_to_segment_ids
from meteospark.llm.overlap import meets_jaccard_threshold


class Probes:
    """A batch of sorted probe sets over tokens 0 to ``universe - 1``. ``sizes`` includes elements that cannot match."""

    def __init__(self, sets: Sequence[np.ndarray], sizes: np.ndarray, universe: int):
        tokens = np.concatenate(sets)
        self._bounds = sizes_to_offsets([len(token_set) for token_set in sets])
        probe_indices = offsets_to_segment_ids(self._bounds)
        self._universe = universe
        self._places = probe_indices * universe + tokens
        self.sizes = sizes
        self.has_token = np.zeros((universe, len(sets)), bool)
        self.has_token[tokens, probe_indices] = True

    def remaining_after(self, token: int, probe_indices: np.ndarray) -> np.ndarray:
        return self._bounds[probe_indices + 1] - np.searchsorted(
            self._places, probe_indices * self._universe + token, "right"
        )


class PrefixTree:
    """A path-compressed trie. Sets are sorted, so each node is a contiguous range of sets with a common prefix."""

    def __init__(self, sets: Sequence[np.ndarray], sizes: np.ndarray):
        self._members = sorted(
            range(len(sets)), key=lambda i: sets[i].astype(">u8").tobytes()
        )
        self._sets = [sets[i] for i in self._members]
        self._sizes = sizes[self._members]
        self._lengths = np.array([len(token_set) for token_set in self._sets])
        self._shared = np.array(
            [
                _common_prefix_length(left, right)
                for left, right in pairwise(self._sets)
            ],
            np.int64,
        )

    def join(
        self, probes: Probes, threshold: Fraction, first_token_mask: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each matched set's index and the probes whose Jaccard similarity to it is at least ``threshold``.

        The overlap along an edge is computed once for all sets below it. A probe is pruned from a subtree when the
        remaining tokens on both sides cannot reach the overlap required by the subtree's smallest set. It is also
        pruned if ``first_token_mask`` is false for the first shared token.
        """
        all_probes = np.arange(len(probes.sizes))
        stack = [(0, len(self._sets), 0, all_probes, np.zeros_like(all_probes))]
        while stack:
            low, high, depth, active, overlap = stack.pop()
            prefix_lengths = self._shared[low : high - 1]
            end = prefix_lengths.min() if len(prefix_lengths) else self._lengths[low]
            edge = self._sets[low][depth:end]

            matches = probes.has_token[edge][:, active]
            no_prior_overlap, overlap = overlap == 0, overlap + matches.sum(axis=0)
            last_token = self._sets[low][end - 1] if end else -1
            max_remaining = np.minimum(
                probes.remaining_after(last_token, active),
                self._lengths[low:high].max() - end,
            )
            is_candidate = meets_jaccard_threshold(
                overlap + max_remaining,
                probes.sizes[active] + self._sizes[low:high].min(),
                threshold,
            )
            first_hits = np.flatnonzero(is_candidate & no_prior_overlap & (overlap > 0))
            if len(first_hits):
                is_candidate[first_hits] = first_token_mask[
                    edge[matches[:, first_hits].argmax(axis=0)]
                ]

            active, overlap = active[is_candidate], overlap[is_candidate]
            if len(active) and len(prefix_lengths):
                child_offsets = [
                    low,
                    *(low + 1 + np.flatnonzero(prefix_lengths == end)).tolist(),
                    high,
                ]
                stack.extend(
                    (child_low, child_high, end, active, overlap)
                    for child_low, child_high in pairwise(child_offsets)
                )
            elif len(active):
                yield self._members[low], active


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    return int(np.append(left[:length] != right[:length], True).argmax())
