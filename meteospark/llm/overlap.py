"""Similarity thresholds as exact fractions, so rounding errors never drop a pair that is exactly at the threshold."""

from fractions import Fraction

import numpy as np


def as_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError(
            f"A similarity threshold lies above 0 and at most at 1, not at {threshold}."
        )
    return Fraction(threshold).limit_denominator(1_000_000)


def min_required_overlap(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the minimum overlap for each set size, ``ceil(size * threshold)``."""
    return -(-sizes * threshold.numerator // threshold.denominator)


def meets_jaccard_threshold(
    overlap: np.ndarray, summed_sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return whether two sets with the given overlap and summed sizes meet the Jaccard similarity ``threshold``."""
    return (
        overlap * (threshold.numerator + threshold.denominator)
        >= summed_sizes * threshold.numerator
    )
