"""Histogram-based planning for sequence packing, following Krell et al. (2021).

A *pattern* is a combination of lengths packed into one sequence. Candidate patterns fill a sequence
exactly with a few pieces, and non-negative least squares finds the repeat counts that best match
the histogram. The counts are rounded and the residual is refitted; any pieces still remaining are
packed with best-fit decreasing. The cost scales with the capacity, not the number of documents.
"""

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np

MAX_PIECES = 6

# The number of partial patterns sampled per fit, the number of fits, and the steps per fit.
_PATTERN_SEEDS = 8192
_FITS, _STEPS = 4, 100


class Pattern(NamedTuple):
    """A sequence layout used ``repeats`` times. ``runs`` holds its (length, piece count) pairs."""

    runs: tuple[tuple[int, int], ...]
    repeats: int


def plan_patterns(histogram: np.ndarray, max_pieces: int = MAX_PIECES) -> list[Pattern]:
    """Return patterns that pack exactly ``histogram[n]`` pieces of each length n up to capacity."""
    remaining = histogram.copy()
    plan = []
    rng = np.random.default_rng(0)
    for _ in range(_FITS):
        patterns = sample_full_patterns(remaining, max_pieces, rng)
        if not len(patterns):
            break
        rounded, remaining = _round_repeats(
            patterns, fit_repeats(patterns, remaining), remaining
        )
        plan += rounded
    return plan + best_fit_decreasing(remaining)


def sample_full_patterns(
    histogram: np.ndarray, max_pieces: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample distinct, zero-padded rows of observed lengths that sum to the capacity.

    There are too many to enumerate. Instead, each length seeds several partial patterns, which are
    extended with lengths sampled by frequency. A row is emitted whenever one more piece fills it.
    """
    capacity = len(histogram) - 1
    cdf = np.cumsum(histogram)
    lengths = np.flatnonzero(histogram)
    partial = np.zeros(
        (max(_PATTERN_SEEDS, len(lengths)) if len(lengths) else 0, max_pieces), int
    )
    partial[:, 0] = np.resize(lengths, len(partial))
    complete = [partial[partial[:, 0] == capacity]]
    for i in range(1, max_pieces):
        partial = partial[cdf[capacity - partial.sum(axis=1)] > 0]
        partial[:, i] = free_space = capacity - partial.sum(axis=1)
        complete.append(partial[histogram[free_space] > 0])
        partial[:, i] = np.searchsorted(
            cdf, rng.integers(cdf[free_space]), side="right"
        )
    return np.unique(np.sort(np.concatenate(complete), axis=1), axis=0)


def fit_repeats(
    patterns: np.ndarray, histogram: np.ndarray, n_steps: int = _STEPS
) -> np.ndarray:
    """Fit repeats to the histogram by non-negative least squares, weighted by inverse count.

    Uses the multiplicative updates of Daube-Witherspoon and Muehllehner (1986).
    """
    pattern_idx = np.nonzero(patterns)[0]
    lengths = patterns[patterns > 0]
    n_pieces = np.bincount(pattern_idx)
    repeats = np.ones(len(patterns))
    for _ in range(n_steps):
        usage = np.bincount(lengths, repeats[pattern_idx], len(histogram)) / np.maximum(
            histogram, 1
        )
        repeats *= n_pieces / np.bincount(pattern_idx, usage[lengths])
    return repeats


def best_fit_decreasing(histogram: np.ndarray) -> list[Pattern]:
    """Pack pieces longest first into the fullest sequence they fit, batching equal lengths."""
    capacity = len(histogram) - 1
    bins = [(capacity, Pattern((), int(histogram.sum())))]
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            free_space, (runs, repeats) = bins.pop(bisect_left(bins, (length,)))
            count = min(free_space // length, remaining)
            n_filled = min(repeats, remaining // count)
            insort(
                bins,
                (
                    free_space - count * length,
                    Pattern((*runs, (length, count)), n_filled),
                ),
            )
            if n_filled < repeats:
                insort(bins, (free_space, Pattern(runs, repeats - n_filled)))
            remaining -= count * n_filled
    return [pattern for _, pattern in bins if pattern.runs]


def _round_repeats(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> tuple[list[Pattern], np.ndarray]:
    """Round repeats, capped by the available pieces, and return the plan and residual histogram.

    Rounding error carries over to the next pattern, so that small repeats do not all round to zero.
    """
    order = np.argsort(-repeats, kind="stable")
    rounded = np.diff(np.round(np.cumsum(repeats[order])), prepend=0).astype(int)
    remaining, plan = histogram.tolist(), []
    for lengths, target in zip(
        patterns[order][rounded > 0].tolist(), rounded[rounded > 0].tolist()
    ):
        runs = tuple(Counter(filter(None, reversed(lengths))).items())
        if n_repeats := min(
            target, *(remaining[length] // count for length, count in runs)
        ):
            plan.append(Pattern(runs, n_repeats))
            for length, count in runs:
                remaining[length] -= n_repeats * count
    return plan, np.array(remaining)
