"""Build a sequence packing plan from a length histogram.

A *pattern* lists the piece lengths in one sequence. Repeat counts for patterns of up to three
lengths that fill a sequence exactly are fitted to the histogram by non-negative least squares, then
rounded (Krell et al., "Efficient sequence packing without cross-contamination", 2021). Remaining
pieces are packed by best fit. The cost depends on the capacity, not on the number of documents.
"""

from __future__ import annotations

from collections import Counter

import numpy as np

PackingPlan = Counter[tuple[int, ...]]

_PRICING_PASSES = 8
_GRADIENT_STEPS = 80


def _select_candidate_patterns(
    residual: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Scan all exact-fit patterns and select one that reduces the error for each longest length.

    Patterns are zero-padded triples in descending order. Gains are randomly weighted so that the
    candidates do not all target the length with the largest ``residual``.
    """
    capacity, candidates = len(residual) - 1, []
    for first_length in np.flatnonzero(np.isfinite(residual)).tolist():
        free_space = capacity - first_length
        second_lengths = np.arange(
            (free_space + 1) // 2, min(first_length, free_space) + 1
        )
        gains = (
            residual[first_length]
            + residual[second_lengths]
            + residual[free_space - second_lengths]
        )
        if len(gains) and gains.max() > 0:
            second_length = second_lengths[
                np.argmax(gains * rng.uniform(0.01, 1, len(gains)))
            ]
            candidates.append((first_length, second_length, free_space - second_length))
    return np.array(candidates, np.int64).reshape(-1, 3)


def _count_length_usage(
    patterns: np.ndarray, repeats: np.ndarray, n_bins: int
) -> np.ndarray:
    usage = np.bincount(patterns.ravel(), np.repeat(repeats, 3), n_bins)
    usage[0] = 0
    return usage


def _refine_repeat_counts(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> np.ndarray:
    """Refine ``repeats`` by accelerated projected gradient descent, keeping them non-negative."""
    n_bins = len(histogram)
    curvature = _count_length_usage(patterns, np.ones(len(patterns)), n_bins)[
        patterns.T
    ].sum(axis=0)
    lookahead = repeats
    for step in range(_GRADIENT_STEPS):
        excess = _count_length_usage(patterns, lookahead, n_bins) - histogram
        prev_repeats = repeats
        repeats = np.maximum(lookahead - excess[patterns.T].sum(axis=0) / curvature, 0)
        lookahead = repeats + step / (step + 3) * (repeats - prev_repeats)
    return repeats


def fit_patterns(histogram: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return exact-fit patterns and the fractional repeat counts that best match the histogram.

    Uses column generation to store only active patterns: each pass adds candidates with a
    favourable gradient and drops patterns whose count has reached zero.
    """
    rng = np.random.default_rng(0)
    is_usable = histogram > 0
    is_usable[0] = True
    patterns = np.empty((0, 3), np.int64)
    repeats = np.empty(0)
    for _ in range(_PRICING_PASSES):
        residual = np.where(
            is_usable,
            histogram - _count_length_usage(patterns, repeats, len(histogram)),
            -np.inf,
        )
        candidates = _select_candidate_patterns(residual, rng)
        patterns = np.concatenate([patterns, candidates])
        repeats = _refine_repeat_counts(
            patterns, np.pad(repeats, (0, len(candidates))), histogram
        )
        patterns = patterns[repeats > 0]
        repeats = repeats[repeats > 0]
    return patterns, repeats


def _best_fit(remaining: np.ndarray, free_space: int) -> list[int]:
    """Select the ``remaining`` lengths that best fill ``free_space``, preferring few long ones."""
    if remaining[free_space]:
        return [free_space]
    lengths = np.flatnonzero(remaining[:free_space])[::-1]
    pair_lengths = lengths[
        remaining[free_space - lengths] > (2 * lengths == free_space)
    ]
    if len(pair_lengths):
        median_length = int(pair_lengths[len(pair_lengths) // 2])
        return [free_space - median_length, median_length]

    # Bitset subset sum: bit n is set if some subset of the candidates so far adds up to n.
    candidates = []
    subset_sums = [1]
    capacity_mask = (2 << free_space) - 1
    for length in np.repeat(
        lengths, np.minimum(remaining[lengths], free_space // lengths)
    ).tolist():
        candidates.append(length)
        subset_sums.append(
            (subset_sums[-1] | subset_sums[-1] << length) & capacity_mask
        )
        if subset_sums[-1] >> free_space:
            break
    total = subset_sums.pop().bit_length() - 1
    selected = []
    for length, prev_sums in zip(reversed(candidates), reversed(subset_sums)):
        if not prev_sums >> total & 1:
            selected.append(length)
            total -= length
    return selected


def plan_sequences(histogram: np.ndarray) -> PackingPlan:
    """Return a repeat count for each pattern so that every piece is placed exactly once.

    ``histogram[n]`` is the number of pieces of length n, from 0 (always empty) up to the capacity.
    """
    capacity = len(histogram) - 1
    remaining = histogram.copy()
    plan = Counter()

    def add_pattern(lengths: list[int], max_repeats: int) -> None:
        length_counts = Counter(length for length in lengths if length)
        repeats = min(
            max_repeats,
            *[int(remaining[length]) // n for length, n in length_counts.items()],
        )
        if repeats:
            plan[tuple(sorted(length_counts.elements(), reverse=True))] += repeats
            for length, n in length_counts.items():
                remaining[length] -= n * repeats

    patterns, repeats = fit_patterns(histogram)
    for pattern_idx in np.argsort(-repeats, kind="stable"):
        add_pattern(patterns[pattern_idx].tolist(), round(repeats[pattern_idx]))

    for longest in range(capacity, 0, -1):
        while remaining[longest]:
            available = remaining.copy()
            available[longest] -= 1
            add_pattern(
                [longest, *_best_fit(available, capacity - longest)],
                int(remaining[longest]),
            )
    return plan
