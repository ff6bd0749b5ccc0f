"""Selection of packing patterns for training sequences, using only a histogram of piece lengths.

The method follows Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021):
enumerate patterns of a few lengths that fill a sequence exactly, fit their repeat counts by
non-negative least squares, round, and pack the remainder by best fit. Long sequences have far too many
patterns to enumerate, so the fit runs in rounds, each on patterns sampled from the remaining lengths.

Time and memory depend on the capacity of a sequence, not on the number of documents.
"""

import math
from bisect import bisect_left, insort
from collections import Counter

import numpy as np

PIECES_PER_PATTERN = 8
PATTERNS_PER_LENGTH = 4
ROUNDS = 6
SOLVER_ITERATIONS = 300

# (length, piece count) pairs, ordered by position within the sequence.
Pattern = tuple[tuple[int, int], ...]


def plan_patterns(histogram: np.ndarray) -> Counter[Pattern]:
    """Return the sequence count per pattern needed to pack exactly ``histogram[n]`` pieces of each length ``n``.

    The histogram's last index is the capacity. Each round yields a plan; the one with the fewest sequences is used.
    """
    rng = np.random.default_rng(0)
    lower_bound = -(-int(histogram @ np.arange(len(histogram))) // (len(histogram) - 1))
    remaining = histogram.copy()
    fitted = Counter()
    plans = []
    for _ in range(ROUNDS):
        patterns = sample_exact_patterns(remaining, rng)
        fitted += _round_and_allocate(
            patterns, fit_repeats(patterns, remaining), remaining
        )
        plans.append(fitted + best_fit_decreasing(remaining))
        if plans[-1].total() == lower_bound:
            break
    return min(plans, key=Counter.total)


def sample_exact_patterns(
    histogram: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample distinct, zero-padded rows of lengths that occur in the histogram and sum to the capacity.

    Every length seeds several patterns. Each is extended with lengths sampled by frequency, then completed
    with the length that fills its remaining capacity.
    """
    capacity = len(histogram) - 1
    cumulative = np.cumsum(histogram)

    def sample_lengths(max_lengths: np.ndarray) -> np.ndarray:
        lengths = np.searchsorted(
            cumulative, rng.random(len(max_lengths)) * cumulative[max_lengths], "right"
        )
        return np.where(lengths <= max_lengths, lengths, 0)

    seed_lengths = np.repeat(np.flatnonzero(histogram), PATTERNS_PER_LENGTH // 2)
    columns = [
        np.append(seed_lengths, sample_lengths(np.full(len(seed_lengths), capacity)))
    ]
    gaps = capacity - columns[0]
    for position in range(2, PIECES_PER_PATTERN + 1):
        should_fill = (histogram[gaps] > 0) & (
            (sample_lengths(np.full(len(gaps), capacity)) >= gaps)
            | (position == PIECES_PER_PATTERN)
        )
        columns.append(np.where(should_fill, gaps, sample_lengths(gaps)))
        gaps = gaps - columns[-1]
    return np.unique(np.sort(np.column_stack(columns)[gaps == 0], axis=1), axis=0)[
        :, ::-1
    ]


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit the patterns' repeat counts to the histogram by non-negative least squares.

    Errors are weighted by length, because long pieces are the hardest to pack later.
    The solver is accelerated projected gradient descent, with a safe step size for each pattern.
    """
    rows, cols = np.nonzero(patterns)
    lengths = patterns[rows, cols]
    weights = np.arange(len(histogram))

    def count_pieces(repeats: np.ndarray) -> np.ndarray:
        return np.bincount(lengths, repeats[rows], len(histogram))

    def gradient(residual: np.ndarray) -> np.ndarray:
        return np.bincount(rows, (weights * residual)[lengths], len(patterns))

    step_sizes = 1 / gradient(count_pieces(np.ones(len(patterns))))
    repeats = lookahead = np.zeros(len(patterns))
    for step in range(SOLVER_ITERATIONS):
        updated = np.maximum(
            0, lookahead - step_sizes * gradient(count_pieces(lookahead) - histogram)
        )
        repeats, lookahead = updated, updated + step / (step + 3) * (updated - repeats)
    return repeats


def _round_and_allocate(
    patterns: np.ndarray, repeats: np.ndarray, remaining: np.ndarray
) -> Counter[Pattern]:
    """Round the repeats and deduct the available pieces from ``remaining`` in place, longest patterns first."""
    allocated = Counter()
    for row in np.flatnonzero(repeats > 0.5)[::-1]:
        pattern = tuple(
            Counter(length for length in patterns[row].tolist() if length).items()
        )
        allocated[pattern] = min(
            round(repeats[row]),
            *(int(remaining[length]) // copies for length, copies in pattern)
        )
        for length, copies in pattern:
            remaining[length] -= copies * allocated[pattern]
    return allocated


def best_fit_decreasing(histogram: np.ndarray) -> Counter[Pattern]:
    """Pack pieces by best-fit decreasing, processing sequences with the same pattern as one group."""
    groups: list[tuple[int, Pattern, float]] = [(len(histogram) - 1, (), math.inf)]
    for length in np.flatnonzero(histogram)[::-1].tolist():
        n_pieces = int(histogram[length])
        while n_pieces:
            free_space, pattern, n_sequences = groups.pop(
                bisect_left(groups, (length,))
            )
            copies = min(free_space // length, n_pieces)
            n_filled = min(n_sequences, n_pieces // copies)
            insort(
                groups,
                (free_space - copies * length, (*pattern, (length, copies)), n_filled),
            )
            if n_sequences > n_filled:
                insort(groups, (free_space, pattern, n_sequences - n_filled))
            n_pieces -= n_filled * copies
    plan = Counter()
    for _, pattern, n_sequences in groups[:-1]:
        plan[pattern] += n_sequences
    return plan
