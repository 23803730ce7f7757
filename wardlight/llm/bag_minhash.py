"""Word-shingle bags (multisets) and their BagMinHash signatures (Ertl, KDD 2018).

Each shingle seeds a Poisson process over (weight, time) that is identical across documents. A bag
accepts the points whose weight is at most the shingle's count, and each signature register stores
the earliest accepted point assigned to it. Two bags match in a register if and only if the earliest
point of their union is in their intersection, so the collision probability equals their weighted
Jaccard similarity.
"""

import numpy as np

from wardlight.llm.ragged import GOLDEN_GAMMA, Ragged, concat_ranges, run_offsets, mix64
from wardlight.llm.texts import split_words

# Arrival times are integer ticks so that their sums are reproducible across machines.
_TICKS_PER_UNIT_TIME = float(1 << 40)
_MAX_ARRIVAL_TIME = np.iinfo(np.int64).max


def build_shingle_bags(texts: Ragged, shingle_size: int) -> tuple[Ragged, np.ndarray]:
    """Return the distinct shingle hashes of each text and their occurrence counts.

    A text with fewer than ``shingle_size`` words, including an empty one, yields a single shingle.
    """
    words, vocabulary = split_words(texts)
    # Zero-pad each text so that shingles never cross a text boundary.
    text_starts = words.offsets[:-1] + shingle_size * np.arange(len(texts))
    padded = np.zeros(len(words.values) + shingle_size * (len(texts) + 1), np.uint64)
    padded[concat_ranges(text_starts, words.lengths)] = vocabulary.hashes()[
        words.values
    ]
    hashes = np.zeros(len(padded) - shingle_size, np.uint64)
    for offset in range(shingle_size):
        hashes = hashes * GOLDEN_GAMMA + padded[offset : offset - shingle_size]

    n_shingles = np.maximum(words.lengths - shingle_size + 1, 1)
    shingles = Ragged.of_lengths(
        mix64(hashes[concat_ranges(text_starts, n_shingles)]), n_shingles
    )
    for row in shingles:
        row.sort()
    run_bounds = run_offsets(shingles.values + shingles.owners().view(np.uint64))
    bags = Ragged(
        shingles.values[run_bounds[:-1]], np.searchsorted(run_bounds, shingles.offsets)
    )
    return bags, np.diff(run_bounds)


def bags_to_sets(bags: Ragged, counts: np.ndarray) -> Ragged:
    """Expand bags into sets with one element per occurrence, preserving intersection sizes."""
    elements = np.repeat(bags.values, counts) + concat_ranges(0, counts).view(np.uint64)
    return Ragged.of_lengths(elements.view(np.int64), bags.holding(counts).sums())


def compute_minhash_signatures(
    bags: Ragged, counts: np.ndarray, n_registers: int
) -> np.ndarray:
    """Return one signature per bag, as a row of ``n_registers`` minimum arrival times.

    The weight axis is split into levels (0, 1], (1, 2], (2, 4], (4, 8] and so on, each a Poisson
    process whose rate is the level's width. Within a level, random bisection assigns each point an
    integer weight, so a count of n needs log n processes instead of n. All processes advance in
    lockstep, and each stops once its time exceeds every register of its bag, usually after the
    first point.
    """
    n_levels = np.frexp(counts - 1)[1] + 1
    shingle_idx = np.repeat(np.arange(len(counts)), n_levels)
    level = concat_ranges(0, n_levels)
    lower_bound = (1 << level) >> 1
    bag_idx, width, cutoff = (
        bags.owners()[shingle_idx],
        np.maximum(lower_bound, 1),
        counts[shingle_idx] - lower_bound,
    )
    seed = mix64(bags.values[shingle_idx] + level.view(np.uint64))
    last_time = np.zeros(len(seed), np.int64)
    min_times = np.full(len(bags) * n_registers, _MAX_ARRIVAL_TIME)

    n_drawn = 0
    while len(seed):
        steps = np.arange(n_drawn, n_drawn + min(n_drawn // 2 + 1, 32), dtype=np.uint64)
        bits = mix64(seed + (steps * GOLDEN_GAMMA)[:, None])
        intervals = np.log(((bits >> 11) + 0.5) / 2**53) * (
            -_TICKS_PER_UNIT_TIME / width
        )
        times = last_time + np.cumsum(intervals.astype(np.int64), axis=0)
        bits = mix64(bits)
        register_idx = ((bits >> 32) * n_registers >> 32).view(np.int64)
        is_accepted = (bits.view(np.int64) & (width - 1)) < cutoff
        flat_idx = (bag_idx * n_registers + register_idx).ravel()
        np.minimum.at(
            min_times, flat_idx, np.where(is_accepted, times, _MAX_ARRIVAL_TIME).ravel()
        )

        active = np.flatnonzero(
            times[-1] < min_times.reshape(-1, n_registers).max(axis=1)[bag_idx]
        )
        seed, last_time, bag_idx, width, cutoff = (
            a[active] for a in (seed, times[-1], bag_idx, width, cutoff)
        )
        n_drawn += len(steps)
    return min_times.reshape(-1, n_registers)


def compute_lsh_band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each signature band to an LSH key. Keys from different bands collide only by chance."""
    salted = signatures.view(np.uint64) ^ mix64(
        np.arange(signatures.shape[1], dtype=np.uint64)
    )
    return (
        mix64(salted).reshape(len(signatures), n_bands, -1).sum(axis=2).view(np.int64)
    )
