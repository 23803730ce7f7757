"""Depth-limited suffix sorting using a most-significant-digit (MSD) radix sort."""

import numpy as np

from wardlight.llm.ragged import Ragged


def leading_bytes(data: np.ndarray) -> np.ndarray:
    """Read eight bytes at each position as a big-endian integer, preserving lexicographic order."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), ">u8", padded, strides=1).astype(np.uint64)


def sort_suffixes(data: np.ndarray, starts: np.ndarray, depth: int) -> Ragged:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes.

    Every suffix must be at least ``depth`` bytes long. Each result row is a group of suffixes with
    the same prefix, given as indices into ``starts``, and rows are in ascending order. Each pass
    splits every group by its next digit. Singleton groups are already in their final position and
    are skipped in later passes.
    """
    prefixes = leading_bytes(data)
    order = np.arange(len(starts))
    is_boundary = np.zeros(len(starts) + 1, bool)
    is_boundary[[0, -1]] = True
    active, sorted_depth = order.copy(), 0
    while len(active) and sorted_depth < depth:
        # Pack group id, digit and rank into one 64-bit key so a single sort splits all groups.
        group_ids = np.cumsum(is_boundary[active], dtype=np.uint64)
        rank_bits = len(active).bit_length()
        suffixes = order[active]
        digit_bytes = min(
            (64 - rank_bits - int(group_ids[-1]).bit_length()) // 8,
            depth - sorted_depth,
        )
        keys = group_ids << (8 * digit_bytes) | prefixes[sorted_depth:][
            starts[suffixes]
        ] >> (64 - 8 * digit_bytes)
        keys = keys << rank_bits | np.arange(len(active), dtype=np.uint64)
        keys.sort(kind="stable" if sorted_depth else "quicksort")
        order[active] = suffixes[keys.view(np.int64) & ((1 << rank_bits) - 1)]

        keys >>= rank_bits
        is_new_group = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        is_boundary[active] = is_new_group[:-1]
        active = active[~(is_new_group[:-1] & is_new_group[1:])]
        sorted_depth = sorted_depth + digit_bytes
    return Ragged(order, np.flatnonzero(is_boundary))
