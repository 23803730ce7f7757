"""Align two word sequences using the patience diff algorithm."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence

IndexPairs = list[tuple[int, int]]


def align(text: Sequence[Hashable], template: Sequence[Hashable]) -> IndexPairs:
    """Return the index pairs of matching words, in ascending order in both sequences.

    Words that occur exactly once in each sequence are anchors, and their longest increasing
    subsequence is matched. The gaps between anchors are aligned the same way, since more words are
    unique within a gap.
    """
    pairs = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        text_lo, text_hi, template_lo, template_hi = gaps.pop()
        anchors = [
            (text_lo + i, template_lo + j)
            for i, j in _find_anchors(
                text[text_lo:text_hi], template[template_lo:template_hi]
            )
        ]
        pairs += anchors
        boundaries = (
            [(text_lo - 1, template_lo - 1), *anchors, (text_hi, template_hi)]
            if anchors
            else []
        )
        for (i, j), (next_i, next_j) in zip(boundaries, boundaries[1:]):
            if i + 1 < next_i and j + 1 < next_j:
                gaps.append((i + 1, next_i, j + 1, next_j))
    return sorted(pairs)


def _find_anchors(text: Sequence[Hashable], template: Sequence[Hashable]) -> IndexPairs:
    """Match unique words in a consistent order, falling back to an equal first or last word."""
    text_counts = Counter(text)
    template_counts = Counter(template)
    template_index = {
        word: j
        for j, word in enumerate(template)
        if template_counts[word] == text_counts[word] == 1
    }
    unique_pairs = [
        (i, template_index[word])
        for i, word in enumerate(text)
        if word in template_index
    ]
    endpoints = (
        [(0, 0), (len(text) - 1, len(template) - 1)] if text and template else []
    )
    return (
        longest_increasing_subsequence(unique_pairs)
        or [(i, j) for i, j in endpoints if text[i] == template[j]][:1]
    )


def longest_increasing_subsequence(pairs: IndexPairs) -> IndexPairs:
    """Return the longest subsequence with increasing second elements, using patience sorting."""
    pile_tops, piles = [], []
    for pair in pairs:
        pile_index = bisect_left(pile_tops, pair[1])
        pile_tops[pile_index : pile_index + 1] = [pair[1]]
        piles[pile_index : pile_index + 1] = [
            (pair, piles[pile_index - 1] if pile_index else None)
        ]
    subsequence = []
    node = piles[-1] if piles else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]
