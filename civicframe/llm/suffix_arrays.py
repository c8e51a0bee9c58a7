"""Suffix arrays over sequences of words, built with numpy by doubling.

A sequence is an array of names, one per word: equal words have equal names, and a
negative name equals nothing, not even itself.  Several texts may share a sequence
if no name occurs in two of them or negative names stand between them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class SuffixArray:
    """``order[s]`` is the word at which the suffix in place ``s`` starts, and
    ``ranks[k][i]`` the first place of those that share the first ``2**k`` words
    with suffix ``i`` (-1 for the end of the sequence)."""

    order: np.ndarray
    ranks: list[np.ndarray]

    def shared(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words the suffixes ``a[i]`` and ``b[i]``, which differ, have in common."""
        a, b, start = a.copy(), b.copy(), a
        for k in reversed(range(len(self.ranks))):
            same = self.ranks[k][a] == self.ranks[k][b]
            a[same] += 1 << k
            b[same] += 1 << k
        return a - start

    def shared_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words just before the words ``a[i]`` and ``b[i]``, with
        ``a[i] < b[i]``, are the same."""
        at, gap = a.copy(), b - a
        for k in reversed(range(len(self.ranks))):
            back = at - (1 << k)
            inside = np.maximum(back, 0)
            at = np.where((back >= 0) & (self.ranks[k][inside] == self.ranks[k][inside + gap]), back, at)
        return a - at


def suffix_array(names: np.ndarray, longest: int | None = None) -> SuffixArray:
    """Sort the suffixes of ``names`` by their first ``longest`` words (default:
    all).  Each step doubles the words compared and sorts only those suffixes
    that still share their place with another."""
    n = len(names)
    order = np.argsort(names, kind="stable")
    ordered = names[order]
    places = np.arange(n)
    first = np.ones(n, dtype=bool)
    first[1:] = (ordered[1:] != ordered[:-1]) | (ordered[1:] < 0)
    rank = np.full(n + 1, -1, dtype=np.int64)
    rank[order] = np.maximum.accumulate(np.where(first, places, 0))
    ranks, length = [rank], 1
    while longest is None or length < longest:
        tied = np.flatnonzero(~first | ~np.append(first[1:], True))
        if not len(tied):
            break
        at = order[tied]
        key = rank[at] * (n + 1) + rank[np.minimum(at + length, n)] + 1
        by = np.argsort(key, kind="stable")
        at, key = at[by], key[by]
        order[tied] = at
        first[tied[1:]] = key[1:] != key[:-1]
        rank = rank.copy()
        rank[at] = np.maximum.accumulate(np.where(first[tied], tied, 0))
        ranks.append(rank)
        length *= 2
    return SuffixArray(order, ranks)
