"""Repeated strings of a minimum length from the Burrows-Wheeler transform of a text."""

from __future__ import annotations

import numpy as np


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes sorted by their first ``depth`` symbols at least (0 ends a text and sorts first)."""
    n = len(text)
    # Seven symbols at a time make the first keys; each round then doubles the length that is sorted.
    padded = np.concatenate([text.astype(np.uint64), np.zeros(7, np.uint64)])
    key = np.zeros(n, np.uint64)
    for i in range(7):
        key = key << np.uint64(9) | padded[i : i + n]
    order = np.argsort(key)
    new = np.ones(n + 1, bool)
    new[1:n] = np.diff(key[order]) != 0
    rank = np.zeros(n + depth + 7, np.uint64)  # the row where the suffixes with the same beginning start
    rank[order] = np.maximum.accumulate(np.where(new[:n], np.arange(n), 0))
    tied, length = np.arange(n), 7
    while length < depth:
        tied = tied[~(new[tied] & new[tied + 1])]
        if not len(tied):
            break
        suffixes = order[tied]
        key = rank[suffixes] << np.uint64(32) | rank[np.minimum(suffixes + length, n)]
        by_key = np.argsort(key)
        order[tied] = suffixes = suffixes[by_key]
        new[tied[1:]] = np.diff(key[by_key]) != 0
        rank[suffixes] = np.maximum.accumulate(np.where(new[tied], tied, 0))
        length *= 2
    return order


def repeated_starts(text: np.ndarray, least: int) -> np.ndarray:
    """Mask of the places where a string of ``least`` symbols starts that also starts elsewhere.

    Works on rows of the transform.  The interval of a string holds the suffixes
    that start with it; extending all strings to the left by one symbol, breadth
    first, gives the intervals of the next length.  Where an interval ends, the
    common prefix with the next suffix is as long as the level before, unless a
    shorter one was found earlier, so common prefixes come in increasing order
    and the search stops at the minimum length.  Places left open then share
    ``least`` symbols or more with their neighbour.
    """
    n = len(text)
    order = suffix_order(text, least)
    before, begins = text[order - 1], text[order]
    # Place of each row after its preceding symbol is put in front.
    to = np.empty(n, np.int64)
    to[np.argsort(before, kind="stable")] = np.arange(n)
    short = np.zeros(n + 1, bool)  # rows whose common prefix with the row above is below the minimum
    short[[0, n]] = True
    low, high = np.array([0]), np.array([n])
    for _ in range(least):
        if not len(low):
            break
        size = high - low
        owner = np.repeat(np.arange(len(low)), size)
        rows = np.arange(size.sum()) + np.repeat(low - np.cumsum(size) + size, size)
        # In their new places, rows of one interval with equal preceding symbols are neighbours.
        placed = np.sort(to[rows] << 32 | owner)
        place, owner = placed >> 32, placed & 0xFFFFFFFF
        first = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (begins[place[1:]] != begins[place[:-1]])))
        low = place[first]
        high = low + np.diff(np.append(first, len(place)))
        fresh = ~short[high] | ~short[low]
        short[high] = short[low] = True
        low, high = low[fresh], high[fresh]
    repeated = np.zeros(n, bool)
    joined = ~short[1:n]
    repeated[order[1:][joined]] = True
    repeated[order[:-1][joined]] = True
    return repeated
