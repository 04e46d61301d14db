"""Runs of windows that share a content-chosen anchor, so that equal windows can be brought together."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from ledgerlens.llm.text_batches import RangeHash, sliding_argmin


@dataclass(frozen=True)
class Runs:
    """Neighbouring windows with one anchor: row, first window (counted in the row), their number, the anchor's hash."""

    row: np.ndarray
    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray


def window_runs(units: np.ndarray, first: np.ndarray, window: int, gram: int) -> Runs:
    """Group all windows of ``window`` units by the smallest hash of the grams inside them.

    ``first`` holds the place of each row's first unit, and the end.  Equal
    windows choose equal anchors at equal distances, wherever they stand.
    """
    n = len(units) - gram + 1
    if len(units) < window:
        return Runs(*(np.zeros(0, np.int64) for _ in range(4)))
    at = np.arange(n)
    hashes = RangeHash(units)(at, at + gram)
    anchors = sliding_argmin(hashes, window - gram + 1)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))[: len(anchors)]
    inside = np.arange(len(anchors)) + window <= first[row + 1]
    new = inside.copy()
    new[1:] &= ~inside[:-1] | (anchors[1:] != anchors[:-1]) | (row[1:] != row[:-1])
    starts = np.flatnonzero(new)
    counts = np.add.reduceat(inside, starts, dtype=np.int64) if len(starts) else np.zeros(0, np.int64)
    return Runs(row[starts], starts - first[row[starts]], counts, hashes[anchors[starts]].view(np.int64))


def covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Mask of the places inside any of the ranges."""
    steps = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(steps[:size]) > 0
