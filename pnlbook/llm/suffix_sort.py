"""Sort suffixes of a byte array, and find long strings that occur twice.

Only the suffixes that are asked for are sorted. They are split by eight bytes at a time. Before each
split, a group of suffixes skips all that its members have in common, found by halving steps over
hashes, so the work follows the places where suffixes part and not the length they share.
"""

from __future__ import annotations

import numpy as np

from pnlbook.llm.buffers import expand, span_hasher

_COMPARED = 1 << 14


def _words(data: np.ndarray) -> np.ndarray:
    """Eight bytes from every position on as one number."""
    data = data.astype(np.uint64)
    for width in (1, 2, 4):
        data = data[:-width] << np.uint64(8 * width) | data[width:]
    return data


def _ties(key: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First place and size of every run of two or more equal keys in one group."""
    cuts = np.flatnonzero(np.concatenate(([True], (key[1:] != key[:-1]) | (group[1:] != group[:-1]), [True])))
    sizes = np.diff(cuts)
    return cuts[:-1][sizes > 1], sizes[sizes > 1]


def suffix_order(text: np.ndarray, depth: int, at: np.ndarray | None = None) -> np.ndarray:
    """The positions ``at``, by default all, sorted by at least ``depth`` bytes of the suffixes that start there."""
    # Of suffixes that differ only in zeros at the end, the shorter one comes first.
    order = np.sort(np.arange(len(text)) if at is None else at)[::-1]
    if not len(order):
        return order
    padded = np.concatenate((text, np.zeros(3 * depth + 16, np.uint8)))
    words, hashes = _words(padded), span_hasher(padded)
    steps = [8 << k for k in reversed(range(max(depth // 8, 1).bit_length()))]
    order = order[np.argsort(words[order], kind="stable")]
    low, sizes = _ties(words[order], np.zeros(len(order), bool))
    done = np.full(len(low), 8)
    while len(low):
        places, group, first = expand(low, sizes), np.repeat(np.arange(len(low)), sizes), np.cumsum(sizes) - sizes
        for step in steps:
            start = order[places] + done[group]
            found = hashes(start, start + step)
            done += step * np.logical_and.reduceat(found == found[first][group], first)
        parted = (done < depth)[group]
        places, group = places[parted], group[parted]
        if not len(places):
            break
        key = words[order[places] + done[group]]
        again = np.lexsort((key, group))
        order[places] = order[places][again]
        at_key, sizes = _ties(key[again], group)
        low, done = places[at_key], done[group[at_key]] + 8
    return order


def repeated_starts(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of the ``starts`` (a mask over positions) begin a ``length``-byte string that others begin too."""
    out = np.zeros(len(text), bool)
    order = suffix_order(text, length, np.flatnonzero(starts))
    if not len(order):
        return out
    # Equal strings are neighbours in the order. Hashes show which may be equal, their bytes which are.
    found = span_hasher(text)(order, order + length)
    pairs = np.flatnonzero(found[1:] == found[:-1])
    strings = np.lib.stride_tricks.sliding_window_view(text, length)
    for low in range(0, len(pairs), _COMPARED):
        one, other = order[pairs[low:low + _COMPARED]], order[pairs[low:low + _COMPARED] + 1]
        same = (strings[one] == strings[other]).all(axis=1)
        out[one[same]] = out[other[same]] = True
    return out
