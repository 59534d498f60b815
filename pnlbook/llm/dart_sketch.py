"""DartMinHash signatures of weighted sets.

Every element owns a strip as high as its weight, and darts fall on all strips at an even
rate as time goes on. Where and when they fall depends on the element's hash alone. A
signature has a fixed number of coordinates; each dart belongs to one, and each coordinate
keeps its earliest dart. Two sets agree in a coordinate with a chance equal to their weighted
Jaccard similarity. A set needs only about as many darts as there are coordinates, times
their logarithm, however many elements it has.
"""

from __future__ import annotations

import numpy as np

from pnlbook.llm.buffers import mix

_STEP = np.uint64(0x9E3779B97F4A7C15)
_LAYERS = np.arange(1100, dtype=np.uint64) * _STEP


def _uniform(seeds: np.ndarray) -> np.ndarray:
    return ((seeds >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)


def signatures(elements: np.ndarray, weights: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """One row of ``size`` coordinates for every set; an empty set's are all 0.

    ``elements`` holds the 64-bit hashes of all sets' elements, set after set, with the n + 1
    boundaries in ``ends``. Weights must be positive.
    """
    n = len(ends) - 1
    out = np.zeros((n, size), np.uint64)
    owner = np.repeat(np.arange(n), np.diff(ends))
    total = np.bincount(owner, weights, n)
    todo = np.flatnonzero(total > 0)
    # By this time about size * (ln(size) + 3) darts have hit a set, which leaves few coordinates open.
    until = size * (np.log(size) + 3) / np.maximum(total, 1e-300)
    while len(todo):
        wanted = np.zeros(n, bool)
        wanted[todo] = True
        mine = np.flatnonzero(wanted[owner])
        earliest = np.full(n * size, np.inf)
        chosen = np.zeros(n * size, np.uint64)
        # Strips are thrown at in layers of height 1, 1, 2, 4, ...: two weights share the darts of common layers.
        low, layer = 0.0, 0
        while len(mine):
            height = max(low, 1.0)
            at, dart = mine, mix(elements[mine] + _LAYERS[layer])
            time = np.zeros(len(at))
            while len(at):
                dart = mix(dart + _STEP)
                time = time - np.log(_uniform(dart)) / height
                live = time <= until[owner[at]]
                at, dart, time = at[live], dart[live], time[live]
                place = mix(dart ^ _STEP)
                hit = low + height * _uniform(place) <= weights[at]
                slot = owner[at[hit]] * size + (mix(place[hit]) % np.uint64(size)).astype(np.int64)
                order = np.argsort(-time[hit], kind="stable")
                slot, when, name = slot[order], time[hit][order], dart[hit][order]
                sooner = when < earliest[slot]
                # The last of equal slots wins an assignment, and the darts come latest first.
                earliest[slot[sooner]], chosen[slot[sooner]] = when[sooner], name[sooner]
            low, layer = low + height, layer + 1
            mine = mine[weights[mine] > low]
        open_slots = np.isinf(earliest.reshape(n, size)).any(axis=1)
        done = todo[~open_slots[todo]]
        out[done] = chosen.reshape(n, size)[done]
        todo = todo[open_slots[todo]]
        until[todo] *= 2
    return out
