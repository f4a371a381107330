"""Weighted MinHash signatures by throwing darts.

Over every element lies a region as wide as its weight, in which hashed darts fall at
random places and times, at a rate of one per unit of weight, time and coordinate. A dart
counts if it falls within the element's weight. Each coordinate of the signature keeps the
element of its earliest dart, so two sets agree in a coordinate with the probability of
their weighted Jaccard similarity. Darts are drawn only up to the time by which nearly every
coordinate has one, so the work hardly depends on the signature's length.
"""

from __future__ import annotations

import numpy as np

from tessera.llm.arrays import mix, uniform

_STEP = np.uint64(0x9E3779B97F4A7C15)


def signatures(sets: np.ndarray, elements: np.ndarray, weights: np.ndarray, n_sets: int, size: int) -> np.ndarray:
    """One row of `size` hashes per set, from the elements (set number, hash, weight) of all.

    Elements of a set are distinct and have weights above 0. A set without elements gets
    zeros.
    """
    total = np.bincount(sets, weights, n_sets)
    result = np.zeros((n_sets, size), np.uint64)
    until, open_sets = (np.log(size) + 6) / np.maximum(total, 1e-300), total > 0
    while open_sets.any():
        of = open_sets[sets]
        earliest, found = _throw(sets[of], elements[of], weights[of], until, n_sets, size)
        full = open_sets & np.isfinite(earliest).all(axis=1)
        result[full] = found[full]
        open_sets = open_sets & ~full
        until = until * 2
    return result


def _throw(sets, elements, weights, until, n_sets, size) -> tuple[np.ndarray, np.ndarray]:
    earliest, found = np.full(n_sets * size, np.inf), np.zeros(n_sets * size, np.uint64)
    # Regions [0, 1), [1, 2), [2, 4), ...: sets that weigh an element differently share darts.
    low, high = 0.0, 1.0
    while len(sets):
        width, state = high - low, mix(mix(elements) + np.uint64((int(low) + 1) * int(_STEP) % 2**64))
        at, time = np.arange(len(sets)), np.zeros(len(sets))
        while len(at):
            state = mix(state + _STEP)
            time = time - np.log(uniform(state)) / (width * size)
            alive = time <= until[sets[at]]
            at, time, state = at[alive], time[alive], state[alive]
            place = mix(state ^ _STEP)
            hit = low + width * uniform(mix(place)) <= weights[at]
            slot = sets[at[hit]] * size + (place[hit] % np.uint64(size)).astype(np.int64)
            order = np.lexsort((time[hit], slot))
            slot, times, names = slot[order], time[hit][order], elements[at[hit]][order]
            first = np.flatnonzero(np.diff(slot, prepend=-1))
            better = first[times[first] < earliest[slot[first]]]
            earliest[slot[better]], found[slot[better]] = times[better], names[better]
        rest = weights > high
        sets, elements, weights = sets[rest], elements[rest], weights[rest]
        low, high = high, 2 * high
    return earliest.reshape(n_sets, size), found.reshape(n_sets, size)
