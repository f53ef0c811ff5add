"""Exponential-plus-binary search of one sorted array in another."""

from __future__ import annotations

import numpy as np

STRIDES = (4096, 1024, 256, 64, 16, 4, 1)


def gallop(keys: np.ndarray, among: np.ndarray) -> np.ndarray:
    """For each of the sorted ``keys`` the first place in sorted ``among`` that holds no smaller value.

    A search starts where that of an earlier key ended: step sizes double until the key
    is passed, and halving finds its place. Far-apart keys go first and give the nearer
    ones their start, so that all keys of one distance are searched at once.
    """
    places = np.zeros(len(keys), np.int64)
    size, before = len(among), None
    for stride in STRIDES:
        at = np.arange(0, len(keys), stride)
        key = keys[at]
        low = places[at // before * before] if before else np.zeros(len(at), np.int64)
        high, step, on = low.copy(), 1, np.arange(len(at))
        while len(on):
            on = on[high[on] < size]
            on = on[among[high[on]] < key[on]]
            low[on] = high[on] + 1
            high[on] += step
            step *= 2
        high = np.minimum(high, size)
        while True:
            on = np.flatnonzero(low < high)
            if not len(on):
                break
            middle = (low[on] + high[on]) // 2
            less = among[middle] < key[on]
            low[on] = np.where(less, middle + 1, low[on])
            high[on] = np.where(less, high[on], middle)
        places[at] = low
        before = stride
    return places


def intersect(one: np.ndarray, two: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the values that two sorted arrays of distinct values share stand in each."""
    if len(one) > len(two):
        second, first = intersect(two, one)
        return first, second
    found = gallop(one, two)
    inside = np.flatnonzero(found < len(two))
    inside = inside[two[found[inside]] == one[inside]]
    return inside, found[inside]
