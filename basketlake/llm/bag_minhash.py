"""Signatures of weighted sets whose agreement estimates their weighted Jaccard similarity.

Every element runs a Poisson process over weight and time.  The weight axis is
cut at the powers of two, each part being a process of its own with a rate equal
to its width, and a point counts if it lies below the element's weight.  Points
fall on random positions of the signature, which keep the earliest.  An element
stops once its time is past the latest position, so large sets cost little more
than one point per element.
"""

from __future__ import annotations

import numpy as np


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit hash of unsigned 64-bit numbers (the finaliser of splitmix64)."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _uniform(x: np.ndarray) -> np.ndarray:
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53


def signatures(bag: np.ndarray, element: np.ndarray, weight: np.ndarray, bags: int, size: int) -> np.ndarray:
    """One row of ``size`` numbers per bag, from rows ``(bag, element hash, whole weight)``.

    Two rows agree at a position with the probability of the bags' weighted
    Jaccard similarity.  A bag without elements has zeros.
    """
    latest = np.full(bags * size, np.inf)
    winner = np.zeros(bags * size, dtype=np.uint64)
    highest = int(weight.max(initial=1))
    parts = [(0, 1)] + [(1 << level, 1 << level) for level in range(max(highest - 1, 0).bit_length())]
    which = [np.flatnonzero(weight > low) for low, _ in parts]
    at = np.concatenate(which)
    level = np.repeat(np.arange(len(parts), dtype=np.uint64), [len(w) for w in which])
    seed = mix(element[at] ^ mix(level))
    low, width = (np.array([p[i] for p in parts], dtype=float)[level.astype(np.int64)] for i in (0, 1))
    bag, weight, time = bag[at], weight[at], np.zeros(len(at))
    while len(seed):
        seed = mix(seed)
        time = time - np.log(_uniform(seed)) / width
        draw = mix(seed ^ np.uint64(0x5851F42D4C957F2D))
        counts = low + width * _uniform(mix(draw)) < weight
        slot = bag * size + (draw % np.uint64(size)).astype(np.int64)
        np.minimum.at(latest, slot[counts], time[counts])
        won = counts & (time == latest[slot])
        winner[slot[won]] = seed[won]
        running = time < latest.reshape(bags, size).max(axis=1)[bag]
        seed, time, low, width, bag, weight = (a[running] for a in (seed, time, low, width, bag, weight))
    return winner.reshape(bags, size)
