"""Weighted MinHash signatures by throwing darts.

Every element owns an endless, fixed sequence of darts: random arrival times, each
with a coordinate of the signature and a height.  A text of total weight W sees
the darts that fall below the weights of its elements; per coordinate the
earliest one is kept.  Two texts agree on a coordinate with a probability equal to
their weighted Jaccard similarity.  Only about k (ln k + 2) darts per text ever
need to be thrown, however many elements it has.
"""

from __future__ import annotations

import numpy as np

from eventlens.llm.words import mix

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _uniform(hashes: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1] from hashes."""
    return ((hashes >> np.uint64(11)).astype(np.float64) + 1.0) * 2.0 ** -53


def dart_signatures(text: np.ndarray, elements: np.ndarray, count: int, size: int,
                    weights: np.ndarray | None = None) -> np.ndarray:
    """Signatures (``count`` x ``size``) of texts from their elements' 64-bit hashes.

    ``text`` gives each element's text and must not decrease.  Weights default to
    one each, may be at most one, and must be equal for repeated elements, which
    count once.  Texts without elements get zeros.
    """
    signatures = np.zeros((count, size), dtype=np.uint64)
    weights = np.ones(len(text)) if weights is None else weights
    total = np.bincount(text, weights, minlength=count)
    active = total > 0
    reach = np.zeros(count)
    reach[active] = (np.log(size) + 2.0) / total[active]
    while active.any():
        use = np.flatnonzero(active[text])
        owner, state, height = text[use], elements[use], weights[use]
        time = np.zeros(len(use))
        slots, times, darts = [], [], []
        while len(owner):
            state = mix(state + _GOLDEN)
            time = time - np.log(_uniform(state)) / size
            near = time <= reach[owner]
            owner, state, height, time = owner[near], state[near], height[near], time[near]
            dart = mix(state ^ _GOLDEN)
            hit = _uniform(mix(dart)) <= height
            slots.append(owner[hit] * size + (dart[hit] % np.uint64(size)).astype(np.int64))
            times.append(time[hit])
            darts.append(dart[hit])
        slot, time, dart = np.concatenate(slots), np.concatenate(times), np.concatenate(darts)
        earliest = np.full(count * size, np.inf)
        np.minimum.at(earliest, slot, time)
        filled = np.isfinite(earliest).reshape(count, size).all(axis=1)
        first = (time == earliest[slot]) & filled[slot // size]
        signatures.ravel()[slot[first]] = dart[first]
        active &= ~filled
        reach[active] *= 2
    return signatures


def bands(signatures: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key per band of ``rows`` neighbouring coordinates."""
    count, size = signatures.shape
    parts = signatures.reshape(count, size // rows, rows)
    key = np.broadcast_to(np.arange(size // rows, dtype=np.uint64), (count, size // rows)).copy()
    for row in range(rows):
        key = mix(key * _GOLDEN + parts[:, :, row])
    return key
