"""Content-chosen anchors that cut texts into blocks of windows, the same way wherever a string stands."""

from __future__ import annotations

import numpy as np

GRAM = 32  # bytes hashed at each position
_STEPS = tuple(np.uint64(x | 1) for x in np.random.default_rng(20).integers(0, 2**63, GRAM.bit_length()).tolist())
_BYTES = np.random.default_rng(21).integers(0, 2**63, 256).astype(np.uint64)


def gram_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the GRAM bytes from every position on (uint8 in, GRAM - 1 fewer out)."""
    hashes = _BYTES[data]
    width = 1
    for step in _STEPS:
        if width == GRAM:
            break
        hashes = hashes[:-width] * step + hashes[width:]
        hashes ^= hashes >> np.uint64(29)
        width *= 2
    return hashes


def anchor_runs(data: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(first, last, anchor, gram hash) of each run of windows that share an anchor.

    The anchor of the window at s, ``data[s:s + window]``, is the leftmost of its
    positions with the smallest hash. It depends on the window's bytes alone, so
    two equal windows have their anchors at the same place.
    """
    if len(data) < window:
        return (np.zeros(0, dtype=np.int64),) * 3 + (np.zeros(0, dtype=np.uint64),)
    grams = gram_hashes(data)
    keys = (grams >> np.uint64(32) << np.uint64(32)) | np.arange(len(grams), dtype=np.uint64)
    span, width = window - GRAM + 1, 1
    while 2 * width <= span:
        keys = np.minimum(keys[:-width], keys[width:])
        width *= 2
    if width < span:
        keys = np.minimum(keys[:width - span], keys[span - width:])
    anchors = (keys & np.uint64(2**32 - 1)).astype(np.int64)
    first = np.flatnonzero(np.diff(anchors, prepend=-1))
    last = np.append(first[1:], len(anchors)) - 1
    return first, last, anchors[first], grams[anchors[first]]
