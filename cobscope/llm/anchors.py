"""Content-defined cuts: equal byte strings are cut at the same places wherever they stand."""

from __future__ import annotations

import numpy as np

#: The most bytes that one anchor spans; a power of two.
ANCHOR = 128
_BYTE = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
_STEP = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53, 0x2545F4914F6CDD1D)]


def rolling_hashes(data: bytes, width: int = ANCHOR) -> np.ndarray:
    """A 64-bit hash of the ``width`` bytes from every position on."""
    found = _BYTE[np.frombuffer(data, np.uint8)]
    size = level = 1
    while size < width:
        more = min(size, width - size)
        found = found[:-more] * _STEP[(level - 1) % len(_STEP)] + (found[more:] ^ (found[more:] >> np.uint64(29)))
        size, level = size + more, level + 1
    return (found ^ (found >> np.uint64(32))) * _STEP[3]


def spans(data: bytes, length: int, anchor: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group the starts of all ``length``-byte strings by the anchor each contains.

    The anchor is the first place with the least hash inside the string; unless
    its size is given, it spans at most a third of it, so that groups are few.  Returns
    the anchors' hashes, and the first start and the number of starts of each
    group.  Equal strings contain the same anchor at the same distance.
    """
    if len(data) < length:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    anchor = anchor or min(ANCHOR, 1 << max(0, (length // 3).bit_length() - 1))
    hashes = rolling_hashes(data, anchor)
    least = (hashes >> np.uint64(32) << np.uint64(32)) | np.arange(len(hashes), dtype=np.uint64)
    window, size = length - anchor + 1, 1
    while size * 2 <= window:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    if size < window:
        least = np.minimum(least[: len(least) - window + size], least[window - size :])
    places = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts = np.append(0, np.flatnonzero(np.diff(places)) + 1)
    return hashes[places[starts]], starts, np.diff(np.append(starts, len(places)))
