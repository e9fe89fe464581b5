"""Tokens of many texts at once, as 64-bit hashes, computed on their UTF-8 bytes.

A token's hash is a polynomial of its bytes, taken from one running sum over
all texts of a batch, so the cost per byte is a few array operations whatever
the length of the words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

SPACE, WORD, MARK = 0, 1, 2

# Byte classes: white space apart, everything else in words.
BY_SPACE = np.full(256, WORD, dtype=np.uint8)
BY_SPACE[[9, 10, 11, 12, 13, 32]] = SPACE
# The same with ASCII punctuation and symbols as tokens of their own.
BY_KIND = BY_SPACE.copy()
BY_KIND[[b for b in range(33, 127) if not chr(b).isalnum()]] = MARK

BASE = 0x9E3779B97F4A7C15
_powers = {}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    if len(_powers.get(base, ())) < n:
        steps = np.full(max(n, 1 << 20), base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps)
    return _powers[base][:n]


def scramble(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def batches(texts: Sequence[str | None], most_bytes: int = 1 << 21) -> Iterator[tuple[int, list[bytes]]]:
    """Consecutive texts as UTF-8, about ``most_bytes`` at a time (a longer text
    comes alone), with the index of the first.  None counts as empty."""
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        data = text.encode("utf-8", "replace") if text else b""
        if held and size + len(data) > most_bytes:
            yield first, held
            first, held, size = i, [], 0
        held.append(data)
        size += len(data)
    if held:
        yield first, held


def tokens(texts: list[bytes], classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hashes, kinds, document of each token): runs of one byte class."""
    data = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
    kinds = classes[data]
    change = np.flatnonzero(np.diff(kinds)) + 1
    starts = np.concatenate([[0], change])
    ends = np.concatenate([change, [len(data)]])
    inner = kinds[starts] != SPACE
    starts, ends = starts[inner], ends[inner]
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power(BASE, len(data)), out=sums[1:])
    shift_back = _power(pow(BASE, -1, 1 << 64), len(data))
    hashes = scramble((sums[ends] - sums[starts]) * shift_back[starts])
    bounds = np.cumsum([len(t) + 1 for t in texts])
    return hashes, kinds[starts], np.searchsorted(bounds, starts, side="right")
