"""64-bit hashes of the words of many texts at once, in numpy.

Words are runs of anything but ASCII white space, with A-Z in lower case. A word's hash is a polynomial over a random
value per byte, taken from running sums over the joined texts, so no word becomes a Python object. Words or
runs of words are taken as equal when their hashes are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

#: Texts are joined up to about this many bytes at a time; a longer text goes alone.
BATCH_BYTES = 1 << 20
FACTOR = np.uint64(0x9E3779B97F4A7C15)
BYTE_VALUES = np.random.default_rng(5).integers(1, 1 << 63, 256, dtype=np.uint64)
BYTE_VALUES[ord("A"):ord("Z") + 1] = BYTE_VALUES[ord("a"):ord("z") + 1]
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def scrambled(values: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all bits, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=4)
def powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first 2**bits powers of FACTOR and of its inverse, modulo 2**64."""
    inverse = np.uint64(pow(int(FACTOR), -1, 1 << 64))
    count = 1 << bits
    return tuple(np.concatenate([np.ones(1, np.uint64), np.full(count - 1, f)]).cumprod(dtype=np.uint64)
                 for f in (FACTOR, inverse))


def hash_joined(encoded: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of the texts in order, the first word of each text (and the end), and the words' bytes."""
    data = np.frombuffer(b"\n".join([b"", *encoded, b""]), np.uint8)
    space = SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, stops = edges[::2], edges[1::2]
    up, down = powers(int(len(data)).bit_length())
    sums = (BYTE_VALUES[data] * up[:len(data)]).cumsum(dtype=np.uint64)
    hashes = scrambled((sums[stops - 1] - sums[starts - 1]) * down[starts])
    texts = np.cumsum([1, *(len(t) + 1 for t in encoded)])
    return hashes, np.searchsorted(starts, texts), data, starts, stops


def text_batches(texts: list[str | None], most: int = BATCH_BYTES, end: bytes = b"") -> Iterator[list[bytes]]:
    """Neighbouring texts in UTF-8, at most about ``most`` bytes together, each with ``end`` added; null is empty."""
    held, size = [], 0
    for text in texts:
        raw = (text or "").encode() + end
        if held and size + len(raw) > most:
            yield held
            held, size = [], 0
        held.append(raw)
        size += len(raw)
    if held:
        yield held


def word_hashes(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The hashes of each text's words, in order."""
    for encoded in text_batches(texts):
        hashes, bounds, *_ = hash_joined(encoded)
        yield from (hashes[a:b] for a, b in zip(bounds, bounds[1:]))
