"""Distinct word shingles of texts as sorted 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

CHUNK_BYTES = 1 << 19
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
RANDOM = np.random.default_rng(23)
BYTE_VALUES = RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)
BASE = int(RANDOM.integers(1, 1 << 62)) * 2 + 1
ODD = RANDOM.integers(1, 1 << 62, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit over the whole hash."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class Shingler:
    """Hashes the runs of ``words`` words of many texts at once.

    Words are maximal runs without ASCII white space, A-Z lower-cased. A word's
    hash is a difference of prefix sums, so its length doesn't matter. A text
    with fewer words is one shingle; one without words has none.
    """

    def __init__(self, words: int):
        self.words = words
        self.up, self.down = powers(BASE, 1), powers(1, 1)

    def sets(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        chunk, size = [], 0
        for text in texts:
            data = (text or "").encode().translate(LOWER)
            chunk.append(data)
            size += len(data) + 1
            if size >= CHUNK_BYTES:
                yield from self.hash_chunk(chunk)
                chunk, size = [], 0
        yield from self.hash_chunk(chunk)

    def hash_chunk(self, chunk: list[bytes]) -> Iterator[np.ndarray]:
        if not chunk:
            return
        data = np.frombuffer(b"\n" + b"\n".join(chunk) + b"\n", dtype=np.uint8)
        if len(self.up) <= len(data):
            self.up = powers(BASE, len(data) + 1)
            self.down = powers(pow(BASE, -1, 1 << 64), len(data) + 1)
        space = IS_SPACE[data]
        edges = np.flatnonzero(space[1:] != space[:-1]) + 1
        starts, ends = edges[::2], edges[1::2]
        sums = np.concatenate([[np.uint64(0)], np.cumsum(BYTE_VALUES[data] * self.up[:len(data)], dtype=np.uint64)])
        hashes = mix((sums[ends] - sums[starts]) * self.down[starts])
        runs = sum(hashes[i:max(i, len(hashes) - self.words + 1 + i)] * ODD[i] for i in range(self.words))
        runs = mix(runs) if len(hashes) >= self.words else hashes[:0]
        limits = np.searchsorted(starts, np.cumsum([0] + [len(d) + 1 for d in chunk]))
        for a, b in zip(limits[:-1].tolist(), limits[1:].tolist(), strict=True):
            if b - a >= self.words:
                found = np.sort(runs[a:b - self.words + 1])
                yield found[np.concatenate([[True], found[1:] != found[:-1]])]
            elif b > a:
                yield mix((hashes[a:b] * ODD[8:8 + b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield hashes[:0]
