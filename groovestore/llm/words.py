"""Hashes of the words of whole Arrow columns, and of windows of words.

Words are runs of bytes other than the space and the five ASCII control
characters from tab to carriage return. All words of a column are hashed
together with numpy, block by block, so very long texts need no more memory
than short ones of the same total length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2_000_000
_IS_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly (the finalizer of the splitmix generator)."""
    x = np.asarray(x, np.uint64) + _FACTOR
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


_BYTE = mix(np.arange(256))


@dataclass
class Words:
    """The words of a column: row i has those from first[i] to first[i + 1]; they lie at data[start:stop]."""

    hashes: np.ndarray
    first: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    data: bytes | memoryview

    def row(self, i: int) -> slice:
        return slice(int(self.first[i]), int(self.first[i + 1]))

    def text(self, kept: np.ndarray) -> str:
        """The words at these places, joined by one space."""
        return b" ".join([self.data[a:b] for a, b in zip(self.start[kept].tolist(), self.stop[kept].tolist(), strict=True)]).decode("utf-8", "replace")


def split_words(texts: pa.Array) -> Words:
    """Find and hash the words of a string column. A null text has none."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        none = np.empty(0, np.int64)
        return Words(none.astype(np.uint64), np.zeros(1, np.int64), none, none, b"")
    _, offsets, data = texts.buffers()
    edge = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    hashes, starts, stops = [], [], []
    at, end = int(edge[0]), int(edge[-1])
    while at < end:
        to = min(at + BLOCK_BYTES, end)
        while to < end and not _IS_SPACE[raw[to]]:
            # Blocks end at a space or at the end of a row.
            row_end = int(edge[np.searchsorted(edge, to)])
            spaces = np.flatnonzero(_IS_SPACE[raw[to : min(to + 4096, row_end)]])
            to = to + int(spaces[0]) if len(spaces) else min(to + 4096, row_end)
            if to == row_end:
                break
        block = raw[at:to]
        inside = ~_IS_SPACE[block]
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        rows = edge[np.searchsorted(edge, at) : np.searchsorted(edge, to)] - at
        opens[rows] = inside[rows]
        letters = np.flatnonzero(inside)
        word = np.flatnonzero(opens[letters])
        if len(word):
            size = np.diff(np.r_[word, len(letters)])
            place = np.arange(len(letters)) - np.repeat(word, size)
            power = np.cumprod(np.full(int(size.max()), _FACTOR))
            total = np.add.reduceat(_BYTE[block[letters]] * power[place], word)
            hashes.append(mix(total ^ size.astype(np.uint64)))
            starts.append(letters[word] + at)
            stops.append(starts[-1] + size)
        at = to
    start = np.concatenate(starts) if starts else np.empty(0, np.int64)
    return Words(
        np.concatenate(hashes) if hashes else np.empty(0, np.uint64),
        np.searchsorted(start, edge),
        start,
        np.concatenate(stops) if stops else start,
        memoryview(data) if data is not None else b"",
    )


def window_hashes(words: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """Hashes of all windows of `length` consecutive words, built from windows of half the length."""
    base = mix(np.array([seed + 1], np.uint64))[0] | np.uint64(1)

    def build(n: int) -> np.ndarray:
        if n == 1:
            return words
        half = build(n // 2)
        m = len(words) - n + 1
        factor = np.power(base, np.uint64(n // 2))
        out = half[:m] + half[n // 2 : n // 2 + m] * factor
        return out + words[n - 1 : n - 1 + m] * factor * factor if n % 2 else out

    return mix(build(length)) if len(words) >= length else np.empty(0, np.uint64)


def row_slices(texts: pa.Array, size: int = 2 * BLOCK_BYTES):
    """Consecutive (from, to) row ranges of about `size` bytes of text each."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        before = int(ends[at - 1]) if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + size, "right")))
        yield at, to
        at = to
