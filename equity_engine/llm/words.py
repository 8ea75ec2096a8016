"""Where the words of many texts lie, and a 64-bit hash of each, computed for whole batches at once."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that are looked at together, and that are hashed together.
GROUP_BYTES = 1 << 20
STRETCH = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_ASCII_WHITE = np.zeros(256, bool)
_ASCII_WHITE[[9, 10, 11, 12, 13, 32]] = True
#: The other characters that Unicode calls white space, in UTF-8.
_WIDE_WHITE = re.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column, one text after another, and where each begins; null counts as empty."""
    texts = column.cast(pa.large_string()).fill_null("")
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[at[0] : at[-1]], at - at[0]


def groups(sizes: np.ndarray, most: int = GROUP_BYTES) -> Iterator[tuple[int, int]]:
    """Cut rows into runs of at most `most` bytes; a larger row is a run of its own."""
    at, ends = 0, np.cumsum(sizes)
    while at < len(sizes):
        end = int(np.searchsorted(ends, (ends[at - 1] if at else 0) + most, "right"))
        yield at, max(end, at + 1)
        at = max(end, at + 1)


def white_space(data: np.ndarray, wide: bool = True) -> np.ndarray:
    """Which bytes belong to white space; with `wide`, that outside ASCII too."""
    white = _ASCII_WHITE[data]
    if wide:
        for found in _WIDE_WHITE.finditer(data.data):
            white[found.start() : found.end()] = True
    return white


def word_spans(white: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of other bytes; texts begin at `at`, and no word crosses into the next text."""
    ink = ~white
    start, end = ink.copy(), np.append(ink, False)[1:]
    start[1:] &= white[:-1]
    np.logical_and(ink, ~end, out=end)
    first = at[:-1][at[:-1] < at[1:]]
    start[first] = ink[first]
    last = at[1:][at[:-1] < at[1:]] - 1
    end[last] = ink[last]
    return np.flatnonzero(start), np.flatnonzero(end) + 1


class Powers:
    """Powers of the hash's base and of its inverse, modulo 2**64, as far as they were needed."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << (n - 1).bit_length()
            self.up, self.down = (np.full(size, base, np.uint64) for base in (_BASE, _INVERSE))
            for powers in (self.up, self.down):
                powers[0] = 1
                np.cumprod(powers, out=powers)
        return self.up[:n], self.down[:n]


POWERS = Powers()


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread a hash's bits, so that any of them can serve as a key."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return h ^ (h >> np.uint64(32))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each span of bytes: a polynomial of them, from differences of one running sum.

    Spans come in order and don't overlap.
    """
    out = np.empty(len(start), np.uint64)
    cuts = np.unique([*np.searchsorted(start, np.arange(0, len(data), STRETCH)), len(start)]).tolist()
    for a, b in zip(cuts, cuts[1:]):
        left, right = int(start[a]), int(end[b - 1])
        up, down = POWERS.upto(right - left + 1)
        sums = np.zeros(right - left + 1, np.uint64)
        np.cumsum((data[left:right].astype(np.uint64) + np.uint64(1)) * up[:-1], out=sums[1:])
        i, j = start[a:b] - left, end[a:b] - left
        out[a:b] = mixed((sums[j] - sums[i]) * down[i] + (j - i).astype(np.uint64))
    return out


