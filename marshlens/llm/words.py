"""Words and word windows of whole texts as 64-bit hashes, computed for many texts at once.

A text is cut into words by a table of 256 bytes: the byte each input byte counts as, or 0 for a separator.  All
tables treat bytes from 0x80 on as parts of words, so UTF-8 text needs no decoding.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0xD6E8FEB86659FD93)  # odd, so that its powers can be divided out again
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_CHUNK = 1 << 19


def byte_table(is_word_byte) -> np.ndarray:
    """The table for words made of the bytes that pass the test, with A-Z lower-cased first."""
    low = [b + 32 if 65 <= b <= 90 else b for b in range(256)]
    return np.array([b if is_word_byte(b) else 0 for b in low], dtype=np.uint8)


#: Words as runs of anything but ASCII white space.
SPACED = byte_table(lambda b: b != 0x20 and not 0x09 <= b <= 0x0D)
SPACED[0] = 0x41  # NUL is part of a word too; no other byte counts as A, since letters are lower-cased
#: Words as runs of digits, ASCII letters and all characters beyond ASCII.
ALPHANUMERIC = byte_table(lambda b: 48 <= b <= 57 or 97 <= b <= 122 or b >= 128)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection that spreads every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _STEP)


class Words(NamedTuple):
    """Words of several texts: text i has words first[i] to first[i + 1]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray

    def join(self, start: int, stop: int) -> bytes:
        """The normalised words from start up to stop, joined by single spaces."""
        return b" ".join(self.data[self.starts[i]:self.ends[i]].tobytes() for i in range(start, stop))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _hash_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hashes of byte runs from prefix sums, a bounded stretch of the data at a time."""
    out = np.empty(len(starts), dtype=np.uint64)
    done = 0
    while done < len(starts):
        low = starts[done]
        stop = max(done + 1, int(np.searchsorted(ends, low + _CHUNK, "right")))
        part = data[low:ends[stop - 1]]
        powers = _powers(_BASE, len(part))
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUE[part] * powers, out=sums[1:])
        a, b = starts[done:stop] - low, ends[done:stop] - low
        out[done:stop] = (sums[b] - sums[a]) * _powers(_BASE_INVERSE, len(part))[a]
        done = stop
    return mix(out)


def split_words(texts: Sequence[str | None], table: np.ndarray) -> Words:
    """Words of whole texts; a null text has none."""
    encoded = [b"" if t is None else t.encode("utf-8", "replace") for t in texts]
    data = table[np.frombuffer(b"\n".join(encoded) + b"\n", dtype=np.uint8)]
    inside = np.concatenate(([False], data != 0))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    offsets = np.cumsum([0] + [len(x) + 1 for x in encoded])
    return Words(data, starts, ends, _hash_runs(data, starts, ends), np.searchsorted(starts, offsets))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every `size` consecutive words, by the position of its first word; none for a size of 0."""
    n = len(hashes) - size + 1
    if size < 1 or n <= 0:
        return np.empty(0, dtype=np.uint64)
    out = np.full(n, np.uint64(size), dtype=np.uint64)
    for k in range(size):
        out = (out ^ hashes[k:k + n]) * _BASE
        out ^= out >> np.uint64(32)
    return mix(out)


def batches_of_text(texts: Sequence[str | None], most: int = 1 << 21) -> Iterator[slice]:
    """Slices of consecutive texts of about `most` characters together, so that memory stays bounded."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text) if text is not None else 0
        if size >= most:
            yield slice(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))
