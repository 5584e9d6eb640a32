"""Character n-grams of whole texts, hashed for many texts at once."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from marshlens.llm.words import ALPHANUMERIC

_BASE = np.uint32(0x01000193)


def ngram_hashes(texts: Sequence[str | None], sizes: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """32-bit hashes of all n-grams of words, of the given sizes (3 or more) in bytes, and the text each comes from.

    A word's edges count as a byte of their own, so `<ab`, `abc` and `bc>` differ.  A null text has none.
    """
    encoded = [b"" if t is None else t.encode("utf-8", "replace") for t in texts]
    data = ALPHANUMERIC[np.frombuffer(b"\n" + b"\n".join(encoded) + b"\n", dtype=np.uint8)]
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), [len(x) + 1 for x in encoded])
    inner, values = data != 0, data.astype(np.uint32) + np.uint32(1)
    hashes, owners = [np.empty(0, dtype=np.uint32)], [np.empty(0, dtype=np.int32)]
    for size in sizes:
        n = len(data) - size + 1
        if n <= 0:
            continue
        whole = inner[1:1 + n].copy()
        for k in range(2, size - 1):
            whole &= inner[k:k + n]
        at = np.flatnonzero(whole)
        found = np.full(len(at), np.uint32(size * 0x9E3779B1 & 0xFFFFFFFF), dtype=np.uint32)
        for k in range(size):
            found = (found ^ values[at + k]) * _BASE
            found ^= found >> np.uint32(15)
        found *= np.uint32(0x85EBCA6B)
        hashes.append(found ^ (found >> np.uint32(13)))
        owners.append(owner[at])
    return np.concatenate(hashes), np.concatenate(owners)
