"""Find stretches of a text that repeat the same words over and over, and cut each to its first repetition.

A run is a stretch of words in which every word equals the one `period` words before it, as long as it can be.  Each
text is searched in four steps.

1. Every three neighbouring words of a long enough run occur several times in the text, so stretches without such
   words are left out.  Most texts hold no others.
2. The first phase of Baier's suffix sorter groups the places of a stretch by the longest Lyndon word that starts there.
3. It is done for the words' order and for the reversed order.  In one of them, a run is a row of equal Lyndon words.
4. Such rows are extended word by word to both sides.

Steps 2 to 4 take time and memory in proportion to the text.  Spark deals out the texts; each is searched by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marshlens.llm.words import batches_of_text, mix, split_words, window_hashes

#: Words as runs of anything but ASCII white space, with upper and lower case kept apart.
EXACT = np.arange(256, dtype=np.uint8)
EXACT[[0x20, *range(0x09, 0x0E)]] = 0
EXACT[0] = 0xFF  # NUL is part of a word; UTF-8 has no byte 0xFF

FOUND = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, text string"
RUNS = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))


def lyndon_groups(ranks: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Per place a number and the length of the longest Lyndon word that starts there; equal words have equal numbers.

    Groups are taken from the highest to the lowest.  Each hands its word on to the nearest lower places on the left,
    which form new groups just above their old ones: the more copies they were handed, the higher.
    """
    values = sorted(set(ranks))
    number = {value: k for k, value in enumerate(values)}
    group = [number[rank] for rank in ranks]
    members: list[list[int]] = [[] for _ in values]
    for place, k in enumerate(group):
        members[k].append(place)
    size = [1] * len(values)
    below, above = list(range(-1, len(values) - 1)), list(range(1, len(values) + 1))
    below.append(len(values) - 1)  # the entry above all groups, where the search starts
    members.append([])
    size.append(0)
    above.append(-1)
    lower = list(range(len(ranks) + 1))  # leads from place + 1 to the nearest lower place + 1, or to 0

    now = below[len(values)]
    while now >= 0:
        held = [place for place in members[now] if group[place] == now]
        for place in held:
            lower[place + 1] = place
        copies: dict[int, int] = {}
        for place in held:
            while (up := lower[place]) != place:
                lower[place] = place = lower[up]
            if place:
                copies[place - 1] = copies.get(place - 1, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for place, n in copies.items():
            moved.setdefault((n, group[place]), []).append(place)
        for n, old in sorted(moved, reverse=True):
            new = len(size)
            size.append(size[old] + n * size[now])
            members.append(moved[n, old])
            below.append(old)
            above.append(above[old])
            below[above[old]] = new
            above[old] = new
            for place in moved[n, old]:
                group[place] = new
        now = below[now]
    numbers = np.array(group, dtype=np.int64)
    return numbers, np.array(size, dtype=np.int64)[numbers]


def common_extension(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading entries of a and b are equal."""
    most, done, step = min(len(a), len(b)), 0, 16
    while done < most:
        stop = min(done + step, most)
        unequal = a[done:stop] != b[done:stop]
        if unequal.any():
            return done + int(unequal.argmax())
        done, step = stop, 2 * step
    return most


def runs_of(words: np.ndarray, least_length: int, least_exponent: int) -> set[tuple[int, int, int]]:
    """Start, length and period of every run of at least that length and that many periods.  words: numbers."""
    found, n = set(), len(words)
    for ranks in (words, -words):
        group, period = lyndon_groups(ranks.tolist())
        at = np.arange(n)
        # A run holds at least one whole Lyndon word less than it has periods.
        first = (at < period) | (group[at - np.minimum(period, at)] != group)
        at = at[first & (at + (least_exponent - 1) * period <= n)]
        for k in range(1, least_exponent - 1):
            at = at[group[at + k * period[at]] == group[at]]
        for start, p in zip(at.tolist(), period[at].tolist()):
            stop = start + p + common_extension(words[start:], words[start + p:])
            start -= common_extension(words[:start][::-1], words[:start + p][::-1])
            if stop - start >= max(least_length, least_exponent * p):
                found.add((start, stop - start, p))
    return found


def least_copies(least_length: int, least_exponent: int) -> int:
    """How often every three neighbouring words of a run occur in it at least."""
    return min((max(least_length, least_exponent * p) - 2) // p for p in range(1, least_length + 3))


def repeating_stretches(hashes: np.ndarray, first: np.ndarray, least_length: int, copies: int) -> list[tuple[int, int]]:
    """Stretches of words in which every three neighbouring words occur `copies` times; no long enough run lies elsewhere.

    first: where each text's words start, and where the last one's stop.
    """
    shingles = window_hashes(hashes, 3)
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    # Windows over two texts are left out, so neighbouring texts never share a stretch.
    at = np.flatnonzero(owner[:-2] == owner[2:]) if len(shingles) else np.empty(0, dtype=np.int64)
    owner = owner[at]
    while len(at):
        bits = max(10, len(at).bit_length() + 2)
        slot = mix(shingles[at] + owner.astype(np.uint64)) >> np.uint64(64 - bits)
        slot = slot.astype(np.int64)
        kept = at[(np.bincount(slot, minlength=1 << bits) >= copies)[slot]]
        # What is left falls into shorter stretches, within which the words are counted again.
        owner = np.cumsum(np.diff(kept, prepend=-2) != 1) - 1
        long_enough = (np.bincount(owner) >= least_length - 2)[owner] if len(kept) else np.empty(0, dtype=bool)
        kept, owner = kept[long_enough], owner[long_enough]
        if len(kept) == len(at):
            edges = np.flatnonzero(np.diff(owner, prepend=-1, append=-1))
            return [(int(at[a]), int(at[b - 1]) + 3) for a, b in zip(edges[:-1], edges[1:])]
        at = kept
    return []


def find_runs(docs: DataFrame, least_length: int = 6, least_exponent: int = 4) -> DataFrame:
    """Per row of `docs` (doc_id, text): n_words, its runs by start and period, and the text without the repetitions.

    Runs have at least `least_length` words and `least_exponent` periods, which must be 3 or more.  Their period is the
    smallest one.  Words are parted by ASCII white space and compared as they are; in `text` one space parts them.  A
    word goes if it lies in any run behind that run's first period.  A null text has no words and gives an empty one;
    repeated rows are searched once each, an empty table gives no rows, and other columns are not returned.
    """
    if least_exponent < 3:
        raise ValueError("runs need at least three periods")
    copies = least_copies(least_length, least_exponent)

    def search(texts: list[str | None]) -> Iterator[tuple[int, list[tuple[int, int, int]], bytes]]:
        words = split_words(texts, EXACT)
        runs: list[set] = [set() for _ in texts]
        for start, stop in repeating_stretches(words.hashes, words.first, least_length, copies):
            numbers = np.unique(words.hashes[start:stop], return_inverse=True)[1]
            text = int(np.searchsorted(words.first, start, "right")) - 1
            shift = start - int(words.first[text])
            runs[text] |= {(a + shift, n, p) for a, n, p in runs_of(numbers, least_length, least_exponent)}
        for text, found in zip(texts, runs):
            own = (text or "").encode("utf-8", "replace").split()
            n_words = len(own)
            if found:
                kept = np.ones(n_words, dtype=bool)
                for start, length, period in found:
                    kept[start + period:start + length] = False
                own = [own[k] for k in np.flatnonzero(kept).tolist()]
            yield n_words, sorted(found, key=lambda run: (run[0], run[2])), b" ".join(own)

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column("doc_id"), batch.column("text").to_pylist()
            for part in batches_of_text(texts):
                counts, runs, left = zip(*search(texts[part]))
                named = [[dict(zip(("start", "length", "period"), run)) for run in found] for found in runs]
                yield pa.record_batch([
                    ids.slice(part.start, part.stop - part.start), pa.array(counts, pa.int64()), pa.array(named, RUNS),
                    pa.array(left, pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "runs", "text"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(answer, FOUND)
