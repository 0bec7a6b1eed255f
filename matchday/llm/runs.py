"""Periodic runs: stretches of a text in which a sequence of words repeats at once.

Every run contains a Lyndon word as long as its period, and that word is the
longest Lyndon word starting at its place, under the order of the words or under
the reverse order.  The longest Lyndon words come from the grouping phase of a
suffix sorter: suffixes are grouped by the Lyndon word they start with, groups
are taken from the largest down, and each group lengthens the words of the next
smaller suffixes to its left.  Common prefixes and suffixes extend them to runs.

Only words that lie in a sequence that occurs twice in the text can belong to a
run, so the rest is left out before grouping.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchday.llm.words import byte_set, find_words, followed_by, text_slices

GAPS = byte_set((0x20, 0x20), (0x09, 0x0D))
RUNS = T.ArrayType(T.StructType().add("start", "long").add("length", "long").add("period", "long"))
RUN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def lyndon_lengths(text: list[int]) -> list[int]:
    """Lengths of the longest Lyndon words that start at each place.

    Symbols are 0 to ``max(text)``.  The text starts with 0, which is smaller than
    all others and belongs to no word; further zeros separate independent texts.
    """
    n, top = len(text), max(text)
    members: list[list[int]] = [[] for _ in range(top + 1)]
    for place, symbol in enumerate(text):
        members[symbol].append(place)
    group = list(text)
    lower, upper = list(range(-1, top)), list(range(1, top + 2))
    lengths, left, done = [1] * n, [0] * n, bytearray(n)
    current = top
    while current > 0:
        own = [place for place in members[current] if group[place] == current]
        for place in own:
            done[place] = 1
        followers: dict[int, int] = {}
        for place in own:
            before = place - 1
            while done[before]:
                before = left[before]
            left[place] = before
            if text[before]:
                followers[before] = followers.get(before, 0) + 1
        if followers:
            size = lengths[own[0]]
            moved: dict[tuple[int, int], list[int]] = {}
            for place, times in followers.items():
                lengths[place] += size * times
                moved.setdefault((times, group[place]), []).append(place)
            for (_, origin), places in sorted(moved.items(), reverse=True) if len(moved) > 1 else moved.items():
                new, above = len(members), upper[origin]  # directly above the group it comes from
                members.append(places)
                lower.append(origin)
                upper.append(above)
                upper[origin] = new
                lower[above] = new
                for place in places:
                    group[place] = new
        current = lower[current]
    return lengths


def _common(data: bytes, a: int, b: int, limit: int, step: int) -> int:
    """How many 4-byte symbols agree from places a and b on, forwards (step 1) or backwards (step -1)."""
    same, size = 0, 4
    while same < limit:
        size = min(size, limit - same)
        x, y = (a + same, b + same) if step > 0 else (a - same - size + 1, b - same - size + 1)
        if data[4 * x : 4 * (x + size)] == data[4 * y : 4 * (y + size)]:
            same, size = same + size, 2 * size
        elif size == 1:
            break
        else:
            limit, size = min(limit, same + size), size // 2
    return same


def find_runs(text: np.ndarray, shortest: int) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of all runs with at least ``shortest`` symbols and two periods, sorted.

    ``text`` is as for ``lyndon_lengths``; runs don't cross zeros.
    """
    padded = np.append(text, 0).astype(np.uint32)
    data, found = padded.tobytes(), set()
    for order in (text, np.where(text > 0, text.max(initial=0) + 1 - text, 0)):
        lengths = np.array(lyndon_lengths(order.tolist()))
        roots = np.flatnonzero(text)
        after = roots + lengths[roots]
        roots = roots[(padded[after] == padded[roots]) | (padded[after - 1] == padded[roots - 1])]
        reached: dict[int, int] = {}
        for root, period in zip(roots.tolist(), lengths[roots].tolist()):
            if reached.get(period, 0) >= root + period:
                continue
            back = _common(data, root - 1, root + period - 1, root, -1)
            ahead = _common(data, root, root + period, len(text) - root - period, 1)
            reached[period] = root + period + ahead
            if back + period + ahead >= max(shortest, 2 * period):
                found.add((root - back, back + period + ahead, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _candidates(hashes: np.ndarray, texts: np.ndarray, size: int) -> np.ndarray:
    """Words that lie in a sequence of ``size`` words found at least twice in their text."""
    inside = np.zeros(len(hashes), bool)
    if len(hashes) < size:
        return inside
    keys = texts[: len(texts) - size + 1].astype(np.uint64)
    for k in range(size):
        keys = followed_by(keys, hashes[k : len(hashes) - size + 1 + k])
    whole = np.flatnonzero(texts[: len(keys)] == texts[size - 1 :])
    order = whole[np.argsort(keys[whole])]
    equal = keys[order[1:]] == keys[order[:-1]]
    for k in range(size):
        inside[order[1:][equal] + k] = True
        inside[order[:-1][equal] + k] = True
    return inside


def _runs_of_texts(hashes: np.ndarray, texts: np.ndarray, shortest: int) -> list[tuple[int, int, int]]:
    """All runs within the texts of a slice; starts count the slice's words."""
    places = np.flatnonzero(_candidates(hashes, texts, (shortest + 1) // 2))
    if not len(places):
        return []
    new = (np.diff(places, prepend=-2) > 1) | (np.diff(texts[places], prepend=-1) > 0)
    at = np.arange(len(places)) + np.cumsum(new)
    text, origin = np.zeros(at[-1] + 1, np.int64), np.zeros(at[-1] + 1, np.int64)
    text[at] = np.unique(hashes[places], return_inverse=True)[1] + 1
    origin[at] = places
    return [(int(origin[start]), length, period) for start, length, period in find_runs(text, shortest)]


def collapse_runs(docs: DataFrame, shortest: int = 12) -> DataFrame:
    """``docs`` with its periodic runs of words, and its text without their repeats.

    Words are divided by white space.  ``runs`` lists every stretch of at least
    ``shortest`` words and two periods that no neighbouring word extends: its
    first word's number (from 0), its length and its smallest period, sorted by
    start and period.  ``collapsed`` joins the words by one space and leaves out
    those that a run contains after its first period.  A null or empty text has no
    runs and an empty ``collapsed``.  Repeated rows are kept.  Earlier columns named
    ``runs`` or ``collapsed`` are replaced, others kept.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, bounds in text_slices(batches, "_text"):
            words = find_words(data, bounds, GAPS, lower=False)
            firsts = np.searchsorted(words.texts, np.arange(len(batch) + 1))
            runs: list[list[dict]] = [[] for _ in range(len(batch))]
            repeats = np.zeros(len(words.hashes) + 1, np.int64)
            for start, length, period in _runs_of_texts(words.hashes, words.texts, shortest):
                text = words.texts[start]
                runs[text].append({"start": start - int(firsts[text]), "length": length, "period": period})
                repeats[start + period] += 1
                repeats[start + length] -= 1
            kept = np.cumsum(repeats)[:-1] == 0
            raw, collapsed = data.tobytes(), []
            for text, found in enumerate(runs):
                own = raw[bounds[text] : bounds[text + 1]].split()
                collapsed.append(b" ".join(compress(own, kept[firsts[text] : firsts[text + 1]].tolist()) if found else own))
            rest = batch.column("_row")
            yield pa.RecordBatch.from_arrays([rest, pa.array(runs, RUN_TYPE), pa.array(collapsed, pa.binary())], names=["_row", "runs", "collapsed"])

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("runs", "collapsed")]
    rows = docs.select(F.struct(*kept).alias("_row"), F.col("text").cast("binary").alias("_text"))
    schema = T.StructType([rows.schema["_row"]]).add("runs", RUNS).add("collapsed", "binary")
    return rows.mapInArrow(collapse, schema).select("_row.*", "runs", F.col("collapsed").cast("string").alias("collapsed"))
