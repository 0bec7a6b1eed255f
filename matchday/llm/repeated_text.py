"""Removing passages that occur more than once in a corpus, byte for byte.

A suffix array finds repeated substrings, but a corpus doesn't fit one array.
So the text is cut into stretches such that equal substrings always meet: every
substring of the wanted length is filed under the smallest hash among its
64-byte pieces, and neighbours filed under the same piece form one stretch.
Stretches whose piece occurs once can't repeat.  Equal stretches are counted,
not compared.

Different stretches with a common piece are filed again, under a longer piece
around it: 166 bytes of 200.  Few unrelated texts share that much.  The stretches
that still have company are gathered, and suffix arrays find what they share.
Where very many different stretches share a piece (a passage that thousands of
documents quote), they are filed under ever longer pieces instead, which takes
three more steps at most and a few rows per stretch.

No text is shuffled to find partners.  Every step reads its texts twice: first it
writes hashes only, then the text of those stretches that have a partner.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.llm.suffix import repeated_starts
from matchday.llm.words import HashSet, followed_by, hash_set
from matchday.sources.tables import written

PIECE = 64
GATHERED = 256  # different stretches of one piece that are compared in one place
TEXTS = 1000  # texts cut at a time
ARRAY_BYTES = 400_000
PLACES = 1 << 24


def _piece_hashes(text: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the PIECE bytes that start at each place."""
    with np.errstate(over="ignore"):
        hashes, base, size = text.astype(np.uint64) + np.uint64(1), np.uint64(0x9E3779B97F4A7C15), 1
        while size < PIECE:
            hashes = hashes[:-size] * base + hashes[size:]
            base, size = base * base, 2 * size
        hashes ^= hashes >> np.uint64(31)
        hashes *= np.uint64(0xBF58476D1CE4E5B9)
        return hashes ^ hashes >> np.uint64(29)


def stretches(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The stretches of one text: hash of the piece, first byte, place of the piece in it, and number of substrings."""
    found = [[np.empty(0, np.uint64)], *([np.empty(0, np.int64)] for _ in range(3))]
    for first in range(0, len(data) - length + 1, PLACES // 2):
        hashes = _piece_hashes(np.frombuffer(data, np.uint8)[first : first + PLACES // 2 + length - 1])
        smallest = hashes & ~np.uint64(PLACES - 1) | np.arange(len(hashes), dtype=np.uint64)  # the first of equals
        width, size = length - PIECE + 1, 1
        while 2 * size <= width:
            smallest, size = np.minimum(smallest[:-size], smallest[size:]), 2 * size
        if size < width:
            smallest = np.minimum(smallest[: size - width], smallest[width - size :])
        place = (smallest & np.uint64(PLACES - 1)).astype(np.int64)
        start = np.flatnonzero(np.diff(place, prepend=-1))
        for column, values in zip(found, (hashes[place[start]], start + first, place[start] - start, np.diff(start, append=len(place)))):
            column.append(values)
    return tuple(map(np.concatenate, found))


@dataclass
class Stretches:
    """Stretches of several texts: text's row, piece's hash, first byte, place of the piece, and content."""

    rows: np.ndarray
    pieces: np.ndarray
    starts: np.ndarray
    places: np.ndarray
    parts: list[bytes]

    @property
    def keys(self) -> np.ndarray:
        """A hash of each stretch's piece and position."""
        return followed_by(followed_by(self.rows.astype(np.int64).view(np.uint64), self.starts.astype(np.int64).view(np.uint64)), self.pieces)


def _cut_texts(length: int, known: HashSet) -> Callable[[pd.DataFrame], Iterator[Stretches]]:
    """Cuts whole texts; leaves out stretches whose piece isn't known to occur twice."""

    def cut(batch: pd.DataFrame) -> Iterator[Stretches]:
        for first in range(0, len(batch), TEXTS):
            columns, parts = [], []
            for row, data in zip(batch["row"].iloc[first : first + TEXTS], batch["text"].iloc[first : first + TEXTS]):
                piece, start, place, n = stretches(data, length)
                kept = known.holds(piece)
                piece, start, place, past = piece[kept], start[kept], place[kept], (start + n + length - 1)[kept]
                columns.append((np.full(len(piece), row), piece, start, place))
                parts += [data[a:b] for a, b in zip(start.tolist(), past.tolist())]
            yield Stretches(*map(np.concatenate, zip(*columns)), parts)

    return cut


def _cut_parts(length: int, size: int, wide: int) -> Callable[[pd.DataFrame], Iterator[Stretches]]:
    """Files stretches with pieces of ``size`` bytes under pieces of ``length - wide + 1``.

    Substrings with about the same number of bytes before their piece stay
    together, ``wide`` of them at most, and the bytes that all of them have around
    the piece are added to it.  Equal substrings are treated equally.
    """
    added = length - size - wide + 1

    def cut(batch: pd.DataFrame) -> Iterator[Stretches]:
        found = []
        for row, start, place, part in zip(batch["row"], batch["start"], batch["place"], batch["part"]):
            last = len(part) - length
            for block in range(max(0, place - last) // wide, place // wide + 1):
                first, final = max(0, place - (block + 1) * wide + 1), min(last, place - block * wide)
                text, at = part[first : final + length], place - min(block * wide, added) - first
                found.append((row, xxhash.xxh3_64_intdigest(text[at : at + size + added], block), start + first, at, text))
        rows, pieces, starts, places, parts = zip(*found) if found else ((),) * 5
        yield Stretches(np.array(rows, np.int64), np.array(pieces, np.uint64), np.array(starts, np.int64), np.array(places, np.int64), list(parts))

    return cut


def _count_pieces(length: int):
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), TEXTS):
                pieces = np.concatenate([stretches(data, length)[0] for data in batch["text"].iloc[first : first + TEXTS]])
                pieces, n = np.unique(pieces, return_counts=True)
                yield pd.DataFrame({"piece": pieces.view(np.int64), "n": n})

    return count


def _hashes(cut: Callable[[pd.DataFrame], Iterator[Stretches]]):
    def hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for found in cut(batch):
                content = np.array(list(map(xxhash.xxh3_64_intdigest, found.parts)), np.uint64)
                columns = {"piece": found.pieces, "content": content, "key": found.keys}
                columns = {name: values.view(np.int64) for name, values in columns.items()}
                yield pd.DataFrame({**columns, "row": found.rows, "first": found.starts, "past": found.starts + np.array(list(map(len, found.parts)), np.int64)})

    return hashes


def _texts(cut: Callable[[pd.DataFrame], Iterator[Stretches]], chosen: HashSet, crowded: HashSet):
    def texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for found in cut(batch):
                kept = chosen.holds(found.keys)
                yield pd.DataFrame(
                    {
                        "piece": found.pieces[kept].view(np.int64),
                        "crowded": crowded.holds(found.pieces[kept]),
                        "row": found.rows[kept],
                        "start": found.starts[kept],
                        "place": found.places[kept],
                        "part": list(compress(found.parts, kept)),
                    }
                )

    return texts


def _runs(starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First and past-the-last bytes of what substrings at sorted starts cover."""
    new = np.flatnonzero(np.diff(starts, prepend=-length - 1) > length)
    return starts[new], np.append(starts[new[1:] - 1], starts[-1:]) + length


def _compare(length: int):
    def spans(part: pd.DataFrame) -> pd.DataFrame:
        rows = []
        for row, start, found in zip(part["row"], part["start"], repeated_starts(part["part"].to_list(), length)):
            if len(found):
                rows += [(row, start + a, start + b) for a, b in zip(*_runs(found, length))]
        return pd.DataFrame(rows, columns=["row", "first", "past"])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come sorted by piece; arrays are built over whole pieces."""
        held, size = [], 0
        for batch in batches:
            for _, group in batch.groupby("piece", sort=False):
                if size > ARRAY_BYTES and group["piece"].iloc[0] != held[-1]["piece"].iloc[0]:
                    yield spans(pd.concat(held))
                    held, size = [], 0
                held.append(group)
                size += int(group["part"].map(len).sum())
        if held:
            yield spans(pd.concat(held))

    return compare


def repeated_spans(docs: DataFrame, length: int = 200) -> DataFrame:
    """``(row, first, past)``: bytes covered by a substring of ``length`` bytes that also starts elsewhere.

    ``docs`` has ``row``, a key of its rows, and ``text`` as binary.  Rows with
    one key must have one text.  Spans of a row may overlap.
    """
    pieces = docs.mapInPandas(_count_pieces(length), "piece long, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    cut, source, size, spans = _cut_texts(length, hash_set(written(pieces.where("n > 1").select("piece"), "repeated-pieces"), "piece")), docs, PIECE, []
    while True:
        every = written(source.mapInPandas(_hashes(cut), "piece long, content long, key long, row long, first long, past long"), "stretches")
        kinds = written(every.groupBy("piece", "content").agg(F.count(F.lit(1)).alias("copies"), F.min("key").alias("key")), "different-stretches")
        spans.append(every.join(kinds.where("copies > 1").select("piece", "content"), ["piece", "content"]).select("row", "first", "past"))
        if size == length:
            return reduce(DataFrame.unionByName, spans)
        groups = kinds.groupBy("piece").agg(F.count(F.lit(1)).alias("kinds"), F.min("copies").alias("fewest")).where("kinds > 1 and fewest = 1")
        groups = written(groups, "shared-pieces")
        chosen = hash_set(written(kinds.join(groups, "piece").select("key"), "compared-stretches"), "key")
        crowded = hash_set(groups.where(F.col("kinds") > (GATHERED if size > PIECE else 0)).select("piece"), "piece")
        parts = written(source.mapInPandas(_texts(cut, chosen, crowded), "piece long, crowded boolean, row long, start long, place long, part binary"), "stretch-texts")
        few = parts.where("not crowded").repartition("piece").sortWithinPartitions("piece")
        spans.append(few.mapInPandas(_compare(length), "row long, first long, past long"))
        source, wide = parts.where("crowded"), -(-(length - size + 1) // 4)
        if source.isEmpty():
            return reduce(DataFrame.unionByName, spans)
        cut, size = _cut_parts(length, size, wide), length - wide + 1


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept_texts, removed_bytes, n_runs = [], [], []
        for data, spans in zip(batch.column("bytes"), batch.column("spans")):
            data, kept, at, removed, runs, last = data.as_py(), [], 0, 0, 0, -1
            for first, past in sorted((s["first"], s["past"]) for s in spans.as_py() or ()):
                if past <= at and runs:
                    continue
                runs += first > last
                kept.append(data[at : max(at, first)])
                removed += past - max(at, first)
                at = last = past
            kept_texts.append(b"".join([*kept, data[at:]]))
            removed_bytes.append(removed)
            n_runs.append(runs)
        added = [pa.array(kept_texts, pa.binary()), pa.array(removed_bytes, pa.int64()), pa.array(n_runs, pa.int64())]
        yield pa.RecordBatch.from_arrays([batch.column("doc"), batch.column("n_bytes"), *added], names=["doc", "n_bytes", "kept", "n_removed", "n_spans"])


def remove_repeated_text(docs: DataFrame, length: int = 200) -> DataFrame:
    """The columns of ``docs`` but ``text``, with ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``.

    ``kept`` holds the UTF-8 bytes of ``text`` that no repeated substring of
    ``length`` bytes covers, joined; ``n_spans`` counts the maximal runs removed.
    Every copy is removed.  A null text is empty.  Substrings don't cross texts.
    Earlier columns of these names are replaced, all others kept.
    """
    added = ("text", "n_bytes", "n_removed", "n_spans", "kept")
    row, data = F.xxhash64("text", "doc_id").alias("row"), F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    spans = repeated_spans(docs.select(row, data.alias("text")), length).distinct().groupBy("row").agg(F.collect_list(F.struct("first", "past")).alias("spans"))
    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in added])
    slim = docs.select(row, rest.alias("doc"), F.octet_length(data).cast("long").alias("n_bytes"), data.alias("bytes"))
    joined = slim.join(spans, "row", "left").drop("row")
    schema = joined.select("doc", "n_bytes").schema.add("kept", "binary").add("n_removed", "long").add("n_spans", "long")
    return joined.mapInArrow(_remove, schema).select("doc.*", "n_bytes", "kept", "n_removed", "n_spans")
