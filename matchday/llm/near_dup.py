"""Near-duplicate documents by SimHash and Golay-code fuzzy hashing.

A document's fingerprint has a bit for each of 64 positions, set if more than
half of its word shingles' hashes have it.  Fingerprints within three bits are
linked.  To find such pairs without comparing all, a fingerprint is cut into
three segments.  Three errors cannot put two or more into two segments, so two
of the three segments differ by at most one bit each.

Each segment, padded to 23 bits, is decoded with the perfect binary Golay code:
every 23-bit word is within three bits of exactly one codeword, and its index
is the segment's key.  A word and all its one-bit neighbours decode to one or
six codewords, so a fingerprint that looks up those few keys meets every
fingerprint whose segment differs by one bit.  Keys of two segments are joined
into one, and each meeting is verified by counting the differing bits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchday.operators.graph import connected_components
from matchday.sources.tables import written

GENERATOR = 0b101011100011  # the Golay code's generator polynomial, x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width
BLOCK = 1 << 16
SEED = 42


def simhash(text: bytes | None, shingle: int = 3) -> int:
    """The 64-bit fingerprint of a text; 0 if it has no words.

    A-Z are lower-cased and ASCII white space separates words.  A text with
    fewer words than a shingle is one shingle.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    width = min(shingle, len(words))
    total = len(words) - width + 1
    counts = np.zeros(64, np.int64)
    for start in range(0, total, BLOCK):
        part = words[start : min(start + BLOCK, total) + width - 1]
        hashes = [xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in zip(*(part[i:] for i in range(width)))]
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > total).view(">u8")[0])


def _simhash_of(shingle: int) -> Callable[[Column], Column]:
    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle) for t in texts], np.uint64).view(np.int64))

    return fingerprint


def _remainder(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit polynomials divided by the generator: the error's syndrome."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= np.where(words >> bit & 1, GENERATOR << (bit - 11), 0)
    return words


@cache
def _errors() -> np.ndarray:
    """The one error pattern of at most three bits for each of the 2,048 syndromes."""
    patterns = np.array([sum(1 << b for b in bits) for n in range(4) for bits in combinations(range(23), n)])
    table = np.zeros(2048, np.int64)
    table[_remainder(patterns)] = patterns
    return table


def codeword_index(words: np.ndarray) -> np.ndarray:
    """Index (12 bits) of the codeword nearest to each 23-bit word."""
    return (words ^ _errors()[_remainder(words)]) >> 11


def _keys(fingerprints: np.ndarray) -> tuple[np.ndarray, list[list[np.ndarray]]]:
    """Own keys (n x 3) and, per fingerprint and segment pair, the keys to look up."""
    own, near = [], []
    for first, width in SEGMENTS:
        part = (fingerprints >> np.uint64(first)).astype(np.int64) & ((1 << width) - 1)
        own.append(codeword_index(part))
        flipped = np.concatenate([part[:, None], part[:, None] ^ (1 << np.arange(width))], axis=1)
        near.append([np.unique(row) for row in codeword_index(flipped.ravel()).reshape(flipped.shape)])
    pairs = list(combinations(range(3), 2))
    joined = np.stack([(p << 24) | own[a] << 12 | own[b] for p, (a, b) in enumerate(pairs)], axis=1)
    probes = [
        np.concatenate([((p << 24) | near[a][i][:, None] << 12 | near[b][i]).ravel() for p, (a, b) in enumerate(pairs)])
        for i in range(len(fingerprints))
    ]
    return joined, probes


def _with_keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), 2000):
            part = batch["fp"].iloc[start : start + 2000]
            own, probes = _keys(part.to_numpy(np.int64).view(np.uint64))
            yield pd.DataFrame({"fp": part.to_numpy(), "own": list(own.astype(np.int32)), "probes": [p.astype(np.int32) for p in probes]})


def close_pairs(fingerprints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs ``(src, dst)`` of distinct ``fp`` values that differ by at most ``max_bits`` (up to 3) bits."""
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must lie between 0 and 3")
    keyed = written(fingerprints.select("fp").distinct().mapInPandas(_with_keys, "fp long, own array<int>, probes array<int>"), "fingerprint-keys")
    index = keyed.select(F.explode("own").alias("key"), F.col("fp").alias("src"))
    lookup = keyed.select(F.explode("probes").alias("key"), F.col("fp").alias("dst"))
    return (
        index.join(lookup, (index["key"] == lookup["key"]) & (F.col("src") != F.col("dst")) & (F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= max_bits))
        .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
        .distinct()
    )


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """Per row of ``docs``: ``doc_id, row_hash, fp, component_id, group_fp``.

    Documents are in one group if a chain of links connects them; ``component_id``
    is the group's smallest ``doc_id`` (null if all are null) and ``group_fp``
    identifies the group.  ``row_hash`` identifies the row's id and text.  Null
    and empty texts have fingerprint 0.  Equal fingerprints are searched once,
    however many documents share them.
    """
    row_hash = F.xxhash64("text", "doc_id").alias("row_hash")
    marked = written(docs.select("doc_id", row_hash, _simhash_of(shingle)(F.col("text").cast("binary")).alias("fp")), "fingerprints")
    distinct = marked.groupBy("fp").agg(F.min("doc_id").alias("smallest"))
    links = written(close_pairs(distinct, max_bits), "fingerprint-links")
    linked = connected_components(links.select(F.col("src").alias("id")), links)
    groups = distinct.join(linked.select(F.col("id").alias("fp"), "component"), "fp", "left").select(
        "fp", "smallest", F.coalesce("component", "fp").alias("group_fp")
    )
    smallest = groups.groupBy("group_fp").agg(F.min("smallest").alias("component_id"))
    return marked.join(groups.drop("smallest").join(smallest, "group_fp"), "fp").select(
        "doc_id", "row_hash", "fp", "component_id", "group_fp"
    )


def fingerprint_hex(fp: str = "fp") -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(fp), 16, "0"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """One row of ``docs`` per group: a document with the group's smallest ``doc_id`` (null only if all are)."""
    grouped = near_duplicate_groups(docs, shingle, max_bits).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    staying = grouped.groupBy("group_fp").agg(F.min("row_hash").alias("row")).select("row")
    doc = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    rows = docs.select(doc.alias("doc"), F.xxhash64("text", "doc_id").alias("row")).join(staying, "row", "left_semi")
    copy = F.row_number().over(Window.partitionBy("row").orderBy("row"))
    return rows.withColumn("copy", copy).where("copy = 1").select("doc.*")
