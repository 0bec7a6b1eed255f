"""A distributed positional index, and the places where test phrases occur in a corpus.

The index holds postings ``(term, row, at)``: which word stands at which place of
which text.  Words are 64-bit hashes, and texts are told apart by a 64-bit hash,
so copies of a text are indexed once.  A phrase is found from its rarest word:
the postings of that word, moved back by its offset, give the places where the
phrase could begin, and the other words' postings must confirm them.

Only what a search can use is stored.  For phrases this means words that stand
beside a neighbour they also have in a test item; a fixed-size set of such pairs
keeps out the great mass of common words before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchday.llm.words import HashSet, byte_set, count_words, find_words, followed_by, hash_set, text_slices
from matchday.sources.tables import written

# Words are letters, digits and everything beyond ASCII.
GAPS = byte_set((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))


@F.arrow_udf(T.LongType())
def _n_words(texts: pa.Array) -> pa.Array:
    """The number of words of each text, given as bytes; null has none."""
    parts = text_slices(iter([pa.RecordBatch.from_arrays([texts], names=["text"])]), "text")
    return pa.array(np.concatenate([np.empty(0, np.int64), *[count_words(data, bounds, GAPS) for _, data, bounds in parts]]))


def _text_hash(text: str) -> Column:
    return F.xxhash64(F.col(text).cast("binary"))


def _item_words(items: DataFrame, length: int | None) -> DataFrame:
    """``(item_id, terms)``: every window of ``length`` words of each item, shorter items (or all, without length) as one window."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, bounds in text_slices(batches, "text"):
            words = find_words(data, bounds, GAPS, lower=True)
            ids, windows = [], []
            for item, own in enumerate(np.split(words.hashes.view(np.int64), np.searchsorted(words.texts, np.arange(1, len(batch))))):
                size = min(len(own), length or len(own))
                found = [own[i : i + size].tolist() for i in range(len(own) - size + 1)] if size else []
                ids += [item] * len(found)
                windows += found
            yield pa.RecordBatch.from_arrays([batch.column("item_id").take(pa.array(ids, pa.int64())), pa.array(windows, pa.list_(pa.int64()))], names=["item_id", "terms"])

    texts = items.select("item_id", F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(cut, texts.select("item_id").schema.add("terms", T.ArrayType(T.LongType())))


def _pairs(phrases: DataFrame) -> DataFrame:
    """Hashes of all neighbouring words of the phrases; a phrase of one word gives its word."""

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [np.empty(0, np.uint64)]
            for terms in batch.column("terms"):
                own = terms.values.to_numpy(zero_copy_only=False).view(np.uint64)
                keys.append(followed_by(own[:-1], own[1:]) if len(own) > 1 else own)
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(np.concatenate(keys)).view(np.int64))], names=["pair"])

    return phrases.select("terms").mapInArrow(pair, "pair long").distinct()


def postings(docs: DataFrame, text: str, terms: HashSet | None = None, pairs: HashSet | None = None) -> DataFrame:
    """The positional index of a text column: ``(term, row, at)``, ``row`` being the hash of the text.

    With ``terms`` only these words are indexed, with ``pairs`` only words that
    form one of these pairs with a neighbour (or are one alone).
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, bounds in text_slices(batches, "text"):
            words = find_words(data, bounds, GAPS, lower=True)
            kept = np.ones(len(words.hashes), bool) if terms is None and pairs is None else np.zeros(len(words.hashes), bool)
            if terms is not None:
                kept |= terms.holds(words.hashes)
            if pairs is not None and len(kept):
                kept |= pairs.holds(words.hashes)
                beside = pairs.holds(followed_by(words.hashes[:-1], words.hashes[1:])) & (words.texts[:-1] == words.texts[1:])
                kept[:-1] |= beside
                kept[1:] |= beside
            at = np.arange(len(kept)) - np.searchsorted(words.texts, words.texts)
            rows = batch.column("row").to_numpy(zero_copy_only=False)[words.texts[kept]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(words.hashes[kept].view(np.int64)), pa.array(rows, pa.int64()), pa.array(at[kept], pa.int32())], names=["term", "row", "at"]
            )

    return docs.select(_text_hash(text).alias("row"), F.col(text).cast("binary").alias("text")).mapInArrow(index, "term long, row long, at int").distinct()


def _rarest(phrases: DataFrame, index: DataFrame) -> DataFrame:
    """Each phrase with the offset and hash of its rarest word; phrases with a word that never occurs are left out."""
    words = phrases.select("phrase", F.posexplode("terms").alias("offset", "term"))
    counted = words.join(index.groupBy("term").agg(F.count(F.lit(1)).alias("n")), "term", "left")
    return counted.groupBy("phrase").agg(F.min(F.struct("n", "offset", "term")).alias("rarest")).where("rarest.n is not null").select("phrase", "rarest.*")


def phrase_matches(phrases: DataFrame, index: DataFrame) -> DataFrame:
    """``(phrase, row, start, past)`` for every occurrence of the phrases' ``terms``, word after word.

    ``phrase`` is a unique key of ``phrases``.  The rarest word's postings propose
    the places, all other words' postings are intersected with them.
    """
    begins = _rarest(phrases, index).join(index, "term").select("phrase", "row", (F.col("at") - F.col("offset")).alias("start")).where("start >= 0")
    words = phrases.select("phrase", F.size("terms").alias("size"), F.posexplode("terms").alias("offset", "term"))
    wanted = begins.join(words, "phrase").select("phrase", "row", "start", "size", "term", (F.col("start") + F.col("offset")).alias("at"))
    found = wanted.join(index, ["term", "row", "at"]).groupBy("phrase", "row", "start", "size").count()
    return found.where("count = size").select("phrase", "row", "start", (F.col("start") + F.col("size")).alias("past"))


def _hit_words(matches: DataFrame) -> DataFrame:
    """``(row, n_hit)``: how many words of each text any match covers."""
    before = F.max("past").over(Window.partitionBy("row").orderBy("start", "past").rowsBetween(Window.unboundedPreceding, -1))
    spans = matches.select("row", "start", "past").distinct().withColumn("before", F.coalesce(before, F.lit(0)))
    return spans.groupBy("row").agg(F.sum(F.greatest(F.lit(0), F.col("past") - F.greatest("start", "before"))).alias("n_hit"))


def find_test_passages(docs: DataFrame, items: DataFrame, length: int = 10) -> DataFrame:
    """``docs`` with the words they share with test items.

    ``items`` has ``item_id`` and ``text``.  Shared are ``length`` consecutive words
    of an item, or a whole item with fewer words; case (A-Z) and signs between
    words don't matter.  Adds ``n_words`` (words of the text), ``n_hit`` (those
    inside a shared passage) and ``items`` (the ids of the items concerned, each
    once, sorted as text).  Null and empty texts have no words.  Items without
    words or id, repeated items and copies of a document change nothing else.
    Earlier columns with the added names are replaced, others kept.
    """
    windows = written(_item_words(items.where("item_id is not null"), length).withColumn("phrase", F.xxhash64("terms")).distinct(), "test-windows")
    phrases = windows.select("phrase", "terms").dropDuplicates(["phrase"])
    index = written(postings(docs, "text", pairs=hash_set(_pairs(phrases), "pair")), "postings")
    matches = written(phrase_matches(phrases, index), "phrase-matches")
    named = matches.select("row", "phrase").distinct().join(windows.select("phrase", F.col("item_id").cast("string").alias("item")), "phrase")
    hits = _hit_words(matches).join(named.groupBy("row").agg(F.sort_array(F.collect_set("item")).alias("items")), "row")
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("n_words", "n_hit", "items")]
    rows = docs.select(F.struct(*kept).alias("doc"), _text_hash("text").alias("row"), _n_words(F.col("text").cast("binary")).alias("n_words"))
    return rows.join(hits, "row", "left").select(
        "doc.*", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items")
    )


def find_close_words(docs: DataFrame, items: DataFrame, within: int) -> DataFrame:
    """``(row, item_id, at)``: texts in which all words of an item stand close together, in any order.

    ``at`` is a place of the item's rarest word that lies among ``within``
    consecutive words holding every word of the item; ``row`` is the 64-bit hash of
    the text's bytes.  Items without words never match.
    """
    phrases = written(_item_words(items, None).withColumn("terms", F.array_distinct("terms")).withColumn("phrase", F.xxhash64("terms")).distinct(), "test-words")
    sets = phrases.select("phrase", "terms").dropDuplicates(["phrase"])
    words = sets.select("phrase", F.explode("terms").alias("term"))
    index = written(postings(docs, "text", terms=hash_set(words.select("term").distinct(), "term")), "postings")
    block = F.floor(F.col("at") / within)
    anchors = _rarest(sets, index).join(index, "term").select("phrase", "row", F.col("at").alias("anchor"))
    near = anchors.withColumn("block", F.explode(F.array(*[F.floor(F.col("anchor") / within) + d for d in (-1, 0, 1)])))
    near = near.join(words, "phrase").join(index.withColumn("block", block), ["term", "row", "block"]).where(F.abs(F.col("at") - F.col("anchor")) < within)
    around = near.groupBy("phrase", "row", "anchor").agg(F.collect_list(F.struct("at", "term")).alias("found"))
    around = around.join(sets.select("phrase", F.size("terms").alias("size")), "phrase")

    def complete(first: Column) -> Column:
        own = F.filter("found", lambda w: (w["at"] >= first["at"]) & (w["at"] < first["at"] + within))
        return (first["at"] <= F.col("anchor")) & (F.size(F.array_distinct(F.transform(own, lambda w: w["term"]))) == F.col("size"))

    return around.where(F.exists("found", complete)).join(phrases.select("phrase", "item_id"), "phrase").select("row", "item_id", F.col("anchor").alias("at"))
