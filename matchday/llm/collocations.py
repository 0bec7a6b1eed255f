"""Phrases whose words stand together more often than their parts suggest.

The text is read once per phrase length to find candidates.  N-grams are 64-bit
hashes here.  They are dealt to hash partitions, and each partition keeps a
Misra-Gries summary: counters for more n-grams than its mass divided by the
wanted frequency.  When a summary overflows, all counters are lowered together,
by so little in total that no frequent n-gram can fall out.  An n-gram can only
be frequent if its parts are, so longer ones are looked for where both shorter
parts survived.

The next reading counts every survivor exactly and notes one text that holds it.
The last one fetches the words of the frequent ones from those texts.  Between
tasks, counts travel as packed arrays, one for each hash partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchday.llm.words import HashSet, Words, byte_set, find_words, followed_by, hash_set, text_slices
from matchday.sources.tables import written

BREAKS = byte_set(*[(ord(c), ord(c)) for c in ".,;:!?"], (0x0A, 0x0D))
GAPS = byte_set((0x20, 0x20), (0x09, 0x09)) | BREAKS
PART_BYTES = 16 << 20  # text whose n-grams one hash partition has to hold, on average
HELD = 1 << 20  # different n-grams that a task sums before it passes them on
SPARE = 4  # a summary has this many times the counters it needs, so few rare n-grams survive
NO_LANGUAGE = "und"
PACKED = "part long, keys binary, counts binary, texts binary"


Counts = tuple[np.ndarray, np.ndarray, np.ndarray]  # keys, how often each occurs, and a hash of a text that holds it


def _merged(parts: list[Counts]) -> Counts:
    """Different keys, their summed counts and one text of each."""
    keys, counts, texts = (np.concatenate(column) for column in zip(*parts))
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts, texts[order][first]


def _packed(counts: Counts, parts: int) -> pa.RecordBatch:
    """One row for each hash partition that the keys fall into."""
    part = (counts[0] % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    part = part[order]
    first = np.flatnonzero(np.diff(part, prepend=-1))
    bounds = np.append(first, len(part))
    columns = [pa.array(part[first])]
    for values in counts:
        offsets = (bounds * values.itemsize).astype(np.int32)
        columns.append(pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(values[order])]))
    return pa.RecordBatch.from_arrays(columns, names=["part", "keys", "counts", "texts"])


def _unpacked(rows: pa.Table) -> list[Counts]:
    columns = [(rows.column(name), kind) for name, kind in (("keys", np.uint64), ("counts", np.int64), ("texts", np.uint32))]
    return list(zip(*[[np.frombuffer(value.as_buffer(), kind) for value in column] for column, kind in columns]))


def _summed(slices: Iterator[Counts], parts: int) -> Iterator[pa.RecordBatch]:
    """The packed counts of many slices, summed as far as they fit in memory."""
    waiting: list[Counts] = []
    size = 0
    for counts in slices:
        waiting.append(counts)
        size += len(counts[0])
        if size > 2 * HELD:
            waiting = [_merged(waiting)]
            size = len(waiting[0][0])
            if size > HELD:
                yield _packed(waiting.pop(), parts)
                size = 0
    if size:
        yield _packed(_merged(waiting), parts)


class Summary:
    """A mergeable Misra-Gries summary of weighted keys with at most ``capacity`` counters between merges."""

    def __init__(self, capacity: int):
        self.capacity, self.lost = capacity, 0
        self.held: Counts = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.uint32)
        self.waiting: list[Counts] = []
        self.n_waiting = 0

    def add(self, counts: Counts) -> None:
        self.waiting.append(counts)
        self.n_waiting += len(counts[0])
        if self.n_waiting > self.capacity:
            self.merge()

    def merge(self) -> None:
        keys, counts, texts = _merged([self.held, *self.waiting])
        self.waiting, self.n_waiting = [], 0
        if len(keys) > self.capacity:
            surplus = np.partition(counts, -self.capacity - 1)[-self.capacity - 1]
            kept = counts > surplus
            keys, counts, texts, self.lost = keys[kept], counts[kept] - surplus, texts[kept], self.lost + int(surplus)
        self.held = keys, counts, texts

    def at_least(self, threshold: int) -> np.ndarray:
        """All keys that may have ``threshold`` or more; none that has is missing if the capacity exceeds mass / threshold."""
        self.merge()
        return self.held[0][self.held[1] + self.lost >= threshold]


def _language_hashes(batch: pa.RecordBatch) -> np.ndarray:
    known: dict[str, int] = {}
    return np.array([known.setdefault(v, xxhash.xxh3_64_intdigest(v)) for v in batch.column("lang").to_pylist()], np.uint64)


def _same_piece(words: Words) -> np.ndarray:
    """A number that is equal for words of one piece only, a text's part without sentence signs."""
    return np.concatenate([[0], np.cumsum(BREAKS[words.data], dtype=np.int32)])[words.starts] + words.texts


def _grams(words: Words, languages: np.ndarray, known: list[HashSet], size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length up to ``size``: places where an n-gram begins whose shorter parts are all known, and its hashes."""
    pieces = _same_piece(words)
    keys, possible = followed_by(languages[words.texts], words.hashes), np.ones(len(pieces), bool)
    for n in range(1, size + 1):
        if n > 1:
            shorter = possible & known[n - 2].holds(keys)
            possible = shorter[:-1] & shorter[1:] & (pieces[: 1 - n] == pieces[n - 1 :])
            keys = followed_by(keys[:-1], words.hashes[n - 1 :])
        if not len(keys):
            return
        places = np.flatnonzero(possible)
        yield n, places, keys[places]


def _text_hashes(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.array([xxhash.xxh32_intdigest(data[a:b]) for a, b in zip(bounds[:-1], bounds[1:])], np.uint32)


def _gram_counts(docs: DataFrame, known: list[HashSet], sizes: range, parts: int) -> DataFrame:
    """Packed counts of the n-grams of the given lengths, summed within tasks only.

    Lengths whose survivors are known leave out all others.  Length 0 counts the words of each
    language; with it, every n-gram also names a text that holds it.
    """

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Counts]:
        for batch, data, bounds in text_slices(batches, "text"):
            words, languages = find_words(data, bounds, GAPS, lower=True), _language_hashes(batch)
            texts = _text_hashes(data, bounds) if 0 in sizes else np.zeros(len(batch), np.uint32)
            if 0 in sizes:
                yield _merged([(languages, np.bincount(words.texts, minlength=len(batch)), texts)])
            for n, places, keys in _grams(words, languages, known, sizes[-1]):
                if n in sizes:
                    wanted = known[n - 1].holds(keys) if n <= len(known) else slice(None)
                    keys, first, found = np.unique(keys[wanted], return_index=True, return_counts=True)
                    yield keys, found, texts[words.texts[places[wanted][first]]]

    return docs.mapInArrow(lambda batches: _summed(counts(batches), parts), PACKED)


def _survivors(counts: DataFrame, threshold: int) -> DataFrame:
    """Keys whose summed counts may reach ``threshold``, from one summary per hash partition."""

    def summarise(rows: pa.Table) -> pa.Table:
        received = _unpacked(rows)
        summary = Summary(SPARE * (1 + sum(int(n.sum()) for _, n, _ in received) // threshold))
        for part in received:
            summary.add(part)
        return pa.table({"key": summary.at_least(threshold).view(np.int64)})

    return counts.groupBy("part").applyInArrow(summarise, "key long")


def _totals(counts: DataFrame) -> DataFrame:
    """``(key, n, place)``: exact sums; ``place`` is a hash of the key and one text that holds it."""

    def add(rows: pa.Table) -> pa.Table:
        keys, n, texts = _merged(_unpacked(rows))
        return pa.table({"key": keys.view(np.int64), "n": n, "place": followed_by(keys, texts.astype(np.uint64)).view(np.int64)})

    return counts.groupBy("part").applyInArrow(add, "key long, n long, place long")


def _names(docs: DataFrame, known: list[HashSet], named: HashSet) -> DataFrame:
    """``(key, lang, size, phrase)`` of the n-grams at the places in ``named``, and perhaps of some others."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, data, bounds in text_slices(batches, "text"):
            words, hashes, texts = find_words(data, bounds, GAPS, lower=True), _language_hashes(batch), _text_hashes(data, bounds).astype(np.uint64)
            raw, languages = data.tobytes().lower(), batch.column("lang").to_pylist()  # bytes.lower changes A-Z only
            rows = [(key, lang, 0, "") for key, lang in dict(zip(hashes.view(np.int64).tolist(), languages)).items()]
            for size, places, keys in _grams(words, hashes, known, len(known)):
                here = named.holds(followed_by(keys, texts[words.texts[places]]))
                keys, first = np.unique(keys[here], return_index=True)
                for key, place in zip(keys.view(np.int64).tolist(), places[here][first].tolist()):
                    phrase = b" ".join(raw[words.starts[place] : words.ends[place + size - 1]].split())
                    rows.append((key, languages[words.texts[place]], size, phrase.decode()))
            kinds = (("key", pa.int64()), ("lang", pa.string()), ("size", pa.int32()), ("phrase", pa.string()))
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, (_, kind) in zip(zip(*rows), kinds)], names=[name for name, _ in kinds])

    return docs.mapInArrow(find, "key long, lang string, size int, phrase string")


def count_phrases(docs: DataFrame, longest: int = 4, at_least: int = 30) -> DataFrame:
    """``(lang, size, phrase, n)``: all phrases of up to ``longest`` words that occur ``at_least`` times in a language.

    Case (A-Z) is ignored; phrases don't cross ``. , ; : ! ?`` or line ends; a null
    language is ``und``.  The row with size 0 holds the number of all words.
    """
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.col("text").cast("binary").alias("text"))
    parts = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES
    known: list[HashSet] = []
    for size in range(1, longest + 1):
        survivors = _survivors(_gram_counts(texts, known, range(size, size + 1), parts), at_least)
        known.append(hash_set(written(survivors, f"frequent-grams-{size}"), "key"))
    totals = written(_totals(_gram_counts(texts, known, range(longest + 1), parts)), "gram-totals")
    frequent = totals.where(F.col("n") >= at_least)
    names = _names(texts, known, hash_set(frequent, "place")).groupBy("key").agg(F.min(F.struct("lang", "size", "phrase")).alias("name"))
    return totals.join(names, "key").select("name.*", "n").where((F.col("size") == 0) | (F.col("n") >= at_least))


def find_collocations(docs: DataFrame, longest: int = 4, at_least: int = 30, absorbed: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two or more words of each language, most tightly bound first.

    A phrase that occurs ``a`` times is cut in two where its parts, found ``l`` and
    ``r`` times, bind it least; its score is a million times their Dice coefficient,
    ``2000000 * a / (l + r)`` rounded down (the earliest of equal cuts counts).  A
    phrase inside a longer one that has at least ``absorbed`` percent of its
    occurrences is left out.  Returns ``lang, rank, phrase, a, l, r, n, score`` with
    ``n`` the words of the language; ties go to the more frequent phrase, then to
    the smaller in byte order.  ``docs`` needs ``text`` (null: empty) and ``lang``
    (null: ``und``) and may have any other columns; repeated rows count again.
    """
    counts = written(count_phrases(docs, longest, at_least), "phrase-counts")
    phrases = counts.where("size > 1").select("lang", "size", "phrase", F.col("n").alias("a"))
    part = counts.where("size > 0")
    words = F.split("phrase", " ")

    cuts = phrases.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"), words.alias("words"), "size")
    cuts = cuts.withColumn("first", F.array_join(F.slice("words", F.lit(1), "k"), " "))
    cuts = cuts.withColumn("rest", F.array_join(F.slice("words", F.col("k") + 1, F.col("size") - F.col("k")), " ")).drop("words")
    cuts = cuts.join(part.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    cuts = cuts.join(part.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    score = F.expr("CAST(2000000 AS DECIMAL(8, 0)) * CAST(a AS DECIMAL(20, 0)) DIV (CAST(l AS DECIMAL(20, 0)) + r)")
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = phrases.where("size > 2").select("lang", F.col("a").alias("longer"), words.alias("words"), "size")
    inner = inner.withColumn("length", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
    inner = inner.withColumn("start", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)))
    inner = inner.select("lang", F.array_join(F.slice("words", "start", "length"), " ").alias("phrase"), "longer")
    inner = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))

    kept = weakest.join(inner, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < absorbed * F.col("a"), F.lit(True)))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counts.where("size = 0").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
