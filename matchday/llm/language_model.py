"""Scoring documents with a recurrent language model learned from the corpus.

Word counts cover every training document.  The most frequent words have tokens
of their own; the others share tokens by their last two bytes, and within such
a token a word has its add-one share of the corpus's count.  The recurrent model
first learns from a sample of bounded size and then, on all executors at once,
from every training document; their weights are averaged.

Counts of the most frequent words travel to every task.  Counts of rare words,
of which there may be any number, meet the documents in a join.  Words are known
by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.llm import recurrent
from matchday.sources.tables import written

CLASSES = 64
VOCABULARY = CLASSES * 64
TAILS = 128  # tokens shared by words outside the vocabulary
FREQUENT = 100_000  # words whose counts are sent to every task
MAX_COUNTED = 500_000
END = b""  # no word is empty
FIRST_TOKENS = 600_000


def _words(text: bytes | None) -> list[bytes]:
    """Lower-cased (A-Z) runs of anything but ASCII white space, then the end."""
    return [*(text or b"").lower().split(), END]


def _key(word: bytes) -> int:
    """The word's hash as a signed 64-bit integer."""
    key = xxhash.xxh3_64_intdigest(word)
    return key - (1 << 64) if key >> 63 else key


def _tail(word: bytes) -> int:
    return xxhash.xxh32_intdigest(word[-2:]) % TAILS


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: Counter[bytes] = Counter()

    def out() -> pd.DataFrame:
        frame = pd.DataFrame({"word": map(_key, counts), "tail": map(_tail, counts), "n": counts.values()})
        counts.clear()
        return frame

    for batch in batches:
        for text in batch["text"]:
            counts.update(_words(text))
            if len(counts) > MAX_COUNTED:
                yield out()
    yield out()


@dataclass
class Lexicon:
    """What a task knows of the corpus's words."""

    frequent: dict[int, tuple[int, int]]  # word: its count, and its token or -1
    tail_logs: np.ndarray  # log10 of the counts that share a tail token, one added for each word and for any new one
    end: int


class _Tokens(dict[bytes, tuple[int, int, float]]):
    """Per word: its token, its count (-1: look it up) and its log10 share within the token, less that of its own count."""

    def __init__(self, lexicon: Lexicon):
        super().__init__()
        self.lexicon = lexicon

    def __missing__(self, word: bytes) -> tuple[int, int, float]:
        if len(self) > MAX_COUNTED:
            self.clear()
        count, token = self.lexicon.frequent.get(_key(word), (-1, -1))
        tail = _tail(word)
        known = self[word] = (token, count, 0.0) if token >= 0 else (tail, count, -float(self.lexicon.tail_logs[tail]))
        return known


def _refine(model: Broadcast, lexicon: Broadcast, rate: float):
    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens, weights, learned = _Tokens(lexicon.value), model.value, 0
        for batch in batches:
            ids = np.fromiter((tokens[w][0] for text in batch["text"] for w in _words(text)), np.int64)
            weights = recurrent.train(weights, ids, lexicon.value.end, rate)
            learned += len(ids)
        if learned:
            yield pd.DataFrame([(i, learned, part) for i, part in recurrent.blocks(weights)], columns=["block", "n", "part"])

    return learn


def _average(group: pd.DataFrame) -> pd.DataFrame:
    parts = np.average(np.stack(group["part"].to_list()), axis=0, weights=group["n"])
    return pd.DataFrame({"block": group["block"].iloc[:1], "part": [parts.astype(np.float32)]})


def _scorer(model: Broadcast, lexicon: Broadcast):
    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = _Tokens(lexicon.value)
        for batch in batches:
            documents, rows = [], []
            for text in batch["text"]:
                words = _words(text)
                found = [tokens[w] for w in words]
                ids, counts, shares = (np.array(x) for x in zip(*found))
                own = np.log10(np.maximum(counts, 0) + 1.0)
                rare = np.array([_key(words[i]) for i in np.flatnonzero(counts < 0)], np.int64)
                in_tail = own[ids < TAILS].sum()
                documents.append(ids)
                rows.append((len(words), int((counts > 0).sum()), own.sum(), shares.sum() + in_tail, rare))
            frame = pd.DataFrame(rows, columns=["n_tokens", "known", "base", "score", "rare"])
            frame["score"] += recurrent.score(model.value, documents, lexicon.value.end) / math.log(10)
            yield pd.concat([batch.drop(columns="text").reset_index(drop=True), frame], axis=1)

    return scored


def _place(label: str) -> Column:
    """A number in [0, 1) drawn from the document's id."""
    return F.pmod(F.xxhash64("doc_id", F.lit(label)), F.lit(1 << 30)) / float(1 << 30)


def score_documents(docs: DataFrame, training: Column) -> DataFrame:
    """Per row of ``docs``: ``doc_id, n_tokens, n_known, train_tokens, base_score, score``.

    ``training`` says which documents to learn from.  ``score`` is the model's
    log10 probability of the whole text with its end; ``base_score`` is that of
    add-one word frequencies.  ``n_known`` counts tokens that training has.  Null
    and empty texts consist of the end alone.  Without any training document all
    words are new, and the model knows their endings' equal shares only.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    learned = texts.where("training")
    counts = written(
        learned.select("text").mapInPandas(_count, "word long, tail int, n long").groupBy("word", "tail").agg(F.sum("n").alias("n")), "word-counts"
    )
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    frequent = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).collect()
    end = _key(END)
    top = [r for r in frequent if r["word"] == end] or [None]
    top = [r for r in [*top, *(r for r in frequent if r["word"] != end)][: VOCABULARY - TAILS]]
    own = {end if r is None else r["word"]: TAILS + i for i, r in enumerate(top)}
    frequencies = np.zeros(VOCABULARY)
    frequencies[TAILS : TAILS + len(top)] = [r["n"] if r else 0 for r in top]
    masses = np.ones(TAILS)
    for row in counts.groupBy("tail").agg(F.sum("n").alias("n"), F.count("n").alias("words")).collect():
        masses[row["tail"]] += row["n"] + row["words"]
        frequencies[row["tail"]] += row["n"]
    for r in top:
        if r:
            masses[r["tail"]] -= r["n"] + 1
            frequencies[r["tail"]] -= r["n"]
    lexicon = Lexicon({r["word"]: (r["n"], own.get(r["word"], -1)) for r in frequent}, np.log10(masses), own[end])
    lexicon.frequent.setdefault(end, (0, own[end]))
    shared = spark.sparkContext.broadcast(lexicon)

    weights = recurrent.new_weights(frequencies, CLASSES)
    first = learned.where(_place("first") < min(1.0, FIRST_TOKENS / max(1, total))).select("doc_id", "text").orderBy("doc_id", "text")
    tokens = _Tokens(lexicon)
    ids = [np.array([tokens[w][0] for w in _words(row["text"])]) for row in first.toLocalIterator()]
    if ids:
        weights = recurrent.train(weights, np.concatenate(ids), lexicon.end, passes=2)
    model = spark.sparkContext.broadcast(weights)
    refined = learned.select("text").mapInPandas(_refine(model, shared, 0.02), "block int, n long, part array<float>")
    parts = refined.groupBy("block").applyInPandas(_average, "block int, part array<float>").orderBy("block").collect()
    if parts:
        model = spark.sparkContext.broadcast(recurrent.from_blocks(weights, [np.array(r["part"]) for r in parts]))

    rows = texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    scored = written(
        rows.mapInPandas(_scorer(model, shared), "row long, doc_id long, n_tokens long, known long, base double, score double, rare array<long>"),
        "document-scores",
    )
    rare = (
        scored.select("row", F.explode("rare").alias("word"))
        .join(counts.select("word", "n"), "word")
        .groupBy("row")
        .agg(F.sum(F.log10(F.col("n") + 1.0)).alias("more"), F.count("n").alias("more_known"))
    )
    more = F.coalesce("more", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("base") + more - F.col("n_tokens") * math.log10(total + distinct + 1)).alias("base_score"),
        (F.col("score") + more).alias("score"),
    )
