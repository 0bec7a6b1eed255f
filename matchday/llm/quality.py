"""Document quality by co-training two classifiers on different views.

One classifier sees the words of a text, the other only the page's metadata: its
source, language and length, and how it is set (shares of capitals, digits and
signs, lengths of words and lines).  Both start from a bounded sample of labelled
documents.  All other documents take part in every round: each classifier labels
those it is surest about, and the other one learns from them.  Tasks learn from
their own documents together with the labelled sample, and the mean of what they
learned starts the next round.  Held-back labelled documents calibrate both views,
weigh them against each other and set the threshold, so that few good documents
are rejected.  All documents are then scored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.llm.words import text_slices
from matchday.sources.tables import written

WORD_FEATURES = 1024
META_FEATURES = 64
MAX_WORDS = 300_000
ROUNDS = 4
BLOCK = 4096  # documents a task learns from at once
TOGETHER = 1024  # documents whose features are passed on at once
SIGNS = bytes(range(33, 48)) + bytes(range(58, 65)) + bytes(range(91, 97)) + bytes(range(123, 127))
KINDS = np.zeros(256, np.int64)  # of a byte: other, capital, small letter, digit, sign, space, line end
for _kind, _bytes in enumerate((range(65, 91), range(97, 123), range(48, 58), SIGNS, b" \t\r", b"\n"), 1):
    KINDS[list(_bytes)] = _kind


class _WordFeatures(dict[bytes, int]):
    """A word's feature: signs at its end, if it has any, else the lower-cased word."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > MAX_WORDS:
            self.clear()
        signs = word[len(word.rstrip(SIGNS)) :] if word[-1] in SIGNS else b""
        feature = self[word] = zlib.crc32(signs) % 256 if signs else 256 + zlib.crc32(word.lower()) % (WORD_FEATURES - 256)
        return feature


def views(text: bytes, source: str | None, lang: str | None, words: _WordFeatures) -> tuple[np.ndarray, np.ndarray]:
    """Features of the text's words, and of the page's metadata."""
    found = text.split()
    counts = np.bincount(np.fromiter(map(words.__getitem__, found), np.int64, len(found)), minlength=WORD_FEATURES)
    content = np.sqrt(counts / max(1, len(found)))
    kinds = np.bincount(KINDS[np.frombuffer(text, np.uint8)], minlength=7)
    meta = np.zeros(META_FEATURES)
    meta[:7] = np.sqrt(kinds / max(1, len(text)))
    meta[7] = kinds[1] / max(1, kinds[1] + kinds[2])
    meta[8:11] = np.log1p([len(text), len(text) / max(1, len(found)), len(text) / (1 + kinds[6])])
    meta[8:11] /= 10
    meta[12 + zlib.crc32(f"lang {lang}".encode()) % 20] = 0.2
    meta[32 + zlib.crc32(f"source {source}".encode()) % 32] = 0.2
    return content.astype(np.float32), meta.astype(np.float32)


def _fit(x: np.ndarray, y: np.ndarray, start: np.ndarray | None = None, steps: int = 60) -> np.ndarray:
    """Logistic regression by accelerated gradient steps; both classes weigh the same."""
    x, y = np.concatenate([x, np.ones((len(x), 1), np.float32)], axis=1), y.astype(np.float32)
    squares = np.concatenate([(part * part).sum(axis=1) for part in np.array_split(x, 1 + len(x) // 512)])
    weight = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y == 0).sum())).astype(np.float32)
    w = np.zeros(x.shape[1], np.float32) if start is None else start.astype(np.float32)
    ahead, rate = w, 4.0 / max(1e-6, float(weight @ squares))
    for i in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30)))
        new = ahead - rate * (x.T @ (weight * (p - y)) + 1e-5 * ahead)
        ahead, w = new + i / (i + 3) * (new - w), new
    return w


def _margin(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return x @ w[:-1] + w[-1]


@dataclass
class Judge:
    content: np.ndarray
    meta: np.ndarray
    combine: np.ndarray  # weights of both calibrated views, and an offset
    threshold: float

    def score(self, content: np.ndarray, meta: np.ndarray) -> np.ndarray:
        both = np.stack([_margin(content, self.content), _margin(meta, self.meta)], axis=1)
        return 1 / (1 + np.exp(-np.clip(_margin(both, self.combine), -30, 30)))


def _calibrated(weights: list[np.ndarray], views_held: list[np.ndarray], label: np.ndarray, most_rejected: float = 0.005) -> Judge:
    """Both views combined, with a threshold that rejects at most that share of the good held-back documents."""
    margins = np.stack([_margin(x, w) for x, w in zip(views_held, weights)], axis=1)
    judge = Judge(weights[0], weights[1], _fit(margins, label, steps=400), 0.5)
    good = judge.score(*views_held)[label == 1]
    judge.threshold = float(min(0.5, np.quantile(good, most_rejected)))
    return judge


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packed features ``x`` in place of the text and its metadata, for a few documents at a time."""
    words = _WordFeatures()
    for part, _, _ in text_slices(batches, "text"):
        for start in range(0, len(part), TOGETHER):
            docs = part.slice(start, TOGETHER)
            pages = zip(*(docs.column(c).to_pylist() for c in ("text", "source", "lang")))
            found = [np.concatenate(views(text or b"", source, lang, words)).astype(np.float16).tobytes() for text, source, lang in pages]
            docs = docs.drop_columns(["text", "source", "lang"])
            yield pa.RecordBatch.from_arrays([*docs.columns, pa.array(found, pa.binary())], names=[*docs.schema.names, "x"])


def _unpacked(rows: Sequence[bytes]) -> list[np.ndarray]:
    """Both views of documents whose features were packed."""
    x = np.frombuffer(b"".join(rows), np.float16).reshape(-1, WORD_FEATURES + META_FEATURES).astype(np.float32)
    return [x[:, :WORD_FEATURES], x[:, WORD_FEATURES:]]


def _cuts(features: DataFrame, weights: list[np.ndarray], low: float, high: float) -> list[list[float]] | None:
    """Per view the margins below and above which its surest shares of all documents lie; None without documents."""

    @F.pandas_udf("content float, meta float")
    def margins(rows: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({name: _margin(x, w) for name, x, w in zip(("content", "meta"), _unpacked(rows), weights)})

    found = features.select(margins("x").alias("m")).agg(*[F.percentile_approx(f"m.{view}", [low, 1 - high]) for view in ("content", "meta")]).first()
    return None if found[0] is None else list(found)


def _sure(margin: np.ndarray, cuts: list[float]) -> np.ndarray:
    """1 for surely good, 0 for surely bad, -1 for neither; a margin that would be both is neither."""
    low, high = margin <= cuts[0], margin >= cuts[1]
    return np.where(low == high, -1, high.astype(int))


def _learn_from_each_other(features: DataFrame, sample: Broadcast, weights: list[np.ndarray], cuts: list[list[float]]) -> list[np.ndarray]:
    """New weights of both views, each learned from the other's surest labels and the labelled sample."""

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, label = sample.value
        totals, n = [np.zeros(len(w)) for w in weights], 0
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                block = _unpacked(batch.column("x").slice(start, BLOCK).to_pylist())
                labels = [_sure(_margin(x, w), cut) for x, w, cut in zip(block, weights, cuts)]
                n += len(block[0])
                for i, other in enumerate(reversed(labels)):
                    y = np.concatenate([label, other[other >= 0]])
                    totals[i] += len(block[0]) * _fit(np.concatenate([known[i], block[i][other >= 0]]), y, weights[i], steps=30)
        for i, total in enumerate(totals):
            view, place = np.full(len(total), i, np.int32), np.arange(len(total), dtype=np.int32)
            yield pa.RecordBatch.from_pydict({"view": view, "place": place, "total": total, "n": np.full(len(total), n)})

    learned = features.select("x").mapInArrow(learn, "view int, place int, total double, n long")
    means = learned.groupBy("view", "place").agg((F.sum("total") / F.sum("n")).alias("mean")).collect()
    new = [np.zeros_like(w) for w in weights]
    for row in means:
        new[row["view"]][row["place"]] = row["mean"]
    return new


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = 4000) -> Judge | None:
    """A judge learned from about ``sample`` labelled documents, chosen by a hash of ``doc_id``, and all others without labels.

    None if the sample doesn't hold documents of both classes.
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("label"))
    place = F.pmod(F.xxhash64("doc_id", F.lit("quality")), F.lit(1 << 30)) / float(1 << 30)
    near = place < sample / max(1, known.count())
    key = F.xxhash64("doc_id", "text").alias("key")
    inputs = docs.select("doc_id", key, F.col("text").cast("binary").alias("text"), "source", "lang")
    labelled = inputs.where(near).join(known.where(near), "doc_id").select("key", F.col("label").cast("int").alias("label"), "text", "source", "lang")
    found = sorted((r["key"], r["label"], bytes(r["x"])) for r in labelled.mapInArrow(_features, "key long, label int, x binary").toLocalIterator())
    label, held = np.array([r[1] for r in found]), np.arange(len(found)) % 4 == 0
    if len(np.unique(label[~held])) < 2 or len(np.unique(label[held])) < 2:
        return None
    both = _unpacked([r[2] for r in found])
    fitted = [x[~held] for x in both]
    weights = [_fit(x, label[~held]) for x in fitted]
    context = docs.sparkSession.sparkContext
    used, shared = context.broadcast(np.array([r[0] for r in found])), context.broadcast((fitted, label[~held]))

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for part, _, _ in text_slices(batches, "text"))
        return _features(part.filter(pa.array(~np.isin(part.column("key"), used.value))).drop_columns(["key"]) for part in parts)

    features = written(inputs.drop("doc_id").mapInArrow(others, "x binary"), "quality-features")
    good = float((label[~held] == 1).mean())
    for turn in range(1, ROUNDS + 1):
        share = turn / (2 * ROUNDS)
        cuts = _cuts(features, weights, share * (1 - good), share * good)
        if cuts is None:
            break
        weights = _learn_from_each_other(features, shared, weights, cuts)
    return _calibrated(weights, [x[held] for x in both], label[held])


def _judged(docs: DataFrame, labels: DataFrame, sample: int) -> DataFrame:
    """``doc``, a row of ``docs``, and ``judged`` with its ``quality_score`` and ``keep``."""
    judge = docs.sparkSession.sparkContext.broadcast(learn_quality(docs, labels, sample))

    @F.pandas_udf("quality_score double, keep boolean")
    def judged(texts: pd.Series, sources: pd.Series, langs: pd.Series) -> pd.DataFrame:
        known, words, rows = judge.value, _WordFeatures(), []
        for text, source, lang in zip(texts, sources, langs):
            if not (text or b"").split(None, 1):
                rows.append((0.0, False))
            elif known is None:
                rows.append((0.5, True))
            else:
                score = float(known.score(*(x[None] for x in views(text, source, lang, words)))[0])
                rows.append((score, score >= known.threshold))
        return pd.DataFrame(rows, columns=["quality_score", "keep"])

    doc = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    return docs.select(doc.alias("doc"), judged(F.col("text").cast("binary"), "source", "lang").alias("judged"))


def judge_quality(docs: DataFrame, labels: DataFrame, sample: int = 4000) -> DataFrame:
    """``docs`` with ``quality_score`` (probability of good quality) and ``keep``.

    A text that is null or has no words gets score 0 and isn't kept.  Without
    labels of both classes nothing can be learned: all other texts get 0.5 and
    are kept.  Earlier columns of these names are replaced, all others kept.
    """
    columns = [F.col(f"doc.`{c}`") for c in docs.columns if c not in ("quality_score", "keep")]
    return _judged(docs, labels, sample).select(*columns, "judged.*")


def drop_poor_documents(docs: DataFrame, labels: DataFrame, sample: int = 4000) -> DataFrame:
    """The rows of ``docs`` that ``judge_quality`` keeps, with their own columns alone."""
    return _judged(docs, labels, sample).where("judged.keep").select("doc.*")
