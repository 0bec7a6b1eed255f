"""Language identification with character models per language.

Each language has an interpolated Kneser-Ney model of up to five characters,
learned from a bounded sample of labelled documents.  A text gets the language
whose model needs the fewest nats per character.  Held-back labelled documents
calibrate two things: how likely a choice is right, given its lead over the
second best, and from which cross-entropy on a text fits no known language.

An n-gram is one integer with 12 bits per symbol.  Frequent letters are one
symbol; where training met more letters than there are symbols, as in languages
with very many characters, the rarer ones are two.  The models of all languages
share sorted arrays of these integers, so one binary search gives a
character's probability in every language.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = 5
BITS = 12
SINGLE = (1 << BITS) - 64  # symbols from here on start a pair
DISCOUNT = 0.75
UNKNOWN = "und"


@cache
def _lower_letters() -> np.ndarray:
    """For every code point its lower-case letter, or 0 if it is no letter."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        if (char := chr(code)).isalpha():
            lower = char.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


def _letters(text: str | None) -> np.ndarray:
    """The text's letters in lower case; any other characters between them become one 0."""
    codes = _lower_letters()[np.frombuffer((text or "").encode("utf-32-le", "replace"), np.uint32)]
    codes = np.concatenate([np.zeros(1, np.uint32), codes, np.zeros(1, np.uint32)])
    return codes[np.concatenate([[True], (codes[1:] != 0) | (codes[:-1] != 0)])]


def _grams(symbols: np.ndarray, n: int) -> np.ndarray:
    """All n-grams of a sequence, as integers."""
    packed = np.zeros(max(0, len(symbols) - n + 1), np.int64)
    for i in range(n):
        packed = packed << BITS | symbols[i : i + len(packed)]
    return packed


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


@dataclass
class Models:
    """The languages' models in shared arrays, one entry per order from 1 to ORDER."""

    languages: list[str]
    alphabet: np.ndarray  # sorted letters
    codes: np.ndarray  # their numbers from 2, frequent letters first
    keys: list[np.ndarray]  # sorted n-grams seen in any language
    logs: list[np.ndarray]  # their log probability in each language
    contexts: list[np.ndarray]  # sorted contexts of the order
    weights: list[np.ndarray]  # log weight each language gives the shorter context
    floor: float
    slope: float = 1.0
    offset: float = 0.0
    limit: float = np.inf

    def symbols(self, text: str | None) -> np.ndarray:
        """0 for a gap between words, 1 for a letter that training did not meet."""
        letters = _letters(text)
        if not len(self.alphabet):
            return np.minimum(letters, 1).astype(np.int64)
        at, known = _find(self.alphabet, letters)
        codes = np.where(letters == 0, 0, np.where(known, self.codes[at], 1))
        paired = codes >= SINGLE
        if not paired.any():
            return codes
        first = np.where(paired, SINGLE + (codes - SINGLE >> BITS), codes)
        both = np.stack([first, codes - SINGLE & (1 << BITS) - 1], axis=1)
        return both[np.stack([np.ones_like(paired), paired], axis=1)]

    def entropies(self, text: str | None) -> np.ndarray | None:
        """Nats per character in each language; None for a text without letters."""
        symbols = self.symbols(text)
        if not symbols.any():
            return None
        total = np.zeros(len(self.languages))
        for n in range(2, ORDER):  # the first characters have shorter contexts
            total += self._logs(_grams(symbols[:n], n), n).sum(axis=0)
        total += self._logs(_grams(symbols, ORDER), ORDER).sum(axis=0)
        return -total / (len(symbols) - 1)

    def _logs(self, grams: np.ndarray, n: int) -> np.ndarray:
        if n == 0:
            return np.full((len(grams), len(self.languages)), self.floor, np.float32)
        at, found = _find(self.keys[n - 1], grams)
        out = self.logs[n - 1][at]
        if not found.all():
            rest = grams[~found]
            shorter = self._logs(rest & ((1 << BITS * (n - 1)) - 1), n - 1)
            at, known = _find(self.contexts[n - 1], rest >> BITS)
            out[~found] = shorter + np.where(known[:, None], self.weights[n - 1][at], 0)
        return out

    def judge(self, text: str | None) -> tuple[str, float, bool, float]:
        """Language, probability that it is right, whether the text fits it, nats per character."""
        entropy = self.entropies(text)
        if entropy is None:
            return UNKNOWN, 0.0, False, float("nan")
        order = np.argsort(entropy, kind="stable")
        lead = entropy[order[1]] - entropy[order[0]] if len(order) > 1 else 1.0
        sure = 1 / (1 + np.exp(-np.clip(self.offset + self.slope * lead, -30, 30)))
        return self.languages[order[0]], float(sure), bool(entropy[order[0]] <= self.limit), float(entropy[order[0]])


def _merge(per_language: list[np.ndarray]) -> np.ndarray:
    return np.unique(np.concatenate(per_language))


def train(texts: dict[str, list[str]]) -> Models:
    """Models from texts by language.  A fifth of each language's texts only calibrates."""
    languages = sorted(texts)
    fitted = {lang: [t for i, t in enumerate(texts[lang]) if i % 5 or len(texts[lang]) < 5] for lang in languages}
    found, counts = np.unique(np.concatenate([_letters(t) for ts in fitted.values() for t in ts]), return_counts=True)
    found, counts = found[found > 0], counts[found > 0]
    codes = np.empty(len(found), np.int64)
    codes[np.argsort(-counts, kind="stable")] = np.arange(2, len(found) + 2)
    models = Models(languages, found, codes, [], [], [], [], -np.log(min(len(found) + 2, 1 << BITS)))
    streams = [np.concatenate([models.symbols(t) for t in fitted[lang]]) for lang in languages]
    tops = [np.unique(_grams(s, ORDER), return_counts=True) for s in streams]
    levels = [tops]
    for n in range(ORDER - 1, 0, -1):  # shorter n-grams count the different characters before them
        tops = [np.unique(keys & ((1 << BITS * n) - 1), return_counts=True) for keys, _ in tops]
        levels.insert(0, tops)
    for n, level in enumerate(levels, 1):
        keys, contexts = _merge([k for k, _ in level]), _merge([k >> BITS for k, _ in level])
        logs, weights = np.empty((len(keys), len(languages)), np.float32), np.zeros((len(contexts), len(languages)), np.float32)
        shorter = models._logs(keys & ((1 << BITS * (n - 1)) - 1), n - 1)
        for i, (own, count) in enumerate(level):
            first = np.searchsorted(contexts, own >> BITS)
            total, kinds = np.bincount(first, count, len(contexts)), np.bincount(first, minlength=len(contexts))
            seen = np.maximum(total, 1)
            weight = np.where(total > 0, DISCOUNT * kinds / seen, 1.0)
            weights[:, i] = np.log(weight)
            at = np.searchsorted(contexts, keys >> BITS)
            chance = weight[at] * np.exp(shorter[:, i])
            chance[np.searchsorted(keys, own)] += (count - DISCOUNT) / seen[first]
            logs[:, i] = np.log(chance)
        models.keys.append(keys)
        models.logs.append(logs)
        models.contexts.append(contexts)
        models.weights.append(weights)
    _calibrate(models, texts)
    return models


def _calibrate(models: Models, texts: dict[str, list[str]]) -> None:
    leads, right, lowest = [], [], []
    for i, lang in enumerate(models.languages):
        for text in texts[lang][::5]:
            entropy = models.entropies(text)
            if entropy is not None:
                best = np.partition(entropy, min(1, len(entropy) - 1))
                leads.append(best[1] - best[0] if len(best) > 1 else 1.0)
                right.append(float(entropy.argmin() == i))
                lowest.append(best[0])
    if not leads:
        return
    x, y = np.array(leads), np.array(right)
    models.limit = float(np.quantile(lowest, 0.99) + 6 * (np.quantile(lowest, 0.75) - np.quantile(lowest, 0.25)) + 0.1)
    w = np.zeros(2)
    design = np.stack([np.ones_like(x), x], axis=1)
    for _ in range(50):  # logistic regression by Newton's method, with a weak prior
        p = 1 / (1 + np.exp(-design @ w))
        slope = design.T @ (y - p) - 0.05 * w
        curve = (design * (p * (1 - p))[:, None]).T @ design + 0.05 * np.eye(2)
        w += np.linalg.solve(curve, slope)
    models.offset, models.slope = map(float, w)


def labelled_sample(docs: DataFrame, per_language: int) -> dict[str, list[str]]:
    """About ``per_language`` whole texts of each language, chosen by a hash of ``doc_id``."""
    labelled = docs.where("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return {}
    share = F.create_map(*[F.lit(v) for lang, n in counts.items() for v in (lang, min(1.0, per_language / n))])
    place: Column = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    texts: dict[str, list[str]] = {}
    for row in labelled.where(place < share[F.col("lang")]).select("doc_id", "lang", "text").orderBy("doc_id", "text").toLocalIterator():
        texts.setdefault(row["lang"], []).append(row["text"])
    return texts


def identify_languages(docs: DataFrame, labelled: DataFrame, per_language: int = 500) -> DataFrame:
    """The columns of ``docs`` but ``text``, with ``lang_pred``, ``score``, ``fits`` and ``nats``.

    The models learn from ``text`` and ``lang`` of about ``per_language`` rows of
    ``labelled`` for each language; predictions use ``text`` alone.  ``score`` is
    the calibrated probability that the language is right; ``fits`` is false if
    the text resembles none of the languages.  Texts that are null or have no
    letters, and all texts if nothing is labelled, get ``und`` with score 0.  Of
    languages that fit equally well the first by name is chosen.  Earlier columns
    with the names of the new ones are replaced, all others kept.
    """
    added = ("lang_pred", "score", "fits", "nats")
    texts = labelled_sample(labelled, per_language)
    models = docs.sparkSession.sparkContext.broadcast(train(texts) if texts else None)

    @F.pandas_udf("lang_pred string, score double, fits boolean, nats double")
    def judged(texts: pd.Series) -> pd.DataFrame:
        known = models.value
        return pd.DataFrame([known.judge(t) if known else (UNKNOWN, 0.0, False, np.nan) for t in texts], columns=added)

    doc = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in (*added, "text")])
    return docs.select(doc.alias("doc"), judged("text").alias("judged")).select("doc.*", "judged.*")
