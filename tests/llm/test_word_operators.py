"""Phrase, collocation and run searches against plain versions of what they compute.  All texts are made up."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchday.llm import collocations, phrases, runs
from matchday.llm.words import hash_set

DOCS = "doc_id long, text string, lang string, items string, row string"


def documents(spark, texts):
    """Documents with columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, (None, "en", "und")[i % 3], "mine", "also mine") for i, t in enumerate(texts)], DOCS)


def sentence(draw, words, n):
    return " ".join(draw.choices(words, k=n))


def shared_words(text, items, length):
    words = re.findall(r"[a-z0-9\x80-\U0010ffff]+", text.lower() if text else "")
    hit, found = set(), set()
    for item, other in items:
        other = re.findall(r"[a-z0-9\x80-\U0010ffff]+", (other or "").lower())
        n = min(length, len(other))
        windows = {tuple(other[i : i + n]) for i in range(len(other) - n + 1)} if n else set()
        places = [i for i in range(len(words) - n + 1) if tuple(words[i : i + n]) in windows] if n else []
        hit.update(*(range(i, i + n) for i in places))
        found |= {str(item)} if places else set()
    return len(words), len(hit), sorted(found)


def test_test_passages_equal_a_plain_search(spark):
    draw = random.Random(5)
    words = ["the", "of", "übung", "a1", "tower", "stone", "river"]
    items = [(i, sentence(draw, words, n)) for i, n in enumerate((12, 30, 3, 1, 0))] + [(1, "tower of stone"), (9, None), (10, "zebra")]
    texts = [f"{sentence(draw, words, 40)} {items[i % 3][1].replace('t', 'T')}, {sentence(draw, words, 3)}" for i in range(9)]
    texts += [texts[0], "", None, "Zebra!", " ... ", items[1][1].replace(" ", "--"), "the river " * 3000]
    found = phrases.find_test_passages(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string"), 6)
    assert found.columns == ["doc_id", "text", "lang", "row", "n_words", "n_hit", "items"]
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in found.collect()} == {i: shared_words(t, items, 6) for i, t in enumerate(texts)}


def test_no_items_or_no_documents_give_no_hits(spark):
    items = spark.createDataFrame([], "item_id long, text string")
    assert [r["n_hit"] for r in phrases.find_test_passages(documents(spark, ["some words"]), items).collect()] == [0]
    assert phrases.find_test_passages(documents(spark, []), items).isEmpty()


def test_close_words_in_any_order(spark):
    texts = ["red big fox", "fox and a very big and red hen", "big red", "a fox, a red fox, then many other words, big", None]
    docs, items = documents(spark, texts), spark.createDataFrame([("fox", "big red fox"), ("none", "")], "item_id string, text string")
    ids = docs.select("doc_id", F.xxhash64(F.col("text").cast("binary")).alias("row"))
    for within, expected in ((3, {0}), (6, {0}), (7, {0, 1, 3})):
        found = phrases.find_close_words(docs, items, within).join(ids, "row")
        assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(i, "fox") for i in expected}


def plain_collocations(rows, longest, at_least, absorbed):
    counts, totals, out = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", text.lower() if text else ""):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            for n in range(1, longest + 1):
                counts[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= at_least}
        inside = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and 100 * a >= absorbed * found[p[i:j]]}
        scored = []
        for p in frequent.keys() - inside:
            score, k = min((2000000 * found[p] // (found[p[:k]] + found[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -found[p], " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored), 1)]
    return sorted(out)


def test_collocations_equal_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(collocations, "PART_BYTES", 200)
    draw = random.Random(6)
    words = ["New", "york", "city", "hall", "of", "the", "é", "x\ty", "end."]
    texts = [sentence(draw, words, 30) + " new York city hall" * (i % 3) for i in range(40)] + [None, "", ". , !", "one two " * 500]
    docs = documents(spark, texts)
    rows = [(r["lang"] or "und", r["text"]) for r in docs.collect()]
    expected = plain_collocations(rows, 4, 5, 80)
    assert len(expected) > 20
    assert sorted(map(tuple, collocations.find_collocations(docs, at_least=5).collect())) == expected
    top = collocations.find_collocations(docs, at_least=5, top=3)
    assert sorted(map(tuple, top.collect())) == [r for r in expected if r[1] <= 3]
    assert collocations.find_collocations(documents(spark, [])).isEmpty()


def test_summaries_keep_every_frequent_key():
    draw = np.random.default_rng(7)
    keys = np.concatenate([draw.integers(0, 5000, 20000), np.repeat(np.arange(10_000, 10_040), 60)])
    draw.shuffle(keys)
    summary = collocations.Summary(len(keys) // 60 + 1)
    for part in np.array_split(keys, 70):
        different, counts = np.unique(part.astype(np.uint64), return_counts=True)
        summary.add((different, counts, np.zeros(len(different), np.uint32)))
    kept = set(summary.at_least(60).tolist())
    assert summary.lost > 0 and set(range(10_000, 10_040)) <= kept and len(kept) < 1000


def test_hash_sets_hold_all_their_keys(spark):
    keys = np.random.default_rng(8).integers(-(1 << 63), 1 << 63, 3000, np.int64)
    found = hash_set(spark.createDataFrame([(k,) for k in keys.tolist()], "key long"), "key")
    assert found.holds(keys.view(np.uint64)).all()
    others = np.random.default_rng(9).integers(0, 1 << 64, 10_000, np.uint64)
    assert found.holds(others).mean() < 0.02


def plain_runs(words, shortest):
    found = set()
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length, stretch = end - start + period, words[start : end + period]
            if length >= max(shortest, 2 * period) and not any(stretch[:-p] == stretch[p:] for p in range(1, period)):
                found.add((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("letters", ["a", "ab", "abcd"])
def test_runs_equal_a_plain_search(spark, letters):
    draw = random.Random(letters)
    texts = [" ".join(draw.choices(letters, k=n)) for n in range(0, 120, 7)]
    texts += [" ".join(texts[5].split() * 4) + " end", "one two three\n" * 9, "  ", None, texts[9], " ".join(f"w{i % 700}" for i in range(5000))]
    rows = {r["doc_id"]: r for r in runs.collapse_runs(documents(spark, texts), 8).collect()}
    assert len(rows) == len(texts) and rows[0]["items"] == "mine"
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        expected = plain_runs(words, 8)
        repeats = {k for start, length, period in expected for k in range(start + period, start + length)}
        assert [(r["start"], r["length"], r["period"]) for r in rows[i]["runs"]] == expected
        assert rows[i]["collapsed"].encode() == b" ".join(w for k, w in enumerate(words) if k not in repeats)
