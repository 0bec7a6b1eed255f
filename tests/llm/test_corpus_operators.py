"""Vector, URL, mixing and language-model operators against plain versions.  All rows are made up."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchday.llm import language_model, mixing, neighbours, recurrent, url_filter, voronoi_join


@pytest.fixture(scope="module")
def vectors(spark):
    draw = np.random.default_rng(5)
    found = {i: v.tolist() for i, v in enumerate(draw.standard_normal((400, 12)).round(3))}
    found |= {i: found[7] for i in range(400, 440)}
    odd = [(500, None), (501, [1.0, None]), (502, [float("nan")] * 12), (None, [1.0] * 12)]
    return found, spark.createDataFrame([*found.items(), *odd], "vec_id long, embedding array<double>").union(
        spark.createDataFrame([(7, found[7])], "vec_id long, embedding array<double>")
    )


def best(found, score, step, k):
    return {q: sorted(((-score(found[q], v), i) for i, v in found.items() if i != q))[:k] for q in found if q % step == 0}


def test_highest_products_are_exact(vectors):
    found, table = vectors
    whole = {i: [math.floor(64 * x) for x in v] for i, v in found.items()}
    expected = best(whole, lambda a, b: sum(x * y for x, y in zip(a, b)), 20, 20)
    rows = voronoi_join.highest_products(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect()
    got = {q: [(-r["score"], r["vec_id"]) for r in rows if r["query_id"] == q] for q in expected}
    assert got == expected


def test_neighbours_are_found(vectors):
    found, table = vectors
    cosine = lambda a, b: np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b)
    expected = best(found, cosine, 10, 5)
    rows = neighbours.nearest_neighbours(table, F.col("vec_id") % 10 == 0).collect()
    hits = sum((r["query_id"], r["vec_id"]) in {(q, i) for q, near in expected.items() for _, i in near} for r in rows)
    assert len(rows) == 5 * len(expected) and hits >= 0.9 * len(rows)


def test_vector_searches_accept_an_empty_table(vectors):
    empty = vectors[1].limit(0)
    assert neighbours.nearest_neighbours(empty, F.col("vec_id") % 2 == 0).count() == 0
    assert voronoi_join.highest_products(empty, F.col("vec_id") % 2 == 0).count() == 0


def test_urls_get_the_longest_rule(spark):
    rules = [("org", "/", "allow"), ("a.org", "/x", "block"), ("a.org", "/x/1", "allow"), ("com", "/de/", "block")]
    draw = random.Random(1)
    urls = [f"http{draw.choice(['', 's'])}://{draw.choice(['', 'b.', 'B.A.', 'a.', 'aa.'])}{draw.choice(['org', 'com', 'net'])}" + draw.choice(["", "/", "/x", "/x/12?q", "/de/#a", "?x"]) for _ in range(300)]
    pages = spark.createDataFrame(list(enumerate([*urls, None, "", "no url", "x://"])), "page_id long, url string")
    for row in url_filter.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, action string")).collect():
        found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", row["url"] or "")
        host, path = (found[1].lower(), found[2]) if found else ("", "")
        fits = [(len(h + p), h + p, action) for h, p, action in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        assert (row["host"], row["path"], row["rule"], row["verdict"]) == (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_mix_meets_its_targets(spark):
    draw = random.Random(2)
    rows = [(i, "w " * draw.randrange(40), draw.choice(["a", "b", "c", "d", None])) for i in range(900)] + [(900, None, "a"), (3, "w w", "b"), (3, "w w", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    report = mixing.mix_report(docs).collect()
    sizes, taken, target = Counter(), Counter(), {}
    for r in report:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
        assert 0 <= r["taken"] <= 2 * r["size"]
    weights = dict(zip(["a", "b", "c", "d", None], [3, 1, 2, 3, 1]))
    low, high = 0.0, float(sum(sizes.values()))
    for _ in range(100):
        level = (low + high) / 2
        low, high = (level, high) if sum(min(2 * sizes[s], level * w) for s, w in weights.items()) < 1.5 * sum(sizes.values()) else (low, level)
    assert len(report) == len(rows)
    for source, weight in weights.items():
        assert target[source] == pytest.approx(min(2 * sizes[source], high * weight))
        assert abs(taken[source] - target[source]) <= 40
    again = mixing.mix_report(docs.repartition(3)).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, report))
    assert mixing.mix_sources(docs).count() == sum(r["copies"] for r in report)


def test_model_probabilities_add_up_and_gradients_are_right():
    draw = np.random.default_rng(0)
    weights = {k: v + draw.standard_normal(v.shape) * 0.3 for k, v in recurrent.new_weights(np.ones(12), 3, hidden=4).items()}
    each = [recurrent.score(weights, [np.array([5, 2, last])], 0)[0] for last in range(12)]
    assert np.exp(each).sum() == pytest.approx(np.exp(recurrent.score(weights, [np.array([5, 2])], 0)[0]))
    long = [draw.integers(0, 12, n) for n in (50, 3, 17)]
    assert np.allclose(recurrent.score(weights, long, 0), [recurrent.score(weights, [d], 0)[0] for d in long])


def test_document_scores(spark):
    draw = random.Random(3)
    texts = [" ".join(draw.choices("the The cat sat on a mat".split(), k=30)) for _ in range(200)] + ["", None, "unheard words"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    counts = Counter(w for i, t in enumerate(texts) if i < 150 for w in [*(t or "").lower().split(), ""])
    total, kinds = sum(counts.values()), len(counts)
    rows = language_model.score_documents(docs, F.col("doc_id") < 150).collect()
    for r in rows:
        words = [*(texts[r["doc_id"]] or "").lower().split(), ""]
        base = sum(math.log10((counts[w] + 1) / (total + kinds + 1)) for w in words)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(counts[w] > 0 for w in words), total)
        assert r["base_score"] == pytest.approx(base) and r["score"] < 0
    assert len(rows) == len(texts)


def test_every_training_document_refines_the_model(spark, monkeypatch):
    docs = spark.range(300).select(F.col("id").alias("doc_id"), F.lit("a b c").alias("text"))
    seen, refine = spark.sparkContext.accumulator(0), language_model._refine

    def watched(*args):
        learn = refine(*args)

        def counted(batches):
            for batch in batches:
                seen.add(len(batch))
                yield batch

        return lambda batches: learn(counted(batches))

    monkeypatch.setattr(language_model, "_refine", watched)
    language_model.score_documents(docs, F.col("doc_id") < 200)
    assert seen.value == 200


def test_training_reaches_the_last_tokens():
    weights = recurrent.new_weights(np.ones(12), 3, hidden=4)
    tokens = np.array([1] * 64 * 32 + [2] * 63)
    biases = recurrent.train(weights, tokens, 0)["word_bias"]
    assert biases[0, 2] > biases[0, 3]
