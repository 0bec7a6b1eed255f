"""Text operators against plain versions of what they compute.  All texts are made up."""

import os
import random
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from matchday.llm import bpe, language_id, mixing, near_dup, quality, repeated_text
from matchday.llm.suffix import repeated_starts, suffix_array

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)], DOCS)


def sentence(seed, n):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("aeioulnrst", k=draw.randrange(2, 9))) for _ in range(n))


def test_suffix_array_sorts_all_suffixes():
    draw = random.Random(3)
    for n, letters in ((0, b"a"), (1, b"a"), (300, b"ab"), (400, b"a"), (1500, bytes(range(256)))):
        data = bytes(draw.choice(letters) for _ in range(n))
        assert suffix_array(data, n + 1).tolist() == sorted(range(n), key=lambda i: data[i:])


def test_repeated_starts_match_counted_substrings():
    draw = random.Random(4)
    strings = [bytes(draw.choice(b"ab") for _ in range(draw.randrange(30))) for _ in range(12)]
    counts = Counter(s[i : i + 9] for s in strings for i in range(len(s) - 8))
    expected = [[i for i in range(len(s) - 8) if counts[s[i : i + 9]] > 1] for s in strings]
    assert [found.tolist() for found in repeated_starts(strings, 9)] == expected


@pytest.mark.parametrize("gathered", [256, 1])
def test_repeated_text_is_removed_byte_for_byte(spark, monkeypatch, gathered):
    monkeypatch.setattr(repeated_text, "GATHERED", gathered)
    passage = sentence(1, 60)
    texts = [f"{sentence(i, 5 + i)} {passage} {sentence(100 + i, i)}é" for i in range(8)]
    texts += ["ab" * 300, "", None, sentence(7, 80), sentence(7, 80), "short", passage[:199]]
    data = [(t or "").encode() for t in texts]
    counts = Counter(s[i : i + 200] for s in data for i in range(len(s) - 199))
    expected = {}
    for i, s in enumerate(data):
        covered = {j for k in range(len(s) - 199) if counts[s[k : k + 200]] > 1 for j in range(k, k + 200)}
        runs = sum(j - 1 not in covered for j in covered)
        expected[i] = (len(s), len(covered), runs, bytes(c for j, c in enumerate(s) if j not in covered))
    rows = repeated_text.remove_repeated_text(documents(spark, texts)).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in rows} == expected


def test_tokens_equal_those_of_the_public_tokenizer():
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE))
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    known = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    codec, draw = bpe.Codec(ranks), random.Random(1)
    texts = ["".join(draw.choices("aaabcdehello  \n\t\x1c\x85 éüñ日本😀'sTHE123!?", k=draw.randrange(60))) for _ in range(500)]
    for text in [*texts, "", "a" * 3000, " " * 500, sentence(5, 200)]:
        ids = codec.encode(text)
        assert ids.tolist() == known.encode_ordinary(text)
        assert "".join(codec.decode(ids, 3)) == text


def test_remembered_pieces_take_little_memory():
    codec = bpe.Codec(bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE)))
    text = sentence(1, 20_000)
    tracemalloc.start()
    try:
        codec.encode(text)
        assert tracemalloc.get_traced_memory()[0] < 1100 * len(codec.pieces)
    finally:
        tracemalloc.stop()


def test_encoding_keeps_rows_with_null_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE)
    rows = bpe.decode_ids(bpe.encode_texts(documents(spark, ["two words", None, ""]), path), path).orderBy("doc_id").collect()
    assert [r["decoded"] for r in rows] == ["two words", "", ""]


def test_near_duplicates_are_the_components_of_close_fingerprints(spark):
    texts = [sentence(i // 4, 150).replace("a", "e", i % 4) for i in range(60)] + ["", None, " \n", "one", "ONE", "one two"]
    prints = [near_dup.simhash((t or "").encode()) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3) for a in prints]
    docs = documents(spark, texts)
    rows = near_dup.near_duplicate_groups(docs).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == dict(enumerate(group))
    kept = near_dup.drop_near_duplicates(docs.union(docs))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group))


def test_every_three_bit_neighbour_is_met(spark):
    draw = random.Random(2)
    start = [draw.getrandbits(63) for _ in range(40)]
    near = [a ^ sum(1 << b for b in draw.sample(range(63), 3)) for a in start]
    pairs = near_dup.close_pairs(spark.createDataFrame([(x,) for x in start + near], "fp long"))
    assert {frozenset(p) for p in zip(start, near)} <= {frozenset(r) for r in pairs.collect()}


def test_languages_are_told_apart(spark):
    words = {"aa": "kato mira solu tane", "bb": "xyrg whuft zzorn qipp"}
    rows = [(i, " ".join(random.Random(i).choices(words[lang].split(), k=20)), lang, "s", 1) for i in range(60) for lang in ("aa", "bb")]
    docs = spark.createDataFrame([*rows, (900, None, None, None, None), (901, "12 !", "aa", None, 4)], DOCS)
    found = language_id.identify_languages(docs, docs).collect()
    assert all(r["lang_pred"] == (r["lang"] if r["doc_id"] < 900 else "und") and 0 <= r["score"] <= 1 for r in found)
    unlabelled = language_id.identify_languages(docs, docs.limit(0))
    assert {r["lang_pred"] for r in unlabelled.collect()} == {"und"}


def test_quality_features_are_made_for_few_documents_at_a_time():
    n = 3 * quality.TOGETHER
    docs = pa.RecordBatch.from_pydict({"label": range(n), "text": [b"Some words."] * (n - 1) + [None], "source": ["press"] * n, "lang": [None] * n})
    parts = list(quality._features(iter([docs])))
    assert max(map(len, parts)) <= quality.TOGETHER
    assert [i for part in parts for i in part.column("label").to_pylist()] == list(range(n))


def test_quality_learns_from_labels_and_keeps_all_without_them(spark):
    texts = [sentence(i, 60) if i % 3 else sentence(i, 60).upper().replace(" ", "!! ") for i in range(200)] + [None, ""]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 200, 2)], "doc_id long, quality int")
    kept = {r["doc_id"] for r in quality.judge_quality(docs, labels).where("keep").collect()}
    assert len(kept ^ {i for i in range(200) if i % 3}) <= 4
    assert quality.judge_quality(docs, labels.limit(0)).where(F.col("keep")).count() == 200


def test_what_one_view_finds_teaches_the_other(spark):
    """Labelled poor texts never hold "zork"; only their source shows that the others with it are poor."""
    draw, rows = random.Random(9), []
    for i in range(1200):
        poor, known = i % 2 == 0, i < 300
        words = sentence(i, 20).split() + (["spam"] if poor and known else []) + (["zork"] if poor and not known else [])
        rows.append((i, " ".join(draw.sample(words, len(words))), "en", "dump" if poor else "press", 1))
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id long, quality int")
    judge = quality.learn_quality(spark.createDataFrame(rows, DOCS), labels)
    both = [quality.views(text, "press", "en", quality._WordFeatures())[0][None] for text in (b"zork", b"unseen")]
    zork, unseen = (float(quality._margin(x, judge.content)[0]) for x in both)
    assert zork < unseen - 0.5


def test_every_letter_keeps_its_own_symbols():
    letters = [chr(c) for c in range(0x4E00, 0x4E00 + 6000)]
    models = language_id.train({"aa": ["".join(letters)] * 5, "bb": ["one two"] * 5})
    assert len({tuple(models.symbols(c)) for c in letters}) == 6000
    text = "".join(letters[5000:5010]) + " " + letters[0]
    assert models.symbols(text).tolist() == [s for c in text.split() for s in [*models.symbols(c)[:-1]]] + [0]
    assert models.judge("".join(letters[5500:5600]))[0] == "aa"


CLASHING = ["doc", "judged", "_judged", "row", "_row", "_bytes", "copies", "_copies", "copy", "unit", "kept ones", "label", "key", "x"]
KEEPS_COLUMNS = {
    "languages": lambda docs: language_id.identify_languages(docs, docs),
    "quality": lambda docs: quality.judge_quality(docs, docs.selectExpr("doc_id", "int(doc_id % 2) quality")),
    "good documents": lambda docs: quality.drop_poor_documents(docs, docs.selectExpr("doc_id", "1 quality")),
    "near duplicates": near_dup.drop_near_duplicates,
    "repeated passages": repeated_text.remove_repeated_text,
    "mix": mixing.mix_sources,
}


@pytest.mark.parametrize("name", KEEPS_COLUMNS)
def test_extra_columns_stay_as_they_are(spark, name):
    docs = documents(spark, [sentence(i, 30) for i in range(40)]).select("*", *[F.concat(F.lit(c), "doc_id").alias(c) for c in CLASHING])
    found = KEEPS_COLUMNS[name](docs).collect()
    assert found and all(r[c] == f"{c}{r['doc_id']}" for r in found for c in CLASHING)
    assert KEEPS_COLUMNS[name](docs.limit(0)).count() == 0
