"""The whole corpus pipeline on a few made-up documents."""

import random

import corpus_pipeline
from matchday.llm.queries import ranks_path
from matchday.llm import bpe


def _text(seed, n):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("aeioulnrst", k=draw.randrange(2, 9))) for _ in range(n))


def test_pipeline_keeps_clean_documents_without_their_repeats(spark, scratch_dir):
    notice = _text(1000, 60)
    texts = {i: _text(i, 80) for i in range(60)}
    texts |= {i: f"{_text(i, 80)} {notice} {_text(i + 500, 80)}" for i in range(60, 64)}
    texts |= {i: texts[i - 64] for i in range(64, 74)}  # exact copies
    texts |= {i: _text(i, 80).upper().replace(" ", "!! ") for i in range(74, 110)}  # poor documents
    texts |= {110: None, 111: ""}
    rows = [(i, t, "en", f"s{i % 2}", len(t or ""), "keep", i, "row") for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, keep string, n_spans long, _row string")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    labels = [(i, int(i < 74)) for i in range(0, 110, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels.parquet")

    staged = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        staged = stage(spark, staged, scratch_dir)
        assert staged.schema.names == docs.schema.names, name
    assert all(r["keep"] == "keep" and r["n_spans"] == r["doc_id"] and r["n_chars"] == len(r["text"]) for r in staged.collect())

    tokens = corpus_pipeline.run(spark, scratch_dir)
    found = {r["doc_id"]: r["decoded"] for r in bpe.decode_ids(tokens, ranks_path()).collect()}
    assert set(found) <= set(range(64)) and len(found) >= 50
    assert all(notice not in text for text in found.values())
    assert all(text == texts[i] for i, text in found.items() if i < 60)
