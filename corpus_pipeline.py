"""A corpus from documents to tokens: filter, remove duplicates, mix, encode.

Each stage takes the documents its predecessor kept and returns documents; the
last one returns their tokens.  Between stages the documents are written as
Parquet, so a lost executor costs at most one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.llm import bpe, mixing, near_dup, quality, repeated_text
from matchday.llm.queries import ranks_path
from matchday.sources.tables import read_table, written


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    return quality.drop_poor_documents(docs, read_table(spark, folder, "labels"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dup.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that also occur elsewhere; a character cut in two becomes a replacement mark."""
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    kept = repeated_text.remove_repeated_text(docs.select("doc_id", "text", others.alias("doc")))
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    new = {"text": text, "n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)}
    return kept.select(*[new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mix_sources(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens."""
    return bpe.encode_texts(docs, ranks_path()).select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_to_weights),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` of a folder of tables."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
