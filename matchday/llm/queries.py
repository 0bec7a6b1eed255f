"""Jobs over a folder of corpus tables: ``(spark, folder) -> DataFrame``.

The folder holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, quality), ``pages`` (page_id, url) and ``embeddings`` (vec_id, embedding)
as Parquet.  Each job applies one operator to a whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.llm import (
    bpe,
    collocations,
    language_id,
    language_model,
    mixing,
    near_dup,
    neighbours,
    phrases,
    quality,
    repeated_text,
    runs,
    url_filter,
    voronoi_join,
)
from matchday.sources.tables import read_table

URL_RULES = """
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
           ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
    AS rules(host, path, action)
"""


def _is_held_out(parts: int) -> Column:
    """Documents kept from training: a fixed remainder of a checksum of their id."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts)) == 2, F.lit(False))


def ranks_path() -> str:
    """The byte-level BPE ranks in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", _is_held_out(4))
    return language_id.identify_languages(docs.select("doc_id", "held_out", "text"), docs.where(~F.col("held_out")))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, spark.sql(f"SELECT * FROM {URL_RULES.strip()}")).drop("url")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors by cosine of every fiftieth vector."""
    return neighbours.nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and group of near duplicates."""
    groups = near_dup.near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", near_dup.fingerprint_hex().alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of the rest."""
    kept = repeated_text.remove_repeated_text(read_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of tokens, and digests of the tokens and of the text decoded from them."""
    encoded = bpe.encode_texts(read_table(spark, folder, "documents").select("doc_id", "text"), ranks_path())
    return bpe.decode_ids(encoded.drop("text"), ranks_path()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score, and whether it is good enough to keep."""
    judged = quality.judge_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return judged.select("doc_id", "quality_score", "keep")


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log10 probability, learned from six sevenths of the documents."""
    scored = language_model.score_documents(read_table(spark, folder, "documents"), ~_is_held_out(7))
    return scored.select("doc_id", _is_held_out(7).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def highest_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty highest integer inner products of every twentieth vector."""
    return voronoi_join.highest_products(read_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources takes from each document."""
    return mixing.mix_report(read_table(spark, folder, "documents"))


def phrase_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 most tightly bound phrases of every language."""
    return collocations.find_collocations(read_table(spark, folder, "documents"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document also stands in a benchmark item, and in which ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = phrases.find_test_passages(docs, read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def run_report(docs: DataFrame) -> DataFrame:
    """The number of periodic runs of each document, its longest run, and digests of all runs and of the text without repeats."""
    found = runs.collapse_runs(docs.select("doc_id", "text"))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), -r["start"], -r["period"])))
    listed = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    found = found.withColumn("longest", longest).withColumn("listed", F.concat(F.array_join(listed, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")))
    start, period = -F.col("longest.col2"), -F.col("longest.col3")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        F.col("longest.length").alias("length"),
        period.alias("period"),
        F.floor(1000 * F.col("longest.length") / period).alias("exponent_milli"),
        F.sha2(F.col("listed").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
