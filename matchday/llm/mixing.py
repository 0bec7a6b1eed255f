"""Mixing sources to target weights by pivotal rounding.

Every source gets a target number of words.  A document should then appear
``target / source_size`` times, which is rarely whole.  The fractional part is
rounded by pivotal sampling: two documents meet, words of probability mass move
from one to the other until one of them is certainly in or certainly out, and
the other goes on to the next meeting.  Moving words (not probabilities) keeps
the source's expected words unchanged at each meeting, so the mix misses its
target by less than one document.

The meetings form a reduction tree: small groups settle among themselves, each
sends its one open document to the next level, and so on until one is left per
source.  All randomness is a hash of the documents' keys, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchday.sources.tables import written

WORD = r"[^\x20\x09-\x0D]+"
GROUP = 64
UNIT = ["doc_id", "source", "text_hash"]


def source_targets(sizes: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``(source, source_size, target)`` from rows of ``(source, size)``.

    Sources in code-point order, null last, take the weights in turn and divide
    ``share`` times all words.  A target stops at ``most`` times its source's
    words; what it cannot take is divided among the others by weight.  In other
    words every target is ``min(most * size, level * weight)`` for one level,
    the highest that any number of full sources leaves to the rest; running sums
    over the sources (one row each) find it.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").cast("double").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    full = F.col("source_size") * most
    everywhere = Window.partitionBy()
    by_filling = Window.orderBy(full / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_filling.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everywhere) * share - F.coalesce(F.sum(full).over(before), F.lit(0.0))) / F.sum("weight").over(onwards)
    return (
        per_source.withColumn("weight", weight)
        .withColumn("level", level)
        .withColumn("level", F.max("level").over(everywhere))
        .select("source", "source_size", F.least(full, F.col("level") * F.col("weight")).alias("target"))
    )


def _chance(a: Column, b: Column) -> Column:
    """A number in [0, 1) that depends on the two documents alone."""
    return F.pmod(F.xxhash64(a["text_hash"], a["doc_id"], b["text_hash"], b["doc_id"]), F.lit(1 << 53)) / float(1 << 53)


def _meet(state: Column, new: Column) -> Column:
    """Move words between the open document and ``new`` until one is settled."""
    old = state["open"]
    up = F.least(old["words"] * (1 - old["p"]), new["words"] * new["p"])
    down = F.least(old["words"] * old["p"], new["words"] * (1 - new["p"]))
    rises = _chance(old, new) * (up + down) < down
    p_old = F.when(rises, F.when(up == old["words"] * (1 - old["p"]), 1.0).otherwise(old["p"] + up / old["words"])).otherwise(
        F.when(down == old["words"] * old["p"], 0.0).otherwise(old["p"] - down / old["words"])
    )
    p_new = F.when(rises, F.when(up == new["words"] * new["p"], 0.0).otherwise(new["p"] - up / new["words"])).otherwise(
        F.when(down == new["words"] * (1 - new["p"]), 1.0).otherwise(new["p"] + down / new["words"])
    )
    old, new = old.withField("p", p_old), new.withField("p", p_new)
    settled = old["p"].isin(0.0, 1.0)
    return F.struct(
        F.when(settled, new).otherwise(old).alias("open"),
        F.concat(state["done"], F.array(F.when(settled, old).otherwise(new))).alias("done"),
    )


def _level(units: DataFrame, level: int) -> DataFrame:
    """Let groups of about ``GROUP`` documents of one source settle; one per group may stay open.

    Long documents meet first, so that the one left open tends to be short.
    """
    groups = F.ceil(F.count(F.lit(1)) / GROUP)
    counts = units.groupBy("source").agg(groups.alias("groups")).withColumnRenamed("source", "of")
    placed = units.join(F.broadcast(counts), F.col("source").eqNullSafe(F.col("of")))
    bucket = F.pmod(F.xxhash64(F.lit(level), "text_hash", "doc_id"), F.col("groups"))
    item = F.struct("words", "text_hash", "doc_id", "p")
    items = F.col("items")
    start = F.struct(items[0].alias("open"), F.slice(items, 1, 0).alias("done"))
    met = F.aggregate(F.slice(items, 2, F.size(items)), start, _meet)
    return (
        placed.groupBy("source", bucket.alias("bucket"))
        .agg(F.sort_array(F.collect_list(item), asc=False).alias("items"))
        .select("source", met.alias("met"))
        .select("source", F.explode(F.concat(F.array("met.open"), "met.done")).alias("unit"))
        .select("source", "unit.*")
    )


def copy_counts(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """How often each document goes into the mix.

    One row per distinct ``(doc_id, source, text)``: ``doc_id, source,
    text_hash, rows, size, source_size, target, copies``.  ``rows`` says how many
    identical rows it stands for; they share one decision.  A null text has size
    0.  Documents without words have nothing to balance and are kept once.
    """
    sized = docs.select(
        "doc_id", "source", F.xxhash64("text").alias("text_hash"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")
    )
    units = written(sized.groupBy(*UNIT, "size").agg(F.count(F.lit(1)).alias("rows")), "mix-sizes")
    targets = source_targets(units.select("source", (F.col("size") * F.col("rows")).alias("size")), weights, share, most)
    targets = written(targets, "mix-targets").withColumnRenamed("source", "of")
    units = (
        units.join(F.broadcast(targets), F.col("source").eqNullSafe(F.col("of")))
        .drop("of")
        .withColumn("wanted", F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0))
        .withColumn("whole", F.floor("wanted"))
    )
    open_units = units.select(
        *UNIT, (F.col("size") * F.col("rows")).cast("double").alias("words"), (F.col("wanted") - F.col("whole")).alias("p")
    ).where("p > 0")
    settled = []
    level = 0
    while True:
        met = written(_level(open_units, level), "mix-level")
        settled.append(met.where("p in (0, 1)"))
        open_units = met.where("p not in (0, 1)")
        level += 1
        most_open = open_units.groupBy("source").count().agg(F.max("count")).first()[0] or 0
        if most_open <= 1:
            break
    last = F.pmod(F.xxhash64(F.lit(level), "text_hash", "doc_id"), F.lit(1 << 53)) / float(1 << 53) < F.col("p")
    settled.append(open_units.withColumn("p", last.cast("double")))
    extra = settled[0]
    for part in settled[1:]:
        extra = extra.unionByName(part)
    extra = extra.where("p = 1").select(*[F.col(c).alias(f"_{c}") for c in UNIT])
    same = (F.col("text_hash") == F.col("_text_hash")) & F.col("doc_id").eqNullSafe(F.col("_doc_id")) & F.col("source").eqNullSafe(F.col("_source"))
    copies = F.col("whole") + F.col("_text_hash").isNotNull().cast("long")
    return units.join(extra, same, "left").select(*UNIT, "rows", "size", "source_size", "target", copies.alias("copies"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The mix itself: the rows of ``docs``, each repeated as often as it was drawn."""
    drawn = copy_counts(docs, weights, share, most).where("copies > 0").select(F.struct(*UNIT).alias("unit"), "copies")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), "doc_id", "source", F.xxhash64("text").alias("text_hash"))
    same = (rows["text_hash"] == drawn["unit.text_hash"]) & rows["doc_id"].eqNullSafe(drawn["unit.doc_id"]) & rows["source"].eqNullSafe(drawn["unit.source"])
    return rows.join(drawn, same).select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("doc.*")


def mix_report(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Per document: ``doc_id, source, size, source_size, target, copies, taken`` (words the mix takes of it)."""
    counts = copy_counts(docs, weights, share, most)
    return counts.withColumn("_row", F.explode(F.sequence(F.lit(1), F.col("rows").cast("int")))).select(
        "doc_id", "source", "size", F.col("source_size").cast("long").alias("source_size"), "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
    )
