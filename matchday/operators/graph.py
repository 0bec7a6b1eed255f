"""Connected components of an undirected graph with DataFrames.

Components grow by merging.  In each round every component that has a neighbour
with a smaller id joins the smallest one, chains of such joins are followed to
their ends in doubling steps, and the links are rewritten between what remains.
At least half of the components with links disappear in a round, so even long
chains need few.  Rounds go on until no link is left.  Each round's rows are
written to the shared scratch folder, which keeps plans short and survives lost
executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.sources.tables import written


def _ends_of_chains(parents: DataFrame) -> DataFrame:
    """``(component, parent)`` with every parent replaced by the last one of its chain."""
    parents = written(parents, "component-parents")
    while True:
        up = parents.select(F.col("component").alias("parent"), F.col("parent").alias("up"))
        further = written(
            parents.join(up, "parent").select("component", F.col("up").alias("parent"), (F.col("up") < F.col("parent")).alias("moved")),
            "component-parents",
        )
        parents = further.select("component", "parent")
        if further.where("moved").isEmpty():
            return parents


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, component, size)``: component is the smallest id of the vertex's component.

    ``vertices`` has an ``id`` column; ``edges`` has ``src`` and ``dst``.  Edge
    ends missing from ``vertices`` are added as vertices.  Null ids and edges
    with a null end are ignored.
    """
    ends = edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id")))
    ids = vertices.select("id").union(ends).where(F.col("id").isNotNull()).distinct()
    labels = ids.select("id", F.col("id").alias("component"))
    links = edges.where(F.col("src") != F.col("dst"))
    links = links.select("src", "dst").union(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    links = written(links.distinct(), "component-links")
    while not links.isEmpty():
        smallest = links.groupBy(F.col("src").alias("component")).agg(F.min("dst").alias("dst"))
        parents = _ends_of_chains(smallest.select("component", F.least("component", "dst").alias("parent")))
        labels = labels.join(parents, "component", "left").select("id", F.coalesce("parent", "component").alias("component"))
        labels = written(labels, "component-labels")
        source = parents.select(F.col("component").alias("src"), F.col("parent").alias("new_src"))
        target = parents.select(F.col("component").alias("dst"), F.col("parent").alias("new_dst"))
        merged = links.join(source, "src").join(target, "dst").where(F.col("new_src") != F.col("new_dst"))
        links = written(merged.select(F.col("new_src").alias("src"), F.col("new_dst").alias("dst")).distinct(), "component-links")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("id", "component", "size")
