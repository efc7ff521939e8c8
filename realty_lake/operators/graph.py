"""Connected components of the seller-buyer network, by alternating large-star and small-star.

The edge list is rewritten each round until every component is a star
around its smallest node (Kiveris et al., "Connected Components in MapReduce
and Beyond", 2014):

* large-star: every node's larger neighbours are linked to the smallest node
  among the node and its neighbours;
* small-star: every node and its smaller neighbours are linked to the
  smallest of them.

Both keep each component connected and never increase a node's smallest
neighbour, and they settle in a number of rounds that grows with the
logarithm of the component size.  Each step is a grouped minimum and an
equi-join on the node, so a node with very many links is split by adaptive
execution like any skewed join key, and no component is gathered in one
task.  The edge list of every round is written as a table in the run folder,
which keeps plans small and survives the loss of executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from realty_lake.workspace import materialize


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _large_star(edges: DataFrame) -> DataFrame:
    both = _both_ways(edges)
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    return both.where(F.col("b") > F.col("a")).join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    down = _both_ways(edges).where(F.col("b") < F.col("a"))
    smallest = down.groupBy("a").agg(F.min("b").alias("m"))
    linked = down.join(smallest, "a")
    return linked.select(F.col("b").alias("a"), F.col("m").alias("b")).where(F.col("a") != F.col("b")).unionByName(
        smallest.select(F.col("a"), F.col("m").alias("b"))
    )


def _canonical(edges: DataFrame) -> DataFrame:
    """Undirected edges as (larger, smaller), no self-loops, no repeats."""
    return edges.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component, size) for an undirected edge list; the component is its smallest node."""
    pairs = edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
    nodes = pairs.select(F.col("a").alias("node")).unionByName(pairs.select(F.col("b").alias("node"))).distinct()
    nodes = materialize(nodes, "component-nodes")
    current = materialize(_canonical(pairs), "component-edges")
    while True:
        updated = materialize(_canonical(_small_star(_canonical(_large_star(current)))), "component-edges")
        compared = updated.withColumn("_new", F.lit(True)).join(
            current.withColumn("_old", F.lit(True)), ["a", "b"], "full_outer"
        )
        changed = compared.where(F.col("_new").isNull() | F.col("_old").isNull()).limit(1).count()
        current = updated
        if changed == 0:
            break
    star = current.groupBy("a").agg(F.min("b").alias("component"))
    labels = nodes.join(star.withColumnRenamed("a", "node"), "node", "left").select(
        "node", F.coalesce(F.least("component", "node"), F.col("node")).alias("component")
    )
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("node", "component", "size")


def people_network_components(facts: DataFrame) -> DataFrame:
    """Seller and buyer ids grouped into networks linked by sales between them.

    A person whose counterparts have no valid id is linked to themselves, so everyone has a row.
    """
    sides = F.coalesce("seller_id", "buyer_id"), F.coalesce("buyer_id", "seller_id")
    # Eleven digits sort alike as numbers, which are a third as large to shuffle.
    numbers = [side.cast("bigint").alias(name) for side, name in zip(sides, ("src", "dst"))]
    components = connected_components(facts.select(*numbers).where(F.col("src").isNotNull()))
    text = lambda c: F.lpad(F.col(c).cast("string"), 11, "0")
    return components.select(text("node").alias("person_id"), text("component").alias("component"), "size")
