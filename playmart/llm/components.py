"""Connected components of a link table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links(a, b)``; the component is its
    smallest node.

    In turns, each node's larger neighbours and then its smaller ones are
    linked to its smallest neighbour. The links turn into one star for each
    component after about log(nodes) turns, and never become more. Every turn
    is written to shared storage; only two numbers reach the Spark driver.
    """
    a, b, least = F.col("a"), F.col("b"), F.col("least")
    edges = stored(links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                   .distinct(), "links")
    seen = None
    while True:
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
        if now == seen:
            break
        seen = now
        both = edges.unionByName(edges.select(b.alias("a"), a.alias("b")))
        smallest = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least(a, least))
        larger = both.join(smallest, "a").where(b > a).select(b.alias("a"), least.alias("b")).distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(smallest, "a").where(b != least).select(b.alias("a"), least.alias("b"))
        edges = stored(smaller.unionByName(smallest.select("a", least.alias("b"))).distinct(), "links")
    return (edges.select(a.alias("node"), b.alias("component"))
            .unionByName(edges.select(b.alias("node"), b.alias("component")).distinct()))
