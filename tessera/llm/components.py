"""Connected components of a link table, by joins and groupings only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import saved


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a, b`` of one ordered type).

    ``root`` is the smallest node reachable, itself included. Each round first
    hooks every node's larger neighbours, then its smaller ones, onto the
    smallest node it knows; the link table never grows, and rounds grow with
    the logarithm of the number of nodes.
    """
    edges = saved(links.where("a <> b").selectExpr("greatest(a, b) AS v", "least(a, b) AS u").distinct(), "links")
    while True:
        around = edges.union(edges.select("u", "v")).toDF("v", "u")
        least = around.groupBy("v").agg(F.least(F.min("u"), F.col("v")).alias("m"))
        hooked = around.where("u > v").join(least, "v").select(F.col("u").alias("v"), F.col("m").alias("u")).distinct()
        least = hooked.groupBy("v").agg(F.min("u").alias("m"))
        smaller = hooked.join(least, "v").where("u <> m").select(F.col("u").alias("v"), F.col("m").alias("u"))
        after = saved(smaller.union(least.select("v", F.col("m").alias("u"))).distinct(), "links")
        if after.exceptAll(edges).isEmpty() and edges.exceptAll(after).isEmpty():
            roots = edges.select(F.col("v").alias("node"), F.col("u").alias("root"))
            return roots.union(edges.selectExpr("u", "u").distinct())
        edges = after
