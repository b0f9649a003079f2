"""Connected components of links between numbers, by hooking and pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.llm.frames import keep_small


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a, b``); the root is the smallest node that links reach.

    In each round every component joins its smallest neighbour and chains of such
    steps are followed to their ends, so rounds grow with the logarithm of the
    longest path. Everything stays distributed.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = keep_small(both.where("a <> b").distinct())
    labels = edges.select(F.col("a").alias("node")).distinct().withColumn("root", F.col("node"))
    while True:
        smallest = edges.groupBy("a").agg(F.min("b").alias("b"))
        parents = keep_small(smallest.select("a", F.least("a", "b").alias("up")))
        while True:
            above = parents.select(F.col("a").alias("up"), F.col("up").alias("next"))
            jumped = keep_small(parents.join(above, "up").select("a", F.col("next").alias("up"), (F.col("next") != F.col("up")).alias("moved")))
            parents = jumped.select("a", "up")
            if not jumped.where("moved").limit(1).count():
                break
        labels = keep_small(
            labels.join(parents.withColumnRenamed("a", "root"), "root", "left").select("node", F.coalesce("up", "root").alias("root"))
        )
        a, b = parents.toDF("a", "new_a"), parents.toDF("b", "new_b")
        edges = keep_small(
            edges.join(a, "a").join(b, "b").select(F.col("new_a").alias("a"), F.col("new_b").alias("b")).where("a <> b").distinct()
        )
        if not edges.limit(1).count():
            return labels
