"""Connected components of a link table by alternating large-star and small-star steps.

Each step replaces a document's links by links to the smallest neighbour. Minima combine before the
shuffle, so a document with very many links costs one row per task, and the join back can be split by
adaptive execution. The number of steps grows with the logarithm of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.llm.workspace import written


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """Rows (node, other) with the smallest of node's others and itself as `least`."""
    least = pairs.groupBy("node").agg(F.min("other").alias("least"))
    return pairs.join(least, "node").withColumn("least", F.least("node", "least"))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    return (_to_smallest(both).where("other > node")
            .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    starred = _to_smallest(links)
    return (starred.select(F.explode(F.array("node", "other")).alias("node"), F.col("least").alias("other"))
            .where("node > other").distinct())


def components(links: DataFrame, folder: str) -> DataFrame:
    """Rows (node, component) for every linked node but the smallest of its component.

    `links` has long columns node > other. Steps are written under `folder`.
    """
    links = written(links.select("node", "other").distinct(), folder, "links-0")
    step, state = 0, None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return links.select("node", F.col("other").alias("component"))
        step, state = step + 1, now
        links = written(_small_star(_large_star(links)), folder, f"links-{step}")
