"""Documents in shards of near equal size, with equal texts together.

Groups of equal texts are scheduled by longest processing time: sorted by size, each goes to the shard
with the least load, kept in a heap. Only groups large enough to matter are scheduled alone; the many
small ones are first put into a fixed number of bundles, so the schedule's length never grows with the data.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from costlens.llm.workspace import new_folder, written

#: Bundles of small groups; a group of more than 1 / BUNDLES of all bytes is scheduled alone.
BUNDLES = 4096
#: Parts of a shard in which slots are numbered side by side.
CELLS = 1024


def longest_first(sizes: list[tuple[str, int]], n_shards: int) -> dict[str, int]:
    """Shard of each unit: the largest first, each to the least loaded shard, ties to the lowest number."""
    loads = [(0, shard) for shard in range(n_shards)]
    shards = {}
    for unit, size in sorted(sizes, key=lambda row: (-row[1], row[0])):
        load, shard = heapq.heappop(loads)
        shards[unit] = shard
        heapq.heappush(loads, (load + size, shard))
    return shards


def balanced_shards(docs: DataFrame, n_shards: int = 8, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Put every document into one of n_shards shards whose sizes are near equal.

    Returns doc_id, size (UTF-8 bytes of the text and 1), text_crc32, law (`bytes`), shard, slot (from 0,
    without gaps in a shard) and grown_shard (NULL: this law says nothing about another shard count). Equal
    texts share a shard, so a text that fills more than a shard's share makes that shard larger. NULL
    texts count as one group of equal, empty texts. Repeated rows each get a slot.
    """
    spark, text = docs.sparkSession, F.coalesce(F.col(text_column), F.lit(""))
    rows = written(docs.select(
        F.col(id_column).alias("doc_id"), (F.octet_length(text) + F.lit(1).cast("long")).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.md5(text.cast("binary")).alias("group")), new_folder(spark, "shards"), "sizes")

    total = rows.agg(F.sum("size")).first()[0] or 0
    groups = rows.groupBy("group").agg(F.sum("size").alias("size"))
    # Fewer than BUNDLES groups can be this large.
    large = groups.where(F.col("size") > total / BUNDLES).select("group", F.col("group").alias("unit"))
    bundle = F.concat(F.lit("bundle "), F.pmod(F.xxhash64("group"), F.lit(BUNDLES)).cast("string"))
    placed = rows.join(F.broadcast(large), "group", "left").withColumn("unit", F.coalesce("unit", bundle))
    sizes = [tuple(r) for r in placed.groupBy("unit").agg(F.sum("size")).collect()]
    shards = spark.createDataFrame(list(longest_first(sizes, n_shards).items()), "unit string, shard int")

    cell = F.pmod(F.xxhash64("doc_id", F.lit("slot")), F.lit(CELLS))
    dealt = placed.join(F.broadcast(shards), "unit").withColumn("cell", cell)
    counts = dealt.groupBy("shard", "cell").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "cell", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    nth = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("doc_id", "group"))
    return (dealt.withColumn("nth", nth).join(F.broadcast(starts), ["shard", "cell"])
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                    (F.col("start") + F.col("nth") - 1).cast("long").alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard")))
