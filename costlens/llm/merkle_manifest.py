"""A Merkle manifest of a dataset: every record's digest, its way up to one root, and checks against it.

Records of one group form a tree, and the groups' roots form another. Digests are SHA-256 in lower-case
hex, and a node is the digest of its children's joined digests. Where a tree has more than one node, every
`FANOUT` neighbours get one parent, the last ones too if they are fewer.

Records are numbered in their group and dealt into blocks of aligned neighbours. Each block's task hashes it
to one root. Then blocks swap roots in a butterfly: in each round a block gets the current roots of its
parent's other children from one block under each, and hashes the parent itself. After the last round every
block knows the siblings all the way up, so nothing has to be handed down the tree again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costlens.llm.workspace import new_folder, written

#: Children of a node.
FANOUT = 16
#: Siblings on the way up: a node's place among its parent's children, and all these children.
PATH = "array<struct<place: int, digests: array<string>>>"


def record_digest(columns: Iterable[str | Column]) -> Column:
    """Digest of a record: each value as its UTF-8 size, a colon and the value, or `-` for NULL."""
    def field(value: str | Column) -> Column:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, columns)).cast("binary"), 256)


def _digest(parts: Iterable[str]) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _fold(digest: str, path: Iterable[dict]) -> str:
    """The root that a digest leads to beside the given siblings."""
    for level in path:
        digests = list(level["digests"])
        digests[level["place"]] = digest
        digest = _digest(digests)
    return digest


def _siblings(path: Iterable[dict]) -> str:
    """Digest of all siblings from the bottom up, left to right."""
    return _digest(d for level in path for k, d in enumerate(level["digests"]) if k != level["place"])


def _numbered(rows: DataFrame, order: list[str], folder: str, name: str) -> DataFrame:
    """Rows with their `position` within their key and the key's `size`.

    All tasks sort together, so a large key takes as many as it needs; positions follow from the place in
    a task and the key's rows in earlier ones.
    """
    ordered = rows.repartitionByRange("key", *order).sortWithinPartitions("key", *order)
    ordered = written(ordered.withColumn("at", F.monotonically_increasing_id()), folder, f"{name}-in-order")
    ordered = ordered.withColumn("part", F.shiftrightunsigned("at", 33))
    whole = Window.partitionBy("key")
    before = F.sum("n").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    runs = ordered.groupBy("key", "part").agg(F.min("at").alias("first"), F.count("*").alias("n")).select(
        "key", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("size"))
    return written(ordered.join(runs, ["key", "part"]).withColumn("position", F.col("at") + F.col("shift"))
                   .drop("part", "at", "shift"), folder, name)


def _levels(digests: list[str], size: int, height: int) -> list[list[str]]:
    """Nodes of one block level by level, up to its root, in a tree of `size` records."""
    levels = [digests]
    while len(levels[-1]) > 1 or (size > FANOUT ** height and len(levels) <= height):  # Blocks of one tree are equally high.
        levels.append([_digest(levels[-1][k:k + FANOUT]) for k in range(0, len(levels[-1]), FANOUT)])
    return levels


def _butterfly(nodes: DataFrame, folder: str) -> DataFrame:
    """Rows (key, node, digest, path): each tree's root and the siblings from each node up to it.

    `nodes` has the columns key, node (0, 1, ... in each tree), nodes (how many the tree has) and digest.
    """
    state = written(nodes.withColumn("path", F.array().cast(PATH)), folder, "swap-0")
    most = state.agg(F.max("nodes")).first()[0] or 0
    width, step = 1, 0
    while width < most:
        # `under`: nodes below this node's ancestor, all of which know its digest. They share the sending.
        own = F.floor(F.col("node") / width)
        under = F.least(F.lit(width), F.col("nodes") - own * width)
        family = F.floor(own / FANOUT) * FANOUT * width
        low = F.explode(F.sequence(F.col("node") % width, F.least(F.lit(width), F.col("nodes")) - 1, under))
        sent = (state.select("*", own.alias("own"), family.alias("family"), low.alias("low"))
                .select("*", F.explode(F.sequence(F.lit(0), F.lit(FANOUT - 1))).alias("branch"))
                .withColumn("to", F.col("family") + F.col("branch") * width + F.col("low")).where(F.col("to") < F.col("nodes")))
        swapped = sent.groupBy("key", "nodes", F.col("to").alias("node")).agg(
            F.sort_array(F.collect_list(F.struct((F.col("own") % FANOUT).cast("int").alias("place"), "digest"))).alias("family"),
            F.max(F.when(F.col("node") == F.col("to"), F.struct("digest", "path"))).alias("old"))
        level = F.struct((F.floor(F.col("node") / width) % FANOUT).cast("int").alias("place"), F.col("family.digest").alias("digests"))
        goes_on = F.col("nodes") > width
        swapped = swapped.select(
            "key", "node", "nodes",
            F.when(goes_on, F.sha2(F.array_join("family.digest", "").cast("binary"), 256)).otherwise(F.col("old.digest")).alias("digest"),
            F.when(goes_on, F.concat("old.path", F.array(level))).otherwise(F.col("old.path")).cast(PATH).alias("path"))
        width, step = width * FANOUT, step + 1
        state = written(swapped, folder, f"swap-{step}")
    return state


def manifest(records: DataFrame, *, block_height: int = 3) -> DataFrame:
    """Digests and proofs of records (key, id, leaf, seen): each leaf's way to its tree's and the common root.

    `key` names a record's tree and may be NULL, `id` orders it there (NULL first, equal ones by their
    digest), `leaf` is the digest on record, and `seen` the one to check, as of a copy. Returns key, id, leaf,
    subroot, root, proof_sha256 (digest of all siblings), folded_root (what `seen` leads to) and verified.
    Trees follow each other in the order of their keys' UTF-8 bytes, NULL first. No records, no rows.
    A block holds `FANOUT` to the power of `block_height` records.
    """
    folder = new_folder(records.sparkSession, "manifest")
    # A key is marked with a sign in front, which keeps the order and tells an empty one from NULL.
    keyed = records.select(F.coalesce(F.concat(F.lit("="), F.col("key").cast("string")), F.lit("")).alias("key"),
                           F.col("id").cast("long").alias("id"), "leaf", "seen")
    leaves = _numbered(keyed, ["id", "leaf"], folder, "leaves").withColumn("node", F.floor(F.col("position") / FANOUT ** block_height))

    def top(block: pa.Table) -> pa.Table:
        first = block.slice(0, 1)
        digests = _levels(block.sort_by("position")["leaf"].to_pylist(), first["size"][0].as_py(), block_height)[-1]
        return pa.table({"key": first["key"], "node": first["node"], "size": first["size"], "digest": digests})

    blocks = leaves.groupBy("key", "node").applyInArrow(top, "key string, node long, size long, digest string")
    blocks = _butterfly(blocks.select("key", "node", F.ceil(F.col("size") / FANOUT ** block_height).alias("nodes"), "digest"), f"{folder}/blocks")

    trees = _numbered(blocks.where("node = 0").select(F.lit("").alias("key"), F.col("key").alias("tree"), F.col("digest").alias("subroot")),
                      ["tree"], folder, "trees")
    roots = _butterfly(trees.select("key", F.col("position").alias("node"), F.col("size").alias("nodes"),
                                    F.col("subroot").alias("digest")), f"{folder}/roots")
    above = (roots.select(F.col("node").alias("position"), F.col("digest").alias("root"), F.col("path").alias("above"))
             .join(trees, "position").select(F.col("tree").alias("key"), "subroot", "root", "above"))
    above = blocks.join(above, "key").select("key", "node", "subroot", "root", F.concat("path", "above").alias("path"))

    def proofs(block: pa.Table, above: pa.Table) -> pa.Table:
        block, above = block.sort_by("position"), above.to_pylist()[0]
        levels = _levels(block["leaf"].to_pylist(), block["size"][0].as_py(), block_height)
        proof, folded = [], []
        for k, seen in enumerate(block["seen"].to_pylist()):
            path = [{"place": k // FANOUT ** h % FANOUT, "digests": nodes[k // FANOUT ** (h + 1) * FANOUT:][:FANOUT]}
                    for h, nodes in enumerate(levels[:-1])] + above["path"]
            proof.append(_siblings(path))
            folded.append(_fold(seen, path))
        same = {name: [above[name]] * len(proof) for name in ("subroot", "root")}
        return pa.table({name: block[name] for name in ("key", "id", "leaf")} | same | {"proof_sha256": proof, "folded_root": folded})

    proved = leaves.groupBy("key", "node").cogroup(above.groupBy("key", "node")).applyInArrow(
        proofs, "key string, id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    key = F.when(F.col("key") != "", F.substring("key", 2, 2147483647))
    return proved.withColumn("key", key).withColumn("verified", F.col("folded_root") == F.col("root"))
