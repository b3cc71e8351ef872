"""Exact Jaccard join of documents on word shingles, as a join in a metric space.

1 - Jaccard is a metric, so a pivot document splits the others into regions by their distance to it.
Two linked documents differ in that distance by at most the join radius: each document is compared
only with those inside that window.

Distances between unrelated texts are all 1, so pivots drawn at random would leave one region that
holds everything. Pivots are therefore found through shared shingles:

1. Documents with equal shingle sets become one.
2. Each document lists its rarest shingles, as many as any linked document must share at least one of.
   Shingles that are frequent in the corpus come last in that order.
3. Of the documents that list a shingle, the one with the smallest id is the pivot, and the others join
   its region. Linked documents so always meet in a region, and a shingle listed by n documents makes
   n rows, not n * n.
4. Sharing one shingle is common, similarity is rare. Parity bitmaps of the sets, whose Hamming distance
   never exceeds the size of the symmetric difference, show which documents of a region can have a link at
   all; only their texts are gathered.
5. Regions are joined exactly. Large ones are first dealt out as pairs of blocks; within a task, a
   region is split recursively by further pivots, and documents near the border go to both sides.
6. Only a spanning forest of the links leaves a task. Its connected components are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.llm import words as W
from costlens.llm.components import components
from costlens.llm.idfilter import likely_among
from costlens.llm.workspace import new_folder, written

#: Documents, and shingles in all, that one side of a block holds.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 1000, 2_000_000
#: Shingles whose local counts are taken together, and the count from which one is reported.
COUNTED_TOGETHER, FREQUENT = 4_000_000, 4
#: Most shingles that the list of frequent ones holds (8 bytes each); rarer ones than these keep hash order.
MOST_FREQUENT_KEYS = 1 << 19
#: Documents that are compared directly, without a further pivot.
LEAF = 256


def _shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text, ascending, and each text's first one."""
    parts, sizes = [], []
    for a, b in W.slices(texts):
        values, first = W.distinct_by_row(*W.shingles(W.words(texts.slice(a, b - a)), width))
        parts.append(values)
        sizes.append(np.diff(first))
    if not parts:
        return np.zeros(0, np.uint64), np.zeros(1, np.int64)
    return np.concatenate(parts), np.concatenate(([0], np.cumsum(np.concatenate(sizes))))


def _parity(values: np.ndarray) -> bytes:
    """For each residue of the hashes, whether an odd number of them has it: a bit each, 4 or more a shingle."""
    size = 64 << max(0, (len(values) - 1).bit_length() - 4)
    counts = np.bincount((values & np.uint64(size - 1)).astype(np.int64), minlength=size)
    return np.packbits((counts & 1).astype(bool)).tobytes()


def shingle_signatures(docs: DataFrame, width: int) -> DataFrame:
    """Rows (doc_id, n_shingles, sig_a, sig_b, parity): two 64-bit sums identify each document's shingle set."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, first = _shingle_sets(batch.column("text"), width)
            sums = [np.concatenate((np.zeros(1, np.uint64), np.cumsum(W.mix(values ^ np.uint64(salt)))))
                    for salt in (1, 2)]
            a, b = ((s[first[1:]] - s[first[:-1]]).view(np.int64) for s in sums)
            parity = [_parity(values[i:j]) for i, j in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(first)), pa.array(a), pa.array(b), pa.array(parity, pa.binary())],
                ["doc_id", "n_shingles", "sig_a", "sig_b", "parity"])

    return docs.mapInArrow(task, "doc_id long, n_shingles long, sig_a long, sig_b long, parity binary")


def frequent_shingles(docs: DataFrame, width: int) -> np.ndarray:
    """Shingles that many documents hold, the most frequent last.

    Each task reports what it sees in FREQUENT or more of the documents that it counts together, so a
    shingle spread over more documents than FREQUENT times the tasks is always reported.
    """
    def counted(parts: list[np.ndarray]) -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(parts), return_counts=True)
        often = counts >= FREQUENT
        return pa.RecordBatch.from_arrays(
            [pa.array(keys[often].view(np.int64)), pa.array(counts[often])], ["key", "n"])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [np.zeros(0, np.uint64)], 0
        for batch in batches:
            for a, b in W.slices(batch.column("text")):
                values, _ = _shingle_sets(batch.column("text").slice(a, b - a), width)
                parts.append(values)
                size += len(values)
                if size >= COUNTED_TOGETHER:
                    yield counted(parts)
                    parts, size = [np.zeros(0, np.uint64)], 0
        yield counted(parts)

    rows = (docs.select("text").mapInArrow(task, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
            .orderBy(F.desc("n"), "key").limit(MOST_FREQUENT_KEYS).toArrow())
    return rows.column("key").to_numpy().view(np.uint64)[::-1].copy()


def _listed_shingles(docs: DataFrame, frequent: np.ndarray, width: int, percent: int) -> DataFrame:
    """Rows (key, doc_id) of the shingles of which any linked document shares at least one."""
    order = np.argsort(frequent)
    shared = docs.sparkSession.sparkContext.broadcast((frequent[order], order.astype(np.uint64)))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, ranks = shared.value
        members, top = W.Members(keys), np.uint64(1 << 63)
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for a, b in W.slices(batch.column("text")):
                values, first = W.shingles(W.words(batch.column("text").slice(a, b - a)), width)
                at, place = members.find(values)
                values >>= np.uint64(1)
                values[at] = top | ranks[place]
                values, first = W.distinct_by_row(values, first)
                sizes = np.diff(first)
                listed = np.where(sizes > 0, sizes - -(-percent * sizes // 100) + 1, 0)
                nth = np.arange(len(values)) - np.repeat(first[:-1], sizes)
                keep = nth < np.repeat(listed, sizes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values[keep].view(np.int64)), pa.array(np.repeat(ids[a:b], listed))],
                    ["key", "doc_id"])

    return docs.mapInArrow(task, "key long, doc_id long")


def _regions(listed: DataFrame) -> DataFrame:
    """Rows (pivot, doc_id): all that list a shingle join the region of the smallest id among them."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_key, pivot = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            keys, ids = batch.column("key").to_numpy(), batch.column("doc_id").to_numpy()
            new = np.ones(len(keys), bool)
            new[1:] = keys[1:] != keys[:-1]
            starts = np.flatnonzero(new)
            pivots = ids[starts].copy()
            if last_key == keys[0]:
                pivots[0] = pivot
            pivots = np.repeat(pivots, np.diff(np.append(starts, len(keys))))
            last_key, pivot = keys[-1], pivots[-1]
            pairs = np.stack([pivots, ids], 1)[pivots != ids]
            pairs = np.unique(pairs, axis=0) if len(pairs) else pairs
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["pivot", "doc_id"])

    members = (listed.repartition("key").sortWithinPartitions("key", "doc_id")
               .mapInArrow(task, "pivot long, doc_id long").distinct())
    return members


class _Region:
    """Documents of one region in a task, and the groups that their links make."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sets, self.percent = sets, percent
        self.sizes = np.array([len(s) for s in sets], np.int64)
        self.group = np.arange(len(sets))

    def linked(self, shared: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        union = self.sizes[left][:, None] + self.sizes[right][None, :] - shared
        return 100 * shared >= self.percent * union

    def shared(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Sizes of all intersections of the left documents with the right ones."""
        flat = [np.concatenate([self.sets[i] for i in side]) for side in (left, right)]
        rows = [np.repeat(np.arange(len(side)), self.sizes[side]) for side in (left, right)]
        common = np.intersect1d(*flat)
        total = np.zeros((len(left), len(right)), np.float32)
        at = []
        for keys, row in zip(flat, rows):
            place = np.minimum(np.searchsorted(common, keys), max(len(common) - 1, 0))
            hit = common[place] == keys if len(common) else np.zeros(len(keys), bool)
            at.append((row[hit], place[hit]))
        for lo in range(0, len(common), 8192):
            sides = []
            for n, (row, place) in zip((len(left), len(right)), at):
                held = np.zeros((n, min(8192, len(common) - lo)), np.float32)
                now = (place >= lo) & (place < lo + 8192)
                held[row[now], place[now] - lo] = 1
                sides.append(held)
            total += sides[0] @ sides[1].T
        return total.astype(np.int64)

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Give all linked documents the smallest group number among them."""
        while True:
            a, b = self.group[left], self.group[right]
            differ = a != b
            if not differ.any():
                return
            low, high = np.minimum(a, b)[differ], np.maximum(a, b)[differ]
            np.minimum.at(self.group, high, low)
            while (self.group[self.group] != self.group).any():
                self.group = self.group[self.group]

    def compare(self, left: np.ndarray, right: np.ndarray) -> None:
        """Link the left documents with the right ones, directly."""
        for i in range(0, len(left), LEAF):
            for j in range(0, len(right), LEAF):
                a, b = left[i:i + LEAF], right[j:j + LEAF]
                x, y = np.nonzero(self.linked(self.shared(a, b), a, b))
                self.unite(a[x], b[y])

    def distances(self, pivot: int, members: np.ndarray) -> np.ndarray:
        shared = np.array([np.isin(self.sets[i], self.sets[pivot], assume_unique=True).sum() for i in members])
        return 1 - shared / (self.sizes[members] + self.sizes[pivot] - shared)

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        """Link left with right documents: split by the distance to a pivot while that saves work."""
        if not len(left) or not len(right):
            return
        if max(len(left), len(right)) <= LEAF:
            return self.compare(left, right)
        radius = 1 - self.percent / 100 + 1e-9
        pivot = left[0]
        from_left, from_right = self.distances(pivot, left), self.distances(pivot, right)
        border = np.median(np.concatenate((from_left, from_right)))
        parts = [(left[from_left <= border], right[from_right <= border + radius]),
                 (left[from_left > border], right[from_right > border - radius])]
        work = sum(len(a) * len(b) for a, b in parts)
        if work > 0.8 * len(left) * len(right):
            return self.compare(left, right)
        for a, b in parts:
            self.join(a, b)


#: Words of bitmaps that are compared at once.
COMPARED_WORDS = 1 << 21
BLOCK_KEYS = ["pivot", "left_block", "right_block"]


def _sides(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Positions of a region's documents in its left and in its right block."""
    block = group.column("block").to_numpy()
    return tuple(np.flatnonzero(block == group.column(k)[0].as_py()) for k in BLOCK_KEYS[1:])


def _can_link(sizes: np.ndarray, parity: list[bytes], left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    """Which documents have another on the other side that their bitmaps don't rule out."""
    can = np.zeros(len(sizes), bool)
    lengths = np.array([len(p) for p in parity])
    for length in np.unique(lengths).tolist():
        # Linked sets differ little in size, so one bitmap is at most twice as long; folding halves it.
        maps = {}
        for k, side in enumerate((left, right)):
            same, twice = side[lengths[side] == length], side[lengths[side] == 2 * length]
            held, double = (np.frombuffer(b"".join(parity[i] for i in at), np.uint64).reshape(len(at), width)
                            for at, width in ((same, length // 8), (twice, length // 4)))
            maps[k] = (np.concatenate((same, twice)),
                       np.concatenate((held, double[:, :length // 8] ^ double[:, length // 8:])))
        (a, x), (b, y) = maps[0], maps[1]
        rows = max(1, int((COMPARED_WORDS * 8 // length) ** 0.5))
        for i in range(0, len(a), rows):
            for j in range(0, len(b), rows):
                p, q = a[i:i + rows], b[j:j + rows]
                differ = np.bitwise_count(x[i:i + rows, None] ^ y[None, j:j + rows]).sum(2, dtype=np.int64)
                total = sizes[p][:, None] + sizes[q][None]
                near = ((100 + percent) * differ <= (100 - percent) * total) & (p[:, None] != q[None])
                near &= (lengths[p] == length)[:, None] | (lengths[q] == length)[None]
                near &= 100 * np.minimum(sizes[p][:, None], sizes[q][None]) >= percent * np.maximum(sizes[p][:, None], sizes[q][None])
                can[p[near.any(1)]] = True
                can[q[near.any(0)]] = True
    return can


def _linkable(blocks: DataFrame, percent: int) -> DataFrame:
    """The rows of blocks (with n_shingles and parity) whose document can have a link there."""
    names = [*BLOCK_KEYS, "block", "doc_id"]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in runs(batches, BLOCK_KEYS):
            can = _can_link(group.column("n_shingles").to_numpy(), group.column("parity").to_pylist(), *_sides(group), percent)
            if can.any():
                yield from group.select(names).filter(pa.array(can)).combine_chunks().to_batches()

    return (blocks.repartition(*BLOCK_KEYS).sortWithinPartitions(*BLOCK_KEYS)
            .mapInArrow(task, ", ".join(f"{n} long" for n in names)))


def _join_regions(blocks: DataFrame, width: int, percent: int) -> DataFrame:
    """Rows (node, other): a spanning forest of the links in each pair of blocks of each region."""
    def links(group: pa.Table) -> np.ndarray:
        texts = group.column("text").combine_chunks()
        values, first = _shingle_sets(texts, width)
        region = _Region(np.split(values, first[1:-1]), percent)
        ids = group.column("doc_id").to_numpy()
        region.join(*_sides(group))
        nodes, others = ids, ids[region.group]
        pairs = np.stack([np.maximum(nodes, others), np.minimum(nodes, others)], 1)
        return pairs[nodes != others]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found in map(links, runs(batches, BLOCK_KEYS)):
            yield pa.RecordBatch.from_arrays([pa.array(found[:, 0]), pa.array(found[:, 1])], ["node", "other"])

    return (blocks.repartition(*BLOCK_KEYS).sortWithinPartitions(*BLOCK_KEYS)
            .mapInArrow(task, "node long, other long"))


def runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Successive tables of the rows with equal long keys, from batches sorted by them."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = np.stack([batch.column(k).to_numpy() for k in keys], 1)
        cuts = (np.flatnonzero((values[1:] != values[:-1]).any(1)) + 1).tolist()
        if held and any(held[-1].column(k)[-1].as_py() != batch.column(k)[0].as_py() for k in keys):
            yield pa.Table.from_batches(held)
            held = []
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
            held.append(batch.slice(a, b - a))
            if b < batch.num_rows:
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


def jaccard_groups(docs: DataFrame, width: int = 5, percent: int = 80, *, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Groups of documents whose word-shingle sets are alike, directly or through others.

    Two documents are linked when 100 * (shared shingles) >= percent * (shingles of either). Returns one
    row per document: doc_id, n_shingles (size of its set) and component_id (the smallest doc_id that
    links reach, its own included). Every link counts; none is sampled or capped.

    Words ignore the case of A-Z; a text with fewer than `width` words has one shingle, its whole word
    sequence. NULL and wordless texts have none and stay alone. Rows with a NULL id are left out, and
    repeated ids must carry equal texts. Other columns, of whatever name, are ignored.
    """
    spark = docs.sparkSession
    folder = new_folder(spark, "jaccard")
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    docs = docs.where("doc_id is not null")

    signed = written(shingle_signatures(docs, width), folder, "signatures")
    # Read back from a table, the classes carry no partitioning, so adaptive execution can split a hot one in the join.
    repeated = written(signed.where("n_shingles > 0").groupBy("sig_a", "sig_b", "n_shingles").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies")).where("copies > 1"), folder, "repeated")
    copies = written(
        signed.join(repeated, ["sig_a", "sig_b", "n_shingles"]).where("doc_id > first_id")
        .select(F.col("doc_id").alias("node"), F.col("first_id").alias("other")).distinct(), folder, "copies")
    # The smallest id of a region is never a copy, so copies can go once the texts are no longer needed.
    frequent = frequent_shingles(docs, width)
    members = written(_regions(_listed_shingles(docs, frequent, width, percent)).join(
        copies.select(F.col("node").alias("doc_id")), "doc_id", "left_anti"), folder, "members")
    pivots = members.select("pivot").distinct()
    members = members.unionByName(pivots.select("pivot", F.col("pivot").alias("doc_id")))
    sizes = signed.select("doc_id", "n_shingles", "parity").dropDuplicates(["doc_id"])
    blocks = members.join(sizes.select("doc_id", "n_shingles"), "doc_id").groupBy("pivot").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_DOCUMENTS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("n_blocks"))
    # The bitmaps join last: the shuffles before carry numbers only.
    dealt = (members.join(blocks, "pivot")
             .withColumn("block", F.pmod(F.xxhash64("doc_id"), "n_blocks"))
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
             .select("pivot", F.least("block", "with").alias("left_block"), F.greatest("block", "with").alias("right_block"),
                     "block", "doc_id").join(sizes, "doc_id"))
    linkable = written(_linkable(dealt, percent), folder, "linkable")
    wanted = docs.where(likely_among(linkable.select("doc_id"))("doc_id")).dropDuplicates(["doc_id"])
    links = _join_regions(linkable.join(wanted, "doc_id"), width, percent)

    groups = components(links.unionByName(copies), folder)
    return (signed.select("doc_id", "n_shingles").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))
