"""Passages of benchmark items in documents, found by SimHash and verified exactly.

Windows as long as an item are fingerprinted wherever a document shares a shingle with the benchmark; a
window without one has similarity 0. A text shorter than the item is one window. Fingerprints are compared through blocks: two that differ in at most
RADIUS of their 64 bits agree in at least one of RADIUS + 1 blocks. Each candidate's weighted Jaccard
similarity of word shingles, counts as weights, decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlens.llm import words as W

#: Differing bits of 64 up to which every pair is found. Similar windows at the threshold differ in about 10.
RADIUS = 20
#: Benchmark items that one pass over the documents takes; more items take more passes.
ITEMS_A_PASS = 50_000


def _bits(hashes: np.ndarray) -> np.ndarray:
    """A row of 64 values, 1 or -1, for each hash."""
    return np.unpackbits(W.mix(hashes).view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32) * 2 - 1


def _fingerprints(hashes: np.ndarray, size: int) -> np.ndarray:
    """SimHash of every run of `size` words."""
    sums = np.concatenate((np.zeros((1, 64), np.int32), np.cumsum(_bits(hashes), 0)))
    return np.packbits(sums[size:] - sums[:-size] > 0, axis=1).view(np.uint64).ravel()


def _similarity(left: np.ndarray, right: np.ndarray) -> float:
    keys, at = np.unique(np.concatenate((left, right)), return_inverse=True)
    a, b = np.bincount(at[:len(left)], minlength=len(keys)), np.bincount(at[len(left):], minlength=len(keys))
    return float(np.minimum(a, b).sum() / np.maximum(a, b).sum())


class Benchmark:
    """Items with their fingerprints, grouped by length and indexed by blocks of bits."""

    def __init__(self, ids: np.ndarray, texts: pa.Array, width: int):
        found = W.words(texts)
        self.ids, self.width = ids, width
        self.shingles, first = W.shingles(found, width)
        self.first = first
        sizes = np.diff(found.first)
        edges = np.linspace(0, 64, RADIUS + 2).astype(int)
        self.shifts = [(np.uint64(a), np.uint64((1 << int(b - a)) - 1)) for a, b in zip(edges[:-1], edges[1:])]
        self.by_size: dict[int, tuple[np.ndarray, np.ndarray, list]] = {}
        # Shingles of the items, and the item lengths in which each occurs.
        self.members: dict[int, tuple[W.Members, np.ndarray, np.ndarray]] = {}
        for size in np.unique(sizes[sizes > 0]).tolist():
            items = np.flatnonzero(sizes == size)
            prints = np.concatenate([_fingerprints(found.hash[found.first[i]:found.first[i + 1]], size) for i in items])
            blocks = [(prints >> shift) & mask for shift, mask in self.shifts]
            self.by_size[size] = (items, prints, [(np.argsort(b, kind="stable"), np.sort(b)) for b in blocks])
        for run in {min(width, size) for size in self.by_size}:
            rows = np.flatnonzero(np.minimum(sizes, width) == run)
            keys = np.concatenate([self.shingles[first[r]:first[r + 1]] for r in rows])
            of_size = np.repeat(sizes[rows], np.diff(first)[rows])
            order = np.lexsort((of_size, keys))
            keys, of_size = keys[order], of_size[order]
            new = np.append(True, (keys[1:] != keys[:-1]) | (of_size[1:] != of_size[:-1]))
            distinct, start = np.unique(keys[new], return_index=True)
            self.members[run] = (W.Members(distinct), np.append(start, new.sum()), of_size[new])

    def hits(self, found: W.Words) -> dict[int, dict[int, np.ndarray]]:
        """For each text that shares shingles with items: by item length, the words where these begin."""
        out: dict[int, dict[int, np.ndarray]] = {}
        for run, (members, start, of_size) in self.members.items():
            values, first = W.shingles(found, run)
            at, place = members.find(values)
            for position, low, high in zip(at.tolist(), start[place].tolist(), start[place + 1].tolist()):
                row = int(np.searchsorted(first, position, "right")) - 1
                for size in of_size[low:high].tolist():
                    out.setdefault(row, {}).setdefault(size, []).append(position - int(first[row]))
        return {row: {size: np.sort(at) for size, at in by_size.items()} for row, by_size in out.items()}

    def near(self, prints: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
        """Pairs (window, item) of fingerprints that differ in at most RADIUS bits."""
        items, known, blocks = self.by_size[size]
        pairs = []
        for (shift, mask), (order, values) in zip(self.shifts, blocks):
            block = (prints >> shift) & mask
            low, high = np.searchsorted(values, block), np.searchsorted(values, block, "right")
            window = np.repeat(np.arange(len(prints)), high - low)
            nth = np.arange(len(window)) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
            pairs.append(np.unique(window * len(items) + order[np.repeat(low, high - low) + nth]))
        window, item = np.divmod(np.unique(np.concatenate(pairs)), len(items))
        close = np.bitwise_count(prints[window] ^ known[item]) <= RADIUS
        yield from zip(window[close].tolist(), items[item[close]].tolist())

    def passages(self, found: W.Words, row: int, hits: dict[int, np.ndarray], least: float) -> dict[int, tuple[float, int, int]]:
        """Best passage (similarity, first word, words) of each item that a text holds."""
        best: dict[int, tuple[float, int, int]] = {}
        hashes = found.hash[found.first[row]:found.first[row + 1]]
        one = W.Words(found.data, found.start, found.end, hashes, np.array([0, len(hashes)]))
        shingles = {run: W.shingles(one, run)[0] for run in {min(self.width, size) for size in hits}}
        for size, at in hits.items():
            run = min(self.width, size)
            length = min(size, len(hashes))
            if (length - run + 1) / (size - run + 1) < least:
                continue  # Even if the item holds all of the text, they are not similar enough.
            # Stretches in which windows of this size can hold one of the shared shingles.
            groups = np.split(at, np.flatnonzero(np.diff(at) > size) + 1)
            for low, high in ((max(0, int(g[0]) + run - size), min(len(hashes), int(g[-1]) + size)) for g in groups):
                low = min(low, len(hashes) - length)
                for window, item in self.near(_fingerprints(hashes[low:max(high, low + length)], length), size):
                    start = low + window
                    similar = _similarity(shingles[run][start:start + length - run + 1],
                                          self.shingles[self.first[item]:self.first[item + 1]])
                    if similar >= least:
                        best[item] = max(best.get(item, (0.0, 0, 0)), (similar, -start, length))
        return best


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, *, width: int = 5, least: float = 0.8,
                       id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Passages of benchmark (item_id, text) in documents: one row per document and item found.

    Returns doc_id, item_id, similarity, first_word (from 0) and n_words of the most similar passage, the
    first of equals. Texts are read whole. NULL and wordless texts and items match nothing; repeated items
    are reported under each id. The items are the query set: each pass holds a bounded number of them.
    """
    schema = "doc_id long, item_id long, similarity double, first_word long, n_words long"
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null and item_id is not null")
    passes = max(1, -(-items.count() // ITEMS_A_PASS))
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))

    def one_pass(part: int) -> DataFrame:
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == part).toArrow().combine_chunks()
        ids = rows.column("item_id").to_numpy()
        texts = pa.concat_arrays([pa.array([], rows.schema.field("text").type), *rows.column("text").chunks])

        def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = Benchmark(ids, texts, width)
            for batch in batches:
                found = []
                for a, b in W.slices(batch.column("text")):
                    text = W.words(batch.column("text").slice(a, b - a))
                    for r, by_size in index.hits(text).items():
                        doc = batch.column("doc_id")[a + r].as_py()
                        found += [(doc, int(ids[i]), s, -start, size)
                                  for i, (s, start, size) in sorted(index.passages(text, r, by_size, least).items())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([f[k] for f in found], pa.float64() if k == 2 else pa.int64()) for k in range(5)],
                    ["doc_id", "item_id", "similarity", "first_word", "n_words"])

        return docs.mapInArrow(task, schema)

    return reduce(DataFrame.unionByName, map(one_pass, range(passes)))
