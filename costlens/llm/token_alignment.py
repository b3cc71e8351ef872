"""Alignment of two tokenizers over a corpus: where their tokens end together, and which ones overlap.

Texts are encoded once, and only the ids are stored. From there each batch stays in Arrow: token lists are
flattened, running sums of their sizes give the byte where each token ends, and a join of both tokenizers'
ends by document and byte cuts the text into stretches that lie in one token of each. How often two tokens
overlap is counted in each batch and summed by Spark. Then each document's overlaps are looked up in these counts.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from costlens.llm import words as W
from costlens.llm.workspace import new_folder, written

#: Bytes of text encoded at once, and tokens aligned at once; a longer text is worked on alone.
ENCODED_BYTES, ALIGNED_TOKENS = 1 << 19, 1 << 18
#: Pairs of tokens, the most frequent ones, whose counts every task holds (16 bytes each). Others are joined.
HELD_PAIRS = 1 << 20

RESULTS = {"n_a": "long", "n_b": "long", "n_groups": "long", "groups": "string", "n_links": "long", "n_best": "long", "count_sum": "long"}
#: How byte-level tokenizers cut a text before they merge bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@dataclass(frozen=True)
class Encoder:
    """A tokenizer: the bytes of each token id, and what makes a function that encodes texts with a space in front."""

    tokens: list[bytes]
    load: Callable[[], Callable[[list[str]], list[list[int]]]]


def _byte_letters() -> dict[str, int]:
    """Characters that stand for bytes in byte-level vocabularies: printable ones for themselves, others from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + k): b for k, b in enumerate(hidden)}


def byte_level_encoder(path: str) -> Encoder:
    """Read a byte-level tokenizer's .json file whose ids follow its merges; special tokens in texts are plain text."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    letters, special = _byte_letters(), {t["content"]: t["id"] for t in content["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
    merged = [ranks[bytes(letters[c] for c in (m if isinstance(m, str) else "".join(m)) if c != " ")] for m in content["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("the ids of this tokenizer don't follow its merges")
    tokens = {i: token for token, i in ranks.items()} | {i: token.encode() for token, i in special.items()}

    def load() -> Callable[[list[str]], list[list[int]]]:
        encoding = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        return lambda texts: [encoding.encode_ordinary(f" {text}") for text in texts]

    return Encoder([tokens.get(i, b"") for i in range(max(tokens) + 1)], load)


def piece_encoder(path: str) -> Encoder:
    """Read a SentencePiece .model file that puts a space in front of texts by itself."""
    with open(path, "rb") as file:
        model = file.read()
    pieces = SentencePieceProcessor(model_proto=model)
    tokens = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
              for i in range(pieces.get_piece_size())]

    def load() -> Callable[[list[str]], list[list[int]]]:
        processor = SentencePieceProcessor(model_proto=model)
        return lambda texts: processor.encode(texts, num_threads=1)

    return Encoder(tokens, load)


def encode_tokens(docs: DataFrame, a: Encoder, b: Encoder, *, text: str = "text") -> DataFrame:
    """Replace each whole text by its token ids, the columns a and b; all other columns stay.

    The ids are stored as 32-bit numbers one after the other, which costs far less than arrays.

    A text that is NULL or empty, or that one of the tokenizers doesn't give back byte for byte, has no tokens.
    """
    others = [f for f in docs.schema if f.name != text]
    names = [f.name for f in others]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = [(e.load(), pa.array(e.tokens, pa.binary())) for e in (a, b)]
        for batch in batches:
            for start, stop in W.slices(batch.column(text), ENCODED_BYTES):
                part = batch.slice(start, stop - start)
                ids = _encoded(pc.fill_null(part.column(text), ""), encoders)
                yield pa.RecordBatch.from_arrays([*map(part.column, names), *map(_packed, ids)], [*names, "a", "b"])

    schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in others] + ["a binary", "b binary"]
    return docs.withColumn(text, F.col(text).cast("string")).mapInArrow(encode, ", ".join(schema))


def _encoded(texts: pa.Array, encoders: list[tuple[Callable[[list[str]], list[list[int]]], pa.Array]]) -> list[pa.ListArray]:
    """Token ids of each text by both tokenizers; none, where the bytes of either aren't a space and the text."""
    whole, found, strings = pc.not_equal(texts, ""), [], texts.to_pylist()
    spaced = pc.binary_join_element_wise(b" ", texts.cast(pa.binary()), b"")
    for encode, tokens in encoders:
        ids = _id_lists(encode(strings))
        whole = pc.and_(whole, pc.equal(pc.binary_join(pa.ListArray.from_arrays(ids.offsets, tokens.take(ids.values)), b""), spaced))
        found.append(ids)
    if pc.all(whole).as_py():
        return found
    return [_lists(pc.list_parent_indices(ids).to_numpy(), len(ids), pc.list_flatten(ids), whole) for ids in found]


def _id_lists(ids: list[list[int]]) -> pa.ListArray:
    offsets = np.concatenate(([0], np.cumsum([len(x) for x in ids], dtype=np.int64)))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.fromiter(chain.from_iterable(ids), np.int32, offsets[-1])))


def _lists(part: np.ndarray, n: int, values: pa.Array | pa.ChunkedArray, kept: pa.Array | None = None) -> pa.ListArray:
    """Values as `n` lists; `part` names each value's list, in ascending order. Lists that aren't `kept` are empty."""
    values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    if kept is not None:
        stays = kept.take(pa.array(part))
        part, values = part[stays.to_numpy(zero_copy_only=False)], values.filter(stays)
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(part, np.arange(n + 1)), pa.int32()), values)


def _packed(ids: pa.ListArray) -> pa.Array:
    """Lists of ids as the bytes of their numbers."""
    offsets = np.frombuffer(ids.buffers()[1], np.int32)[:len(ids) + 1] * 4
    return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(offsets), ids.values.buffers()[1]])


def _unpacked(data: pa.Array) -> pa.ListArray:
    offsets, values = W.text_bytes(data)
    return pa.ListArray.from_arrays(pa.array(offsets // 4, pa.int32()), pa.array(values.view(np.int32)))


def _batches(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with a bounded number of tokens, or one row."""
    ends, start = np.cumsum(pc.binary_length(batch.column("a")).to_numpy()) // 4, 0
    while start < len(ends):
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + ALIGNED_TOKENS, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def _ends(ids: pa.ListArray, sizes: pa.Array, name: str) -> pa.Table:
    """Each token with the place where it ends: its document in the upper half of a number, the byte of it in the lower."""
    document, token = pc.list_parent_indices(ids), pc.list_flatten(ids)
    total = pc.cumulative_sum(sizes.take(token))
    before = pa.concat_arrays([pa.array([0], pa.int64()), total]).take(ids.offsets)
    start = pc.subtract(pc.shift_left(pa.array(np.arange(len(ids))), 32), before.slice(0, len(ids)))
    return pa.table({"end": pc.add(total, start.take(document)), name: token})


def _stretches(batch: pa.RecordBatch, sizes: list[pa.Array]) -> pa.Table:
    """The documents' bytes cut wherever a token ends: a row for each end, with the tokens that end there."""
    a, b = (_ends(_unpacked(batch.column(name)), size, name) for name, size in zip("ab", sizes))
    ends = a.join(b, "end", join_type="full outer", use_threads=False).combine_chunks()
    ends = ends.take(pc.array_sort_indices(ends["end"].chunk(0))) if len(ends) else ends
    return ends.append_column("document", pc.shift_right(ends["end"], 32)).combine_chunks()


def _links(ends: pa.Table, *by: str) -> pa.Table:
    """How often pairs of tokens overlap. Between two neighbouring ends lies one token of each kind: those that end next."""
    links = pa.table({"document": ends["document"]} | {k: pc.fill_null_backward(ends[k]) for k in "ab"})
    return links.group_by([*by, "a", "b"], use_threads=False).aggregate([([], "count_all")]).rename_columns([*by, "a", "b", "times"])


def _sizes(*encoders: Encoder) -> list[pa.Array]:
    return [pa.array([len(token) for token in e.tokens], pa.int64()) for e in encoders]


def pair_counts(encoded: DataFrame, a: Encoder, b: Encoder) -> DataFrame:
    """Rows (a, b, count): how often each pair of ids overlaps in all documents."""
    sizes = _sizes(a, b)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _batches(batch):
                yield from _links(_stretches(part, sizes)).combine_chunks().to_batches()

    counts = encoded.select("a", "b").mapInArrow(task, "a int, b int, times long")
    return counts.groupBy("a", "b").agg(F.sum("times").alias("count"))


@dataclass(frozen=True)
class _Counts:
    """Counts of the usual pairs by their sorted keys, and the highest count of each `b` id."""

    keys: np.ndarray
    counts: np.ndarray
    most: np.ndarray

    @staticmethod
    def of(a: pa.ChunkedArray, b: pa.ChunkedArray) -> np.ndarray:
        return a.to_numpy().astype(np.int64) << 32 | b.to_numpy()

    def find(self, links: pa.Table) -> np.ndarray:
        """The count of each link's pair, 0 for a rare one."""
        keys = self.of(links["a"], links["b"])
        place = np.searchsorted(self.keys[:-1], keys)
        return np.where(self.keys[place] == keys, self.counts[place], 0)


def align_tokens(encoded: DataFrame, counts: DataFrame, a: Encoder, b: Encoder, *, key: str, held_pairs: int = HELD_PAIRS) -> DataFrame:
    """Align the two tokenizers on every document and rate its overlaps by the corpus-wide counts.

    `encoded` and `counts` are stored tables of `encode_tokens` and `pair_counts`; the long column `key` is unique.
    Replaces the ids by n_a and n_b (tokens), n_groups and groups (between bytes where both end a token, their ids
    as text: those of a, a bar, those of b; commas part ids and semicolons groups), n_links (pairs of tokens that share a byte), n_best (links whose pair is the most frequent of its `b` id, ties included) and
    count_sum (over the links). Every task holds the counts of pairs that make up at least one in `held_pairs`
    of all links, so no more than that; the links of rarer pairs are joined with their counts.
    """
    best = dict(counts.groupBy("b").agg(F.max("count")).collect())  # No more rows than the vocabulary has ids.
    total, n_pairs = counts.agg(F.sum("count"), F.count("*")).first()
    all_held = n_pairs <= held_pairs
    held = counts.where(F.lit(all_held) | (F.col("count") * held_pairs >= (total or 0))).toArrow()
    keys = _Counts.of(held["a"], held["b"])
    order, most = np.argsort(keys), np.zeros(len(b.tokens), np.int64)
    most[list(best)] = list(best.values())
    shared = encoded.sparkSession.sparkContext.broadcast(
        _Counts(np.append(keys[order], -1), np.append(held["count"].to_numpy()[order], 0), most))
    sizes = _sizes(a, b)
    others = [f for f in encoded.schema if f.name not in ("a", "b")]
    names = [f.name for f in others]
    if clash := sorted({*names} & {*RESULTS}):
        raise ValueError(f"columns {clash} have the names of results; rename them")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _batches(batch):
                ends, n = _stretches(part, sizes), len(part)
                document = ends["document"].to_numpy()
                ends_of = {k: ends[k].is_valid().to_numpy() for k in "ab"}
                together = ends_of["a"] & ends_of["b"]
                group = np.cumsum(together) - together
                groups = pc.binary_join_element_wise(*(pc.binary_join(_lists(
                    group[ends_of[k]], together.sum(), pc.cast(ends[k].drop_null(), pa.string())), ",") for k in "ab"), "|")
                groups = _lists(document[together], n, groups)
                links = _links(ends, "document")
                count, times = shared.value.find(links), links["times"].to_numpy()
                ids = {k: links[k].to_numpy() for k in ("document", "b")}
                sums = [np.bincount(ids["document"], weights, n).astype(np.int64) for weights in
                        (times, times * (count == shared.value.most[ids["b"]]))]
                exact = np.zeros(n, np.int64)  # Sums of counts can be too large for floating-point numbers.
                np.add.at(exact, ids["document"], times * count)
                yield pa.RecordBatch.from_arrays(
                    [*map(part.column, names), *(pa.array(np.bincount(document[ends_of[k]], minlength=n)) for k in "ab"),
                     pa.array(np.bincount(document[together], minlength=n)), pc.binary_join(groups, ";"), *map(pa.array, [*sums, exact])],
                    [*names, *RESULTS])

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _batches(batch):
                links = _links(_stretches(part, sizes), "document")
                links = links.filter(pa.array(shared.value.find(links) == 0))
                links = links.append_column(key, part.column(key).take(links["document"].combine_chunks()))
                yield from links.select([key, "a", "b", "times"]).combine_chunks().to_batches()

    schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in others] + [f"{name} {kind}" for name, kind in RESULTS.items()]
    aligned = encoded.mapInArrow(align, ", ".join(schema))
    if all_held:
        return aligned
    top = counts.join(F.broadcast(counts.groupBy("b").agg(F.max("count").alias("most"))), "b")
    best_times = F.when(F.col("count") == F.col("most"), F.col("times")).otherwise(0)
    more = (encoded.select(key, "a", "b").mapInArrow(rare, f"{key} long, a int, b int, times long").join(top, ["a", "b"]).groupBy(key)
            .agg(F.sum(best_times).alias("more_best"), F.sum(F.col("count") * F.col("times")).alias("more_sum")))
    sums = {name: F.col(name) + F.coalesce(more, F.lit(0)) for name, more in (("n_best", "more_best"), ("count_sum", "more_sum"))}
    return aligned.join(more, key, "left").withColumns(sums).drop("more_best", "more_sum")
