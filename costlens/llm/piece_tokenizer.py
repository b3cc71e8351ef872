"""SentencePiece encoding and decoding of whole text columns, batched with numpy.

Each text is cut before every run of spaces; a batch's distinct words are encoded once. Hashes of all
their substrings are looked up among the sorted hashes of the pieces, and a Viterbi search over all words
of one length at a time finds the segmentation with the best total score. Characters without a piece
become byte pieces, so decoding gives back every text exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from costlens.llm import words as W

#: SentencePiece writes a space as this character.
SPACE = "▁"
BYTE_SCORE = -1000.0
#: Bytes of text encoded at once; the score table takes up to some hundred bytes for each.
ENCODED_BYTES = 1 << 19


def _hashes(data: np.ndarray) -> np.ndarray:
    """Running sums from which `_hash_of` takes the hash of any substring."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(W.mix(data.astype(np.uint64) + np.uint64(1)) * W.powers(len(data) + 1)[0][:-1], out=sums[1:])
    return sums


def _hash_of(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return W.mix((sums[end] - sums[start]) * W.powers(len(sums))[1][start])


def _ragged(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indexes first[i], first[i] + 1, ... of `sizes[i]` values each, one after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + sizes, sizes)


@dataclass(frozen=True)
class PieceModel:
    """Pieces of a SentencePiece model: sorted hashes with their ids and scores, and every id's bytes."""

    keys: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    lengths: tuple[int, ...]
    byte_ids: np.ndarray
    data: np.ndarray
    first: np.ndarray

    @staticmethod
    def load(path: str) -> PieceModel:
        """Read a .model file on the driver.

        Unigram models carry log-probabilities. Models of merges carry whole-numbered ranks instead; there a
        piece's probability is taken as proportional to 1 / rank.
        """
        model = SentencePieceProcessor(model_file=path)
        n = model.get_piece_size()
        held: list[bytes] = []
        byte_ids = np.full(256, model.unk_id(), np.int32)
        normal = []
        for i in range(n):
            if model.is_byte(i):
                value = int(model.id_to_piece(i)[3:5], 16)
                byte_ids[value] = i
                held.append(bytes([value]))
            elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
                held.append(b"")
            else:
                held.append(model.id_to_piece(i).replace(SPACE, " ").encode())
                normal.append(i)
        scores = np.array([model.get_score(i) for i in normal])
        if len(scores) and (scores == np.round(scores)).all():
            ranks = np.empty(len(scores))
            ranks[np.argsort(-scores, kind="stable")] = np.arange(1, len(scores) + 1)
            scores = -np.log(ranks) - np.log((1 / ranks).sum())
        data = np.frombuffer(b"".join(held), np.uint8)
        first = np.concatenate(([0], np.cumsum([len(p) for p in held])))
        ids = np.array(normal, np.int64)
        keys = _hash_of(_hashes(data), first[ids], first[ids + 1])
        order = np.argsort(keys)
        lengths = tuple(sorted({len(held[i]) for i in normal}))
        return PieceModel(keys[order], ids[order].astype(np.int32), scores[order].astype(np.float32),
                          lengths, byte_ids, data, first)


class _Encoder:
    def __init__(self, model: PieceModel):
        self.model, self.members = model, W.Members(model.keys)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces of all texts, and each text's first one. Every text gets a space in front."""
        offsets, raw = W.text_bytes(texts)
        full = np.diff(offsets) > 0
        data = np.insert(raw, offsets[:-1][full], 0x20)
        offsets = offsets + np.concatenate(([0], np.cumsum(full)))
        space = data == 0x20
        opens = space.copy()
        opens[1:] &= ~space[:-1]
        opens[offsets[:-1][full]] = True
        start = np.flatnonzero(opens)
        end = np.append(start[1:], len(data))
        _, one, word = np.unique(_hash_of(_hashes(data), start, end), return_index=True, return_inverse=True)
        sizes = (end - start)[one]
        by_size = np.argsort(sizes, kind="stable")
        one, sizes = one[by_size], sizes[by_size]
        pieces, first = self.segment(data[_ragged(start[one], sizes)], sizes)
        word = np.argsort(by_size)[word]
        counts = np.diff(first)[word]
        totals = np.concatenate(([0], np.cumsum(counts)))
        return pieces[_ragged(first[word], counts)], totals[np.searchsorted(start, offsets)]

    def scores(self, data: np.ndarray, word_start: np.ndarray, longest: int) -> np.ndarray:
        """Score of the piece of each length (column) that ends before each byte position (row)."""
        lengths = [n for n in self.model.lengths if n <= longest]
        table = np.full((len(data) + 1, max(lengths, default=1)), -np.inf, np.float32)
        sums = _hashes(data)
        for n in lengths:
            start = np.arange(len(data) - n + 1)
            start = start[word_start[start] == word_start[start + n - 1]]
            at, place = self.members.find(_hash_of(sums, start, start + n))
            table[start[at] + n, n - 1] = self.model.scores[place]
        table[1:, 0] = np.maximum(table[1:, 0], BYTE_SCORE)
        return table

    def segment(self, data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Best pieces of words that lie one after the other in ascending order of size."""
        ends = np.cumsum(sizes)
        starts = ends - sizes
        table = self.scores(data, np.repeat(starts, sizes), int(sizes[-1]) if len(sizes) else 0)
        width = table.shape[1]
        back = np.zeros(len(data) + 1, np.int32)
        for size in np.unique(sizes):
            words = starts[np.searchsorted(sizes, size):np.searchsorted(sizes, size, "right")]
            best = np.full((len(words), width + size), -np.inf, np.float32)
            best[:, width - 1] = 0
            for k in range(1, size + 1):
                # Columns k - 1 ... of `best` hold the scores at the last `width` positions, the newest last.
                sums = best[:, k - 1:k - 1 + width][:, ::-1] + table[words + k]
                chosen = sums.argmax(1)
                best[:, k - 1 + width] = sums[np.arange(len(words)), chosen]
                back[words + k] = chosen + 1
        return self.follow(data, starts, ends, back)

    def follow(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, back: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids along the backpointers of all words at once."""
        marks = np.zeros(len(data) + 1, bool)
        at, word = ends.copy(), starts
        while len(at):
            marks[at] = True
            at = at - back[at]
            going = at > word
            at, word = at[going], word[going]
        stop = np.flatnonzero(marks)
        start = stop - back[stop]
        ids = self.model.byte_ids[data[start]]
        found, place = self.members.find(_hash_of(_hashes(data), start, stop))
        ids[found] = self.model.ids[place]
        return ids, np.concatenate(([0], np.searchsorted(stop, ends, "right")))


def pieces_of(text: str | Column, model: PieceModel) -> Column:
    """Piece ids of each whole text as an array column; NULL stays NULL and an empty text has none."""
    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        encoder, parts = _Encoder(model), [pa.array([], pa.list_(pa.int32()))]
        for a, b in W.slices(texts, ENCODED_BYTES):
            part = texts.slice(a, b - a)
            ids, first = encoder.encode(part)
            parts.append(pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(ids, pa.int32()), mask=part.is_null()))
        return pa.concat_arrays(parts)

    return encode.asNondeterministic()(F.col(text) if isinstance(text, str) else text)


def text_of(pieces: str | Column, model: PieceModel) -> Column:
    """The text that piece ids stand for. Bytes that form no character become U+FFFD; NULL stays NULL."""
    @F.arrow_udf("string")
    def decode(pieces: pa.Array) -> pa.Array:
        sizes = np.diff(model.first)
        out = []
        for ids in pieces:
            if not ids.is_valid:
                out.append(None)
                continue
            ids = ids.values.to_numpy(zero_copy_only=False)
            data = model.data[_ragged(model.first[ids], sizes[ids])].tobytes()
            out.append(data.removeprefix(b" ").decode(errors="replace"))
        return pa.array(out, pa.string())

    return decode(F.col(pieces) if isinstance(pieces, str) else pieces)
