"""Token counts of whole texts by a tokenizer compiled into a finite-state transducer.

The tokenizer merges neighbouring pieces, best rank first. How it splits a beginning of a text follows
from its last token alone: that token is the only one that ends there and can stand beside the token
before it. So a deterministic transducer can read a text once. Its state holds the beginnings of pieces
that may still grow, each with the token before it, and each transition says by how much the number of
tokens changes. States are worked out when a text first needs them.

A batch's texts are cut into chunks that all advance together, as if each began a text. Then neighbouring
chunks are joined two by two, as in a parallel prefix scan: the right one is read again from the left one's
last state, until it passes through a state that it had before.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from costlens.llm import words as W

#: SentencePiece writes a space as this character.
SPACE = "▁"
#: Characters that a chunk holds, and bytes of text that are counted at once.
CHUNK = 256
COUNTED_BYTES = 1 << 20
#: States after which a worker forgets them all and begins anew; a thousand take about a megabyte.
MOST_STATES = 300_000


@dataclass(frozen=True)
class MergeRanks:
    """Pieces of a merging tokenizer with their ranks; characters outside them count one token a byte."""

    ranks: dict[str, int]

    @staticmethod
    def load(path: str) -> MergeRanks:
        """Read a SentencePiece .model file of merges that puts a space before texts and changes no character."""
        model = SentencePieceProcessor(model_file=path)
        kept = [i for i in range(model.get_piece_size())
                if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        return MergeRanks({model.id_to_piece(i): int(-model.get_score(i)) for i in kept})


class _Transitions:
    """A growing hash table from (state, letter) to (next state, change in tokens), searched with numpy."""

    def __init__(self, bits: int = 16):
        self.shift, self.used = np.uint64(64 - bits), 0
        self.keys, self.values = np.full(1 << bits, -1, np.int64), np.zeros(1 << bits, np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot that holds each key, or the free one where it belongs."""
        slots = (W.mix(keys.view(np.uint64)) >> self.shift).view(np.int64)
        held = self.keys[slots]
        going = np.flatnonzero((held != keys) & (held >= 0))
        while len(going):
            slots[going] = (slots[going] + 1) & (len(self.keys) - 1)
            held = self.keys[slots[going]]
            going = going[(held != keys[going]) & (held >= 0)]
        return slots

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Add new, distinct keys; at most half of the slots get used."""
        self.used += len(keys)
        if 2 * self.used > len(self.keys):
            old = self.keys >= 0
            keys, values = np.append(self.keys[old], keys), np.append(self.values[old], values)
            self.__init__(max(int(2 * len(keys)).bit_length() + 1, 16))
            self.used = len(keys)
        while len(keys):
            slots = self.slots(keys)
            self.keys[slots], self.values[slots] = keys, values
            lost = self.keys[slots] != keys  # Several keys took one free slot, and the last one has it.
            keys, values = keys[lost], values[lost]


class Transducer:
    """Counts the tokens of texts by their characters alone."""

    def __init__(self, model: MergeRanks):
        self.ranks = model.ranks
        self.beginnings = {piece[:k] for piece in self.ranks for k in range(1, len(piece))}
        #: Characters that occur in longer pieces are letters of their own; all others only differ in their tokens.
        self.letters = sorted({c for piece in self.ranks if len(piece) > 1 for c in piece})
        self.letter_of = np.repeat(np.arange(1, 5), [0x80, 0x780, 0xF800, 0x100000]).astype(np.int64)
        alone = [ord(piece) for piece in self.ranks if len(piece) == 1]
        self.letter_of[alone] = 1
        self.letter_of[[ord(c) for c in self.letters]] = np.arange(5, 5 + len(self.letters))
        self.letter_of[ord(" ")] = self.letter_of[ord(SPACE)]
        #: Neighbouring characters inside pieces. A token can only be joined with what follows over one of these pairs.
        self.pairs = {piece[k:k + 2] for piece in self.ranks for k in range(len(piece) - 1)}
        self.forget()

    def forget(self) -> None:
        self.fitting: dict[tuple[str | None, str], bool] = {}
        self.places: dict[tuple, tuple] = {}
        self.ids: dict[tuple, int] = {}
        self.states: list[tuple] = []
        self.table = _Transitions()
        self.state("", [(None, 0)])

    def state(self, read: str, live: Iterable[tuple | None]) -> int:
        """Number of a state: the characters that may still grow, and for each place in them where a piece
        may begin the token before it and the tokens up to it, less those up to the end."""
        key = read, tuple(self.places.setdefault(place, place) for place in live)
        found = self.ids.setdefault(key, len(self.states))
        if found == len(self.states):
            self.states.append(key)
        return found

    def split(self, text: str) -> list[str]:
        """Pieces of a short text by its merges: the best-ranked pair first, the leftmost of equal ones."""
        parts = list(text)
        while True:
            pairs = [(self.ranks[a + b], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.ranks]
            if not pairs:
                return parts
            k = min(pairs)[1]
            parts[k:k + 2] = [parts[k] + parts[k + 1]]

    def fits(self, last: str | None, piece: str) -> bool:
        """Whether a piece stays whole beside the token before it."""
        if (last, piece) not in self.fitting:
            self.fitting[last, piece] = self.split((last or "") + piece) == [p for p in (last, piece) if p]
        return self.fitting[last, piece]

    def follow(self, state: int, letter: int) -> tuple[int, int]:
        """The next state and the change in tokens when one more character is read."""
        if letter < 5:  # Nothing joins this character: the rest is read like a new text.
            return 0, letter
        read, live = self.states[state]
        read += self.letters[letter - 5]
        for k, place in enumerate(live):
            piece = read[k:]
            if place and (piece in self.ranks or len(piece) == 1) and self.fits(place[0], piece):
                change = place[1] + (1 if piece in self.ranks else len(piece.encode()))
                break
        places = [(place[0], place[1] - change) if place and read[k:] in self.beginnings else None for k, place in enumerate(live)]
        if places[-1] and places[-1][0] and places[-1][0][-1] + read[-1] not in self.pairs:
            places[-1] = (None, places[-1][1])
        places.append((piece, 0))
        first = next(k for k, place in enumerate(places) if place)
        return self.state(read[first:], places[first:]), change

    def step(self, states: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Next states and changes in tokens of many readers at once."""
        keys = states << 32 | letters
        slots = self.table.slots(keys)
        new = self.table.keys[slots] < 0
        if new.any():
            missing = np.unique(keys[new])
            found = [self.follow(key >> 32, key & 0xFFFFFFFF) for key in missing.tolist()]
            self.table.add(missing, np.array([after << 8 | change + 128 for after, change in found], np.int64))
            slots = self.table.slots(keys)
        values = self.table.values[slots]
        return values >> 8, (values & 255) - 128

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text; NULL and empty texts have none."""
        if len(self.states) > MOST_STATES:
            self.forget()
        texts = pc.fill_null(texts, "")
        full = pc.not_equal(texts, "")
        spaced = pc.binary_join_element_wise(pc.if_else(full, " ", ""), texts, "")
        sizes = pc.utf8_length(spaced).to_numpy(zero_copy_only=False).astype(np.int64)
        letters = self.letter_of[np.frombuffer(W.text_bytes(spaced)[1].tobytes().decode().encode("utf-32-le"), np.uint32)]
        ends = np.cumsum(sizes)
        changes = self.read(letters, ends - sizes, ends)
        totals = np.concatenate(([0], np.cumsum(changes)))
        return totals[ends] - totals[ends - sizes]

    def read(self, letters: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Change in tokens at each character of texts that lie one after the other."""
        chunks = -(-(ends - starts) // CHUNK)
        text = np.repeat(np.arange(len(starts)), chunks)
        place = np.arange(len(text)) - np.repeat(np.cumsum(chunks) - chunks, chunks)
        begin = starts[text] + place * CHUNK
        # A chunk begins at the next word if there is one before the next chunk: states differ least there.
        space = letters == self.letter_of[ord(" ")]
        words = np.append(np.flatnonzero(space[1:] & ~space[:-1]) + 1, len(letters))
        word = words[np.searchsorted(words, begin)]
        begin = np.where((place > 0) & (word < np.minimum(begin + CHUNK, ends[text])), word, begin)

        def end(chunk: np.ndarray, width: int) -> np.ndarray:
            after = np.minimum(chunk + width, len(begin) - 1)
            return np.where((text[after] == text[chunk]) & (after > chunk), begin[after], ends[text[chunk]])

        after, changes = np.full(len(letters), -1, np.int64), np.zeros(len(letters), np.int64)
        chunk, width = np.arange(len(begin)), 1
        self.advance(letters, after, changes, begin, end(chunk, 1), np.zeros(len(begin), np.int64))
        while len(right := chunk[place % (2 * width) == width]):
            self.advance(letters, after, changes, begin[right], end(right, width), after[begin[right] - 1])
            width *= 2
        return changes

    def advance(self, letters: np.ndarray, after: np.ndarray, changes: np.ndarray,
                at: np.ndarray, end: np.ndarray, state: np.ndarray) -> None:
        """Read on from places `at` in the given states, up to `end` or a state that was there before."""
        while len(at):
            state, change = self.step(state, letters[at])
            going = (after[at] != state) & (at + 1 < end)
            after[at], changes[at] = state, change
            at, end, state = at[going] + 1, end[going], state[going]


_compiled: dict[int, Transducer] = {}


def _transducer(model: MergeRanks) -> Transducer:
    """This worker's transducer for a model; later tasks find the states that earlier ones worked out."""
    key = hash(frozenset(model.ranks.items()))
    if key not in _compiled:
        _compiled.clear()
        _compiled[key] = Transducer(model)
    return _compiled[key]


def token_count(text: str | Column, model: MergeRanks) -> Column:
    """Number of tokens of each whole text, a long: the library's own count, without begin and end tokens.

    Control strings such as </s> inside a text are ordinary text. NULL and empty texts have 0 tokens.
    """
    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        machine = _transducer(model)
        for texts in batches:
            counts = [machine.count(texts.slice(a, b - a)) for a, b in W.slices(texts, COUNTED_BYTES)]
            yield pa.array(np.concatenate(counts) if counts else np.zeros(0, np.int64))

    return count.asNondeterministic()(F.col(text) if isinstance(text, str) else text)
