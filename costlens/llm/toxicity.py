"""Toxicity scores from a weighted lexicon that one Aho-Corasick automaton matches.

Texts are folded first: compatible forms, letters of other scripts that look Latin, digits and
signs that stand for letters, invisible characters, punctuation and case. The lexicon is learned from
labelled texts: word beginnings that are far more frequent in toxic ones, and exception phrases, two words
that hold such a term but stand in clean texts only. An exception phrase cancels the terms inside it.
"""

from __future__ import annotations

import math
import sys
import unicodedata
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.llm.workspace import new_folder, written

#: Look-alikes of Latin letters: Cyrillic, Greek, then digits and signs.
LOOKALIKES = {
    "а": "a", "в": "b", "е": "e", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c", "т": "t", "у": "y",
    "х": "x", "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d", "ɡ": "g", "ı": "i",
    "α": "a", "β": "b", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s",
}


def _folding() -> dict[int, str | None]:
    """Look-alikes as letters; invisible characters as nothing; punctuation, signs and spaces as a space."""
    kinds = {chr(c): unicodedata.category(chr(c)) for c in range(sys.maxunicode + 1)}
    table = {ord(c): None if kind == "Cf" else " " for c, kind in kinds.items() if kind == "Cf" or kind[0] in "PSZ" or kind == "Cc"}
    return table | {ord(c): letter for c, letter in LOOKALIKES.items()}


_FOLD = _folding()
#: Lengths of the word beginnings that are tried as terms; a whole word also ends with a space.
STEMS = range(4, 13)


def fold(text: str) -> str:
    """The text as it is matched: folded, with one space before each word and at the end."""
    folded = text if text.isascii() else unicodedata.normalize("NFKC", text)
    return f" {' '.join(folded.lower().translate(_FOLD).split())} "


@dataclass(frozen=True)
class Lexicon:
    """Terms (folded; a leading space ties them to a word's start) with weights, and exception phrases."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = ()

    def automaton(self) -> ahocorasick.Automaton:
        machine = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            machine.add_word(term, (term, weight))
        for phrase in self.exceptions:
            machine.add_word(fold(phrase), (fold(phrase), None))
        machine.make_automaton()
        return machine


def _hits(machine: ahocorasick.Automaton, folded: str) -> list[tuple[int, str, float]]:
    """Place, term and weight of the terms found in a folded text outside exception phrases, the heaviest one for each place."""
    found = [(end - len(term) + 1, end, term, weight) for end, (term, weight) in machine.iter(folded)] if len(machine) else []
    best: dict[int, tuple[str, float]] = {}
    spared = -1  # The furthest end of the exception phrases that begin up to here.
    for start, end, term, weight in sorted(found, key=lambda hit: (hit[0], hit[3] is not None)):
        if weight is None:
            spared = max(spared, end)
        elif end > spared:
            best[start] = max(best.get(start, (term, weight)), (term, weight), key=lambda hit: (hit[1], hit[0]))
    return [(start, *hit) for start, hit in best.items()]


def _stems(text: str) -> dict[str, int]:
    """Word beginnings and whole words of a text, each with bits for the words that follow it."""
    words = fold(text).split()
    found: dict[str, int] = {}
    for word, after in zip(words, [*words[1:], ""]):
        bit = 1 << (zlib.crc32(after.encode()) & 63)
        for k in range(STEMS.start, min(len(word), STEMS.stop - 1) + 1):
            found[f" {word[:k]}"] = found.get(f" {word[:k]}", 0) | bit
        if len(word) >= 3:
            found[f" {word} "] = found.get(f" {word} ", 0) | bit
    return found


def _counted(labelled: DataFrame, terms_of: Callable[[str], dict[str, int]]) -> DataFrame:
    """Rows (term, toxic, clean, contexts): toxic and clean texts with a term, and how variously toxic ones go on.

    Copies of one toxic text repeat all its words in the same contexts; an insult turns up in many.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, contexts = (Counter(), Counter()), {}
        for batch in batches:
            for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist()):
                terms = terms_of(text.as_py())
                seen[toxic].update(terms.keys())
                if toxic:
                    for term, bits in terms.items():
                        contexts[term] = contexts.get(term, 0) | bits
        terms = sorted({*seen[0], *seen[1]})
        for k in range(0, len(terms), 50_000):
            part = terms[k:k + 50_000]
            bits = np.array([contexts.get(t, 0) for t in part], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(part, pa.string()), *(pa.array([seen[toxic][t] for t in part], pa.int64()) for toxic in (1, 0)),
                 pa.array(bits)], ["term", "toxic", "clean", "contexts"])

    return (labelled.mapInArrow(task, "term string, toxic long, clean long, contexts long").groupBy("term")
            .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.bit_count(F.bit_or("contexts")).alias("contexts")))


def _odds(toxic: float, clean: float, n_toxic: int, n_clean: int) -> float:
    return math.log((toxic + 0.5) / (n_toxic + 1)) - math.log((clean + 0.5) / (n_clean + 1))


def _longest(counts: dict[str, int]) -> list[str]:
    """Leave out terms that nearly always go on the same way, then those that begin with a kept one."""
    goes_on = {term[:-1] for term, n in counts.items() if n >= 0.97 * counts.get(term[:-1], math.inf)}
    kept: set[str] = set()
    for term in sorted(counts.keys() - goes_on, key=lambda t: (len(t), t)):
        if not any(term[:k] in kept for k in range(2, len(term))):
            kept.add(term)
    return sorted(kept)


def _phrases(machine: ahocorasick.Automaton, text: str) -> dict[str, int]:
    """Terms of a text, and each one's word together with the word before and with the one after it.

    The empty term stands for every text, so that texts are counted too.
    """
    folded, found = fold(text), {"": 0}
    for start, term, _ in _hits(machine, folded):
        end = folded.index(" ", start + 1)
        found[term] = 0
        for a, b in ((folded.rfind(" ", 0, max(start, 0)), end), (start, folded.find(" ", end + 1))):
            if 0 <= a < b:
                found[folded[a:b + 1]] = 0
    return found


def fit_lexicon(docs: DataFrame, labels: DataFrame, *, sample: int = 6000, support: int = 5, least_odds: float = 4.0) -> Lexicon:
    """Learn a lexicon from docs (doc_id, text) and labels (doc_id, toxic 0 or 1).

    All is learned from at most `sample` toxic and as many clean labelled texts, chosen by a hash of their id,
    so only their ids are sent to all tasks and only their texts are stored. A term needs `support` toxic texts, followed
    by as many different words, and log-odds of `least_odds`, which become its weight. An exception phrase needs `support` clean texts and at most one toxic text for fifty clean ones. Rows without a text or
    with another label are left out. Without toxic labels the lexicon is empty.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)")
    picked = [labels.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for k in (0, 1)]
    chosen = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id")
    chosen = written(chosen.select("text", "toxic"), new_folder(docs.sparkSession, "lexicon"), "labelled")
    sizes = dict(chosen.groupBy("toxic").count().collect())
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    ratio = (F.col("toxic") + 0.5) / (F.col("clean") + 0.5)
    various = F.least(F.greatest(F.col("toxic") / 3, F.lit(support)), F.lit(16))
    likely = (_counted(chosen, _stems)
              .where((F.col("toxic") >= max(support, n_toxic // 200)) & (F.col("contexts") >= various)
                     & (ratio >= math.exp(least_odds) * (n_toxic + 1) / (n_clean + 1))).collect())
    terms = _longest({r["term"]: r["toxic"] for r in likely})
    machine = Lexicon(dict.fromkeys(terms, 1.0)).automaton()
    counts = {r["term"]: (r["toxic"], r["clean"]) for r in _counted(chosen, lambda text: _phrases(machine, text)).collect()}
    weights = {t: _odds(*counts[t], n_toxic, n_clean) for t in terms if t in counts}
    spared = [t.strip() for t, (toxic, clean) in counts.items() if t not in weights and clean >= support and 50 * toxic <= clean and t]
    return Lexicon({t: w for t, w in weights.items() if w >= least_odds}, tuple(sorted(spared)))


def toxicity_of(text: str | Column, lexicon: Lexicon) -> Column:
    """A struct column: score (0 to 1) and the distinct terms found, in alphabetical order.

    The summed weights of all places are divided by a slowly growing function of the length, so long
    texts need more evidence. Texts that are NULL, empty or without a term score 0.
    """
    @F.arrow_udf("score double, terms array<string>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        machine = lexicon.automaton()
        for texts in batches:
            scores, terms = np.zeros(len(texts)), []
            for i, text in enumerate(texts):
                folded = fold(text.as_py() or "")
                hits = _hits(machine, folded)
                scores[i] = -math.expm1(-sum(w for _, _, w in hits) / (1 + math.log1p(folded.count(" ") / 100)))
                terms.append(sorted({t.strip() for _, t, _ in hits}))
            yield pa.StructArray.from_arrays([pa.array(scores), pa.array(terms, pa.list_(pa.string()))], ["score", "terms"])

    return score.asNondeterministic()(F.col(text) if isinstance(text, str) else text)
