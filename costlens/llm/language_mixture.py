"""Languages of multilingual texts: mixture proportions inferred from character n-grams.

Each text is cut into short segments. A segment's likelihood under a language comes from its
byte 4-grams, and expectation-maximisation finds the proportions in which the languages produced
the segments. The set of languages is the one with the best likelihood after a penalty for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.llm import words as W

#: Hash buckets of n-grams (2 to this power), bytes of a segment.
BUCKET_BITS, SEGMENT = 18, 64
#: Overlapping n-grams are not independent: their log-likelihoods are divided by this.
OVERLAP = 4
UNDETERMINED = "und"
RESULT = "lang_pred string, score double, languages array<string>, shares array<double>"

_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[:128] = [c | 32 if chr(c).isalpha() else 32 for c in range(128)]


@dataclass(frozen=True)
class LanguageModel:
    """Log-probability of each n-gram bucket under each language."""

    languages: tuple[str, ...]
    log_probability: np.ndarray


def _buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every 4-gram of every text, and each text's first one. Texts are padded with spaces."""
    padded = pc.binary_join_element_wise(" ", pc.fill_null(texts, ""), "   ", "")
    offsets, data = W.text_bytes(padded)
    data = _LETTERS[data].astype(np.uint32)
    grams = data[:-3] | data[1:-2] << np.uint32(8) | data[2:-1] << np.uint32(16) | data[3:] << np.uint32(24)
    keep = np.zeros(len(data), bool)
    keep[:-3] = grams != 0x20202020
    for k in range(1, 4):
        keep[offsets[1:] - k] = False
    buckets = (grams * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)
    return buckets[keep[:-3]], np.concatenate(([0], np.cumsum(keep)))[offsets]


def fit_languages(docs: DataFrame, text_column: str = "text", lang_column: str = "lang") -> LanguageModel:
    """Learn n-gram frequencies from all rows with a text and a language.

    What reaches the driver is one number per language and bucket, whatever the number of rows.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for a, b in W.slices(batch.column("text")):
                buckets, first = _buckets(batch.column("text").slice(a, b - a))
                codes = batch.column("lang").slice(a, b - a).dictionary_encode()
                of_gram = np.repeat(codes.indices.to_numpy(), np.diff(first))
                for k, lang in enumerate(codes.dictionary.to_pylist()):
                    found = np.bincount(buckets[of_gram == k], minlength=1 << BUCKET_BITS)
                    counts[lang] = counts.get(lang, 0) + found
        for lang, n in counts.items():
            at = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(n[at])], ["lang", "bucket", "n"])

    labelled = docs.select(F.col(text_column).alias("text"), F.col(lang_column).alias("lang")).dropna()
    rows = labelled.mapInArrow(task, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(
        F.sum("n").alias("n")).toArrow()
    languages = tuple(sorted(pc.unique(rows.column("lang")).to_pylist()))
    counts = np.full((1 << BUCKET_BITS, len(languages)), 0.1)
    place = pc.index_in(rows.column("lang"), pa.array(languages, pa.string())).to_numpy()
    counts[rows.column("bucket").to_numpy(), place] += rows.column("n").to_numpy()
    return LanguageModel(languages, np.log(counts / counts.sum(0)).astype(np.float32))


def _expect(likelihood: np.ndarray, shares: np.ndarray, row: np.ndarray, first: np.ndarray, steps: int) -> np.ndarray:
    """Expectation-maximisation steps on each text's language shares."""
    counts = np.diff(np.append(first, len(row)))[:, None]
    for _ in range(steps):
        part = likelihood * shares[row]
        part /= part.sum(1, keepdims=True) + 1e-30
        shares = np.add.reduceat(part, first) / counts
    return shares


def _mixtures(texts: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """Rows of `texts` that have n-grams, and their shares of each language (0 outside the chosen set)."""
    buckets, grams = _buckets(texts)
    sizes = np.diff(grams)
    rows = np.flatnonzero(sizes)
    if not len(rows) or not model.languages:
        return rows[:0], np.zeros((0, len(model.languages)))
    n_segments = -(-sizes[rows] // SEGMENT)
    first = np.concatenate(([0], np.cumsum(n_segments)[:-1]))
    row = np.repeat(np.arange(len(rows)), n_segments)
    starts = grams[rows][row] + SEGMENT * (np.arange(len(row)) - first[row])
    logs = np.add.reduceat(model.log_probability[buckets], starts) / OVERLAP
    likelihood = np.exp(np.maximum(logs - logs.max(1, keepdims=True), -60))

    shares = _expect(likelihood, np.full((len(rows), len(model.languages)), 1 / len(model.languages)), row, first, 12)
    order = np.argsort(-shares, 1, kind="stable")
    best, best_score = shares, np.full(len(rows), -np.inf)
    # The log-likelihood is concave in the shares: its slope here bounds what any set of languages can reach.
    mixed = (likelihood * shares[row]).sum(1) + 1e-30
    limit = np.add.reduceat(np.log(mixed), first) + np.add.reduceat(likelihood / mixed[:, None], first).max(1) - n_segments
    for k in range(1, len(model.languages) + 1):
        if (limit - k * np.log(n_segments + 1.0) <= best_score).all():
            break
        chosen = np.zeros_like(shares)
        np.put_along_axis(chosen, order[:, :k], np.take_along_axis(shares, order[:, :k], 1) + 1e-6, 1)
        chosen = _expect(likelihood, chosen / chosen.sum(1, keepdims=True), row, first, 4 * (k > 1))
        fit = np.add.reduceat(np.log((likelihood * chosen[row]).sum(1) + 1e-30), first)
        score = fit - k * np.log(n_segments + 1.0)
        better = score > best_score
        best, best_score = np.where(better[:, None], chosen, best), np.maximum(score, best_score)
    # A single language is as sure as its segments are on average.
    sure = _expect(likelihood, np.full_like(best, 1 / best.shape[1]), row, first, 1)
    return rows, np.where(best > 1 - 1e-9, sure, best)


def _has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def language_of(text: str | Column, model: LanguageModel) -> Column:
    """A struct column: lang_pred, score (its share or certainty, 0 to 1), languages and their shares.

    NULL texts and texts without a letter are `und` with score 0 and no languages; so are all texts if the
    model has learned no language. Equal texts get equal
    results; ties go to the language first in alphabetical order. Whole texts are read.
    """
    @F.arrow_udf(RESULT)
    def infer(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays([one(texts.slice(a, b - a)) for a, b in W.slices(texts)] or [one(texts)])

    def one(texts: pa.Array) -> pa.Array:
        found = [(UNDETERMINED, 0.0, [], [])] * len(texts)
        for i, shares in zip(*_mixtures(texts, model)):
            if _has_letter(texts[int(i)].as_py()):
                held = [k for k in np.argsort(-shares, kind="stable") if shares[k] > 0.01]
                names = [model.languages[k] for k in held]
                found[i] = (names[0], min(float(shares[held[0]]), 1.0), names, [float(shares[k]) for k in held])
        names = ["lang_pred", "score", "languages", "shares"]
        kinds = [pa.string(), pa.float64(), pa.list_(pa.string()), pa.list_(pa.float64())]
        return pa.StructArray.from_arrays(
            [pa.array([f[k] for f in found], kind) for k, kind in enumerate(kinds)], names)

    return infer.asNondeterministic()(F.col(text) if isinstance(text, str) else text)
