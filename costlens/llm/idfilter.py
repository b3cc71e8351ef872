"""A Bloom filter of ids, of fixed size: it spares texts that no join needs the shuffle."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from costlens.llm.words import mix

#: Bits of the filter (2 to this power, 8 MB) and bits set for each id. It helps up to some ten million ids.
FILTER_BITS, HASHES = 26, 3


def _places(ids: np.ndarray, k: int) -> np.ndarray:
    return mix(ids.view(np.uint64) + np.uint64(k * 0x9E3779B9 + 1)) >> np.uint64(64 - FILTER_BITS)


def likely_among(ids: DataFrame) -> Callable[[str], Column]:
    """A test for long ids: true for every id in the first column of `ids`, and for few others."""
    def places(batches):
        for batch in batches:
            values = batch.column(0).to_numpy()
            at = np.unique(np.concatenate([_places(values, k) for k in range(HASHES)]))
            yield pa.RecordBatch.from_arrays([pa.array((at >> np.uint64(6)).view(np.int64)), pa.array(
                (np.uint64(1) << (at & np.uint64(63))).view(np.int64))], ["word", "bit"])

    rows = ids.mapInArrow(places, "word long, bit long").groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    words = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    words[rows.column("word").to_numpy()] = rows.column("bits").to_numpy().view(np.uint64)
    shared = ids.sparkSession.sparkContext.broadcast(words)

    @F.arrow_udf("boolean")
    def likely(values: pa.Array) -> pa.Array:
        found, held = np.ones(len(values), bool), values.to_numpy(zero_copy_only=False)
        for k in range(HASHES):
            at = _places(held, k)
            found &= (shared.value[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63))) & np.uint64(1) == 1
        return pa.array(found)

    return likely
