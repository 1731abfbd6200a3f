"""Documents dealt into parcels that one task can hold, and arrays that parcels exchange.

A step that compares passages of all documents works in two turns.  Each
parcel sends what it holds, without repeats, to buckets of equal keys; each
bucket answers every parcel with the keys that matter to it.  So a passage
that a third of all documents share travels once per parcel, and neither a
bucket nor a parcel grows with the corpus: there are more of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkwell.llm.texts import shrink

#: Characters that a parcel holds on average.
PARCEL_CHARS = 8_000_000


def deal(docs: DataFrame, columns: list[str], parcel_chars: int = PARCEL_CHARS) -> tuple[DataFrame, int]:
    """``columns`` of ``docs`` with ``parcel`` and the text as compressed bytes ``packed``; and the number of parcels.

    Documents go by a hash of id and text, so copies and rows without an id are spread.  Steps of one query that
    group by ``parcel`` share a single shuffle of the texts.
    """
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    parcels = max(1, -(-chars // parcel_chars))
    parcel = F.pmod(F.xxhash64("doc_id", "text"), F.lit(parcels)).cast("int").alias("parcel")
    return docs.select(*columns, parcel, shrink()(F.col("text")).alias("packed")), parcels


def texts(parcel: pa.Table) -> Iterator[bytes]:
    """The texts of a parcel, one at a time, as UTF-8."""
    inflate = zstandard.ZstdDecompressor().decompress
    return (inflate(packed.as_buffer()) for packed in parcel["packed"])


def pack(values: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(values.tobytes())


def unpack(packed: pa.Scalar, dtype=np.uint64) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(packed.as_buffer()), dtype)


def borders(keys: np.ndarray) -> list[tuple[int, int]]:
    """Start and end of every run of equal values."""
    if not len(keys):
        return []
    cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
    return list(zip(cuts, cuts[1:]))


def is_in(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Where ``values`` occur in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values
