"""Order MinHash fingerprints: likeness that falls with edit distance.

Every k-mer of a text is numbered by how often it has occurred before, so
repeats count.  Each of ``SKETCHES`` random orders picks its ``TUPLE`` smallest
numbered k-mers; these are put back into text order and hashed together.  Two
texts agree on an entry if they share those k-mers in the same order, which
moving text about breaks although it leaves the set of k-mers as it is.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwell.llm.texts import restore, shrink, text_function
from sparkwell.sources.tables import read_table

K = 9
SKETCHES = 64
TUPLE = 2
WINDOW = 4096

_RANDOM = np.random.default_rng(20240131)
ORDERS = _RANDOM.integers(0, 2**31, SKETCHES, np.uint32)[:, None] * np.uint32(2) + np.uint32(1)
BASE = np.uint64(0x9E3779B97F4A7C15)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finisher of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _kmers(text: str) -> np.ndarray:
    """Hash of each k-mer; a shorter text is one k-mer."""
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
    length = min(K, len(points))
    n = len(points) - length + 1
    code = np.zeros(n, np.uint64)
    for at in range(length):
        code = code * BASE + points[at : at + n]
    return _mixed(code)


def _numbered(kmers: np.ndarray) -> np.ndarray:
    """Mix into each k-mer how many equal ones stand before it."""
    n = len(kmers)
    bits = np.uint64(max(1, n.bit_length()))
    place = np.sort((kmers >> bits << bits) | np.arange(n, dtype=np.uint64))
    at = (place & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    first = np.ones(n, bool)
    first[1:] = place[1:] >> bits != place[:-1] >> bits
    order = np.arange(n)
    earlier = order - np.maximum.accumulate(np.where(first, order, 0))
    if not earlier.any():
        return kmers
    out = kmers.copy()
    again = at[earlier > 0]
    out[again] = _mixed(kmers[again] + earlier[earlier > 0].astype(np.uint64) * BASE)
    return out


def fingerprint(text: str) -> np.ndarray:
    """``SKETCHES`` entries of 16 bits; the empty text has zeros only."""
    if not text:
        return np.zeros(SKETCHES, np.int32)
    kmers = _numbered(_kmers(text))
    low = (kmers >> np.uint64(32)).astype(np.uint32)
    take = min(TUPLE, len(low))
    rows = np.arange(SKETCHES)
    found, ranks = [], []
    for start in range(0, len(low), WINDOW):
        rank = low[start : start + WINDOW] * ORDERS
        for _ in range(min(take, rank.shape[1])):
            at = rank.argmin(1)
            ranks.append(rank[rows, at])
            found.append(at + start)
            rank[rows, at] = np.uint32(2**32 - 1)
    place = np.array(found)
    if len(place) > take:
        best = np.argsort(np.array(ranks), axis=0, kind="stable")[:take]
        place = np.take_along_axis(place, best, 0)
    entry = np.zeros(SKETCHES, np.uint64)
    for at in np.sort(place, axis=0):
        entry = _mixed(entry * BASE + kmers[at] + np.uint64(1))
    return (entry & np.uint64(0xFFFF)).astype(np.int32)


def fingerprint_function():
    """Column function: text to array<int>, its fingerprint.  NULL counts as the empty text."""

    def convert(texts: list[str]) -> pa.Array:
        flat = np.concatenate([fingerprint(text) for text in texts])
        return pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32) * SKETCHES), pa.array(flat))

    return text_function(lambda: convert, "array<int>", pa.list_(pa.int32()))


def likeness(left: Column, right: Column) -> Column:
    """Share of entries that two fingerprints agree on, 0 to 1."""
    same = F.filter(F.zip_with(left, right, lambda x, y: x == y), lambda agrees: agrees)
    return F.size(same) / F.lit(float(SKETCHES))


def with_next_row(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Add struct ``following``: ``columns`` of the row with the next larger ``key``; the last row gets the first's.

    Rows are dealt into ranges of ``key`` by its quantiles, so each moves once.  The first row of a range is
    also sent to the range before it.  Rows with the same key follow each other in the order of ``columns``;
    a NULL key comes first.
    """
    spark = rows.sparkSession
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    place = F.coalesce(F.col(key).cast("double"), F.lit(float("-inf")))
    placed = rows.withColumn("_place", place)
    inner = placed.where("_place > double('-inf')").approxQuantile("_place", [i / parts for i in range(1, parts)], 0.1 / parts)
    splits = [float("-inf"), *sorted({*inner, 0.0}), float("inf")]
    ranges = Bucketizer(splits=splits, inputCol="_place", outputCol="_range")
    dealt = ranges.transform(placed)
    firsts = sorted(dealt.groupBy("_range").agg(F.min("_place").alias("first")).collect())
    before = [(row["first"], firsts[at - 1]["_range"]) for at, row in enumerate(firsts)]
    borders = spark.createDataFrame(before, "_place double, _before double")
    own = F.struct(F.col("_range").alias("range"), F.lit(False).alias("copy"))
    sent = F.struct(F.col("_before").alias("range"), F.lit(True).alias("copy"))
    copies = dealt.join(F.broadcast(borders), "_place", "left").withColumn(
        "_to", F.explode(F.when(F.col("_before").isNull(), F.array(own)).otherwise(F.array(own, sent)))
    )
    following = F.lead(F.struct(*columns)).over(Window.partitionBy("_to.range").orderBy("_to.copy", key, *columns))
    return copies.withColumn("following", following).where("not _to.copy").select(*rows.columns, "following")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, whose second half is the next document's start."""
    make = fingerprint_function()
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    packed = docs.select("doc_id", make("text").alias("print"), shrink()("text").alias("packed"))
    paired = with_next_row(packed, "doc_id", ["packed", "print"]).select(
        "doc_id", "print", F.col("following.print").alias("next_print"),
        restore()("packed").alias("text"), restore()("following.packed").alias("next_text"),
    )
    half = F.floor(F.length("text") / 2).cast("int")
    kept = F.substring("text", F.lit(1), F.length("text") - half)
    edited = paired.select(
        "doc_id", F.length("text").cast("bigint").alias("n_chars"), "print", "next_print",
        F.concat(kept, F.substring("next_text", F.lit(1), half)).alias("edited"),
    ).withColumn("edited_print", make("edited"))

    def digits(entries: str) -> Column:
        return F.array_join(F.transform(entries, lambda entry: F.lpad(F.lower(F.hex(entry)), 4, "0")), "")

    return edited.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), digits("print").alias("fingerprint"),
        digits("edited_print").alias("edited_fingerprint"), likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        likeness(F.col("print"), F.col("next_print")).alias("near_next"),
    )
