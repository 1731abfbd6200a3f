"""SimHash near-duplicate groups through deletion-variant signatures.

Fingerprints that differ in at most ``2 * s - 1`` bits agree, but for one bit
at most, in one of ``s`` segments.  Every distinct fingerprint is filed under
each of its segments with one bit left out, so equal keys find all pairs that
may link; the full bit distance then decides.  Copies share one fingerprint
and count once, so a group of any size costs as much as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwell.llm.components import smallest_reachable
from sparkwell.llm.texts import text_function
from sparkwell.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
BITS = 64
#: Buckets over this size look their members' neighbours up instead of comparing all members.
PAIRWISE_BUCKET = 256


def fingerprint(text: str, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """Bit i is set if it is set in over half of the shingles' 64-bit hashes; no words give zero."""
    words = text.encode().lower().split()
    if not words:
        return 0
    if len(words) < words_per_shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(words_per_shingle))))
    digests = b"".join([xxhash.xxh64_digest(shingle, HASH_SEED) for shingle in shingles])
    bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, BITS)
    majority = bits.sum(0, dtype=np.int64) * 2 > len(bits)
    return int.from_bytes(np.packbits(majority).tobytes(), "big", signed=True)


def fingerprint_function(words_per_shingle: int = SHINGLE_WORDS):
    """Column function: text to its fingerprint as a signed 64-bit integer."""

    def convert(texts: list[str]) -> pa.Array:
        return pa.array([fingerprint(text, words_per_shingle) for text in texts], pa.int64())

    return text_function(lambda: convert, "bigint", pa.int64())


def _bucket_links(prints: np.ndarray, bucket: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs in the same bucket within ``max_distance`` bits; rows are sorted by bucket, then fingerprint."""
    starts = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]]))
    sizes = np.diff(np.append(starts, len(bucket)))
    size_of = np.repeat(sizes, sizes)
    left, right = [], []
    for step in range(1, min(int(sizes.max()), PAIRWISE_BUCKET)):
        at = np.flatnonzero((bucket[step:] == bucket[:-step]) & (size_of[step:] <= PAIRWISE_BUCKET))
        near = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= max_distance]
        left.append(near)
        right.append(near + step)
    masks = [np.uint64(0)]
    for _ in range(max_distance):
        masks = list({m | np.uint64(1 << i) for m in masks for i in range(BITS)} | set(masks))
    for start, size in zip(starts[sizes > PAIRWISE_BUCKET], sizes[sizes > PAIRWISE_BUCKET]):
        own = prints[start : start + size]
        for mask in masks:
            at = np.minimum(np.searchsorted(own, own ^ mask), size - 1)
            near = np.flatnonzero((own[at] == own ^ mask) & (at > np.arange(size)))
            left.append(start + near)
            right.append(start + at[near])
    return (np.concatenate(left), np.concatenate(right)) if left else (np.array([], int), np.array([], int))


def _spanning_links(batches: Iterator[pa.RecordBatch], max_distance: int) -> Iterator[pa.RecordBatch]:
    """For rows sorted by bucket: a link from each fingerprint to the smallest one that its bucket joins it with."""
    held: pa.Table | None = None

    def linked(rows: pa.Table) -> pa.RecordBatch:
        bucket = rows["bucket"].to_numpy()
        prints = rows["print"].to_numpy().view(np.uint64)
        order = np.lexsort((prints, bucket))
        bucket, prints = bucket[order], prints[order]
        left, right = _bucket_links(prints, bucket, max_distance)
        root = np.arange(len(prints))
        while True:
            low = np.minimum(root[left], root[right])
            new = root.copy()
            np.minimum.at(new, left, low)
            np.minimum.at(new, right, low)
            new = new[new]
            if (new == root).all():
                break
            root = new
        pairs = np.unique(np.stack([prints, prints[root]])[:, root != np.arange(len(root))], axis=1)
        return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in pairs], ["src", "dst"])

    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([held, rows]) if held else rows
        bucket = rows["bucket"].to_numpy()
        cut = int(np.flatnonzero(bucket == bucket[-1])[0]) if len(bucket) else 0
        held = rows.slice(cut)
        if cut:
            yield linked(rows.slice(0, cut))
    if held is not None and len(held):
        yield linked(held)


def near_links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (src, dst) that join the distinct fingerprints of column ``print`` as all pairs within the distance do."""
    segments = max_distance // 2 + 1
    width = -(-BITS // segments)
    bit = F.col("bit")
    segment = (bit / width).cast("int")
    in_segment = F.expr(f"shiftrightunsigned(-1L, {BITS - width})")
    value = F.expr(f"shiftrightunsigned(print, int(bit / {width}) * {width})").bitwiseAND(in_segment)
    left_out = F.expr(f"~shiftleft(1L, bit % {width})")
    keys = prints.withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(BITS - 1)))).select(
        "print", F.xxhash64(bit, segment, value.bitwiseAND(left_out)).alias("bucket")
    )
    return (
        keys.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(lambda batches: _spanning_links(batches, max_distance), "src bigint, dst bigint")
        .distinct()
    )


def near_duplicate_groups(
    docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """``doc_id``, ``print`` (signed 64 bits) and ``component_id`` of every row of ``docs``.

    Documents link at ``max_distance`` or fewer differing bits; the component
    id is the smallest ``doc_id`` that links reach.  NULL and empty texts have
    fingerprint zero and link like any other.  Rows that repeat a ``doc_id``
    are kept; rows without one take part but never name a component.
    """
    found = docs.select("doc_id", fingerprint_function(words_per_shingle)(F.col("text")).alias("print")).checkpoint()
    prints = found.groupBy("print").agg(F.min("doc_id").alias("first_id")).checkpoint()
    groups = smallest_reachable(near_links(prints.select("print"), max_distance))
    named = prints.join(groups, prints["print"] == groups["node"], "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("root")
    )
    components = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    by_print = named.join(components, "root").select("print", "component_id")
    return found.join(by_print, "print").select("doc_id", "print", "component_id")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
