"""Passages that occur more than once, found from fixed blocks, and texts without them.

Every text is cut into blocks of words that don't overlap, half as long as the
shortest passage looked for.  Wherever such a passage stands, it holds a whole
block, so each of its other places is found by probing the blocks with every
rolling window of a block's length.  A hit is then extended: all full-length
windows around it are compared by 128-bit digests, and unbroken runs of those
that occur elsewhere are the maximal repeats.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwell.llm.parcels import PARCEL_CHARS, borders, deal, is_in, pack, texts, unpack
from sparkwell.sources.tables import read_table

PASSAGE_WORDS = 35
#: Odd factors of the two rolling digests.
FACTORS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
LOW = np.uint64(0xFFFFFFFF)
HALF = np.uint64(32)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_digests(hashes: np.ndarray, size: int, factor: int) -> np.ndarray:
    """Digest of every run of ``size`` words, by the words and their order."""
    count = max(0, len(hashes) - size + 1)
    found, done = np.zeros(count, np.uint64), 0
    part, span = hashes, 1
    while size and count:
        power = np.uint64(pow(factor, span, 2**64))
        if size & span:
            found = found * power + part[done : done + count]
            done += span
            size -= span
        if size:
            part = part[:-span] * power + part[span:]
            span *= 2
    return (found ^ (found >> HALF)) * np.uint64(FACTORS[1])


def _keys(hashes: np.ndarray, block: int, buckets: int) -> np.ndarray:
    """Keys of all rolling windows: their bucket, then 32 bits of their digest."""
    digest = window_digests(hashes, block, FACTORS[0])
    return (((digest >> HALF) % np.uint64(buckets)) << HALF) | (digest & LOW)


def _by_bucket(parcel: int, bucket: np.ndarray, columns: dict[str, np.ndarray]) -> dict[str, list]:
    """One row per bucket of arrays that are sorted by it."""
    runs = borders(bucket)
    rows = {"bucket": [int(bucket[a]) for a, _ in runs], "parcel": [parcel] * len(runs)}
    return rows | {name: [pack(values[a:b]) for a, b in runs] for name, values in columns.items()}


def _probe(parcel: pa.Table, block: int, buckets: int) -> pa.Table:
    """A parcel's blocks and all other windows of their length, each key once."""
    own, other = [np.array([], np.uint64)], [np.array([], np.uint64)]
    for text in texts(parcel):
        keys = _keys(word_hashes(text.split()), block, buckets)
        is_block = np.arange(len(keys)) % block == 0
        own.append(keys[is_block])
        other.append(keys[~is_block])
    name = parcel["parcel"][0].as_py()
    rows = {field: [] for field in PROBES.names}
    for kind, keys in (("blocks", np.concatenate(own)), ("windows", np.concatenate(other))):
        keys = np.unique(keys)
        found = _by_bucket(name, keys >> HALF, {"keys": (keys & LOW).astype(np.uint32)}) | {"is_block": []}
        found["is_block"] = [kind == "blocks"] * len(found["bucket"])
        for field in rows:
            rows[field] += found[field]
    return pa.table(rows, PROBES)


PROBES = pa.schema([("bucket", pa.int32()), ("parcel", pa.int32()), ("is_block", pa.bool_()), ("keys", pa.binary())])
HITS = pa.schema([("parcel", pa.int32()), ("keys", pa.binary())])


def _hits(bucket: pa.Table) -> pa.Table:
    """For each parcel, its windows that are some text's block, and its blocks that another parcel has too."""
    keys = [unpack(packed, np.uint32) for packed in bucket["keys"]]
    is_block = bucket["is_block"].to_pylist()
    blocks, count = np.unique(np.concatenate([k for k, own in zip(keys, is_block) if own] or [keys[0][:0]]), return_counts=True)
    high = np.uint64(bucket["bucket"][0].as_py()) << HALF
    rows = {"parcel": [], "keys": []}
    for parcel, own, values in zip(bucket["parcel"].to_pylist(), is_block, keys):
        found = values[is_in(values, blocks[count > 1] if own else blocks)]
        if len(found):
            rows["parcel"].append(parcel)
            rows["keys"].append(pack(found | high))
    return pa.table(rows, HITS)


def _known(rows: pa.Table, name: str = "keys") -> np.ndarray:
    return np.concatenate([np.array([], np.uint64), *(unpack(packed) for packed in rows[name])])


def _candidates(parcel: pa.Table, hits: pa.Table, passage: int, block: int, buckets: int) -> pa.Table:
    """128-bit digests of the full-length windows around hits, each once, and whether the parcel has it twice."""
    if not len(parcel):
        return pa.table({name: [] for name in PASSAGES.names}, PASSAGES)
    hit_keys = np.sort(_known(hits))
    seen_blocks: list[np.ndarray] = [np.array([], np.uint64)]
    documents = []
    for text in texts(parcel):
        hashes = word_hashes(text.split())
        if len(hashes) >= passage:
            keys = _keys(hashes, block, buckets)
            seen_blocks.append(keys[::block])
            documents.append((hashes, keys))
    # Blocks that only this parcel has, but more than once.
    blocks, count = np.unique(np.concatenate(seen_blocks), return_counts=True)
    hit_keys = np.union1d(hit_keys, blocks[count > 1])
    first, second = [np.array([], np.uint64)], [np.array([], np.uint64)]
    for hashes, keys in documents:
        hit = np.concatenate([[0], np.cumsum(is_in(keys, hit_keys))])
        starts = np.flatnonzero(hit[passage - block + 1 :] > hit[: len(hashes) - passage + 1])
        if len(starts):
            first.append(window_digests(hashes, passage, FACTORS[0])[starts])
            second.append(window_digests(hashes, passage, FACTORS[1])[starts])
    a, b = np.concatenate(first), np.concatenate(second)
    bucket = (a >> HALF) % np.uint64(buckets)
    order = np.lexsort((b, a, bucket))
    a, b, bucket = a[order], b[order], bucket[order]
    new = np.ones(len(a), bool)
    new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    at = np.flatnonzero(new)
    twice = np.diff(np.append(at, len(a))) > 1
    columns = {"first": a[at], "second": b[at], "twice": twice}
    return pa.table(_by_bucket(parcel["parcel"][0].as_py(), bucket[at], columns), PASSAGES)


PASSAGES = pa.schema([
    ("bucket", pa.int32()), ("parcel", pa.int32()), ("first", pa.binary()), ("second", pa.binary()), ("twice", pa.binary()),
])
REPEATED = pa.schema([("parcel", pa.int32()), ("first", pa.binary()), ("second", pa.binary())])


def _repeated(bucket: pa.Table) -> pa.Table:
    """For each parcel, the digests of its windows that occur at least twice in all."""
    parts = [[unpack(packed) for packed in bucket[name]] for name in ("first", "second")]
    twice = np.concatenate([unpack(packed, bool) for packed in bucket["twice"]])
    a, b = np.concatenate(parts[0]), np.concatenate(parts[1])
    owner = np.repeat(bucket["parcel"].to_numpy(), [len(part) for part in parts[0]])
    order = np.lexsort((b, a))
    a, b, owner, twice = a[order], b[order], owner[order], twice[order]
    same = (a[1:] == a[:-1]) & (b[1:] == b[:-1])
    again = twice | np.append(same, False) | np.append(False, same)
    a, b, owner = a[again], b[again], owner[again]
    order = np.argsort(owner, kind="stable")
    runs = borders(owner[order])
    return pa.table({
        "parcel": [int(owner[order[start]]) for start, _ in runs],
        "first": [pack(a[order[start:end]]) for start, end in runs],
        "second": [pack(b[order[start:end]]) for start, end in runs],
    }, REPEATED)


def _pairs_in(first: np.ndarray, second: np.ndarray, a: np.ndarray, b: np.ndarray, alike: int) -> np.ndarray:
    """Where the pairs of ``first`` and ``second`` occur among those of ``a`` and ``b``.

    These are sorted and hold no value of ``a`` more than ``alike`` times.
    """
    at = np.searchsorted(a, first)
    found = np.zeros(len(first), bool)
    for step in range(alike):
        here = np.minimum(at + step, len(a) - 1)
        found |= (a[here] == first) & (b[here] == second)
    return found


def _without_repeats(parcel: pa.Table, repeated: pa.Table, passage: int, columns: list[str]) -> pa.Table:
    """``columns`` of a parcel with the spans that repeat and the words outside them."""
    a, b = _known(repeated, "first"), _known(repeated, "second")
    order = np.lexsort((b, a))
    a, b = a[order], b[order]
    alike = int(np.unique(a, return_counts=True)[1].max(initial=0))
    rows: dict[str, list] = {"n_words": [], "spans": [], "kept": []}
    for text in texts(parcel):
        words = text.split()
        spans: list[dict[str, int]] = []
        if len(a) and len(words) >= passage:
            hashes = word_hashes(words)
            first, second = (window_digests(hashes, passage, factor) for factor in FACTORS)
            at = np.flatnonzero(_pairs_in(first, second, a, b, alike))
            if len(at):
                cuts = np.flatnonzero(np.diff(at) > passage) + 1
                spans = [{"start": int(run[0]), "end": int(run[-1]) + passage} for run in np.split(at, cuts)]
        ends = [0, *(span["end"] for span in spans)]
        starts = [*(span["start"] for span in spans), len(words)]
        kept = b" ".join(word for end, start in zip(ends, starts) for word in words[end:start])
        rows["n_words"].append(len(words))
        rows["spans"].append(spans)
        rows["kept"].append(kept.decode())
    found = pa.table(rows, pa.schema([("n_words", pa.int64()), ("spans", SPANS), ("kept", pa.string())]))
    for at, name in enumerate(columns):
        found = found.add_column(at, name, parcel[name])
    return found


SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def without_repeated_passages(
    docs: DataFrame, passage_words: int = PASSAGE_WORDS, parcel_chars: int = PARCEL_CHARS
) -> DataFrame:
    """Texts without the passages of at least ``passage_words`` words that also start elsewhere, in any text.

    Words are runs of anything but ASCII white space and are compared as they stand.  One row per row of
    ``docs``: doc_id, n_words, spans (start and end in words of every stretch that repeats, first one
    included) and kept, the other words joined by single spaces.  NULL counts as the empty text, which has no
    words; rows that repeat are repeats of each other.
    """
    block = (passage_words + 1) // 2
    dealt, parcels = deal(docs, ["doc_id"], parcel_chars)

    def schema(names: pa.Schema) -> str:
        kinds = {pa.int32(): "int", pa.bool_(): "boolean", pa.binary(): "binary"}
        return ", ".join(f"{field.name} {kinds[field.type]}" for field in names)

    probes = dealt.groupBy("parcel").applyInArrow(lambda part: _probe(part, block, parcels), schema(PROBES))
    hits = probes.groupBy("bucket").applyInArrow(_hits, schema(HITS))
    passages = dealt.groupBy("parcel").cogroup(hits.groupBy("parcel")).applyInArrow(
        lambda part, known: _candidates(part, known, passage_words, block, parcels), schema(PASSAGES)
    )
    repeated = passages.groupBy("bucket").applyInArrow(_repeated, schema(REPEATED))
    return dealt.groupBy("parcel").cogroup(repeated.groupBy("parcel")).applyInArrow(
        lambda part, known: _without_repeats(part, known, passage_words, ["doc_id"]),
        "doc_id bigint, n_words bigint, spans array<struct<start: int, end: int>>, kept string",
    )


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document repeat elsewhere, and the hash of what is left."""
    found = without_repeated_passages(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, span: total + span["end"] - span["start"])
    return found.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
