"""Collocations: word sequences that occur together more often than their parts suggest.

Set-oriented mining (SETM) over occurrence relations.  A relation holds every
place where a frequent group of words starts, sorted by place and saved per
parcel of documents.  It is merge-joined with the relation of single words at
the next place of the same piece of text; the pairs are counted over all
parcels, and only occurrences of frequent groups are carried to the next
length.  The groups found, which are few, are scored with plain joins.
"""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkwell.context import new_output_dir
from sparkwell.llm.parcels import PARCEL_CHARS, borders, deal, is_in, pack, texts, unpack
from sparkwell.sources.tables import read_table

MOST_WORDS = 5
MIN_COUNT = 100
PER_LANG = 2000
NO_LANG = "und"
#: Bytes that end a piece of text, all turned into line feeds.
PIECE_ENDS = bytes.maketrans(b".,;:!?\x0b\x0c\x0d", b"\n" * 9)
#: Stands between pieces; no UTF-8 text holds this byte.
GAP = b"\xff"


def words_and_gaps(text: bytes) -> list[bytes]:
    """Words in small letters (A-Z only), with ``GAP`` where a piece ends."""
    return text.lower().translate(PIECE_ENDS).replace(b"\n", b" \xff ").split() + [GAP]


def _count_words(parcel: pa.Table) -> pa.Table:
    counts: dict[str, Counter] = {}
    for lang, text in zip(parcel["lang"].to_pylist(), texts(parcel)):
        counts.setdefault(lang, Counter()).update(words_and_gaps(text))
    for found in counts.values():
        del found[GAP]
    total = sum(map(len, counts.values()))
    return pa.table({
        "parcel": np.full(total, parcel["parcel"][0].as_py(), np.int32),
        "lang": pa.array(itertools.chain.from_iterable([lang] * len(found) for lang, found in counts.items()), pa.string()),
        "word": pa.array(itertools.chain.from_iterable(counts.values()), pa.binary()).cast(pa.string()),
        "count": np.fromiter(itertools.chain.from_iterable(found.values() for found in counts.values()), np.int64, total),
    })


def _frequent_words(bucket: pa.Table, min_count: int) -> pa.Table:
    """The bucket's frequent words with their groups: for each parcel and language those that it has, and once all.

    Rows without a parcel hold all; those with a total, how many words of the language the bucket has.
    """
    both = pc.binary_join_element_wise(bucket["lang"], bucket["word"], " ").combine_chunks().dictionary_encode()
    codes = both.indices.to_numpy().astype(np.int64)
    counts = np.zeros(len(both.dictionary), np.int64)
    np.add.at(counts, codes, bucket["count"].to_numpy())
    groups = (bucket["bucket"][0].as_py() << 32) + codes
    rows = pa.table({"parcel": bucket["parcel"], "lang": bucket["lang"], "words": bucket["word"], "groups": groups, "counts": counts[codes]})
    _, once = np.unique(codes, return_index=True)
    vocabulary = rows.take(once).set_column(0, "parcel", pa.nulls(len(once), pa.int32()))
    frequent = pa.concat_tables([rows, vocabulary]).filter(pc.field("counts") >= min_count)
    # One thread keeps the lists of a row in the same order.
    lists = [(name, "list") for name in ("words", "groups", "counts")]
    found = frequent.group_by(["parcel", "lang"], use_threads=False).aggregate(lists)
    found = found.rename_columns([name.removesuffix("_list") for name in found.column_names])
    totals = vocabulary.group_by("lang").aggregate([("counts", "sum")]).rename_columns(["lang", "total"])
    return pa.concat_tables([found, totals], promote_options="default").select(["parcel", "lang", "words", "groups", "counts", "total"])


def _word_places(parcel: pa.Table, known: pa.Table) -> pa.Table:
    """The relation of single words: at every place the word's group, or -1 for a rare word or a gap."""
    if not len(parcel):
        return pa.table({name: [] for name in PLACES.names}, PLACES)
    groups: dict[str, dict[bytes, int]] = {}
    for lang, words, names in zip(known["lang"].to_pylist(), known["words"], known["groups"]):
        groups.setdefault(lang, {}).update(zip(words.values.cast(pa.binary()).to_pylist(), names.values.to_pylist()))
    places = [np.array([], np.int64)]
    for lang, text in zip(parcel["lang"].to_pylist(), texts(parcel)):
        if lang in groups:
            found = words_and_gaps(text)
            places.append(np.fromiter(map(groups[lang].get, found, itertools.repeat(-1)), np.int64, len(found)))
    items = np.concatenate(places)
    at = np.flatnonzero(items >= 0)
    return _relation(parcel["parcel"][0].as_py(), items, at, items[at])


def _relation(parcel: int, items: np.ndarray, at: np.ndarray, groups: np.ndarray) -> pa.Table:
    row = {"parcel": parcel, "items": pack(items), "at": pack(at.astype(np.int64)), "groups": pack(groups)}
    return pa.table({name: [value] for name, value in row.items()}, PLACES)


PLACES = pa.schema([("parcel", pa.int32()), ("items", pa.binary()), ("at", pa.binary()), ("groups", pa.binary())])


def _next_words(row: dict[str, pa.Scalar], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All single words, and where groups of ``length`` words are followed by a frequent one: place, group, word."""
    items, at, groups = (unpack(row[name], np.int64) for name in ("items", "at", "groups"))
    inside = at + length < len(items)
    at, groups = at[inside], groups[inside]
    tails = items[at + length]
    follows = tails >= 0
    return items, at[follows], groups[follows], tails[follows]


class _Pairs:
    """Pairs of groups and words as single numbers, small enough for 64 bits."""

    def __init__(self, heads: np.ndarray, tails: np.ndarray):
        self.heads, self.tails = np.unique(heads), np.unique(tails)

    def codes(self, heads: np.ndarray, tails: np.ndarray) -> np.ndarray:
        """-1 where either half is unknown."""
        code = np.searchsorted(self.heads, heads) * len(self.tails) + np.searchsorted(self.tails, tails)
        return np.where(is_in(heads, self.heads) & is_in(tails, self.tails), code, -1)

    def split(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self.heads[codes // len(self.tails)], self.tails[codes % len(self.tails)]


def _count_pairs(batches, length: int, buckets: int):
    for batch in batches:
        for row in range(len(batch)):
            fields = {name: batch[name][row] for name in PLACES.names}
            _, _, heads, tails = _next_words(fields, length)
            if not len(heads):
                continue
            pairs = _Pairs(heads, tails)
            codes, counts = np.unique(pairs.codes(heads, tails), return_counts=True)
            heads, tails = pairs.split(codes)
            mixed = (heads.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) ^ (tails.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
            bucket = (mixed >> np.uint64(33)) % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            runs = borders(bucket[order])
            columns = {"bucket": [int(bucket[order[start]]) for start, _ in runs], "parcel": [fields["parcel"].as_py()] * len(runs)}
            for name, values in (("heads", heads), ("tails", tails), ("counts", counts)):
                columns[name] = [pack(values[order[start:end]]) for start, end in runs]
            yield pa.RecordBatch.from_pydict(columns, COUNTED)


COUNTED = pa.schema([
    ("bucket", pa.int32()), ("parcel", pa.int32()), ("heads", pa.binary()), ("tails", pa.binary()), ("counts", pa.binary()),
])


def _frequent_pairs(bucket: pa.Table, min_count: int) -> pa.Table:
    """The bucket's frequent pairs with their new groups: for each parcel those that it has, and once all with their counts."""
    owners = bucket["parcel"].to_pylist()
    parts = {name: [unpack(packed, np.int64) for packed in bucket[name]] for name in ("heads", "tails", "counts")}
    all_heads, all_tails = np.concatenate(parts["heads"]), np.concatenate(parts["tails"])
    pairs = _Pairs(all_heads, all_tails)
    codes, at = np.unique(pairs.codes(all_heads, all_tails), return_inverse=True)
    counts = np.zeros(len(codes), np.int64)
    np.add.at(counts, at, np.concatenate(parts["counts"]))
    codes, counts = codes[counts >= min_count], counts[counts >= min_count]
    groups = (bucket["bucket"][0].as_py() << 32) + np.arange(len(codes))
    rows = {name: [] for name in GROUPS.names}
    for parcel, heads, tails in [(None, *pairs.split(codes)), *zip(owners, parts["heads"], parts["tails"])]:
        own = pairs.codes(heads, tails)
        known = is_in(own, codes)
        if known.any():
            place = np.searchsorted(codes, own[known])
            for name, value in zip(GROUPS.names, (parcel, heads[known], tails[known], groups[place], counts[place])):
                rows[name].append(value)
    return pa.table(rows, GROUPS)


LONGS = pa.list_(pa.int64())
GROUPS = pa.schema([("parcel", pa.int32()), ("heads", LONGS), ("tails", LONGS), ("groups", LONGS), ("counts", LONGS)])


def _longer_places(length: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    return lambda parcel, known: _extend_places(parcel, known, length)


def _extend_places(parcel: pa.Table, known: pa.Table, length: int) -> pa.Table:
    """The relation of the next length: places of frequent groups only, and single words only where these stand."""
    if not len(parcel) or not len(known):
        return pa.table({name: [] for name in PLACES.names}, PLACES)
    fields = {name: parcel[name][0] for name in PLACES.names}
    items, at, heads, tails = _next_words(fields, length)
    known_heads, known_tails, groups = (np.concatenate([part.values.to_numpy() for part in known[name]]) for name in ("heads", "tails", "groups"))
    pairs = _Pairs(known_heads, known_tails)
    codes = pairs.codes(known_heads, known_tails)
    order = np.argsort(codes)
    own = pairs.codes(heads, tails)
    frequent = is_in(own, codes[order])
    at, groups = at[frequent], groups[order][np.searchsorted(codes[order], own[frequent])]
    kept = np.full(len(items), -1)
    for step in range(length + 1):
        kept[at + step] = items[at + step]
    return _relation(fields["parcel"].as_py(), kept, at, groups)


def frequent_phrases(
    docs: DataFrame, most_words: int = MOST_WORDS, min_count: int = MIN_COUNT, parcel_chars: int = PARCEL_CHARS
) -> tuple[DataFrame, DataFrame]:
    """Every phrase of up to ``most_words`` words with ``min_count`` occurrences or more, and the word count of each language.

    The phrases have lang, words (an array) and n; the totals lang and total.  ``docs`` has doc_id, lang and text.
    """
    spark = docs.sparkSession
    folder = new_output_dir(spark, "phrases")

    def saved(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    named = docs.select("doc_id", "text", F.coalesce("lang", F.lit(NO_LANG)).alias("lang"))
    dealt, parcels = deal(named, ["lang"], parcel_chars)
    by_parcel = dealt.groupBy("parcel")
    seen = by_parcel.applyInArrow(_count_words, "parcel int, lang string, word string, count bigint")
    answers = saved(
        seen.withColumn("bucket", F.pmod(F.xxhash64("lang", "word"), F.lit(parcels)).cast("int")).groupBy("bucket").applyInArrow(
            lambda bucket: _frequent_words(bucket, min_count),
            "parcel int, lang string, words array<string>, groups array<bigint>, counts array<bigint>, total bigint",
        ), "words",
    )
    totals = answers.where("total is not null").groupBy("lang").agg(F.sum("total").alias("total"))
    words = answers.where("parcel is null").select("lang", F.inline(F.arrays_zip("words", "groups", "counts"))).toDF("lang", "word", "group", "n")
    known = answers.where("parcel is not null").select("parcel", "lang", "words", "groups")
    places_type = "parcel int, items binary, at binary, groups binary"
    places = saved(by_parcel.cogroup(known.groupBy("parcel")).applyInArrow(_word_places, places_type), "places1")

    level = words.select("lang", F.array("word").alias("words"), "n", "group")
    found = level
    next_word = words.select("word", F.col("group").alias("tail"))
    for length in range(1, most_words):
        pairs = places.mapInArrow(
            lambda rows, length=length: _count_pairs(rows, length, parcels),
            "bucket int, parcel int, heads binary, tails binary, counts binary",
        )
        groups = saved(pairs.groupBy("bucket").applyInArrow(
            lambda bucket: _frequent_pairs(bucket, min_count),
            "parcel int, heads array<bigint>, tails array<bigint>, groups array<bigint>, counts array<bigint>",
        ), f"groups{length + 1}")
        zipped = F.inline(F.arrays_zip("heads", "tails", "groups", "counts"))
        new = groups.where("parcel is null").select(zipped).toDF("head", "tail", "new_group", "new_n")
        level = saved(
            new.join(level, new["head"] == level["group"]).join(next_word, "tail")
            .select("lang", F.concat("words", F.array("word")).alias("words"), F.col("new_n").alias("n"), F.col("new_group").alias("group")),
            f"phrases{length + 1}",
        )
        found = found.unionByName(level)
        if length + 1 < most_words:
            by_place = places.groupBy("parcel").cogroup(groups.where("parcel is not null").groupBy("parcel"))
            places = saved(by_place.applyInArrow(_longer_places(length), places_type), f"places{length + 1}")
    return found.select("lang", "words", "n"), totals


def _text(words: Column) -> Column:
    return F.array_join(words, " ")


def collocations(
    docs: DataFrame, most_words: int = MOST_WORDS, min_count: int = MIN_COUNT, per_lang: int = PER_LANG,
    absorbed_percent: int = 100, parcel_chars: int = PARCEL_CHARS,
) -> DataFrame:
    """Each language's ``per_lang`` strongest phrases of 2 to ``most_words`` words: lang, rank, phrase, a, l, r, n, score.

    A phrase with ``a`` occurrences among ``n`` words is cut in two parts with ``l`` and ``r`` occurrences; the
    cut with the lowest ``floor(1000 * a * n / (l * r))`` counts, the earliest of equal ones.  A phrase is left
    out if a longer frequent one that holds it occurs at least ``absorbed_percent`` per cent as often.  Ties go
    by ``a``, then by the phrase.  Phrases never cross punctuation or line ends.  NULL texts count as empty, a
    NULL language is ``und``; rows that repeat count each time.
    """
    phrases, totals = frequent_phrases(docs, most_words, min_count, parcel_chars)
    parts = phrases.select("lang", _text(F.col("words")).alias("part"), F.col("n").alias("part_n"))
    longer = phrases.where(F.size("words") > 1).select("lang", "words", F.col("n").alias("a"), F.size("words").alias("size"))

    cut = longer.withColumn("cut", F.explode(F.expr("sequence(1, size - 1)")))
    left = parts.toDF("lang", "left", "l")
    right = parts.toDF("lang", "right", "r")
    halves = (
        cut.withColumn("left", _text(F.expr("slice(words, 1, cut)")))
        .withColumn("right", _text(F.expr("slice(words, cut + 1, size - cut)")))
        .join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(totals, "lang")
    )
    wide = "cast({} as decimal(19, 0))".format
    ratio = F.expr(f"(1000 * ({wide('a')} * {wide('total')})) div ({wide('l')} * {wide('r')})")
    weakest = halves.groupBy("lang", _text(F.col("words")).alias("phrase"), "a", F.col("total").alias("n")).agg(
        F.min(F.struct(ratio.alias("score"), "cut", "l", "r")).alias("weakest")
    )

    inner = (
        longer.withColumn("inner_size", F.explode(F.expr("filter(sequence(1, size - 1), s -> s > 1)")))
        .withColumn("start", F.explode(F.expr("sequence(1, size - inner_size + 1)")))
        .groupBy("lang", _text(F.expr("slice(words, start, inner_size)")).alias("phrase")).agg(F.max("a").alias("longer_a"))
    )
    standing = weakest.join(inner, ["lang", "phrase"], "left").where(
        F.col("longer_a").isNull() | (100 * F.col("longer_a") < absorbed_percent * F.col("a"))
    )
    best_first = Window.partitionBy("lang").orderBy(F.desc("weakest.score"), F.desc("a"), "phrase")
    ranked = standing.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= per_lang)
    return ranked.select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score"
    )


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of every language in the documents."""
    return collocations(read_table(spark, data_dir, "documents"))
