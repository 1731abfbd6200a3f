"""Keep-first deduplication, existence flags and key checks.

All of these are aggregations or joins, never windows over a key: a key that
holds a third of the table is reduced map-side by partial aggregation instead
of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ..sources.tables import POSITION


def keep_first(df: DataFrame, keys: Sequence[str], order: str = POSITION) -> DataFrame:
    """One row per key: the row with the smallest ``order`` value.

    ``order`` must be unique (the stored position is).  The whole row rides in
    a struct led by ``order``, so ``min`` picks the first row and partial
    aggregation keeps one candidate per key per map task.  Column order is kept.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c != order]
    packed = F.struct(F.col(order).alias(order), *[F.col(c) for c in rest])
    out = df.groupBy(*keys).agg(F.min(packed).alias("_first"))
    return out.select(*[F.col(c) if c in keys else F.col(f"_first.{c}").alias(c)
                        for c in df.columns])


def keep_latest(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the largest ``order`` tuple (ties: largest full row)."""
    keys = list(keys)
    order = list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    out = df.groupBy(*keys).agg(F.max(packed).alias("_last"))
    return out.select(*[F.col(c) if c in keys else F.col(f"_last.{c}").alias(c)
                        for c in df.columns])


def latest_values(df: DataFrame, key: str, order: str, columns: Sequence[str]) -> DataFrame:
    """One row per key with each column's value on the row of the greatest ``order``.

    Where several rows share it, a column takes its greatest non-NULL value among them."""
    return df.groupBy(key).agg(*[F.max(F.struct(F.col(order).alias("at"), F.col(c).alias("value")))["value"].alias(c)
                                 for c in columns])


def _keys(keys: DataFrame, many: bool) -> DataFrame:
    """Keys to join; ``many`` of them are sorted in parts, not held whole in the memory of every executor.

    Stored keys are packed so tightly that their table looks small enough for that."""
    return keys.hint("merge") if many else keys


def mark_exists(df: DataFrame, parent: DataFrame, on: str, out: str,
                parent_key: str | None = None, many: bool = False) -> DataFrame:
    """Add boolean ``out``: the row's key is among the parent's keys.

    Left join to the parent's distinct keys carrying a marker column, so the
    flag comes from the parent side; a NULL key is never on file.  ``many``
    states that the parent's keys grow with the data.
    """
    pk = parent_key or on
    marker = (parent.select(F.col(pk).alias("_mk_key")).where(F.col("_mk_key").isNotNull())
              .distinct().withColumn("_mk", F.lit(True)))
    joined = df.join(_keys(marker, many), df[on] == marker["_mk_key"], "left")
    return joined.withColumn(out, F.coalesce(F.col("_mk"), F.lit(False))).drop("_mk", "_mk_key")


def semi_join(child: DataFrame, parent: DataFrame, on: str, parent_key: str | None = None,
              many: bool = False) -> DataFrame:
    """Keep child rows whose key exists in the parent (a NULL key never does); ``many`` as in ``mark_exists``."""
    pk = parent_key or on
    keys = parent.select(F.col(pk).alias(on))
    return child.join(_keys(keys, many), on, "left_semi")


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_name: str = "copies") -> DataFrame:
    """Keys seen more than once, with their row counts."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)


def count_where(cond: Column) -> Column:
    """Aggregate: rows where ``cond`` is true (NULL does not count)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def rows_at_maximum(df: DataFrame, key: str, value: str, most_groups: int = 200) -> DataFrame:
    """Rows whose ``value`` is the greatest of their ``key``; ties kept, a NULL key is a group like any other.

    The maxima are found first.  Up to ``most_groups`` of them become a filter on the input, which reaches the
    scan, so Parquet skips row groups that hold no maximum and no row is shuffled.  More groups are joined."""
    maxima = df.groupBy(F.col(key).alias("_k")).agg(F.max(value).alias("_max")).where(F.col("_max").isNotNull())
    found = maxima.limit(most_groups + 1).collect()
    if len(found) > most_groups:
        return df.join(maxima, df[key].eqNullSafe(maxima["_k"]) & (df[value] == maxima["_max"])).drop("_k", "_max")
    types = df.schema

    def is_best(row: Row) -> Column:
        same = F.col(key).isNull() if row["_k"] is None else F.col(key) == F.lit(row["_k"]).cast(types[key].dataType)
        return same & (F.col(value) == F.lit(row["_max"]).cast(types[value].dataType))

    return df.where(reduce(Column.__or__, map(is_best, found), F.lit(False)))
