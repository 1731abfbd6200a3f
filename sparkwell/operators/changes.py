"""Change processing without a table format: each operator returns the next
snapshot of a dimension, which the caller writes to a new path (a plan must
never overwrite the path it reads).

* ``scd1_upsert``: matched keys take every batch value (NULLs included), new
  keys are inserted, other keys stay.
* ``scd2_merge``: the current version of a changed key is closed at the
  batch date and a new version starts; unchanged keys are left alone.
* ``update_where``: ``UPDATE ... SET ... WHERE`` as a projection.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class BatchRejected(ValueError):
    """A batch broke a merge rule and was not applied."""


def conflicting_keys(batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that occur on two or more different rows of the batch."""
    return (batch.dropDuplicates().groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1))


def _has_rows(df: DataFrame) -> bool:
    return len(df.limit(1).collect()) > 0


def same_values(cols: Sequence[str], left: str = "l", right: str = "r") -> Column:
    """All columns equal, NULL equal to NULL."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def scd1_upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str], validate: bool = True) -> DataFrame:
    """Next SCD 1 snapshot.  Raises ``BatchRejected`` when a key is on two
    different batch rows (``validate=False`` when the caller checked already)."""
    batch = batch.dropDuplicates()
    if validate and _has_rows(conflicting_keys(batch, keys)):
        raise BatchRejected("batch holds one key on two different rows")
    kept = target.join(batch.select(*keys), list(keys), "left_anti")
    return kept.unionByName(batch.select(*target.columns))


def scd2_init(df: DataFrame, as_of: dt.date, version: bool = True) -> DataFrame:
    """First history: every row is version 1, current, open-ended from ``as_of``."""
    out = df.withColumns({"effective_date": F.lit(as_of), "end_date": F.lit(None).cast("date"),
                          "is_current": F.lit(True)})
    return out.withColumn("version", F.lit(1)) if version else out


def scd2_merge(history: DataFrame, batch: DataFrame, keys: Sequence[str], tracked: Sequence[str],
               as_of: dt.date, detect_changes: bool = True, validate: bool = True) -> DataFrame:
    """Next SCD 2 history for a batch dated ``as_of``.

    A key whose tracked values differ from its current version (NULL equals
    NULL) gets that version closed at ``as_of`` and a new version; a new key
    gets version 1.  ``detect_changes=False`` versions every batch key.
    Raises ``BatchRejected`` for a batch not later than the newest version or
    holding one key on two different rows."""
    keys, tracked = list(keys), list(tracked)
    batch = batch.dropDuplicates()
    if validate:
        latest = history.agg(F.max("effective_date")).collect()[0][0]
        if latest is not None and as_of <= latest:
            raise BatchRejected(f"batch dated {as_of} is not after the latest version {latest}")
        if _has_rows(conflicting_keys(batch, keys)):
            raise BatchRejected("batch holds one key on two different rows")
    current = history.where("is_current")
    joined = batch.alias("r").join(current.alias("l"), keys, "left")
    is_new = F.col("l.version").isNull()
    changed = F.lit(True) if not detect_changes else ~same_values(tracked)
    moving = joined.where(is_new | changed)
    new_versions = moving.select(
        *keys, *[F.col(f"r.{c}").alias(c) for c in tracked],
        F.coalesce(F.col("l.version") + 1, F.lit(1)).alias("version"),
        F.lit(as_of).alias("effective_date"), F.lit(None).cast("date").alias("end_date"),
        F.lit(True).alias("is_current"))
    closing = moving.where(~is_new).select(*keys, F.col("l.version").alias("_closing"))
    h = history.join(closing, keys, "left")
    closes = F.col("_closing").isNotNull() & (F.col("version") == F.col("_closing"))
    closed = h.withColumns({
        "end_date": F.when(closes, F.lit(as_of)).otherwise(F.col("end_date")),
        "is_current": F.when(closes, F.lit(False)).otherwise(F.col("is_current")),
    }).drop("_closing")
    return closed.unionByName(new_versions.select(*history.columns))


def scd2_current(history: DataFrame) -> DataFrame:
    return history.where(F.col("is_current"))


def scd2_as_of(history: DataFrame, day: dt.date) -> DataFrame:
    """Versions valid on ``day``: effective_date <= day < end_date (open end included)."""
    d = F.lit(day)
    return history.where((F.col("effective_date") <= d)
                         & (F.col("end_date").isNull() | (d < F.col("end_date"))))


def update_where(df: DataFrame, pred: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """``UPDATE df SET col = value WHERE pred`` as a projection."""
    return df.withColumns({c: F.when(pred, v).otherwise(F.col(c)) for c, v in assignments.items()})
