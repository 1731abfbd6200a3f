"""Which values or rows occur more than once, without shuffling those that don't.

Rows are counted by a 64-bit fingerprint first.  Only rows whose fingerprint
repeats can have copies; these few are compared in full, so two different rows
with one fingerprint cost time but never change a result.

The repeated fingerprints go to the rows, not the rows to them: up to
``MOST_SENT`` are sent to every executor, and only more than that are joined
by shuffling the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: About 60 bytes each.
MOST_SENT = 1_000_000


def _counted(prints: DataFrame) -> DataFrame:
    return prints.groupBy("_print").agg(F.count(F.lit(1)).alias("_rows"))


def _sendable(table: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(table) if rows <= MOST_SENT else table


def _suspects(marked: DataFrame) -> tuple[DataFrame, int]:
    """Rows whose ``_print`` repeats, and how many such fingerprints there are."""
    repeated = _counted(marked.select("_print")).where("_rows > 1").select("_print").checkpoint()
    prints = repeated.count()
    return marked.join(_sendable(repeated, prints), "_print", "left_semi"), prints


def mark_repeated(df: DataFrame, value: str, fingerprint: Column, out: str) -> DataFrame:
    """Add boolean ``out``: several rows hold this row's ``value``, a column without NULLs.

    Rows with equal values must have equal fingerprints."""
    marked = df.withColumn("_print", fingerprint)
    suspects, prints = _suspects(marked)
    rows = suspects.groupBy("_print", value).agg(F.count(F.lit(1)).alias("_rows"))
    # A repeated fingerprint stands for copies, except of the values listed with it.
    single = rows.groupBy("_print").agg(F.collect_list(F.when(F.col("_rows") == 1, F.col(value))).alias("_single"))
    found = marked.join(_sendable(single, prints), "_print", "left")
    copied = F.col("_single").isNotNull() & ~F.array_contains("_single", F.col(value))
    return found.withColumn(out, F.coalesce(copied, F.lit(False))).drop("_print", "_single")


def repeated_values(df: DataFrame, value: Column, fingerprint: Column, name: str, copies: str = "_copies") -> DataFrame:
    """``name`` and ``copies``: every value that several rows hold, and their number.

    Rows with equal values must have equal fingerprints; the value itself is
    only computed for rows whose fingerprint repeats."""
    marked = df.withColumn("_print", fingerprint)
    suspects, _ = _suspects(marked)
    return suspects.groupBy(value.alias(name)).agg(F.count(F.lit(1)).alias(copies)).where(F.col(copies) > 1)


def count_rows(df: DataFrame, fingerprint: Column | None = None) -> DataFrame:
    """One row: ``total_rows`` and ``distinct_rows`` over all columns, where NULLs compare equal."""
    marked = df.withColumn("_print", F.xxhash64(*df.columns) if fingerprint is None else fingerprint)
    prints = _counted(marked.select("_print"))
    seen = prints.agg(F.coalesce(F.sum("_rows"), F.lit(0)).alias("total_rows"), F.count_if(F.col("_rows") == 1).alias("once"))
    suspects, _ = _suspects(marked)
    others = suspects.groupBy(*df.columns).agg(F.lit(1).alias("_one")).agg(F.count("_one").alias("others"))
    # Both sides are one row.
    return seen.crossJoin(others).select("total_rows", (F.col("once") + F.col("others")).alias("distinct_rows"))
