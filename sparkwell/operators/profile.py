"""Profiling: shape, NULL counts, surplus copies and numeric summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .copies import count_rows
from .ranking import running_sum_global


def profile_shape(df: DataFrame) -> DataFrame:
    """Column names and types in order, each row carrying the table's row count."""
    spark = df.sparkSession
    cols = spark.createDataFrame([(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)],
                                 "position int, column_name string, data_type string")
    return cols.crossJoin(df.agg(F.count(F.lit(1)).alias("row_count")))


def profile_nulls(df: DataFrame, total_name: str = "*total*") -> DataFrame:
    """NULLs per column (empty text is not NULL), plus a total row; one scan."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    per_col = counts.unpivot([], df.columns, "column_name", "null_count")
    total = per_col.agg(F.lit(total_name).alias("column_name"),
                        F.sum("null_count").cast("long").alias("null_count"))
    return per_col.select("column_name", F.col("null_count").cast("long")).unionByName(total)


def profile_duplicates(df: DataFrame, table_name: str) -> DataFrame:
    """Total rows, distinct rows (NULLs compare equal) and surplus copies.

    Rows meet by fingerprint; only those whose fingerprint repeats are compared in full."""
    return count_rows(df).select(
        F.lit(table_name).alias("table_name"), F.col("total_rows").cast("long"), F.col("distinct_rows").cast("long"),
        (F.col("total_rows") - F.col("distinct_rows")).cast("long").alias("surplus_rows"))


def grouped_exact_quantiles(df: DataFrame, group: str, value: str, probs: Sequence[float]) -> DataFrame:
    """Exact quantiles of ``value`` per ``group`` (non-NULL values, linear
    interpolation between closest ranks): one row per group, ``q0, q1, ...``.

    Rows are counted per value first, so a value that fills most of a group is
    one row from then on.  Running totals over the distinct values tell which
    ranks each value holds, and the two around a quantile give the result."""
    vals = df.select(F.col(group).alias("g"), F.col(value).cast("double").alias("v")).where(F.col("v").isNotNull())
    counts = vals.groupBy("g", "v").agg(F.count(F.lit(1)).alias("rows"))
    totals = running_sum_global(counts, [F.col("g").asc_nulls_first(), F.col("v").asc()], "rows", out="end")
    groups = totals.groupBy(F.col("g").alias("of")).agg(F.min(F.col("end") - F.col("rows")).alias("first"),
                                                        F.sum("rows").alias("n"))
    held = totals.join(groups, totals["g"].eqNullSafe(groups["of"]))

    def value_at(rank: Column) -> Column:
        """The value of the row with this rank in its group, counted from 0."""
        rank = F.col("first") + rank
        return F.max(F.when((rank >= F.col("end") - F.col("rows")) & (rank < F.col("end")), F.col("v")))

    picked = held.groupBy("g", "n").agg(*[
        value_at(side((F.col("n") - 1) * F.lit(float(p)))).alias(f"{name}{i}")
        for i, p in enumerate(probs) for name, side in (("low", F.floor), ("high", F.ceil))])

    def between(i: int, p: float) -> Column:
        at = (F.col("n") - 1) * F.lit(float(p))
        return F.col(f"low{i}") + (F.col(f"high{i}") - F.col(f"low{i}")) * (at - F.floor(at))

    return picked.select(F.col("g").alias(group), *[between(i, p).alias(f"q{i}") for i, p in enumerate(probs)])


def exact_quantiles(df: DataFrame, col: str, probs: Sequence[float]) -> DataFrame:
    """Exact quantiles of one column as one row ``q0, q1, ...``."""
    one = df.select(F.lit(0).alias("_one"), F.col(col))
    return grouped_exact_quantiles(one, "_one", col, probs).drop("_one")


def to_long(df: DataFrame, cols: Sequence[str], name: str = "column_name", value: str = "value") -> DataFrame:
    """One row per (row, column) with the value as a double."""
    pairs = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value)) for c in cols])
    return df.select(F.explode(pairs).alias("_p")).select(f"_p.{name}", f"_p.{value}")


def profile_describe(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: count, mean, sample deviation, min, exact quartiles, max (doubles).

    The columns are stacked into one long table, so one aggregation and one
    distributed sort describe all of them."""
    long = to_long(df, cols)
    stats = long.groupBy("column_name").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("stddev"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    qs = grouped_exact_quantiles(long, "column_name", "value", (0.25, 0.5, 0.75))
    return stats.join(qs, "column_name", "left").select(
        "column_name", "count", "mean", "stddev", "min", F.col("q0").alias("q25"), F.col("q1").alias("q50"),
        F.col("q2").alias("q75"), "max")
