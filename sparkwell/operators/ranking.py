"""Global ranks, tiles and per-key running totals that scale.

A window with no partition runs in a single task, and a window partitioned
by a hot key puts that key's rows in one task.  These operators avoid both:

* ``global_row_number`` range-partitions on the sort key, numbers rows within
  each range partition, checkpoints that numbering to the shared checkpoint
  folder (range boundaries are sampled, so they must not be recomputed
  differently after a lost executor), and adds the row counts of all earlier
  partitions, a table of one row per partition.
* ``global_rank`` / ``global_dense_rank`` rank the distinct values (one row
  per value after a partial aggregation) and join the ranks back.
* ``global_ntile`` cuts the row numbers into k tiles, the first ``n mod k``
  tiles one row longer, as SQL's NTILE does.
* ``ntile_by_borders`` gives tiles for several sort orders without sorting: it
  selects the last row of every tile and compares each row with those.
* ``running_total`` / ``bucketed_row_number`` split each key's rows into
  buckets that follow the sort order (e.g. days), run the window per
  (key, bucket), and add the totals of the key's earlier buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _parts(df: DataFrame) -> int:
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(n, 1)


def global_row_number(df: DataFrame, order: Sequence[Column], out: str = "row_number",
                      num_partitions: int | None = None, total: str | None = None) -> DataFrame:
    """Number all rows 1..n in ``order`` (which must be a total order); with
    ``total`` also add n, the number of rows, as that column."""
    order = list(order)
    n = num_partitions or _parts(df)
    pid = F.spark_partition_id()
    ranged = (df.repartitionByRange(n, *order)
              .sortWithinPartitions(*order)
              .withColumn("_part", pid)
              .withColumn("_idx", F.monotonically_increasing_id()
                          - F.shiftleft(pid.cast("long"), 33)))
    ranged = ranged.checkpoint(eager=True)
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    # One row per range partition: a bounded table, safe to broadcast.
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_cnt").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.sum("_cnt").over(Window.partitionBy(F.lit(1))).alias("_n"))
    out_df = (ranged.join(F.broadcast(offsets), "_part")
              .withColumn(out, (F.col("_offset") + F.col("_idx") + 1).cast("long")))
    if total:
        out_df = out_df.withColumn(total, F.col("_n"))
    return out_df.drop("_part", "_idx", "_offset", "_n")


def _value_ranks(df: DataFrame, value: str, descending: bool) -> DataFrame:
    """Distinct values numbered in order: their dense ranks."""
    values = df.select(value).distinct()
    o = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    return global_row_number(values, [o], out="_dense")


def global_dense_rank(df: DataFrame, value: str, descending: bool = True,
                      out: str = "dense_rank") -> DataFrame:
    """Dense rank of ``value`` over the whole table (equal values share a rank, no gaps)."""
    ranks = _value_ranks(df, value, descending).select(value, F.col("_dense").cast("int").alias(out))
    return df.join(ranks, df[value].eqNullSafe(ranks[value]), "left").drop(ranks[value])


def global_rank(df: DataFrame, value: str, descending: bool = True, out: str = "rank") -> DataFrame:
    """Rank of ``value`` over the whole table: equal values share the lowest row number, gaps follow."""
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    o = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    cum = running_sum_global(counts, [o], "_n", out="_cum")
    ranks = cum.select(value, (F.col("_cum") - F.col("_n") + 1).cast("int").alias(out))
    return df.join(ranks, df[value].eqNullSafe(ranks[value]), "left").drop(ranks[value])


def running_sum_global(df: DataFrame, order: Sequence[Column], value: str, out: str,
                       num_partitions: int | None = None) -> DataFrame:
    """Running sum of ``value`` over the whole table in ``order`` (a total order)."""
    order = list(order)
    n = num_partitions or _parts(df)
    pid = F.spark_partition_id()
    ranged = (df.repartitionByRange(n, *order)
              .withColumn("_part", pid))
    ranged = ranged.checkpoint(eager=True)
    w_local = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_local", F.sum(value).over(w_local))
    totals = ranged.groupBy("_part").agg(F.sum(value).alias("_tot"))
    offsets = totals.select(
        "_part",
        F.coalesce(F.sum("_tot").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    return (local.join(F.broadcast(offsets), "_part")
            .withColumn(out, F.col("_offset") + F.col("_local"))
            .drop("_part", "_local", "_offset"))


def global_ntile(df: DataFrame, order: Sequence[Column], k: int, out: str = "ntile") -> DataFrame:
    """SQL NTILE(k) over the whole table in ``order`` (make it total with a tie-break)."""
    numbered = global_row_number(df, order, out="_rn", total="_total")
    q = F.floor(F.col("_total") / k)
    r = F.col("_total") % k
    big = r * (q + 1)
    i = F.col("_rn")
    tile = F.when(i <= big, F.floor((i - 1) / (q + 1)) + 1).otherwise(
        r + F.floor((i - 1 - big) / q) + 1)
    return numbered.withColumn(out, tile.cast("int")).drop("_rn", "_total")


#: Relative rank error of the sketches that bracket a tile's last row.
SKETCH_ERROR = 1e-4


def _select_ranks(rows: DataFrame, ranks: dict[int, int], sizes: dict[int, int]) -> dict[int, tuple]:
    """For each list of ``rows`` (list, value) the value at its rank, counted from 1, and how many rows are smaller.

    A sketch brackets each value; rows below the bracket are counted, and only the values inside it are put in order.
    A bracket that misses its rank, which the counts show, is widened."""
    spark, found, slack = rows.sparkSession, {}, 2 * SKETCH_ERROR
    value_type = rows.schema["value"].dataType.simpleString()
    while len(found) < len(ranks):
        share = {name: (max(0.0, (ranks[name] - 1) / sizes[name] - slack), min(1.0, ranks[name] / sizes[name] + slack))
                 for name in ranks if name not in found}
        ends = [F.percentile_approx(F.when(F.col("list") == name, F.col("value")), list(pair), round(1 / SKETCH_ERROR)).alias(str(name))
                for name, pair in share.items()]
        sketch = rows.agg(*ends).first()
        brackets = spark.createDataFrame(
            [(name, None if lo == 0.0 else sketch[str(name)][0], None if hi == 1.0 else sketch[str(name)][1], ranks[name])
             for name, (lo, hi) in share.items()], f"list int, low {value_type}, high {value_type}, wanted bigint")
        # One row per tile border, so the broadcast is bounded; what lies below a bracket is one NULL row.
        inside = rows.join(F.broadcast(brackets), "list").where(F.col("high").isNull() | (F.col("value") <= F.col("high")))
        counts = inside.groupBy("list", "wanted", F.when(F.col("low").isNull() | (F.col("value") >= F.col("low")), F.col("value")).alias("at")) \
            .agg(F.count(F.lit(1)).alias("n"))
        upto = F.sum("n").over(Window.partitionBy("list").orderBy(F.col("at").asc_nulls_first()))
        held = counts.withColumn("upto", upto).where("at is not null and upto >= wanted and upto - n < wanted").collect()
        found |= {row["list"]: (row["at"], row["upto"] - row["n"]) for row in held}
        slack *= 10
    return found


def ntile_by_borders(df: DataFrame, scores: dict[str, Column], tie: str, k: int) -> DataFrame:
    """Add SQL's NTILE(k) under each name in ``scores``, in ascending order of its expression, then of ``tie``.

    Expressions must be numbers and not NULL, ``tie`` a unique integer.  Only counts are shuffled, never rows;
    ``df`` is read several times, so save it first if it is costly."""
    n = df.count()
    ends = [min(n, tile * (n // k) + min(tile, n % k)) for tile in range(1, k)]
    borders = [(name, end) for name in scores for end in ends if 0 < end < n]
    tiles = {name: F.lit(1) for name in scores}
    if borders:
        def listed(values: list[Column]) -> DataFrame:
            return df.select(F.inline(F.array(*[F.struct(F.lit(i).alias("list"), v.alias("value")) for i, v in enumerate(values)])))

        ranks = {i: end for i, (_, end) in enumerate(borders)}
        at = _select_ranks(listed([scores[name] for name, _ in borders]), ranks, dict.fromkeys(ranks, n))
        tied = [F.when(scores[name] == F.lit(at[i][0]), F.col(tie)) for i, (name, _) in enumerate(borders)]
        ties = listed(tied).where("value is not null")
        sizes = {row["list"]: row["count"] for row in ties.groupBy("list").count().collect()}
        last = _select_ranks(ties, {i: ranks[i] - at[i][1] for i in ranks}, sizes)
        for i, (name, _) in enumerate(borders):
            value = F.lit(at[i][0])
            after = (scores[name] > value) | ((scores[name] == value) & (F.col(tie) > last[i][0]))
            tiles[name] = tiles[name] + after.cast("int")
    return df.withColumns(tiles)


def running_total(df: DataFrame, key: str, bucket: Column, order: Sequence[Column], value: str,
                  out: str) -> DataFrame:
    """Per-key running sum of ``value`` in ``order``; ``bucket`` must not decrease along it.

    ``key`` must not be NULL.
    """
    order = list(order)
    b = df.withColumn("_bucket", F.coalesce(bucket.cast("string"), F.lit("")))
    w = Window.partitionBy(key, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = b.withColumn("_local", F.sum(value).over(w))
    tot = b.groupBy(key, "_bucket").agg(F.sum(value).alias("_tot"))
    wb = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = tot.select(key, "_bucket", F.sum("_tot").over(wb).alias("_offset"))
    joined = local.join(offsets, [key, "_bucket"], "left")
    return (joined.withColumn(out, F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local"))
            .drop("_bucket", "_local", "_offset", "_tot"))


def bucketed_row_number(df: DataFrame, key: str, bucket: Column, order: Sequence[Column],
                        out: str = "row_number") -> DataFrame:
    """Per-key ROW_NUMBER in ``order`` (a total order within the key)."""
    return running_total(df.withColumn("_one", F.lit(1)), key, bucket, order, "_one", out) \
        .withColumn(out, F.col(out).cast("int")).drop("_one")



def previous_in_key(df: DataFrame, key: str, bucket: Column, order: Sequence[str], value: str,
                    out: str) -> DataFrame:
    """Per-key LAG of ``value`` in ``order`` (column names, a total order within the key).

    The lag runs per (key, bucket); the first row of a bucket takes the last
    value of the key's latest earlier bucket.  ``bucket`` must not decrease
    along ``order``; ``key`` must not be NULL."""
    order = list(order)
    b = df.withColumn("_bucket", F.coalesce(bucket.cast("string"), F.lit("")))
    w = Window.partitionBy(key, "_bucket").orderBy(*order)
    local = b.withColumns({"_lag": F.lag(value).over(w), "_first": F.row_number().over(w) == 1})
    last = b.groupBy(key, "_bucket").agg(F.max(F.struct(*order, F.col(value).alias("_v"))).alias("_last"))
    wb = Window.partitionBy(key).orderBy("_bucket")
    carry = last.select(key, "_bucket", F.lag("_last").over(wb).getField("_v").alias("_carry"))
    joined = local.join(carry, [key, "_bucket"], "left")
    return (joined.withColumn(out, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_lag")))
            .drop("_bucket", "_lag", "_first", "_carry"))
