"""Flat store ledger reports (``retail_lines``: one row per order line).

Dates arrive as ``M/d/yyyy`` text and are parsed before any comparison or
grouping; money is DECIMAL and summed exactly, then rounded half-up or cast
to double at the end.  Comparisons with a mean are done as exact cross
multiplications against a one-row aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from ..context import new_output_dir
from ..functions.dates import month_key, parse_mdy_date, year_range
from ..functions.numbers import half_up_mean, round_half_up
from ..functions.rules import three_tiers
from ..operators.profile import profile_describe
from ..operators.ranking import bucketed_row_number, global_rank
from ..operators.relational import count_where, duplicate_keys, rows_at_maximum
from ..sources.tables import read_table, read_typed_csv, write_table
from .dimension import UPDATES, scd2_replay

LEDGER = "retail_lines"
#: Column types of the ledger's CSV form, where dates are month/day/year text.
LEDGER_TYPES = (
    "row_id bigint, order_id string, order_date string, ship_date string, ship_mode string, customer_id string, "
    "customer_name string, segment string, country string, city string, state string, postal_code string, "
    "region string, product_id string, category string, sub_category string, product_name string, "
    "sales decimal(14,4), quantity int, discount decimal(5,2), profit decimal(14,4)")
NUMERIC = ("sales", "quantity", "discount", "profit")


def ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LEDGER)


def _totals(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.sum("sales").alias("total"))


def rows_above_average(lines: DataFrame) -> DataFrame:
    """Lines whose sales are strictly above the mean line sales (exact: sales x n > sum)."""
    stats = lines.agg(F.sum("sales").alias("_sum"), F.count("sales").alias("_n"))
    return (lines.crossJoin(F.broadcast(stats))
            .where(F.col("sales") * F.col("_n") > F.col("_sum"))
            .select("row_id", "order_id", "sales"))


def groups_above_average(lines: DataFrame, key: str = "product_id") -> DataFrame:
    """Groups whose total sales beat the mean group total (unrounded on both sides)."""
    totals = _totals(lines, key)
    stats = totals.agg(F.sum("total").alias("_sum"), F.count("total").alias("_n"))
    return (totals.crossJoin(F.broadcast(stats))
            .where(F.col("total") * F.col("_n") > F.col("_sum"))
            .select(key, F.col("total").cast("double").alias("total_sales")))


def rows_at_group_max(lines: DataFrame, key: str = "category") -> DataFrame:
    """Lines whose sales equal their group's maximum; ties kept."""
    return rows_at_maximum(lines, key, "sales").select(key, "row_id", "sales")


def _k_with_ties(lines: DataFrame, k: int, highest: bool) -> DataFrame:
    totals = _totals(lines, "customer_id")
    order = F.col("total").desc() if highest else F.col("total").asc()
    # The k best distinct totals: a distributed top-k, then a window over k rows.
    best = (totals.select("total").where(F.col("total").isNotNull()).distinct()
            .orderBy(order).limit(k)
            .withColumn("sales_rank", F.row_number().over(Window.orderBy(order)).cast("int")))
    return totals.join(F.broadcast(best), "total").select(
        "customer_id", F.col("total").cast("double").alias("total_sales"), "sales_rank")


def top_k_with_ties(lines: DataFrame, k: int = 3) -> DataFrame:
    """Customers whose total sales are among the k highest distinct totals."""
    return _k_with_ties(lines, k, True)


def bottom_k_with_ties(lines: DataFrame, k: int = 3) -> DataFrame:
    """Customers whose total sales are among the k lowest distinct totals."""
    return _k_with_ties(lines, k, False)


def customer_line_numbers(lines: DataFrame) -> DataFrame:
    """Number each customer's lines by parsed date, then order id, then row id.

    The numbering runs per (customer, day) and adds the counts of the
    customer's earlier days, so a customer with a huge share of the lines is
    spread over many tasks."""
    d = lines.select("customer_id", "row_id", parse_mdy_date(F.col("order_date")).alias("order_date"),
                     "order_id")
    numbered = bucketed_row_number(d, "customer_id", F.col("order_date"),
                                   [F.col("order_date").asc_nulls_first(), F.col("order_id"),
                                    F.col("row_id")], "line_number")
    return numbered.select("customer_id", "row_id", "order_date", "order_id", "line_number")


def sales_tiers(lines: DataFrame, lo: int = 1000, hi: int = 3000) -> DataFrame:
    tier = three_tiers(F.col("sales"), lo, hi)
    return lines.groupBy(tier.alias("tier")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sales").cast("double").alias("total_sales"))


def ship_mode_counts(lines: DataFrame) -> DataFrame:
    return lines.groupBy("ship_mode").agg(F.count(F.lit(1)).alias("lines"))


def region_category_performance(lines: DataFrame) -> DataFrame:
    return lines.groupBy("region", "category").agg(
        round_half_up(F.sum("sales")).alias("total_sales"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        half_up_mean("sales").alias("avg_line_sales"),
        round_half_up(F.sum("profit")).alias("total_profit"),
        half_up_mean("discount", times=100).alias("avg_discount_pct"))


def top_subcategories_by_profit(lines: DataFrame, k: int = 5) -> DataFrame:
    per = lines.groupBy("sub_category").agg(F.sum("profit").alias("p"))
    return (per.orderBy(F.col("p").desc_nulls_last(), F.col("sub_category").asc()).limit(k)
            .select("sub_category", round_half_up("p").alias("total_profit")))


def monthly_sales_profit(lines: DataFrame) -> DataFrame:
    month = month_key(parse_mdy_date(F.col("order_date")))
    return lines.groupBy(month.alias("month")).agg(
        round_half_up(F.sum("sales")).alias("total_sales"),
        round_half_up(F.sum("profit")).alias("total_profit"))


def _customer_totals(lines: DataFrame) -> DataFrame:
    return lines.groupBy("customer_id").agg(
        F.max("customer_name").alias("customer_name"),
        F.sum("sales").alias("sales"), F.sum("profit").alias("profit"))


def top_spenders(lines: DataFrame, k: int = 5) -> DataFrame:
    per = _customer_totals(lines)
    return (per.orderBy(F.col("sales").desc_nulls_last(), F.col("customer_id").asc()).limit(k)
            .select("customer_id", "customer_name", round_half_up("sales").alias("total_sales"),
                    round_half_up("profit").alias("total_profit")))


def customer_sales_rank(lines: DataFrame) -> DataFrame:
    """Every customer's total sales and rank of the unrounded total (gaps after ties).

    One row per customer even when the customer has several addresses; the
    rank is computed over all customers without a single-task window."""
    per = _customer_totals(lines)
    ranked = global_rank(per, "sales", descending=True, out="sales_rank")
    return ranked.select("customer_id", "customer_name", round_half_up("sales").alias("total_sales"),
                         "sales_rank")


def single_order_customers(lines: DataFrame) -> DataFrame:
    return (lines.groupBy("customer_id").agg(F.count_distinct("order_id").alias("n"))
            .where(F.col("n") == 1).select("customer_id"))


def check_duplicate_keys(lines: DataFrame) -> DataFrame:
    return duplicate_keys(lines, ["order_id", "product_id"], "copies")


def check_table_health(lines: DataFrame) -> DataFrame:
    return lines.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count("row_id").alias("non_null_row_ids"),
        count_where(F.col("customer_name").isNull() | (F.col("customer_name") == "")).alias(
            "missing_customer_names"),
        count_where(F.col("sales") < 0).alias("negative_sales"),
        count_where(F.col("quantity") <= 0).alias("non_positive_quantity"))


def orders_in_year(lines: DataFrame, year: int = 2023) -> DataFrame:
    d = parse_mdy_date(F.col("order_date"))
    return lines.select("row_id", "order_id", d.alias("order_date"), "sales").where(
        year_range(F.col("order_date"), year))


def category_unit_price_stats(lines: DataFrame) -> DataFrame:
    """Mean, min and max of the per-line unit price sales / quantity (not a ratio of sums)."""
    unit = F.when(F.col("quantity") != 0, F.col("sales").cast("double") / F.col("quantity"))
    return lines.groupBy("category").agg(
        F.avg(unit).alias("avg_unit_price"), F.min(unit).alias("min_unit_price"),
        F.max(unit).alias("max_unit_price"))


def high_value_customers(lines: DataFrame, threshold: int = 5000) -> DataFrame:
    return (lines.groupBy("customer_id").agg(F.sum("sales").alias("t"),
                                             F.count_distinct("order_id").alias("order_count"))
            .where(F.col("t") > threshold)
            .select("customer_id", F.col("t").cast("double").alias("total_sales"), "order_count"))


def describe_ledger(lines: DataFrame) -> DataFrame:
    return profile_describe(lines, NUMERIC)


# --- star schema from the flat ledger ---------------------------------------------

CUSTOMER_COLS = ("customer_id", "customer_name", "segment", "country", "city", "state", "postal_code", "region")
ORDER_COLS = ("order_id", "order_date", "ship_date", "ship_mode", "customer_id")
PRODUCT_COLS = ("product_id", "category", "sub_category", "product_name")


def normalize_star(lines: DataFrame) -> dict[str, DataFrame]:
    """Split the ledger into DISTINCT customer, order and product tables.

    A customer with several addresses yields several customer rows; use
    ``one_row_per_key`` before joining such a table back."""
    orders = lines.select(*ORDER_COLS).withColumn("order_date", parse_mdy_date(F.col("order_date"))) \
        .withColumn("ship_date", parse_mdy_date(F.col("ship_date")))
    return {
        "customers": lines.select(*CUSTOMER_COLS).distinct(),
        "orders": orders.distinct(),
        "products": lines.select(*PRODUCT_COLS).distinct(),
    }


def one_row_per_key(df: DataFrame, key: str) -> DataFrame:
    """Reduce a DISTINCT dimension to one row per key (the largest row), so joins never multiply."""
    rest = [c for c in df.columns if c != key]
    return df.groupBy(key).agg(F.max(F.struct(*rest)).alias("_r")).select(key, "_r.*")


STAR_KEYS = {"customers": "customer_id", "orders": "order_id", "products": "product_id"}


def normalize_star_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the three tables split from the ledger and report rows and distinct keys."""
    out = out_dir or new_output_dir(spark, "normalize_star")
    tables = normalize_star(ledger(spark, data_dir))
    result = None
    stored = {}
    for name, df in tables.items():
        written = spark.read.parquet(write_table(df, f"{out}/{name}"))
        stored[name] = written
        row = written.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                          F.count_distinct(STAR_KEYS[name]).alias("distinct_keys"))
        result = row if result is None else result.unionByName(row)
    # Joining back: each dimension is first reduced to one row per key, so a
    # customer with several addresses does not multiply the orders.
    orders = stored["orders"].join(one_row_per_key(stored["customers"], "customer_id"), "customer_id", "left")
    write_table(orders, f"{out}/orders_with_customers")
    return result


def store_revenue(tx: DataFrame, adults_only: bool = False, adult_age: int = 18) -> DataFrame:
    """Total ``sale_amount`` per ``store_id``; repeated rows count once and missing amounts as 0.

    With ``adults_only`` buyers known to be younger than ``adult_age`` are left out.
    """
    once = tx.distinct()
    if adults_only:
        once = once.where(F.coalesce(F.col("age") >= adult_age, F.lit(True)))
    return once.groupBy("store_id").agg(F.sum(F.coalesce("sale_amount", F.lit(0))).alias("total_sales"))


# --- jobs over a data folder ----------------------------------------------------------

def _job(report):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return report(ledger(spark, data_dir))
    job.__name__ = f"{report.__name__}_job"
    job.__doc__ = f"{report.__name__} over the ledger of ``data_dir``.\n\n{report.__doc__ or ''}"
    return job


rows_above_average_job = _job(rows_above_average)
groups_above_average_job = _job(groups_above_average)
rows_at_group_max_job = _job(rows_at_group_max)
top_k_with_ties_job = _job(top_k_with_ties)
bottom_k_with_ties_job = _job(bottom_k_with_ties)
customer_line_numbers_job = _job(customer_line_numbers)
sales_tiers_job = _job(sales_tiers)
ship_mode_counts_job = _job(ship_mode_counts)
region_category_performance_job = _job(region_category_performance)
top_subcategories_by_profit_job = _job(top_subcategories_by_profit)
monthly_sales_profit_job = _job(monthly_sales_profit)
top_spenders_job = _job(top_spenders)
customer_sales_rank_job = _job(customer_sales_rank)
single_order_customers_job = _job(single_order_customers)
check_duplicate_keys_job = _job(check_duplicate_keys)
check_table_health_job = _job(check_table_health)
orders_in_year_job = _job(orders_in_year)
category_unit_price_stats_job = _job(category_unit_price_stats)
high_value_customers_job = _job(high_value_customers)
profile_describe_job = _job(describe_ledger)


def import_ledger(spark: SparkSession, path: str, out_dir: str | None = None, encoding: str = "ISO-8859-1") -> DataFrame:
    """Load the ledger from a CSV file into a typed table and return that table.

    Column names are cleaned, order and ship dates parsed (what is no real date becomes NULL) and
    empty fields are NULL.  A file whose names clash or aren't the ledger's is refused."""
    schema = StructType.fromDDL(LEDGER_TYPES)
    lines = read_typed_csv(spark, path, schema, encoding)
    texts = [f.name for f in schema.fields if isinstance(f.dataType, StringType)]
    typed = lines.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in texts}).withColumns(
        {c: parse_mdy_date(F.col(c)) for c in ("order_date", "ship_date")})
    out = out_dir or new_output_dir(spark, "store_ledger")
    return spark.read.parquet(write_table(typed.select(*schema.names), out))


def sales_with_customer_history(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Each ledger line with what the customer history held on its order date.

    ``history`` has one row per customer version, valid from ``effective_date`` up to the day before
    ``end_date``.  Versions of a customer never overlap, so no line is doubled; lines without a version stay."""
    dated = lines.select("row_id", "customer_id", parse_mdy_date(F.col("order_date")).alias("order_date"), "sales", "profit")
    then = history.select(F.col("customer_id").alias("of"), F.col("version").alias("customer_version"), "segment",
                          "region", "city", "state", "effective_date", "end_date")
    valid = (F.col("of") == F.col("customer_id")) & (F.col("effective_date") <= F.col("order_date")) & (
        F.col("end_date").isNull() | (F.col("order_date") < F.col("end_date")))
    return dated.join(then, valid, "left").select("row_id", "customer_id", "order_date", "customer_version", "segment",
                                                  "region", "city", "state", "sales", "profit")


def sales_with_customer_history_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the ledger enriched from the customer history and return it."""
    history = scd2_replay(read_table(spark, data_dir, UPDATES))
    out = out_dir or new_output_dir(spark, "sales_with_history")
    return spark.read.parquet(write_table(sales_with_customer_history(ledger(spark, data_dir), history), out))
