"""Shop reports over the cleaned star.

A line counts when its order's status is 'completed' or 'shipped'; line
revenue is quantity x unit_price in DECIMAL, so sums are exact and are
rounded half-up once, at the end.  Items are summed per order or per product
before any join, so the joins see one row per order or product, never one per
item.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import month_key
from ..functions.numbers import half_up_ratio, pct, round_half_up
from ..operators.ranking import ntile_by_borders, running_total
from ..operators.relational import semi_join
from .shop import SHOP_AS_OF, Star, cleaned_star

COUNTED_STATUSES = ("completed", "shipped")


def counted_orders(star: Star, statuses=COUNTED_STATUSES) -> DataFrame:
    return star.orders.where(F.col("status").isin(*statuses))


def order_values(star: Star, statuses=COUNTED_STATUSES) -> DataFrame:
    """One row per counted order with a line: customer, date and exact value."""
    per_order = star.items.groupBy("order_id").agg(
        F.sum(F.col("quantity") * F.col("unit_price")).alias("order_value"))
    return counted_orders(star, statuses).select("order_id", "customer_id", "order_date") \
        .join(per_order, "order_id")


def product_sales(star: Star, statuses=COUNTED_STATUSES) -> DataFrame:
    """Per product with a counted line: units and exact revenue."""
    lines = semi_join(star.items, counted_orders(star, statuses), "order_id", many=True)
    return lines.groupBy("product_id").agg(
        F.sum("quantity").cast("long").alias("total_quantity_sold"),
        F.sum(F.col("quantity") * F.col("unit_price")).alias("revenue"))


def customer_revenue(star: Star, statuses=COUNTED_STATUSES) -> DataFrame:
    """Per customer with a counted line: exact revenue and number of orders."""
    return order_values(star, statuses).groupBy("customer_id").agg(
        F.sum("order_value").alias("revenue"),
        F.count(F.lit(1)).alias("order_count"))


def monthly_revenue(star: Star, statuses=COUNTED_STATUSES) -> DataFrame:
    """Per month with a counted line: revenue rounded half-up (DECIMAL) and orders."""
    return order_values(star, statuses).groupBy(month_key(F.col("order_date")).alias("month")).agg(
        F.round(F.sum("order_value"), 2).alias("revenue"),
        F.count(F.lit(1)).alias("order_count"))


# --- the named reports ----------------------------------------------------------

def revenue_by_customer(star: Star) -> DataFrame:
    names = star.customers.select("customer_id", "name", "segment")
    return customer_revenue(star).join(names, "customer_id").select(
        "customer_id", "name", "segment", round_half_up("revenue").alias("total_revenue"),
        "order_count")


def revenue_by_category(star: Star) -> DataFrame:
    cats = star.products.select("product_id", "category")
    return product_sales(star).join(cats, "product_id").groupBy("category").agg(
        round_half_up(F.sum("revenue")).alias("total_revenue"),
        F.sum("total_quantity_sold").cast("long").alias("units_sold"))


def revenue_by_month(star: Star) -> DataFrame:
    return monthly_revenue(star).select("month", F.col("revenue").cast("double").alias("total_revenue"),
                                        "order_count")


def _top_products(star: Star, by: Column, k: int) -> DataFrame:
    names = star.products.select("product_id", "product_name", "category")
    top = product_sales(star).orderBy(by, F.col("product_id").asc()).limit(k)
    return top.join(names, "product_id").select(
        "product_id", "product_name", "category", "total_quantity_sold",
        round_half_up("revenue").alias("total_revenue"))


def top_products_by_quantity(star: Star, k: int = 10) -> DataFrame:
    return _top_products(star, F.col("total_quantity_sold").desc(), k)


def top_products_by_revenue(star: Star, k: int = 10) -> DataFrame:
    return _top_products(star, F.col("revenue").desc(), k)


def aov_by_segment(star: Star) -> DataFrame:
    segments = star.customers.select("customer_id", "segment")
    return order_values(star).join(segments, "customer_id").groupBy("segment").agg(
        F.count(F.lit(1)).alias("num_orders"),
        half_up_ratio(F.sum("order_value"), F.count("order_value")).alias("avg_order_value"))


def customer_ltv_rank(star: Star, k: int = 20) -> DataFrame:
    """The k customers of highest (rounded) lifetime value, then ranks among them.

    The limit runs first as a distributed top-k, so the rank window only
    ever sees k rows."""
    ltv = customer_revenue(star).select("customer_id", F.round("revenue", 2).alias("ltv"))
    top = ltv.orderBy(F.col("ltv").desc(), F.col("customer_id").asc()).limit(k)
    w = Window.orderBy(F.col("ltv").desc())
    names = star.customers.select("customer_id", "name", "segment")
    return top.join(names, "customer_id").select(
        "customer_id", "name", "segment", F.col("ltv").cast("double").alias("lifetime_value"),
        F.rank().over(w).alias("ltv_rank"), F.dense_rank().over(w).alias("ltv_dense_rank"))


def monthly_revenue_trend(star: Star) -> DataFrame:
    """Running total and 3-month moving mean over the listed months (gaps are not filled).

    One row per month: the window has no partition but sees only months."""
    m = monthly_revenue(star)
    run = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    mov = Window.orderBy("month").rowsBetween(-2, 0)
    return m.select(
        "month", F.col("revenue").cast("double").alias("revenue"),
        F.sum("revenue").over(run).cast("double").alias("running_total"),
        half_up_ratio(F.sum("revenue").over(mov), F.count("revenue").over(mov)).alias("moving_avg_3mo"))


def monthly_growth(star: Star) -> DataFrame:
    m = monthly_revenue(star)
    prev = F.lag("revenue").over(Window.orderBy("month"))
    with_prev = m.select("month", "revenue", prev.alias("prev"))
    return with_prev.select(
        "month", F.col("revenue").cast("double").alias("revenue"),
        F.col("prev").cast("double").alias("prev_month_revenue"),
        F.when(F.col("prev").isNull() | (F.col("prev") == 0), F.lit(None).cast("double"))
        .otherwise(pct(F.col("revenue") - F.col("prev"), F.col("prev"))).alias("mom_growth_pct"))


def customer_running_spend(star: Star) -> DataFrame:
    """Each counted order with the customer's running spend (by date, then order id).

    The running sum is split by order day so a customer with a huge share of
    orders is spread over many tasks."""
    ov = order_values(star)
    out = running_total(ov, "customer_id", F.col("order_date"),
                        [F.col("order_date"), F.col("order_id")], "order_value", "running")
    return out.select("customer_id", "order_id", "order_date",
                      round_half_up("order_value").alias("order_value"),
                      round_half_up("running").alias("running_customer_spend"))


def customer_first_months(star: Star) -> DataFrame:
    return counted_orders(star).groupBy("customer_id").agg(
        F.min("order_date").alias("first_date")).select(
        "customer_id", month_key(F.col("first_date")).alias("cohort_month"), "first_date")


def cohort_sizes(star: Star) -> DataFrame:
    return customer_first_months(star).groupBy("cohort_month").agg(
        F.count(F.lit(1)).alias("customers_in_cohort"))


def cohort_retention(star: Star) -> DataFrame:
    """Active customers per cohort and months since the cohort month; empty cells are omitted."""
    firsts = customer_first_months(star)
    active = counted_orders(star).select(
        "customer_id", F.trunc("order_date", "month").alias("active_month")).distinct()
    cells = active.join(firsts, "customer_id").select(
        "cohort_month",
        ((F.year("active_month") - F.year("first_date")) * 12
         + (F.month("active_month") - F.month("first_date"))).alias("month_number"),
        "customer_id")
    counts = cells.groupBy("cohort_month", "month_number").agg(
        F.count(F.lit(1)).alias("active_customers"))
    sizes = counts.where(F.col("month_number") == 0).select(
        "cohort_month", F.col("active_customers").alias("cohort_size"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", F.col("month_number").cast("int"), "active_customers", "cohort_size",
        pct("active_customers", "cohort_size", 1).alias("retention_pct"))


def _anchor(star: Star) -> DataFrame:
    """Latest order date of all cleaned orders: a one-row table."""
    return star.orders.agg(F.max("order_date").alias("anchor"))


def churn_status(star: Star, idle_days: int = 90) -> DataFrame:
    per = counted_orders(star).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("order_count"), F.max("order_date").alias("last_order_date"))
    status = (F.when(F.col("order_count") > 1, "repeat")
              .when(F.datediff("anchor", "last_order_date") > idle_days, "churned")
              .otherwise("one_time_recent"))
    return per.crossJoin(F.broadcast(_anchor(star))).select(
        "customer_id", "order_count", "last_order_date", status.alias("customer_status"))


def _customer_rfm_base(star: Star) -> DataFrame:
    ov = order_values(star)
    return ov.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("frequency"),
        F.sum("order_value").alias("revenue"),
        F.max("order_date").alias("last_date"))


def customer_segments(star: Star) -> DataFrame:
    base = _customer_rfm_base(star)
    monetary = F.round("revenue", 2)
    freq = (F.when(F.col("frequency") == 1, "one-time").when(F.col("frequency") <= 4, "occasional")
            .otherwise("loyal"))
    spend = F.when(monetary < 100, "low").when(monetary < 500, "medium").otherwise("high")
    return base.select("customer_id", "frequency", monetary.cast("double").alias("monetary"),
                       freq.alias("frequency_tier"), spend.alias("spend_tier"))


def rfm_scores(star: Star, tiles: int = 4, scoring: str = "best_high") -> DataFrame:
    """Recency, frequency and monetary tiles, ``tiles`` being best.

    Each score sorts customers worst to best (recency descending, frequency
    and spend ascending; ties by customer id) and cuts the list into tiles;
    ``scoring="descending"`` reverses the frequency and spend sorts.
    Tiles are cut over all customers without sorting them."""
    base = _customer_rfm_base(star).crossJoin(F.broadcast(_anchor(star))).select(
        "customer_id", F.datediff("anchor", "last_date").alias("recency_days"), "frequency",
        F.round("revenue", 2).alias("monetary"))
    # Selecting the tile borders reads this table several times; checkpoint it once (to the shared
    # folder) so the cleaning and joins above run once.
    base = base.checkpoint(eager=True)
    sign = 1 if scoring == "best_high" else -1
    wide = {"r_score": -F.col("recency_days"), "f_score": sign * F.col("frequency"), "m_score": sign * F.col("monetary")}
    scored = ntile_by_borders(base, {name: c.cast("decimal(38,2)") for name, c in wide.items()}, "customer_id", tiles)
    return scored.select(
        "customer_id", F.col("recency_days").cast("int"), "frequency",
        F.col("monetary").cast("double"), "r_score", "f_score", "m_score",
        (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("int").alias("rfm_total_score"))


def customer_30_day_spend(star: Star, days: int = 30) -> DataFrame:
    """Each order with its customer's orders and spend in the ``days`` up to it, and the spend in all so far.

    Orders of one day count for each other.  They are summed per day first, so the window over a customer's
    days holds no more rows than the calendar, however many orders the customer has."""
    lines = star.items.where(F.col("quantity") >= 1)
    values = lines.groupBy("order_id").agg(F.sum(F.col("quantity") * F.col("unit_price")).cast("decimal(38,2)").alias("order_value"))
    orders = counted_orders(star).select("order_id", "customer_id", "order_date").join(values, "order_id")
    by_day = orders.groupBy("customer_id", "order_date").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("order_value").cast("decimal(38,2)").alias("spend"))
    upto = Window.partitionBy("customer_id").orderBy(F.unix_date("order_date"))
    recent, ever = upto.rangeBetween(1 - days, 0), upto.rangeBetween(Window.unboundedPreceding, 0)
    history = by_day.select(
        "customer_id", "order_date", F.sum("orders").over(recent).alias("orders_30d"),
        F.sum("spend").over(recent).cast("decimal(38,2)").alias("spend_30d"),
        F.sum("spend").over(ever).cast("decimal(38,2)").alias("spend_to_date"))
    return orders.join(history, ["customer_id", "order_date"]).select(
        "order_id", "customer_id", "order_date", "order_value", "orders_30d", "spend_30d", "spend_to_date")


def sold_lines(star: Star) -> DataFrame:
    """Lines of counted orders with at least one whole unit, with their order's date."""
    orders = counted_orders(star).select("order_id", "order_date")
    return star.items.where(F.col("quantity") >= 1).join(orders, "order_id").select(
        "order_id", "product_id", "quantity", "order_date")


def product_last_sale(star: Star, as_of: dt.date = SHOP_AS_OF) -> DataFrame:
    """Units sold, last sale and days since then for every product, sold or not."""
    sales = sold_lines(star).groupBy("product_id").agg(F.sum("quantity").cast("long").alias("units_sold"),
                                                       F.max("order_date").alias("last_sold"))
    return star.products.join(sales, "product_id", "left").select(
        "product_id", "product_name", "category", F.coalesce("units_sold", F.lit(0)).cast("long").alias("units_sold"),
        "last_sold", F.datediff(F.lit(as_of), "last_sold").alias("days_since_sale"))


def frequently_bought_together(star: Star) -> DataFrame:
    """Pairs of products that share an order, with confidence both ways and lift.

    The work grows with the number of pairs within orders.  The baskets are saved once, as three steps read them."""
    baskets = sold_lines(star).select("order_id", "product_id").distinct().checkpoint()
    a, b = (baskets.select("order_id", F.col("product_id").alias(name)) for name in ("product_a", "product_b"))
    pairs = a.join(b, "order_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(
        F.count(F.lit(1)).alias("orders_together"))
    holding = baskets.groupBy("product_id").agg(F.count(F.lit(1)).cast("double").alias("n"))
    for side in ("a", "b"):
        pairs = pairs.join(holding.select(F.col("product_id").alias(f"product_{side}"), F.col("n").alias(f"n_{side}")),
                           f"product_{side}")
    orders = baskets.agg(F.count_distinct("order_id").alias("orders"))
    together = F.col("orders_together")
    return pairs.crossJoin(orders).select(
        "product_a", "product_b", "orders_together", (together / F.col("n_a")).alias("confidence_a_to_b"),
        (together / F.col("n_b")).alias("confidence_b_to_a"),
        (together.cast("double") * F.col("orders") / (F.col("n_a") * F.col("n_b"))).alias("lift"))


REPORTS = {
    "revenue": revenue_by_customer,
    "revenue_by_category": revenue_by_category,
    "revenue_by_month": revenue_by_month,
    "top_customers": customer_ltv_rank,
    "top_products_by_quantity": top_products_by_quantity,
    "top_products_by_revenue": top_products_by_revenue,
    "aov_by_segment": aov_by_segment,
    "segmentation": customer_segments,
    "retention": cohort_retention,
    "rfm": rfm_scores,
}

# Sort order of each named report when shown or limited; a leading "-" sorts descending.
REPORT_ORDER = {
    "revenue": ["-total_revenue", "customer_id"],
    "revenue_by_category": ["-total_revenue", "category"],
    "revenue_by_month": ["month"],
    "top_customers": ["ltv_rank", "customer_id"],
    "top_products_by_quantity": ["-total_quantity_sold", "product_id"],
    "top_products_by_revenue": ["-total_revenue", "product_id"],
    "aov_by_segment": ["-avg_order_value", "segment"],
    "segmentation": ["-monetary", "customer_id"],
    "retention": ["cohort_month", "month_number"],
    "rfm": ["-rfm_total_score", "customer_id"],
}


def _sort_keys(names: list[str]) -> list[Column]:
    return [F.col(n[1:]).desc() if n.startswith("-") else F.col(n).asc() for n in names]


def commerce_report(star: Star, name: str, limit: int | None = None) -> DataFrame:
    """One of the ten named reports, sorted, with an optional positive row limit."""
    if name not in REPORTS:
        raise ValueError(f"unknown report {name!r}; choose one of {sorted(REPORTS)}")
    if limit is not None and limit <= 0:
        raise ValueError("limit must be positive")
    df = REPORTS[name](star).orderBy(*_sort_keys(REPORT_ORDER[name]))
    return df.limit(limit) if limit is not None else df


# --- jobs over a data folder ----------------------------------------------------

def _job(report):
    def job(spark: SparkSession, data_dir: str, as_of: dt.date = SHOP_AS_OF) -> DataFrame:
        return report(cleaned_star(spark, data_dir, as_of))
    job.__name__ = f"{report.__name__}_job"
    job.__doc__ = f"{report.__name__} over the cleaned star of ``data_dir``.\n\n{report.__doc__ or ''}"
    return job


revenue_by_customer_job = _job(revenue_by_customer)
revenue_by_category_job = _job(revenue_by_category)
revenue_by_month_job = _job(revenue_by_month)
top_products_by_quantity_job = _job(top_products_by_quantity)
top_products_by_revenue_job = _job(top_products_by_revenue)
aov_by_segment_job = _job(aov_by_segment)
customer_ltv_rank_job = _job(customer_ltv_rank)
monthly_revenue_trend_job = _job(monthly_revenue_trend)
monthly_growth_job = _job(monthly_growth)
customer_running_spend_job = _job(customer_running_spend)
cohort_sizes_job = _job(cohort_sizes)
cohort_retention_job = _job(cohort_retention)
churn_status_job = _job(churn_status)
customer_segments_job = _job(customer_segments)
rfm_scores_job = _job(rfm_scores)
frequently_bought_together_job = _job(frequently_bought_together)
customer_30_day_spend_job = _job(customer_30_day_spend)


def product_last_sale_job(spark: SparkSession, data_dir: str, as_of: dt.date = SHOP_AS_OF) -> DataFrame:
    return product_last_sale(cleaned_star(spark, data_dir, as_of), as_of)


def commerce_report_job(spark: SparkSession, data_dir: str, name: str = "revenue",
                        limit: int | None = None) -> DataFrame:
    """A named shop report over the cleaned star of ``data_dir``."""
    return commerce_report(cleaned_star(spark, data_dir), name, limit)


# --- expected results as SQL --------------------------------------------------------------

def expected_sql(name: str) -> str:
    """DuckDB SQL stating what report ``name`` returns, over the raw shop tables.

    The cleaned star comes from ``clean_star_tables.sql``; each report's own
    SQL file sits beside this module and is named after the report."""
    from . import expected_sql as _sql
    return _sql("clean_star_tables") + "\n" + _sql(name)


SQL_CHECKED_REPORTS = (
    "revenue_by_customer", "revenue_by_category", "revenue_by_month", "top_products_by_quantity",
    "top_products_by_revenue", "aov_by_segment", "customer_ltv_rank", "monthly_revenue_trend",
    "monthly_growth", "customer_running_spend", "cohort_sizes", "cohort_retention", "churn_status",
    "customer_segments", "rfm_scores", "product_last_sale", "frequently_bought_together",
    "customer_30_day_spend",
)
