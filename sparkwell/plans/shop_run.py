"""The shop's daily run and SQL over its cleaned tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..context import new_output_dir
from ..sources.tables import query_views, write_table
from .commerce import REPORTS
from .shop import Star, raw_star, write_clean_star

TABLE_NAMES = ("customers", "products", "orders", "order_items")
#: Revenue per country of the customers whose orders fall in a period, both days included.
REVENUE_BY_COUNTRY = """
SELECT country, count(DISTINCT customer_id) AS customers, count(DISTINCT order_id) AS orders,
       CAST(sum(quantity * unit_price) AS DECIMAL(38, 2)) AS revenue
FROM order_items JOIN orders USING (order_id) JOIN customers USING (customer_id)
WHERE status IN ('completed', 'shipped') AND order_date BETWEEN :from_date AND :to_date
GROUP BY country
"""
YEAR_2024 = {"from_date": dt.date(2024, 1, 1), "to_date": dt.date(2024, 12, 31)}


def named_tables(star: Star) -> dict[str, DataFrame]:
    return dict(zip(TABLE_NAMES, (star.customers, star.products, star.orders, star.items)))


def sql_report(spark: SparkSession, data_dir: str, sql: str = REVENUE_BY_COUNTRY,
               parameters: Mapping[str, object] = YEAR_2024) -> DataFrame:
    """Run a SELECT over the cleaned tables ``customers``, ``products``, ``orders`` and ``order_items``.

    ``:name`` in the statement stands for the parameter of that name, which is only ever a value."""
    star = write_clean_star(spark, raw_star(spark, data_dir), new_output_dir(spark, "sql_report"))
    return query_views(spark, sql, named_tables(star), dict(parameters))


def broken_links(star: Star) -> int:
    """Cleaned orders without their customer and items without their order or product."""
    links = ((star.orders, star.customers, "customer_id"), (star.items, star.orders, "order_id"),
             (star.items, star.products, "product_id"))
    return sum(child.join(parent.select(key), key, "left_anti").count() for child, parent, key in links)


def shop_daily_run(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Clean the shop's tables, check their links, write the ten named reports and list the tables written.

    Tables lie in ``<root>/cleaned`` and ``<root>/report``; a rerun replaces them.  A broken link stops the run
    before any report."""
    root = root or new_output_dir(spark, "shop_run")
    star = write_clean_star(spark, raw_star(spark, data_dir), f"{root}/cleaned")
    if broken := broken_links(star):
        raise ValueError(f"{broken} cleaned rows lack the row they refer to; no report was written")
    written = [("cleaned", name, table) for name, table in named_tables(star).items()]
    for report in REPORTS.values():
        name = report.__name__
        written.append(("report", name, spark.read.parquet(write_table(report(star), f"{root}/report/{name}"))))
    listed = None
    for layer, name, table in written:
        row = table.agg(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows_written"))
        listed = row if listed is None else listed.unionByName(row)
    return listed
