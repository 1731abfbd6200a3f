import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sparkwell.functions.numbers import half_up_ratio, widened
from sparkwell.plans import audit, commerce, shop, store
from sparkwell.plans.hospital import feeds
from sparkwell.sources import files


def test_clean_listings_parses_fills_and_dedups(spark):
    # Made-up marketplace listings for the test.
    rows = [("Kettle", '"₹1,299"', 10, None, None), ("Kettle", '"₹1,299"', 10, None, None),
            ("Lamp", "₹ 499 ", 3, 5.0, "Acme"), ("Junk", "free", 2, None, None)]
    df = spark.createDataFrame(rows, "title string, final_price string, ratings_count long, discount double, "
                                     "seller_name string")
    out = {r.title: r for r in shop.clean_listings(df, {"discount": 0, "seller_name": "unknown"}).collect()}
    assert len(out) == 3
    assert out["Kettle"].final_price == Decimal("1299.00") and float(out["Kettle"].total_amount) == 12990.0
    assert out["Kettle"].seller_name == "unknown" and out["Kettle"].discount == 0.0
    assert out["Junk"].final_price is None and out["Junk"].total_amount is None


def test_store_revenue_with_and_without_age_filter(spark):
    # Made-up store transactions for the test; the price differs from the amount paid.
    rows = [("S1", 12.0, 10.0, 30), ("S1", 12.0, 10.0, 30), ("S1", 9.0, None, None), ("S1", 6.0, 5.0, 12),
            ("S2", 8.0, 7.0, 40)]
    tx = spark.createDataFrame(rows, "store_id string, price double, sale_amount double, age int")
    assert {tuple(r) for r in store.store_revenue(tx).collect()} == {("S1", 15.0), ("S2", 7.0)}
    assert {tuple(r) for r in store.store_revenue(tx, adults_only=True).collect()} == {("S1", 10.0), ("S2", 7.0)}


def test_ratio_of_large_sums_does_not_overflow(spark):
    row = spark.range(1).select(half_up_ratio(widened(F.lit(3 * 10**15)) * F.lit(10**9), F.lit(Decimal(10**20))))
    assert row.first()[0] == 30000.0


def test_product_prices_are_compared_before_rounding(spark):
    rows = spark.createDataFrame([(1, "0.004", "Toys", 1), (2, "0", "Toys", 2), (3, "-0.001", "Toys", 3)],
                                 "product_id long, price string, category string, _pos int")
    assert [r.product_id for r in shop.clean_products(rows).collect()] == [1]


def test_load_cutoff_is_utc_in_any_session_time_zone(spark):
    log = spark.sql("""SELECT 'a' audit_id, 's' source_name, 'bronze' layer, timestamp_seconds(1704067200) pipeline_start_time,
                       timestamp_seconds(1704088800) pipeline_end_time""")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = audit.audit_sla_check(log).select(F.unix_seconds("cutoff_at"), "met_cutoff").first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(row) == (1704067200 + 6 * 3600, True)


@pytest.fixture
def small_star(spark):
    customers = spark.createDataFrame([(1, "Ann"), (2, "Bob")], "customer_id long, name string")
    products = spark.createDataFrame([(10, Decimal("5.00"), 3), (11, Decimal("2.00"), 10)],
                                     "product_id long, price decimal(12,2), stock_qty int")
    orders = spark.createDataFrame([(100, 1, dt.date(2024, 11, 1), "completed")],
                                   "order_id long, customer_id long, order_date date, status string")
    items = spark.createDataFrame([(1000, 100, 10, 1, Decimal("5.00"))],
                                  "order_item_id long, order_id long, product_id long, quantity int, "
                                  "unit_price decimal(12,2)")
    return customers, products, orders, items


def _batch(spark, orders, items):
    o = spark.createDataFrame(orders, "order_id long, customer_id long, order_date string, status string")
    i = spark.createDataFrame(items, "order_item_id long, order_id long, product_id long, quantity int, "
                                     "unit_price decimal(12,2)")
    return o, i


def test_order_batch_applies_when_every_rule_holds(spark, small_star):
    customers, products, orders, items = small_star
    o, i = _batch(spark, [(101, 2, "2024-12-02", "pending")], [(1001, 101, 10, 2, Decimal("5.00"))])
    p2, o2, i2, violations = shop.apply_order_batch(products, orders, items, customers, o, i)
    assert violations.count() == 0
    assert {r.product_id: r.stock_qty for r in p2.collect()} == {10: 1, 11: 10}
    assert o2.count() == 2 and i2.count() == 2


def test_order_batch_changes_nothing_on_any_violation(spark, small_star):
    customers, products, orders, items = small_star
    o, i = _batch(spark, [(101, 2, "2024-12-02", "pending"), (100, 9, "2024-12-03", "pending")],
                  [(1001, 101, 10, 5, Decimal("5.00")), (1002, 101, 99, 1, Decimal("1.00")),
                   (1003, 101, 11, 0, Decimal("2.00"))])
    p2, o2, i2, violations = shop.apply_order_batch(products, orders, items, customers, o, i)
    rules = sorted((r.entity, r.entity_id, r.rule) for r in violations.collect())
    assert rules == [("item", "1002", "unknown_product"), ("item", "1003", "quantity_not_positive"),
                     ("order", "100", "unknown_customer"), ("product", "10", "stock_below_zero")]
    assert p2 is products and o2 is orders and i2 is items


def test_validated_append_reasons(spark, small_star):
    customers, _, orders, _ = small_star
    batch = spark.createDataFrame([(101, 1, "2024-12-02", "pending"), (101, 2, "2024-12-03", "pending"),
                                   (100, 1, "2024-12-04", "pending"), (102, None, "2024-12-05", "pending"),
                                   (103, 2, "2024-12-06", "pending"), (103, 2, "2024-12-06", "pending")],
                                  "order_id long, customer_id long, order_date string, status string")
    new_orders, results = shop.validated_append(orders, batch, customers)
    got = sorted((r.order_id, r.customer_id, r.accepted, r.reason) for r in results.collect())
    assert got == [(100, 1, False, "duplicate_order_id"), (101, 1, False, "duplicate_order_id"),
                   (101, 2, False, "duplicate_order_id"), (102, None, False, "unknown_customer"),
                   (103, 2, True, None)]
    assert sorted(r.order_id for r in new_orders.collect()) == [100, 103]


def test_active_sources_follow_the_flag(spark, sf0001):
    inactive = tuple(f if f.name != "lab_results" else feeds.Feed(**{**f.__dict__, "active": False})
                     for f in feeds.FEEDS)
    registry = feeds.source_registry(spark, sf0001, feeds=inactive)
    listing = files.file_inventory(spark, sf0001, feeds.FEED_NAMES)
    active = {r.source_name: r for r in feeds.active_sources(registry, listing).collect()}
    assert set(active) == set(feeds.FEED_NAMES) - {"lab_results"}
    assert all(r.file_present and r.size_bytes > 0 for r in active.values())
    assert active["appointments"].target_table == "bronze.appointments"


@pytest.mark.parametrize("name", sorted(commerce.REPORTS))
def test_every_named_report_runs_with_a_limit(spark, sf0001, name):
    rows = commerce.commerce_report_job(spark, sf0001, name=name, limit=5).collect()
    assert 0 < len(rows) <= 5
