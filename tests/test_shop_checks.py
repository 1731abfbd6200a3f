import pytest

from sparkwell.plans import commerce, expected_sql, shop
from sparkwell.plans.hospital import reports

from .compare import assert_matches

JOBS = {
    "order_status_counts": shop.order_status_counts,
    "price_tiers": shop.price_tiers,
    "check_orphans": shop.check_orphans,
    "check_constraints": shop.check_constraints,
    "completed_orders_etl": shop.completed_orders_etl,
    "export_complete_rows": shop.export_complete_rows,
    "profile_duplicates": reports.profile_duplicates_job,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_shop_check_matches_expected_sql(spark, sf001, name):
    assert_matches(JOBS[name](spark, sf001), expected_sql(name), sf001)


@pytest.mark.parametrize("name", ["check_orphans", "check_constraints", "price_tiers"])
def test_shop_check_on_odd_rows(spark, odd_dir, name):
    assert_matches(JOBS[name](spark, odd_dir), expected_sql(name), odd_dir)


def test_clean_star_counts_and_no_orphans(spark, sf001, out_dir):
    counts = shop.clean_star_report(spark, sf001, out_dir=out_dir)
    assert_matches(counts, commerce.expected_sql("clean_star"), sf001)
    c, p, o, i = (spark.read.parquet(f"{out_dir}/{t}") for t in ("customers", "products", "orders", "order_items"))
    assert o.join(c, "customer_id", "left_anti").count() == 0
    assert i.join(o, "order_id", "left_anti").count() == 0
    assert i.join(p, "product_id", "left_anti").count() == 0
    assert dict(i.dtypes)["quantity"] == "int" and dict(o.dtypes)["order_date"] == "date"
    assert dict(p.dtypes)["price"] == "decimal(22,2)"


def test_high_prices_are_kept(spark):
    rows = [(1, "pen", "Toys", "10000000000"), (2, "cup", "Toys", "99999999999999999999.99"), (3, "hat", "Toys", "0")]
    raw = spark.createDataFrame(rows, "product_id long, product_name string, category string, price string")
    kept = {row.product_id: str(row.price) for row in shop.clean_products(raw, copies_share_ids=True).collect()}
    assert kept == {1: "10000000000.00", 2: "99999999999999999999.99"}
