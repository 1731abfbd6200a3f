import pytest

from sparkwell.plans import expected_sql, store

from .compare import assert_matches

REPORTS = [
    "rows_above_average", "groups_above_average", "rows_at_group_max", "top_k_with_ties",
    "bottom_k_with_ties", "customer_line_numbers", "sales_tiers", "ship_mode_counts",
    "region_category_performance", "top_subcategories_by_profit", "monthly_sales_profit",
    "top_spenders", "customer_sales_rank", "single_order_customers", "check_duplicate_keys",
    "check_table_health", "orders_in_year", "category_unit_price_stats", "high_value_customers",
    "profile_describe",
]


@pytest.mark.parametrize("name", ["customer_line_numbers", "customer_sales_rank", "rows_at_group_max"])
def test_ledger_report_on_odd_rows(spark, name, odd_dir):
    df = getattr(store, f"{name}_job")(spark, odd_dir)
    assert_matches(df, expected_sql(name), odd_dir)


def test_normalize_star_joins_back_without_multiplying(spark, sf001, out_dir):
    report = {r.table_name: r for r in store.normalize_star_report(spark, sf001, out_dir).collect()}
    joined = spark.read.parquet(f"{out_dir}/orders_with_customers")
    assert joined.count() == report["orders"].row_count
    assert report["customers"].row_count >= report["customers"].distinct_keys
