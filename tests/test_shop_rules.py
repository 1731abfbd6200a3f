import datetime as dt
from decimal import Decimal

import pytest

from sparkwell.plans import commerce, shop

# Made-up shop rows for the test.
CUSTOMERS = [
    (1, "  o'NEIL\tmary ", "m@x.io", "2023-01-05", None, "US"),      # first copy of id 1 is good
    (1, "Other", "other@x.io", "2023-01-06", "VIP", "US"),           # second copy of id 1: dropped
    (2, "bad first", "b@x.io", "2023-02-30", "VIP", "US"),           # bad date on the first copy removes id 2
    (2, "good second", "b2@x.io", "2023-02-01", "VIP", "US"),
    (3, "shared", "m@x.io", "2023-01-07", "Premium", "US"),          # email already used by id 1
    (4, "no email", None, "2023-01-08", "Premium", "US"),
    (5, "Five", "f@x.io", "2023-01-09", "Premium", "US"),
    (6, "Six", "s@x.io", "2023-01-10", "Regular", "US"),
]
PRODUCTS = [(10, "Lamp", " home & kitchen ", "20.00"), (11, "Pen", "books", "N/A"), (12, "Cup", "Books", "-1")]
ORDERS = [
    (100, 1, "2024-01-15", "completed"), (101, 1, "2024-03-20", "shipped"),   # February has no sales
    (102, 5, "2024-06-01", "completed"), (103, 6, "2024-05-31", "completed"),
    (104, 3, "2024-01-01", "completed"),                                     # customer 3 was dropped
    (105, 5, "2024-08-30", "cancelled"),                                     # latest order: the anchor
    (106, 1, "2026-01-01", "completed"),                                     # after as_of
    (107, None, "2024-01-01", "completed"), (108, 6, "not a date", "completed"),
]
ITEMS = [
    (1000, 100, 10, 2.0, Decimal("20.00")), (1001, 101, 10, 0.5, Decimal("20.00")),
    (1002, 102, 10, 2.7, Decimal("10.00")), (1003, 103, 10, 1.0, Decimal("5.00")),
    (1004, 104, 10, 1.0, Decimal("5.00")), (1005, 100, 11, 1.0, Decimal("9.00")),
    (1006, 100, 10, -1.0, Decimal("20.00")), (1007, 100, 10, 1.0, None),
]


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("shop"))
    specs = {
        "shop_customers": (CUSTOMERS, "customer_id long, name string, email string, signup_date string, "
                                      "segment string, country string"),
        "shop_products": (PRODUCTS, "product_id long, product_name string, category string, price string"),
        "shop_orders": (ORDERS, "order_id long, customer_id long, order_date string, status string"),
        "shop_order_items": (ITEMS, "order_item_id long, order_id long, product_id long, quantity double, "
                                    "unit_price decimal(12,2)"),
    }
    for name, (rows, schema) in specs.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return shop.cleaned_star(spark, root, dt.date(2025, 1, 1))


def test_cleaning_rules(star):
    customers = {r.customer_id: r for r in star.customers.collect()}
    assert set(customers) == {1, 5, 6}
    assert customers[1].name == "O'Neil\tMary" and customers[1].segment == "Regular"
    assert [(r.product_id, r.category) for r in star.products.collect()] == [(10, "Home & Kitchen")]
    assert sorted(r.order_id for r in star.orders.collect()) == [100, 101, 102, 103, 105]
    items = {r.order_item_id: r.quantity for r in star.items.collect()}
    assert items == {1000: 2, 1001: 0, 1002: 2, 1003: 1}


def test_reports_on_edge_rows(star):
    rev = {r.customer_id: (r.total_revenue, r.order_count) for r in commerce.revenue_by_customer(star).collect()}
    assert rev == {1: (40.0, 2), 5: (20.0, 1), 6: (5.0, 1)}
    months = [(r.month, r.prev_month_revenue, r.mom_growth_pct) for r in commerce.monthly_growth(star).collect()]
    assert sorted(months) == [("2024-01", None, None), ("2024-03", 40.0, -100.0), ("2024-05", 0.0, None),
                              ("2024-06", 5.0, 300.0)]
    churn = {r.customer_id: r.customer_status for r in commerce.churn_status(star).collect()}
    # The anchor is the cancelled order of 2024-08-30: 90 days after 2024-06-01, 91 after 2024-05-31.
    assert churn == {1: "repeat", 5: "one_time_recent", 6: "churned"}


# Three customers in four tiles: tiles 1 to 3, one customer each, worst first.
@pytest.mark.parametrize("scoring,expected_f", [("best_high", {5: 1, 6: 2, 1: 3}),
                                                ("descending", {1: 1, 5: 2, 6: 3})])
def test_rfm_with_fewer_customers_than_tiles(star, scoring, expected_f):
    rows = {r.customer_id: r for r in commerce.rfm_scores(star, scoring=scoring).collect()}
    assert {k: r.f_score for k, r in rows.items()} == expected_f
    # Recency days: customer 1 163, customer 6 91, customer 5 90.
    assert {k: r.r_score for k, r in rows.items()} == {1: 1, 6: 2, 5: 3}
    assert all(r.rfm_total_score == r.r_score + r.f_score + r.m_score for r in rows.values())


def test_retention_starts_at_full_cohort(star):
    cells = {(r.cohort_month, r.month_number): r.retention_pct for r in commerce.cohort_retention(star).collect()}
    assert cells[("2024-01", 0)] == 100.0 and cells[("2024-01", 2)] == 100.0
    assert ("2024-01", 1) not in cells


def test_named_report_dispatch(star):
    assert commerce.commerce_report(star, "revenue", limit=1).collect()[0].customer_id == 1
    with pytest.raises(ValueError):
        commerce.commerce_report(star, "nope")
    with pytest.raises(ValueError):
        commerce.commerce_report(star, "revenue", limit=0)


def test_first_stored_row_wins_when_ids_are_not_copies(spark, tmp_path):
    # Made-up products: id 10 sent twice with different prices.
    path = str(tmp_path / "shop_products.parquet")
    spark.createDataFrame([(10, "Lamp", "books", "5.00"), (10, "Lamp", "books", "7.00")],
                          "product_id long, product_name string, category string, price string") \
        .coalesce(1).write.parquet(path)
    from sparkwell.sources.tables import with_position
    raw = with_position(spark.read.parquet(path))
    assert [str(r.price) for r in shop.clean_products(raw, copies_share_ids=False).collect()] == ["5.00"]


def test_copies_are_dropped_after_rows_are_dealt_out_by_id(spark, out_dir, capsys):
    rows = [(1, 5), (1, 5), (2, 6), (3, 7)]
    spark.createDataFrame(rows, "order_item_id int, quantity int").write.parquet(f"{out_dir}/items")
    first = shop._first_per_id(spark.read.parquet(f"{out_dir}/items"), "order_item_id", copies_share_ids=True)
    first.explain()
    plan = capsys.readouterr().out
    # The plan lists the last step first: no task gathers ids before the exchange.
    assert plan.rindex("HashAggregate") < plan.index("Exchange")
    assert sorted(first.collect()) == [(1, 5), (2, 6), (3, 7)]
