"""Hospital care reports, the shop's daily run and SQL reports, typed CSV and guarded changes."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from sparkwell.operators.profile import grouped_exact_quantiles
from sparkwell.operators.relational import latest_values
from sparkwell.plans import commerce, dimension, expected_sql, shop, shop_run, store
from sparkwell.plans.hospital import care
from sparkwell.sources.tables import read_typed_csv, write_csv

from .compare import assert_matches


@pytest.mark.parametrize("module,name", [
    *[(care, n) for n in ("cost_by_condition", "daily_bed_census", "insurer_scorecard", "pharmacy_reorder_check", "unbilled_visits")],
    (shop, "erase_inactive_customers"), (store, "sales_with_customer_history"),
])
def test_report_matches_expected_sql(spark, sf001, odd_dir, module, name):
    for data_dir in (sf001, odd_dir):
        assert_matches(getattr(module, f"{name}_job")(spark, data_dir), expected_sql(name), data_dir)


def test_text_survives_a_typed_csv_file(spark, out_dir):
    schema = "id int, text string, code string, paid decimal(12,2), day date, at timestamp"
    # Made-up text with everything that CSV gives a meaning to.
    texts = [None, "", " a ", 'say "hi", twice', "two\nlines", "return\r\nand line", "back\\slash\\", '"', "\t", "é漢"]
    rows = [(i, t, f"{i:05d}", Decimal("1.20"), dt.date(2024, 2, 29), dt.datetime(2024, 1, 2, 3, 4, 5, 678901)) for i, t in enumerate(texts)]
    write_csv(spark.createDataFrame(rows, schema), f"{out_dir}/csv")
    back = read_typed_csv(spark, f"{out_dir}/csv", StructType.fromDDL(schema)).orderBy("id")
    assert [tuple(r) for r in back.collect()] == rows


def test_typed_csv_matches_columns_by_name_and_refuses_clashes(spark, out_dir):
    def put(name, text):
        with open(f"{out_dir}/{name}", "w") as fh:
            fh.write(text)
        return f"{out_dir}/{name}"

    schema = StructType.fromDDL("order_id string, sub_category string, quantity int")
    good = put("good.csv", "Quantity, Order Id,Sub-Category\n3,007,Pens\nmany,008,\n")
    assert [r.asDict() for r in read_typed_csv(spark, good, schema).collect()] == [
        {"quantity": 3, "order_id": "007", "sub_category": "Pens"}, {"quantity": None, "order_id": "008", "sub_category": None}]
    for header in ("Order Id,Order-Id,Quantity", "Order Id,order id,Sub-Category,Quantity", "Order Id,Quantity"):
        with pytest.raises(ValueError):
            read_typed_csv(spark, put("bad.csv", header + "\n1,2,3,4\n"), schema)


def test_latest_values_merges_rows_of_the_same_time(spark):
    rows = [("a", 1, "z", "z"), ("a", 2, None, "m"), ("a", 2, "b", "k"), ("b", 1, None, None)]
    got = latest_values(spark.createDataFrame(rows, "id string, t int, x string, y string"), "id", "t", ["x", "y"])
    assert sorted(map(tuple, got.collect())) == [("a", "b", "m"), ("b", None, None)]


def test_quantiles_of_tied_values(spark):
    rows = [("a", 1.0)] * 997 + [("a", float(v)) for v in range(2, 1001)] + [(None, 5.0), (None, 6.0), ("b", None)]
    got = grouped_exact_quantiles(spark.createDataFrame(rows, "g string, v double"), "g", "v", (0.0, 0.25, 0.5, 0.75, 1.0))
    # 1996 values: positions 0, 498.75, 997.5, 1496.25 and 1995.
    assert {r.g: tuple(r)[1:] for r in got.collect()} == {
        "a": (1.0, 1.0, 2.5, 501.25, 1000.0), None: (5.0, 5.25, 5.5, 5.75, 6.0)}


def test_shop_run_lists_its_tables_and_repeats(spark, sf0001, out_dir):
    first = {tuple(r) for r in shop_run.shop_daily_run(spark, sf0001, out_dir).collect()}
    assert {tuple(r) for r in shop_run.shop_daily_run(spark, sf0001, out_dir).collect()} == first
    assert sum(layer == "cleaned" for layer, _, _ in first) == 4 and len(first) == 14
    assert ("report", "revenue_by_customer", commerce.revenue_by_customer_job(spark, sf0001).count()) in first


def test_sql_report_binds_parameters_as_values(spark, sf001):
    assert_matches(shop_run.sql_report(spark, sf001), commerce.expected_sql("sql_report"), sf001)
    text = "x' OR '1'='1"  # made up to look like injected SQL
    sql = "SELECT count(*) AS n, :text AS text FROM customers WHERE name = :text"
    assert [tuple(r) for r in shop_run.sql_report(spark, sf001, sql, {"text": text}).collect()] == [(0, text)]


def test_order_batch_is_applied_whole_or_not_at_all(spark, out_dir):
    products = spark.createDataFrame([(1, 5), (2, 1)], "product_id long, stock_qty int")
    orders = spark.createDataFrame([(1, 7, dt.date(2024, 1, 1))], "order_id long, customer_id long, order_date date")
    item = "order_item_id long, order_id long, product_id long, quantity int, unit_price decimal(12,2)"
    items = spark.createDataFrame([(1, 1, 1, 1, Decimal(2))], item)
    customers = spark.createDataFrame([(7,)], "customer_id long")

    def apply(name, day, lines):
        batch = spark.createDataFrame([(2, 7, day)], "order_id long, customer_id long, order_date string")
        found = shop.write_order_batch(products, orders, items, customers, batch, spark.createDataFrame(lines, item), f"{out_dir}/{name}")
        return {r.rule for r in found.collect()}

    assert apply("twice", "2024-02-01", [(2, 2, 1, 1, Decimal(2)), (2, 2, 2, 1, Decimal(2))]) == {"duplicate_item_id"}
    assert apply("day", "2024-02-30", [(2, 2, 1, 1, Decimal(2))]) == {"bad_order_date"}
    assert apply("stock", "2024-02-01", [(2, 2, 2, 2, Decimal(2))]) == {"stock_below_zero"}
    assert apply("good", "2024-02-01", [(2, 2, 1, 3, Decimal(2))]) == set()
    assert {tuple(r) for r in spark.read.parquet(f"{out_dir}/good/products").collect()} == {(1, 2), (2, 1)}
    assert spark.read.parquet(f"{out_dir}/good/orders").count() == spark.read.parquet(f"{out_dir}/good/order_items").count() == 2


def test_restart_cleans_only_new_batches(spark, sf001, out_dir):
    updates = spark.read.parquet(f"{sf001}/customer_updates.parquet")
    for kind in ("scd1", "scd2"):
        root = f"{out_dir}/{kind}"
        dimension.apply_batches(spark, updates.where("batch_no <= 10"), root, kind)
        resumed = dimension.apply_batches(spark, updates, root, kind)
        replay = dimension.scd1_replay(updates) if kind == "scd1" else dimension.scd2_replay(updates)
        assert resumed.exceptAll(replay).count() == 0 and replay.exceptAll(resumed).count() == 0
        cleaned = spark.read.parquet(f"{root}/_batches")
        assert cleaned.agg({"batch_no": "min"}).first()[0] == 11
        # Nothing new: the last snapshot comes back.
        assert dimension.apply_batches(spark, updates, root, kind).count() == resumed.count()
