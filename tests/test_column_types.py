"""Casts, inferred types and catalog tables over rows built here, and against their SQL."""

import datetime as dt
from decimal import Decimal

import pytest

from sparkwell.plans import column_types, expected_sql
from sparkwell.sources.tables import write_csv

from .compare import assert_matches


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_shop_casts_match_their_sql(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert_matches(column_types.cast_shop_tables_job(spark, data), expected_sql("cast_shop_tables"), data)


def _counts(row):
    return row.total_rows, row.nulls, row.converted, row.altered, row.failed


def test_casts_keep_all_rows_and_write_what_fails(spark, out_dir):
    casts = column_types.shop_casts()
    prices = [" 7 ", "1.005", "+2.50", "-3.999", "1e3", "", "free", None, "9" * 17, "12345678901234567", "1234567890123456.5", ".5"]
    raw = spark.createDataFrame(list(enumerate(prices)), "product_id long, price string")
    assert _counts(column_types.cast_with_report(raw, "p", casts["shop_products"], out_dir).first()) == (12, 1, 5, 2, 6)
    written = {row.product_id: row.price for row in spark.read.parquet(f"{out_dir}/p").collect()}
    assert written[1] == Decimal("1.01") and written[3] == Decimal("-4.00") and len(written) == 12
    assert {row.product_id for row in spark.read.parquet(f"{out_dir}/failed/p").collect()} == {4, 5, 6, 8, 9, 11}
    numbers = [2.7, 0.5, -1.5, 3.0, None, float("nan"), float("inf"), 2147483647.9, 2147483648.0, -2147483648.5]
    raw = spark.createDataFrame(list(enumerate(numbers)), "order_item_id long, quantity double")
    assert _counts(column_types.cast_with_report(raw, "i", casts["shop_order_items"], out_dir).first()) == (10, 1, 6, 5, 3)
    again = spark.read.parquet(f"{out_dir}/i").selectExpr("order_item_id", "cast(quantity as double) as quantity")
    assert _counts(column_types.cast_with_report(again, "j", casts["shop_order_items"], out_dir).first()) == (10, 4, 6, 0, 0)


def test_inferred_types_are_the_narrowest_that_fit(spark, out_dir):
    columns = {
        "whole": ["1", "-20", None, "0"], "money": ["1", "2.50", "-0.5", ""], "zip": ["02139", "10001", "1", "2"],
        "day": ["1/31/2024", "12/1/2023", None, "2/29/2024"], "bad_day": ["1/31/2024", "2/30/2023", "2/1/2023", "3/1/2023"],
        "long": ["1" * 19, "2", "3", "4"], "empty": [None, "", None, ""], "text": ["a\nb", "é, \"x\"", "7", "8"],
    }
    path = write_csv(spark.createDataFrame(list(zip(*columns.values())), ", ".join(f"{name} string" for name in columns)), f"{out_dir}/in")
    report = {row.column_name: row for row in column_types.typed_by_inference(spark, path, f"{out_dir}/typed").collect()}
    assert {name: (row.inferred_type, row.widened_by) for name, row in report.items()} == {
        "whole": ("bigint", None), "money": ("decimal", "-0.5"), "zip": ("string", "02139"), "day": ("date", None),
        "bad_day": ("string", "2/30/2023"), "long": ("decimal", "1" * 19), "empty": ("string", None), "text": ("string", "a\nb"),
    }
    typed = spark.read.parquet(f"{out_dir}/typed")
    assert dict(typed.dtypes)["money"] == "decimal(3,2)"
    assert {row.day for row in typed.collect()} == {dt.date(2024, 1, 31), dt.date(2023, 12, 1), dt.date(2024, 2, 29), None}


def test_registered_table_has_partitions_and_statistics(spark, out_dir):
    rows = [(i, Decimal(i) / 4, None if i % 10 == 0 else f"t{i % 7}", dt.date(2023, 1, 1) + dt.timedelta(i), 2020 + i % 3) for i in range(300)]
    df = spark.createDataFrame(rows, "id int, price decimal(14,4), name string, day date, year int")
    for turn in ("first", "second"):
        found = {row.column_name: row for row in column_types.register_table(df, "registered_rows", "year", f"{out_dir}/{turn}").collect()}
    assert spark.table("registered_rows").count() == 300
    assert len(spark.sql("SHOW PARTITIONS registered_rows").collect()) == 3
    assert (found["price"].min_value, found["price"].max_value, found["price"].data_type) == ("0.0000", "74.7500", "decimal(14,4)")
    assert (found["day"].min_value, found["day"].max_value) == ("2023-01-01", "2023-10-27")
    assert (found["name"].null_count, found["name"].min_value) == (30, None)
    assert [name for name, row in found.items() if row.is_partition] == ["year"] and found["year"].max_value == "2022"
    assert abs(found["id"].distinct_count - 300) < 30 and found["year"].distinct_count == 3
    few = "SELECT r.id FROM registered_rows r JOIN range(1000) o ON r.id = o.id WHERE r.id < 3"
    changed = {"spark.sql.autoBroadcastJoinThreshold": "1000", "spark.sql.cbo.enabled": "true"}
    before = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        # The files are larger than the limit; only the column statistics tell that few rows are left.
        assert "BroadcastHashJoin" in spark.sql(few)._jdf.queryExecution().toString()
        spark.conf.set("spark.sql.cbo.enabled", "false")
        assert "BroadcastHashJoin" not in spark.sql(few)._jdf.queryExecution().toString()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    spark.sql("DROP TABLE registered_rows")


def test_registered_ledger_keeps_every_line(spark, sf0001, out_dir):
    report = column_types.register_store_ledger_job(spark, sf0001, "ledger_by_year", out_dir)
    assert report.count() == 22
    assert spark.table("ledger_by_year").count() == spark.read.parquet(f"{sf0001}/retail_lines.parquet").count()
    spark.sql("DROP TABLE ledger_by_year")
