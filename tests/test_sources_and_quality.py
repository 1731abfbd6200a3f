import datetime as dt
import os

from pyspark.sql import functions as F

from sparkwell.operators.profile import profile_duplicates, profile_nulls, profile_shape
from sparkwell.operators.quality import (allowed_values, apply_defaults, dq_summary, missing_reasons, present_score,
                                         row_threshold, rule, with_quality)
from sparkwell.plans.hospital.bronze import load_status
from sparkwell.sources import files
from sparkwell.sources.tables import (create_table, query_views, read_csv, read_typed_csv, write_csv, write_partition,
                                      write_partitioned, write_table)


def test_csv_round_trip_with_schema_and_latin1(spark, out_dir):
    df = spark.createDataFrame([(1, "Zoë", "01234"), (2, None, "")], "id int, name string, code string")
    write_csv(df, f"{out_dir}/csv")
    back = read_csv(spark, f"{out_dir}/csv", schema="id int, name string, code string")
    assert sorted(back.collect(), key=lambda r: r.id)[0] == (1, "Zoë", "01234")
    path = f"{out_dir}/latin1.csv"
    with open(path, "wb") as fh:
        fh.write("id,name\n1,Jos\xe9\n".encode("latin-1"))
    assert read_csv(spark, path, encoding="ISO-8859-1", infer=True).collect()[0].name == "José"


def test_packed_csv_is_smaller_and_reads_back_the_same(spark, out_dir):
    rows = [(i, text) for i in range(500) for text in ("a, \"b\"\nc ", "", None)]
    df = spark.createDataFrame(rows, "id int, name string").coalesce(1)
    sizes = []
    for packing in ("none", "gzip"):
        path = write_csv(df, f"{out_dir}/{packing}", compression=packing)
        assert sorted(read_typed_csv(spark, path, df.schema).collect(), key=str) == sorted(df.collect(), key=str)
        sizes.append(sum(f.stat().st_size for f in os.scandir(path) if f.name.startswith("part-")))
    assert sizes[1] < sizes[0] / 2


def test_dynamic_partition_overwrite_keeps_other_days(spark, out_dir):
    day1 = spark.createDataFrame([(1, dt.date(2024, 1, 1)), (2, dt.date(2024, 1, 2))], "v int, d date")
    write_partitioned(day1, f"{out_dir}/t", ["d"])
    write_partitioned(spark.createDataFrame([(3, dt.date(2024, 1, 2))], "v int, d date"), f"{out_dir}/t", ["d"],
                      dynamic=True)
    assert sorted(r.v for r in spark.read.parquet(f"{out_dir}/t").collect()) == [1, 3]


def test_one_partition_is_replaced_and_may_be_empty(spark, out_dir):
    for day, values in ((1, [1, 2]), (2, [3]), (1, [4]), (3, [])):
        write_partition(spark.createDataFrame([(v,) for v in values], "v int"), f"{out_dir}/t", "d", dt.date(2024, 1, day))
    rows = spark.read.parquet(f"{out_dir}/t")
    assert sorted(rows.collect()) == [(3, dt.date(2024, 1, 2)), (4, dt.date(2024, 1, 1))]


def test_stored_hashes_take_little_more_than_their_bits(spark, out_dir):
    hashes = spark.range(20_000).select(F.sha2(F.col("id").cast("string"), 256).alias("h")).coalesce(1)
    write_table(hashes, f"{out_dir}/table")
    write_partition(hashes, f"{out_dir}/days", "d", dt.date(2024, 1, 1))
    for folder in (f"{out_dir}/table", f"{out_dir}/days/d=2024-01-01"):
        stored = sum(f.stat().st_size for f in os.scandir(folder) if f.name.endswith(".parquet"))
        assert stored < 20_000 * 45  # 32 bytes each hold all of a hash, its text has 64


def test_views_with_parameters_and_external_table(spark, out_dir):
    df = spark.range(10).withColumnRenamed("id", "x")
    got = query_views(spark, "SELECT x FROM nums WHERE x >= :lo ORDER BY x LIMIT :n", {"nums": df}, {"lo": 3, "n": 2})
    assert [r.x for r in got.collect()] == [3, 4]
    df.write.parquet(f"{out_dir}/ext")
    assert create_table(spark, "ext_nums", f"{out_dir}/ext").count() == 10


def test_file_inventory_and_copy(spark, sf0001, out_dir):
    inv = files.file_inventory(spark, sf0001, ["retail_lines", "shop_orders"]).collect()
    assert {r.table_name for r in inv} == {"retail_lines", "shop_orders"}
    assert all(r.size_bytes > 0 and r.columns > 0 for r in inv)
    rep = files.copy_dataset(spark, f"{sf0001}/retail_lines.parquet", f"{out_dir}/copy").collect()[0]
    src = spark.read.parquet(f"{sf0001}/retail_lines.parquet")
    copy = spark.read.parquet(f"{out_dir}/copy")
    assert (rep.rows_read, rep.rows_written, rep.rows_skipped, rep.columns) == (src.count(), src.count(), 0, 21)
    assert copy.exceptAll(src).count() == 0 and src.exceptAll(copy).count() == 0


def test_profiles(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (None, ""), (None, "")], "k int, v string")
    assert {r.column_name: r.null_count for r in profile_nulls(df).collect()} == {"k": 2, "v": 0, "*total*": 2}
    dup = profile_duplicates(df, "t").collect()[0]
    assert (dup.total_rows, dup.distinct_rows, dup.surplus_rows) == (4, 2, 2)
    shape = profile_shape(df).collect()
    assert [(r.column_name, r.data_type, r.row_count) for r in shape] == [("k", "int", 4), ("v", "string", 4)]


def test_quality_rules_fire_on_injected_defects(spark):
    df = spark.createDataFrame([("a", "x", 5), ("", "y", -1), (None, "bad", None)], "id string, kind string, n int")
    checked = with_quality(df, missing_reasons(["id", "n"]) + [rule(F.col("n") <= 0, "n_not_positive")],
                           [allowed_values("kind", ["x", "y"])], present_score(["id", "n"], 2))
    rows = [(r._dq_failure_reason, r._dq_passed, r._dq_score) for r in checked.collect()]
    assert rows == [("", True, 1.0), ("id,n_not_positive", False, 0.5), ("id,n", False, 0.0)]
    warned = with_quality(spark.createDataFrame([("a", "z")], "id string, kind string"), missing_reasons(["id"]),
                          [allowed_values("kind", ["x"])])
    assert warned.collect()[0]._dq_failure_reason == "invalid_kind" and warned.collect()[0]._dq_passed
    s = dq_summary(checked).collect()[0]
    assert (s.rows, s.failed_rows, s.dq_score_avg) == (3, 2, 0.5)


def test_defaults_only_fill_omitted_columns(spark):
    df = spark.createDataFrame([(1, None)], "id int, status string")
    out = apply_defaults(df, {"status": "Pending", "discount_pct": 0}, {"discount_pct": "decimal(5,2)"}).collect()[0]
    assert out.status is None and float(out.discount_pct) == 0.0


def test_row_threshold_and_load_status(spark):
    df = spark.createDataFrame([(99, 100), (100, 100), (5, None)], "rows long, m int")
    assert [r[0] for r in df.select(row_threshold(F.col("rows"), F.col("m"))).collect()] == \
        ["PARTIAL", "SUCCESS", "SUCCESS"]
    assert (load_status(99, 100), load_status(100, 100), load_status(None, 100)) == ("PARTIAL", "SUCCESS", "FAILED")


def test_checkpoint_folder_comes_from_the_session(spark):
    from sparkwell.context import shared_root
    assert os.path.isabs(shared_root(spark).replace("file:", ""))


def test_column_names_types_and_blanks(spark):
    import pytest
    from sparkwell.operators.columns import cast_columns, fill_blanks, normalize_column_names
    df = spark.createDataFrame([("1", "x", "")], "`Order ID` string, ` Sub-Category ` string, city string")
    assert normalize_column_names(df).columns == ["order_id", "sub_category", "city"]
    with pytest.raises(ValueError):
        normalize_column_names(spark.createDataFrame([(1, 2)], "`a b` int, `a-b` int"))
    typed = cast_columns(spark.createDataFrame([("3", "x")], "a string, b string"), {"a": "int", "b": "int"})
    assert tuple(typed.collect()[0]) == (3, None)
    assert fill_blanks(df, {"city": "Unknown"}).collect()[0].city == "Unknown"


def test_update_where(spark):
    from sparkwell.operators.changes import update_where
    df = spark.createDataFrame([(1, 10), (2, 5)], "id int, stock int")
    out = update_where(df, F.col("id") == 1, {"stock": F.col("stock") - 3})
    assert sorted(tuple(r) for r in out.collect()) == [(1, 7), (2, 5)]


def test_command_line_runs_a_job(spark, sf0001, out_dir):
    from sparkwell.__main__ import main
    from sparkwell.jobs import catalogue
    assert "revenue_by_customer" in catalogue() and not any(n.startswith("_") for n in catalogue())
    assert main(["revenue_by_month", sf0001, "--out", f"{out_dir}/months"]) == 0
    assert spark.read.parquet(f"{out_dir}/months").count() > 0


def test_csv_inventory_counts_header_fields(spark, out_dir):
    os.makedirs(f"{out_dir}/landing")
    with open(f"{out_dir}/landing/a.csv", "w") as fh:
        fh.write("id,name,city\n1,Ann,X\n2,Bob,Y\n")
    with open(f"{out_dir}/landing/b.csv", "w") as fh:
        fh.write("id,amount\n7,1.5\n")
    rows = {r.file_name: r for r in files.csv_inventory(spark, f"{out_dir}/landing").collect()}
    assert {k: (v.columns, v.size_bytes) for k, v in rows.items()} == {"a.csv": (3, 29), "b.csv": (2, 16)}
