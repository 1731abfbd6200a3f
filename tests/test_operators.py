import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from sparkwell.functions.dates import months_elapsed, parse_iso_date, parse_mdy_date
from sparkwell.functions.numbers import half_up_ratio, truncate_to_int
from sparkwell.functions.rules import threshold_status, three_tiers
from sparkwell.functions.text import clean_name
from sparkwell.operators import ranking
from sparkwell.operators.profile import exact_quantiles
from sparkwell.operators.relational import keep_first, keep_latest, mark_exists, rows_at_maximum


@pytest.fixture(scope="module")
def tied(spark):
    """3,000 rows, values with many ties, one key holding a third of the rows."""
    rnd = random.Random(7)
    rows = [(i, "hot" if i % 3 == 0 else f"k{rnd.randint(0, 40)}", rnd.randint(0, 25),
             dt.date(2023, 1, 1) + dt.timedelta(days=rnd.randint(0, 400))) for i in range(3000)]
    return spark.createDataFrame(rows, "id long, key string, v int, d date").repartition(7)


def _as_dict(df, key, col):
    return {r[key]: r[col] for r in df.collect()}


def test_global_row_number_equals_window(tied):
    got = ranking.global_row_number(tied, [F.col("v").desc(), F.col("id")], out="rn")
    want = tied.withColumn("rn", F.row_number().over(Window.orderBy(F.col("v").desc(), "id")))
    assert _as_dict(got, "id", "rn") == _as_dict(want, "id", "rn")


@pytest.mark.parametrize("k", [1, 4, 7, 5000])
def test_global_ntile_equals_window(tied, k):
    got = ranking.global_ntile(tied, [F.col("v"), F.col("id")], k, "t")
    want = tied.withColumn("t", F.ntile(k).over(Window.orderBy("v", "id")))
    assert _as_dict(got, "id", "t") == _as_dict(want, "id", "t")


@pytest.mark.parametrize("k", [1, 4, 7, 40])
def test_tiles_by_borders_equal_windows(tied, k):
    rows = tied.withColumns({"same": F.lit(3), "wide": F.col("id") * 7 % 1000})
    got = ranking.ntile_by_borders(rows, {"a": F.col("v"), "b": -F.col("wide"), "c": F.col("same")}, "id", k)
    orders = {"a": ["v", "id"], "b": [F.desc("wide"), "id"], "c": ["id"]}
    for name, order in orders.items():
        assert _as_dict(got, "id", name) == _as_dict(rows.withColumn(name, F.ntile(k).over(Window.orderBy(*order))), "id", name)


def test_tiles_by_borders_on_few_rows(tied):
    few = tied.where("id < 3")
    assert _as_dict(ranking.ntile_by_borders(few, {"t": F.col("id")}, "id", 5), "id", "t") == {0: 1, 1: 2, 2: 3}
    assert ranking.ntile_by_borders(tied.where("false"), {"t": F.col("id")}, "id", 5).collect() == []


def test_ranks_are_found_when_the_first_bracket_misses(tied, monkeypatch):
    monkeypatch.setattr(ranking, "SKETCH_ERROR", 0.1)
    got = ranking.ntile_by_borders(tied, {"t": F.col("id") * F.col("id")}, "id", 9)
    assert _as_dict(got, "id", "t") == _as_dict(tied.withColumn("t", F.ntile(9).over(Window.orderBy("id"))), "id", "t")


@pytest.mark.parametrize("most_groups", [200, 5])
def test_rows_at_maximum_keep_ties_and_null_keys(spark, most_groups):
    rows = [(i, None if i % 7 == 0 else f"k{i % 7}", None if i % 5 == 0 else i % 50) for i in range(400)]
    df = spark.createDataFrame(rows, "id int, key string, value int")
    best = {}
    for _, key, value in rows:
        best[key] = max(best.get(key, -1), -1 if value is None else value)
    got = rows_at_maximum(df, "key", "value", most_groups)
    assert got.columns == df.columns
    assert sorted(r.id for r in got.collect()) == [i for i, key, value in rows if value is not None and value == best[key]]


def test_maximum_filter_reaches_the_scan(spark, out_dir):
    path = f"{out_dir}/values"
    spark.range(5000).selectExpr("id", "id % 3 as key", "cast(id as decimal(14,4)) as value").write.parquet(path)
    plan = rows_at_maximum(spark.read.parquet(path), "key", "value")._jdf.queryExecution().toString()
    assert "EqualTo(value,4999.0000)" in plan and "Exchange" not in plan


@pytest.mark.parametrize("descending", [True, False])
def test_global_rank_and_dense_rank_equal_window(tied, descending):
    o = F.col("v").desc() if descending else F.col("v").asc()
    r = ranking.global_rank(tied, "v", descending, "r")
    d = ranking.global_dense_rank(tied, "v", descending, "dr")
    w = Window.orderBy(o)
    want = tied.select("id", F.rank().over(w).alias("r"), F.dense_rank().over(w).alias("dr"))
    assert _as_dict(r, "id", "r") == _as_dict(want, "id", "r")
    assert _as_dict(d, "id", "dr") == _as_dict(want, "id", "dr")


def test_bucketed_running_total_and_row_number_equal_window(tied):
    order = [F.col("d"), F.col("id")]
    got = ranking.running_total(tied, "key", F.date_format("d", "yyyy-MM"), order, "v", "run")
    got = ranking.bucketed_row_number(got, "key", F.date_format("d", "yyyy-MM"), order, "rn")
    w = Window.partitionBy("key").orderBy("d", "id")
    want = tied.select("id", F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run"),
                       F.row_number().over(w).alias("rn"))
    assert _as_dict(got, "id", "run") == _as_dict(want, "id", "run")
    assert _as_dict(got, "id", "rn") == _as_dict(want, "id", "rn")


def test_previous_in_key_equals_lag(tied):
    got = ranking.previous_in_key(tied, "key", F.date_format("d", "yyyy-MM"), ["d", "id"], "d", "prev")
    want = tied.select("id", F.lag("d").over(Window.partitionBy("key").orderBy("d", "id")).alias("prev"))
    assert _as_dict(got, "id", "prev") == _as_dict(want, "id", "prev")


def test_exact_quantiles_interpolate_between_ranks(spark):
    df = spark.createDataFrame([(x,) for x in [1.0, 2.0, 3.0, 4.0, 10.0, None]], "x double")
    q = exact_quantiles(df, "x", (0.25, 0.5, 0.75, 0.1)).collect()[0]
    assert tuple(q) == (2.0, 3.0, 4.0, 1.4)


def test_keep_first_and_keep_latest(spark):
    df = spark.createDataFrame([(1, "b", 2), (1, "a", 1), (2, "c", 5), (2, "c", 5), (None, "n", 3)],
                               "k int, v string, pos int")
    first = {r.k: r.v for r in keep_first(df, ["k"], "pos").collect()}
    assert first == {1: "a", 2: "c", None: "n"}
    latest = {r.k: r.v for r in keep_latest(df, ["k"], ["pos"]).collect()}
    assert latest == {1: "b", 2: "c", None: "n"}


def test_mark_exists_takes_the_flag_from_the_parent(spark):
    child = spark.createDataFrame([("a",), ("x",), (None,), ("a",)], "p string")
    parent = spark.createDataFrame([("a",), ("a",), (None,)], "p string")
    rows = sorted(mark_exists(child, parent, "p", "on_file").collect(), key=lambda r: (r.p is None, r.p or ""))
    assert [(r.p, r.on_file) for r in rows] == [("a", True), ("a", True), ("x", False), (None, False)]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(1, 10**6)), min_size=1, max_size=20),
       st.integers(0, 3))
def test_half_up_ratio_is_exact(spark, pairs, places):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(half_up_ratio("n", "d", places)).collect()]
    q = Decimal(1).scaleb(-places)
    want = [float((-1 if n < 0 else 1) * (Decimal(abs(n)) / Decimal(d)).quantize(q, rounding=ROUND_HALF_UP))
            for n, d in pairs]
    assert got == want


def test_half_up_ratio_on_decimals_and_zero(spark):
    df = spark.createDataFrame([(Decimal("2.0100"), 2), (Decimal("-0.0150"), 1), (Decimal("1"), 0)],
                               "n decimal(14,4), d int")
    assert [r[0] for r in df.select(half_up_ratio("n", "d", 2)).collect()] == [1.01, -0.02, None]


def test_clean_name_capitalises_each_run_of_letters(spark):
    # Made-up names for the test.
    names = ["o'NEIL", "  mary-jane\tSMITH\t", None, "élodie du pont", "abc1def"]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r[0] for r in df.select(clean_name(F.col("n"))).collect()]
    assert got == ["O'Neil", "Mary-Jane\tSmith", None, "Élodie Du Pont", "Abc1Def"]


def test_strict_dates(spark):
    df = spark.createDataFrame([("2023-02-28", "1/8/2016"), ("2023-02-30", "12/31/2023"), ("n/a", "2023-01-01"),
                                ("", "13/1/2020"), ("31/12/2023", None), ("2024-02-29", "02/03/2021")],
                               "iso string, mdy string")
    rows = df.select(parse_iso_date(F.col("iso")).alias("a"), parse_mdy_date(F.col("mdy")).alias("b")).collect()
    assert [r.a for r in rows] == [dt.date(2023, 2, 28), None, None, None, None, dt.date(2024, 2, 29)]
    assert [r.b for r in rows] == [dt.date(2016, 1, 8), dt.date(2023, 12, 31), None, None, None, dt.date(2021, 2, 3)]


def test_months_elapsed_ignores_days(spark):
    df = spark.createDataFrame([(dt.date(2023, 12, 31), dt.date(2024, 1, 1))], "a date, b date")
    assert df.select(months_elapsed(F.col("a"), F.col("b"))).collect()[0][0] == 1


def test_truncate_toward_zero(spark):
    df = spark.createDataFrame([(0.5,), (2.7,), (3.0,), (-1.5,)], "q double")
    assert [r[0] for r in df.select(truncate_to_int(F.col("q"))).collect()] == [0, 2, 3, -1]


def test_tiers_at_bounds(spark):
    df = spark.createDataFrame([(Decimal(x) if x is not None else None,) for x in
                                ["49.99", "50", "300", "300.01", None]], "p decimal(12,2)")
    got = [r[0] for r in df.select(three_tiers(F.col("p"), 50, 300)).collect()]
    assert got == ["Budget", "Mid-Range", "Mid-Range", "Premium", "Premium"]


def test_threshold_status_at_bounds(spark):
    df = spark.createDataFrame([(10.0,), (12.5,), (12.49,), (9.99,), (None,)], "v double")
    lower = [r[0] for r in df.select(threshold_status(F.col("v"), 10, "lower")).collect()]
    assert lower == ["AMBER", "RED", "AMBER", "GREEN", "AMBER"]
    df2 = spark.createDataFrame([(98.0,), (88.2,), (88.21,), (98.01,)], "v double")
    higher = [r[0] for r in df2.select(threshold_status(F.col("v"), 98, "higher")).collect()]
    assert higher == ["AMBER", "RED", "AMBER", "GREEN"]


def test_many_parent_keys_are_not_held_whole_by_every_task(spark, capsys):
    child, parent = spark.range(6).withColumnRenamed("id", "k"), spark.range(3, 9).withColumnRenamed("id", "k")
    marked = mark_exists(child, parent, "k", "known", many=True)
    assert {tuple(r) for r in marked.collect()} == {(k, k >= 3) for k in range(6)}
    capsys.readouterr()
    marked.explain()
    assert "Broadcast" not in capsys.readouterr().out
