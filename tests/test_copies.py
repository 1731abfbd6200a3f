"""Copies are counted right whatever the fingerprints do."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from sparkwell.context import RunContext
from sparkwell.operators import copies
from sparkwell.operators.copies import count_rows, mark_repeated, repeated_values
from sparkwell.plans.hospital.bronze import bronze_frame, scan_feed

ROWS = [(None, "x", 0.0), ("x", None, -0.0), ("x", None, 0.0), ("", "x", 1.5), (None, "x", 0.0), (None, None, None),
        (None, None, None), ("y", "z", float("nan")), ("y", "z", float("nan")), ("only", "once", 2.0)]


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(ROWS, "a string, b string, n double")


@pytest.mark.parametrize("fingerprint", [None, "7", "length(coalesce(a, ''))"])
def test_row_counts_with_colliding_fingerprints(rows, fingerprint):
    fingerprint = fingerprint and F.expr(fingerprint)
    assert tuple(count_rows(rows, fingerprint).first()) == (10, rows.distinct().count()) == (10, 6)
    assert tuple(count_rows(rows.limit(0), fingerprint).first()) == (0, 0)


@pytest.mark.parametrize("fingerprint", ["xxhash64(a)", "7"])
def test_repeated_values_with_colliding_fingerprints(rows, fingerprint):
    found = dict(map(tuple, repeated_values(rows, F.col("a"), F.expr(fingerprint), "a").collect()))
    assert found == {value: n for value, n in Counter(row[0] for row in ROWS).items() if n > 1}


def test_values_are_computed_for_suspects_only(rows, capsys):
    repeated_values(rows, F.sha2("b", 256), F.xxhash64("b"), "hash").explain("extended")
    plan = capsys.readouterr().out.split("Optimized Logical Plan")[1].split("Physical Plan")[0]
    assert plan.count("sha2") and plan.rindex("sha2") < plan.index("Join LeftSemi")


@pytest.mark.parametrize("most_sent", [0, copies.MOST_SENT])
@pytest.mark.parametrize("fingerprint", ["xxhash64(b)", "7"])
def test_rows_are_marked_whose_value_repeats(rows, fingerprint, most_sent, monkeypatch):
    monkeypatch.setattr(copies, "MOST_SENT", most_sent)
    known = rows.where("b is not null")
    marked = mark_repeated(known, "b", F.expr(fingerprint), "again")
    counts = Counter(row.b for row in known.collect())
    assert marked.columns == [*rows.columns, "again"] and marked.count() == known.count()
    assert all(row.again == (counts[row.b] > 1) for row in marked.collect())


@pytest.fixture
def no_automatic_broadcast(spark):
    """Plans as for tables that are too large to be sent to every executor."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def joins(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


@pytest.mark.usefixtures("no_automatic_broadcast")
def test_large_feeds_are_not_shuffled_to_find_copies(spark, sf0001, capsys):
    raw = scan_feed(spark, f"{sf0001}/appointments.parquet")
    plan = joins(bronze_frame(raw, [c for c in raw.columns if not c.startswith("_")], RunContext()), capsys)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.mark.usefixtures("no_automatic_broadcast")
def test_large_tables_are_not_shuffled_to_count_rows(rows, capsys):
    plan = joins(count_rows(rows), capsys)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
