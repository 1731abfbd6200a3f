import datetime as dt

import pytest
from pyspark.sql import functions as F

from sparkwell.operators.changes import BatchRejected, scd1_upsert, scd2_init, scd2_merge
from sparkwell.plans import dimension, expected_sql

from .compare import rows_equal


def test_replay_equals_batch_by_batch(spark, sf0001, out_dir):
    updates = spark.read.parquet(f"{sf0001}/customer_updates.parquet")
    stepped = dimension.apply_batches(spark, updates, f"{out_dir}/scd1", "scd1")
    ok, msg = rows_equal(stepped.collect(), dimension.scd1_replay(updates).collect())
    assert ok, msg
    hist = dimension.apply_batches(spark, updates, f"{out_dir}/scd2", "scd2")
    ok, msg = rows_equal(hist.collect(), dimension.scd2_replay(updates).collect())
    assert ok, msg


def test_restart_resumes_after_last_batch(spark, sf0001, out_dir):
    updates = spark.read.parquet(f"{sf0001}/customer_updates.parquet")
    root = f"{out_dir}/resume"
    dimension.apply_batches(spark, updates.where("batch_no <= 4"), root, "scd1")
    final = dimension.apply_batches(spark, updates, root, "scd1")
    ok, msg = rows_equal(final.collect(), dimension.scd1_replay(updates).collect())
    assert ok, msg


def test_current_history_equals_scd1(spark, sf001):
    h = dimension.scd2_current_job(spark, sf001).drop("version", "effective_date")
    ok, msg = rows_equal(h.collect(), dimension.scd1_upsert_job(spark, sf001).collect())
    assert ok, msg
    per_key = dimension.scd2_merge_job(spark, sf001).groupBy("customer_id").agg(
        F.count_if("is_current").alias("c"))
    assert per_key.where("c <> 1").count() == 0


SCHEMA = "customer_id string, customer_name string, segment string, country string, city string, " \
         "state string, postal_code string, region string"


def test_scd_rules_on_small_rows(spark):
    base = spark.createDataFrame([("A", "Ann", "Consumer", "US", "X", "S", "01", "East"),
                                  ("B", "Bob", "Consumer", "US", "Y", "S", "02", "West")], SCHEMA)
    batch = spark.createDataFrame([("A", "Ann", "Consumer", "US", "X", "S", "01", "East"),   # unchanged
                                   ("B", "Bob", "Corporate", "US", None, "S", "02", "West"),  # value to NULL
                                   ("C", "Cy", "Consumer", "US", "Z", "S", "03", "South")], SCHEMA)
    s1 = scd1_upsert(base, batch, ["customer_id"])
    assert {r.customer_id: r.city for r in s1.collect()} == {"A": "X", "B": None, "C": "Z"}
    assert sorted(scd1_upsert(s1, batch, ["customer_id"]).collect()) == sorted(s1.collect())
    h = scd2_init(base, dt.date(2023, 1, 2))
    h2 = scd2_merge(h, batch, ["customer_id"], dimension.ATTRS, dt.date(2023, 1, 9))
    rows = {(r.customer_id, r.version): r for r in h2.collect()}
    assert set(rows) == {("A", 1), ("B", 1), ("B", 2), ("C", 1)}
    assert rows[("B", 1)].end_date == dt.date(2023, 1, 9) and not rows[("B", 1)].is_current
    with pytest.raises(BatchRejected):
        scd2_merge(h2, batch, ["customer_id"], dimension.ATTRS, dt.date(2023, 1, 9))
    dup = batch.unionByName(spark.createDataFrame([("C", "Cy", "VIP", "US", "Z", "S", "03", "South")], SCHEMA))
    with pytest.raises(BatchRejected):
        scd1_upsert(base, dup, ["customer_id"])


def test_first_load_report(spark, sf001):
    r = dimension.dimension_load_report(spark, sf001).collect()[0]
    assert r.rows_after == 525 and r.rows_before == r.rows_after + r.copies_before and r.copies_after == 0


def test_batch_runner_rejects_conflicting_batch_and_resumes(spark, out_dir):
    # Made-up customer batches for the test: batch 1 holds key B on two different rows.
    schema = SCHEMA + ", batch_no int, batch_date date"
    d0, d1, d2 = dt.date(2023, 1, 2), dt.date(2023, 1, 9), dt.date(2023, 1, 16)
    rows = [("A", "Ann", "Consumer", "US", "X", "S", "01", "E", 0, d0),
            ("B", "Bob", None, "US", "", "S", "", "W", 0, d0),
            ("B", "Bob", "VIP", "US", "Y", "S", "02", "W", 1, d1),
            ("B", "Bob", "Corporate", "US", "Y", "S", "02", "W", 1, d1),
            ("C", "Cy", "Consumer", "US", "Z", "S", "03", "S", 2, d2),
            ("C", "Cy", "Consumer", "US", "Z", "S", "03", "S", 2, d2)]
    updates = spark.createDataFrame(rows, schema)
    root = f"{out_dir}/batches"
    dimension.apply_batches(spark, updates.where("batch_no <= 1"), root, "scd1")
    final = dimension.apply_batches(spark, updates, root, "scd1")
    got = {r.customer_id: (r.segment, r.city, r.postal_code) for r in final.collect()}
    assert got == {"A": ("Consumer", "X", "01"), "B": ("Consumer", "Unknown", "00000"), "C": ("Consumer", "Z", "03")}
    log = {r.batch_no: r for r in dimension.batch_log(spark, root).collect()}
    assert [log[n].applied for n in (0, 1, 2)] == [True, False, True]
    assert log[1].reason == "1 keys on two different rows" and log[2].rows_after == 3
    ok, msg = rows_equal(final.collect(), dimension.scd1_replay(updates).collect())
    assert ok, msg
