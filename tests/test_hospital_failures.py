import os

from pyspark.sql import functions as F

from sparkwell.context import RunContext
from sparkwell.plans.hospital import run


def test_missing_feed_fails_alone_and_small_feed_is_partial(spark, sf0001, tmp_path):
    data = tmp_path / "feeds"
    data.mkdir()
    for name in ("appointments", "billing_claims", "lab_results"):
        os.symlink(os.path.join(sf0001, f"{name}.parquet"), data / f"{name}.parquet")
    # 50 patients: below the feed's minimum of 100 rows.  No medications file at all.
    spark.read.parquet(os.path.join(sf0001, "patient_master.parquet")).limit(50) \
        .write.parquet(str(data / "patient_master.parquet"))
    audit = run.daily_run(spark, str(data), str(tmp_path / "lake"), RunContext())
    rows = {(r.source_name, r.layer): r for r in audit.collect()}
    assert len(rows) == 11
    assert rows[("patient_master", "bronze")].status == "PARTIAL"
    assert rows[("patient_master", "bronze")].rows_read == 50
    failed = rows[("medications", "bronze")]
    assert failed.status == "FAILED" and 0 < len(failed.error_message) <= 500
    for step in (("medications", "silver"), ("gold_kpis", "gold")):
        assert rows[step].status == "FAILED"
    for feed in ("appointments", "billing_claims", "lab_results"):
        assert rows[(feed, "bronze")].status == "SUCCESS" and rows[(feed, "silver")].status == "SUCCESS"
    assert rows[("patient_master", "silver")].status == "SUCCESS"
    assert spark.read.parquet(str(tmp_path / "lake" / "silver" / "lab_results")).count() > 0


def test_feed_without_rows_lands_as_an_empty_table(spark, sf0001, tmp_path):
    feed = spark.read.parquet(os.path.join(sf0001, "medications.parquet"))
    feed.limit(0).write.parquet(str(tmp_path / "medications.parquet"))
    audit = run.daily_run(spark, str(tmp_path), str(tmp_path / "lake"), targets=[("bronze", "medications")])
    assert [(r.rows_read, r.status) for r in audit.collect()] == [(0, "PARTIAL")]
    landed = spark.read.parquet(str(tmp_path / "lake" / "bronze" / "medications"))
    assert landed.count() == 0 and set(feed.columns) < set(landed.columns)


def test_rerun_overwrites_the_run_tables(spark, sf0001, tmp_path):
    root = str(tmp_path / "lake")
    run.daily_run(spark, sf0001, root, targets=[("silver", "lab_results")])
    run.daily_run(spark, sf0001, root, targets=[("silver", "lab_results")])
    n = spark.read.parquet(os.path.join(sf0001, "lab_results.parquet")).count()
    assert spark.read.parquet(f"{root}/silver/lab_results").count() == n
    assert spark.read.parquet(f"{root}/bronze/lab_results").count() == n
    assert spark.read.parquet(f"{root}/audit/audit_log").count() == 4


def test_length_of_stay_per_patient_or_per_stay(spark):
    from sparkwell.plans.hospital import gold
    # Made-up rows: one patient with stays of 2 and 4 days, one with 6.
    appts = spark.createDataFrame(
        [("A", "P1", 2, "Inpatient", None, None), ("B", "P1", 4, "Inpatient", None, None),
         ("C", "P2", 6, "Inpatient", None, None), ("D", "P3", None, "Outpatient", None, None)],
        "appointment_id string, patient_id string, length_of_stay_days int, visit_type string, "
        "discharge_date date, patient_satisfaction_score int").withColumn("is_no_show", F.lit(False))
    bills = spark.createDataFrame([], "charge_amount decimal(12,2), is_billing_accurate boolean, "
                                      "is_claim_approved boolean")
    meds = spark.createDataFrame([], "valid_quantity boolean, quantity_dispensed_clean int, inventory_on_hand int, "
                                     "total_cost decimal(23,2)")
    per = {s: {r.kpi_name: r for r in gold.kpi_summary(appts, bills, meds, stay_per=s).collect()}
           for s in ("patient", "stay")}
    assert per["patient"]["average_length_of_stay"].kpi_value == 6.0
    assert per["stay"]["average_length_of_stay"].kpi_value == 4.0
    assert per["patient"]["billing_accuracy_rate"].kpi_value is None
    assert per["patient"]["billing_accuracy_rate"].threshold_status == "AMBER"
    assert per["patient"]["medication_inventory_turnover"].threshold_status == "AMBER"


def test_quarantine_keeps_failed_rows_apart_and_out_of_gold(spark, sf0001, tmp_path):
    root = str(tmp_path / "lake")
    audit = {r.source_name: r for r in run.daily_run(spark, sf0001, root, quarantine=True).collect()
             if r.layer == "silver"}
    for feed in ("billing_claims", "medications"):
        passed = spark.read.parquet(f"{root}/silver/{feed}")
        held = run.quarantined(spark, root, feed)
        assert held.count() == audit[feed].rows_rejected == audit[feed].rows_quarantined > 0
        assert passed.where(~F.col("_dq_passed")).count() == 0
        assert passed.count() + held.count() == audit[feed].rows_written
    gold_rows = {r.kpi_name: r.kpi_value for r in spark.read.parquet(f"{root}/gold/kpi_summary").collect()}
    bills = spark.read.parquet(f"{root}/silver/billing_claims")
    accurate = bills.where(F.col("is_billing_accurate")).count()
    assert gold_rows["billing_accuracy_rate"] == round(100 * accurate / bills.count() + 1e-9, 2)


def test_csv_feed_rows_are_numbered_in_file_order(spark, sf0001, tmp_path):
    import csv
    import glob

    from sparkwell.plans.hospital.bronze import ingest_feed
    from sparkwell.plans.hospital.feeds import feed

    data = tmp_path / "landing"
    labs = spark.read.parquet(os.path.join(sf0001, "lab_results.parquet"))
    labs.repartition(3).write.option("header", True).csv(str(data / "lab_results.csv"))
    fact = ingest_feed(spark, feed("lab_results"), str(data), str(tmp_path / "lake"), RunContext(), fmt="csv")
    assert fact["status"] == "SUCCESS" and fact["rows_read"] == labs.count()
    bronze = spark.read.parquet(str(tmp_path / "lake" / "bronze" / "lab_results"))
    got = [r.lab_id for r in bronze.orderBy("_raw_row_number").select("lab_id").collect()]
    want = []
    for path in sorted(glob.glob(str(data / "lab_results.csv" / "part-*.csv"))):
        with open(path, newline="") as fh:
            want.extend(row["lab_id"] for row in csv.DictReader(fh))
    assert got == want
    nums = [r[0] for r in bronze.select("_raw_row_number").collect()]
    assert sorted(nums) == list(range(1, len(want) + 1))


def test_bronze_keeps_earlier_days(spark, sf0001, tmp_path):
    import datetime as dt
    root = str(tmp_path / "lake")
    day1 = RunContext(started_at=dt.datetime(2024, 1, 1, 5, 0))
    day2 = RunContext(started_at=dt.datetime(2024, 1, 2, 5, 0))
    target = [("silver", "medications")]
    run.daily_run(spark, sf0001, root, day1, targets=target)
    run.daily_run(spark, sf0001, root, day2, targets=target)
    run.daily_run(spark, sf0001, root, day2, targets=target)
    n = spark.read.parquet(os.path.join(sf0001, "medications.parquet")).count()
    bronze = spark.read.parquet(f"{root}/bronze/medications")
    per_day = {str(r[0]): r[1] for r in bronze.groupBy("_ingestion_date").count().collect()}
    assert per_day == {"2024-01-01": n, "2024-01-02": n}
    assert spark.read.parquet(f"{root}/silver/medications").count() == n
