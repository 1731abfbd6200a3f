import datetime as dt
import os
import pathlib

from sparkwell.streaming import ingest

SCHEMA = ("appointment_id string, patient_id string, doctor_id string, doctor_name string, department string, "
          "appointment_date date, appointment_time string, duration_minutes int, status string, visit_type string, "
          "patient_satisfaction_score int, admit_date date, discharge_date date, extracted_at timestamp")


def _row(aid, dept, status, day):
    d = dt.date(2023, 1, 1)
    return (aid, "P1", "D1", "Dr", dept, d, "09:00", 30, status, "Outpatient", None, None, None,
            dt.datetime(2023, 1, 1) + dt.timedelta(days=day))


def _land(spark, landing, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def test_counts_follow_latest_versions_across_restarts(spark, out_dir):
    schema = spark.createDataFrame([], SCHEMA).schema
    landing, state, ck = f"{out_dir}/landing", f"{out_dir}/state", f"{out_dir}/ck"
    _land(spark, landing, [_row("A1", "ER", "Completed", 1), _row("A2", "ER", "No-Show", 1),
                           _row("A2", "ER", "No-Show", 1), _row("A3", None, "No-Show", 2)])
    ingest.no_show_counts_stream(spark, landing, state, ck, schema)
    first = {r.department: (r.total_appts, r.no_shows) for r in ingest.current_counts(spark, state).collect()}
    assert first == {"ER": (2, 1), None: (1, 1)}
    # A1 is re-sent 400 days later as a no-show in another department; an older A2 arrives late.
    _land(spark, landing, [_row("A1", "Cardio", "No-Show", 401), _row("A2", "ER", "Completed", 0)])
    ingest.no_show_counts_stream(spark, landing, state, ck, schema)
    second = {r.department: (r.total_appts, r.no_shows) for r in ingest.current_counts(spark, state).collect()}
    assert second == {"ER": (1, 1), "Cardio": (1, 1), None: (1, 1)}
    # A restart with no new files changes nothing.
    ingest.no_show_counts_stream(spark, landing, state, ck, schema)
    again = {r.department: (r.total_appts, r.no_shows) for r in ingest.current_counts(spark, state).collect()}
    assert again == second


def test_incremental_ingest_loads_each_file_once(spark, out_dir):
    schema = spark.createDataFrame([], SCHEMA).schema
    landing, bronze, ck = f"{out_dir}/landing", f"{out_dir}/bronze", f"{out_dir}/ck"
    _land(spark, landing, [_row("A1", "ER", "Completed", 1), _row("A1", "ER", "Completed", 1)])
    ingest.incremental_ingest(spark, landing, bronze, ck, schema)
    ingest.incremental_ingest(spark, landing, bronze, ck, schema)
    assert ingest.read_bronze(spark, bronze).count() == 2
    _land(spark, landing, [_row("A2", "ER", "No-Show", 500)])
    ingest.incremental_ingest(spark, landing, bronze, ck, schema)
    assert sorted(r.appointment_id for r in ingest.read_bronze(spark, bronze).collect()) == ["A1", "A1", "A2"]
    loads = spark.read.parquet(f"{bronze}/_loads").collect()
    assert sum(r.rows_written for r in loads) == 3


def test_files_with_old_time_stamps_are_loaded(spark, out_dir):
    schema = spark.createDataFrame([], SCHEMA).schema
    landing, bronze, ck = f"{out_dir}/landing", f"{out_dir}/bronze", f"{out_dir}/ck"
    _land(spark, landing, [_row("A1", "ER", "Completed", 1)])
    ingest.incremental_ingest(spark, landing, bronze, ck, schema)
    seen = set(pathlib.Path(landing).glob("*.parquet"))
    _land(spark, landing, [_row("A2", "ER", "Completed", 2)])
    for file in set(pathlib.Path(landing).glob("*.parquet")) - seen:
        old = file.stat().st_mtime - 10 * 86400
        os.utime(file, (old, old))
    ingest.incremental_ingest(spark, landing, bronze, ck, schema)
    assert {r.appointment_id for r in ingest.read_bronze(spark, bronze).collect()} == {"A1", "A2"}
