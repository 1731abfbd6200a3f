import pytest

from sparkwell.plans import expected_sql
from sparkwell.plans.hospital import visits

from .compare import assert_matches


@pytest.mark.parametrize("name", ["care_episodes", "doctor_double_bookings", "missed_lab_followups"])
def test_report_matches_expected_sql(spark, sf001, odd_dir, name):
    for data_dir in (sf001, odd_dir):
        assert_matches(getattr(visits, f"{name}_job")(spark, data_dir), expected_sql(name), data_dir)


def test_bookings_past_midnight_and_back_to_back(spark):
    # Made-up appointments: one runs past midnight, one starts as another ends, two start together.
    rows = [("a", "23:30", 90, "2024-01-01"), ("b", "00:15", 30, "2024-01-02"), ("c", "00:45", 15, "2024-01-02"),
            ("d", "00:45", 200, "2024-01-02"), ("e", "24:00", 60, "2024-01-02"), ("f", "01:00", 0, "2024-01-02")]
    booked = spark.createDataFrame(rows, "appointment_id string, appointment_time string, duration_minutes int, day string")
    booked = booked.selectExpr("*", "date(day) appointment_date", "'doc' doctor_id", "'Completed' status", "timestamp('2024-02-01') extracted_at")
    found = visits.doctor_double_bookings(booked.union(booked)).collect()
    assert sorted((r[0], r[1], r.overlap_minutes) for r in found) == [("a", "b", 30), ("a", "c", 15), ("a", "d", 15), ("c", "d", 15)]
