"""Reports on how visits follow each other: episodes of care, double bookings and missing follow-ups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ...operators.relational import latest_values
from ...sources.tables import read_table
from .silver import lab_flags

EPISODE_GAP_DAYS = 30
FOLLOW_UP_DAYS = 30
FOLLOW_UP_AS_OF = dt.date(2025, 1, 1)
DAY_MINUTES = 24 * 60
#: Bookings meet in slots of this many minutes, so only those close in time are compared.
SLOT_MINUTES = 60


def completed_visits(appointments: DataFrame, *columns: str) -> DataFrame:
    """Latest version of every appointment that took place on a known day."""
    latest = latest_values(appointments, "appointment_id", "extracted_at", ["status", "appointment_date", *columns])
    return latest.where("status = 'Completed' and appointment_date is not null").drop("status")


def care_episodes(appointments: DataFrame, claims: DataFrame, gap_days: int = EPISODE_GAP_DAYS) -> DataFrame:
    """Each patient's visits in episodes: a visit more than ``gap_days`` after the one before starts a new one.

    Visits are summed per patient and day first, so a patient's history is never longer than the calendar."""
    charges = claims.select("claim_id", "appointment_id", "charge_amount").dropDuplicates(["claim_id"]).groupBy(
        "appointment_id").agg(F.sum("charge_amount").alias("charges"))
    visits = completed_visits(appointments, "patient_id", "department").where("patient_id is not null")
    days = visits.join(charges, "appointment_id", "left").groupBy("patient_id", "appointment_date").agg(
        F.count(F.lit(1)).alias("visits"), F.collect_set("department").alias("departments"), F.sum("charges").alias("charges"))
    in_order = Window.partitionBy("patient_id").orderBy("appointment_date")
    gap = F.date_diff("appointment_date", F.lag("appointment_date").over(in_order))
    numbered = days.withColumn("starts", (F.coalesce(gap, F.lit(gap_days + 1)) > gap_days).cast("int")).withColumn(
        "episode_no", F.sum("starts").over(in_order).cast("int"))
    return numbered.groupBy("patient_id", "episode_no").agg(
        F.min("appointment_date").alias("first_visit"), F.max("appointment_date").alias("last_visit"),
        F.sum("visits").alias("visits"),
        F.size(F.array_distinct(F.flatten(F.collect_set("departments")))).cast("long").alias("departments"),
        F.coalesce(F.sum("charges"), F.lit(0)).cast("decimal(38,2)").alias("total_charges"))


def doctor_double_bookings(appointments: DataFrame) -> DataFrame:
    """Pairs of completed appointments of one doctor with at least a minute in common.

    An appointment is filed under every slot that it touches and looked up from the slot in which the other one
    starts, so each pair is found once and a doctor's calendar is spread over tasks."""
    times = completed_visits(appointments, "doctor_id", "appointment_time", "duration_minutes").where(
        F.col("doctor_id").isNotNull() & (F.col("duration_minutes") > 0)
        & F.col("appointment_time").rlike(r"\A([01][0-9]|2[0-3]):[0-5][0-9]\z"))
    clock = F.substring("appointment_time", 1, 2).cast("int") * 60 + F.substring("appointment_time", 4, 2).cast("int")
    booked = times.select(
        "appointment_id", "doctor_id", "appointment_date", (F.unix_date("appointment_date").cast("long") * DAY_MINUTES + clock).alias("start"),
        "duration_minutes").withColumn("end", F.col("start") + F.col("duration_minutes"))

    def slot(minute):
        return F.floor(minute / SLOT_MINUTES)

    first = booked.withColumn("slot", F.explode(F.sequence(slot(F.col("start")), slot(F.col("end") - 1)))).alias("a")
    second = booked.select("appointment_id", "doctor_id", "start", "end", slot(F.col("start")).alias("slot")).alias("b")
    earlier = F.struct("a.start", "a.appointment_id") < F.struct("b.start", "b.appointment_id")
    return first.join(second, ["doctor_id", "slot"]).where(earlier & (F.col("b.start") < F.col("a.end"))).select(
        F.col("a.appointment_id").alias("first_appointment_id"), F.col("b.appointment_id").alias("second_appointment_id"),
        "doctor_id", "appointment_date", (F.least("a.end", "b.end") - F.col("b.start")).cast("int").alias("overlap_minutes"))


def missed_lab_followups(labs: DataFrame, appointments: DataFrame, as_of: dt.date = FOLLOW_UP_AS_OF,
                         days: int = FOLLOW_UP_DAYS) -> DataFrame:
    """Abnormal results whose patient had no visit in the ``days`` days after the test, with the first later visit.

    Results for which that time isn't over at ``as_of`` are left out.  A patient's visit days travel as one list,
    no longer than the calendar."""
    due = lab_flags(labs.dropDuplicates(["lab_id"])).where(
        (F.col("computed_abnormal_flag") == "Y") & F.col("patient_id").isNotNull()
        & (F.col("test_date") <= F.lit(as_of - dt.timedelta(days=days))))
    seen = completed_visits(appointments, "patient_id").groupBy("patient_id").agg(F.collect_set("appointment_date").alias("seen"))
    after = F.array_min(F.filter("seen", lambda day: day > F.col("test_date")))
    found = due.join(seen, "patient_id", "left").withColumn("next_visit_date", after)
    return found.where(F.coalesce(F.date_diff("next_visit_date", "test_date") > days, F.lit(True))).select(
        "lab_id", "patient_id", "test_name", "test_date", "result_value", "next_visit_date")


def care_episodes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return care_episodes(read_table(spark, data_dir, "appointments"), read_table(spark, data_dir, "billing_claims"))


def doctor_double_bookings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return doctor_double_bookings(read_table(spark, data_dir, "appointments"))


def missed_lab_followups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return missed_lab_followups(read_table(spark, data_dir, "lab_results"), read_table(spark, data_dir, "appointments"))
