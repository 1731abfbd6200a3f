"""Reports on beds, billing, insurers, pharmacies and chronic conditions, from the raw hospital feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ...functions.text import strip_ws
from ...operators.relational import count_where, keep_latest, latest_values
from ...sources.tables import read_table

NO_CONDITION = "None"


def _money(total: Column) -> Column:
    """An exact sum of amounts; a group without any has 0."""
    return F.coalesce(total, F.lit(0)).cast("decimal(38,2)")


def cost_by_condition(patients: DataFrame, claims: DataFrame) -> DataFrame:
    """Patients, claims and charges per chronic condition; who has none counts under ``NO_CONDITION``.

    Claims are summed per patient before they meet the conditions, so a patient with
    many claims is one row there.  A patient with several conditions counts in each."""
    entries = patients.select("patient_id", F.explode_outer(F.split("chronic_conditions", ",")).alias("entry"))
    listed = entries.select("patient_id", strip_ws(F.col("entry")).alias("condition")).distinct()
    named = listed.where(~F.col("condition").isin("", NO_CONDITION))
    without = patients.select("patient_id").distinct().join(named, "patient_id", "left_anti")
    conditions = named.unionByName(without.withColumn("condition", F.lit(NO_CONDITION)))
    per_patient = claims.select("claim_id", "patient_id", "charge_amount").dropDuplicates(["claim_id"]).groupBy(
        "patient_id").agg(F.count(F.lit(1)).alias("claims"), F.sum("charge_amount").alias("charges"))
    return conditions.join(per_patient, "patient_id", "left").groupBy("condition").agg(
        F.count(F.lit(1)).alias("patients"), F.coalesce(F.sum("claims"), F.lit(0)).alias("claims"),
        _money(F.sum("charges")).alias("total_charges"),
    ).withColumn("charges_per_patient", F.col("total_charges").cast("double") / F.col("patients"))


def daily_bed_census(appointments: DataFrame) -> DataFrame:
    """Beds in use per department and night, from completed inpatient stays in their latest version."""
    stays = latest_values(appointments, "appointment_id", "extracted_at",
                          ["department", "visit_type", "status", "admit_date", "discharge_date"])
    stays = stays.where("visit_type = 'Inpatient' and status = 'Completed' and admit_date < discharge_date")
    nights = stays.select("department", F.explode(F.sequence("admit_date", F.date_sub("discharge_date", 1))).alias("census_date"))
    return nights.groupBy("department", "census_date").agg(F.count(F.lit(1)).alias("beds_in_use"))


def insurer_scorecard(claims: DataFrame) -> DataFrame:
    """Claims by outcome, money and days until payment per insurer, each claim once."""
    once = claims.select("claim_id", "insurance_provider", "claim_status", "charge_amount", "payment_amount",
                         "billing_date", "payment_date").dropDuplicates(["claim_id"])
    status = F.col("claim_status")
    return once.groupBy("insurance_provider").agg(
        F.count(F.lit(1)).alias("claims"), count_where(status == "Approved").alias("approved"),
        count_where(status == "Denied").alias("denied"), count_where(status == "Pending").alias("pending"),
        (100 * count_where(status == "Approved") / F.count(F.lit(1))).alias("approval_rate_pct"),
        _money(F.sum("charge_amount")).alias("total_charged"), _money(F.sum("payment_amount")).alias("total_paid"),
        F.avg(F.datediff("payment_date", "billing_date")).alias("mean_days_to_pay"))


def pharmacy_reorder_check(medications: DataFrame) -> DataFrame:
    """Last known stock of each drug per pharmacy and whether it is at or below the reorder level."""
    known = medications.select(
        "ndc_code", "pharmacy_location", "dispense_date", "med_id", "drug_name", "inventory_on_hand", "reorder_level",
    ).na.drop(subset=["dispense_date", "inventory_on_hand", "reorder_level"])
    last = keep_latest(known, ["ndc_code", "pharmacy_location"], ["dispense_date", "med_id"])
    return last.select("ndc_code", "pharmacy_location", "drug_name", F.col("dispense_date").alias("stock_date"),
                       "inventory_on_hand", "reorder_level",
                       (F.col("inventory_on_hand") <= F.col("reorder_level")).alias("needs_reorder"))


def unbilled_visits(appointments: DataFrame, claims: DataFrame) -> DataFrame:
    """Appointments completed in their latest version for which there is no claim of any kind."""
    latest = latest_values(appointments, "appointment_id", "extracted_at",
                           ["patient_id", "doctor_id", "department", "visit_type", "appointment_date", "status"])
    billed = claims.select("appointment_id")
    return latest.where("status = 'Completed'").drop("status").join(billed, "appointment_id", "left_anti")


def cost_by_condition_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return cost_by_condition(read_table(spark, data_dir, "patient_master"), read_table(spark, data_dir, "billing_claims"))


def daily_bed_census_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_bed_census(read_table(spark, data_dir, "appointments"))


def insurer_scorecard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return insurer_scorecard(read_table(spark, data_dir, "billing_claims"))


def pharmacy_reorder_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return pharmacy_reorder_check(read_table(spark, data_dir, "medications"))


def unbilled_visits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unbilled_visits(read_table(spark, data_dir, "appointments"), read_table(spark, data_dir, "billing_claims"))
