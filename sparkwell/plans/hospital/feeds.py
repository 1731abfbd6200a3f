"""The source registry: which feeds exist, where they land and their rules."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ...sources.tables import table_path


@dataclass(frozen=True)
class Feed:
    """A daily extract: its key, the fewest rows of a complete load, its column types (for CSV files, which
    don't state them), and whether it is loaded."""

    name: str
    primary_key: str
    min_rows: int
    columns: str
    active: bool = True


FEEDS = (
    Feed("patient_master", "patient_id", 100,
         "patient_id string, first_name string, last_name string, dob date, gender string, ssn string, phone string, "
         "address string, city string, state string, zip string, insurance_provider string, insurance_id string, "
         "blood_type string, chronic_conditions string, registration_date date"),
    Feed("appointments", "appointment_id", 200,
         "appointment_id string, patient_id string, doctor_id string, doctor_name string, department string, "
         "appointment_date date, appointment_time string, duration_minutes int, status string, visit_type string, "
         "patient_satisfaction_score int, admit_date date, discharge_date date, extracted_at timestamp"),
    Feed("billing_claims", "claim_id", 200,
         "claim_id string, patient_id string, appointment_id string, charge_code string, charge_amount decimal(12,2), "
         "insurance_provider string, claim_status string, claim_amount decimal(12,2), payment_amount decimal(12,2), "
         "billing_date date, payment_date date, department string"),
    Feed("lab_results", "lab_id", 100,
         "lab_id string, patient_id string, appointment_id string, test_name string, test_date date, "
         "result_value double, unit string, reference_range string, abnormal_flag string, ordering_doctor string"),
    Feed("medications", "med_id", 100,
         "med_id string, patient_id string, drug_name string, ndc_code string, quantity_dispensed int, "
         "unit_cost decimal(12,2), dispense_date date, inventory_on_hand int, reorder_level int, "
         "pharmacy_location string"),
)
FEED_NAMES = tuple(f.name for f in FEEDS)
MAX_NULL_PCT = 0.05
SLA_CUTOFF = "06:00:00"
SOURCE_SYSTEM = "hospital_ops"


def feed(name: str) -> Feed:
    for f in FEEDS:
        if f.name == name:
            return f
    raise KeyError(name)


def source_registry(spark: SparkSession, data_dir: str, feeds=FEEDS) -> DataFrame:
    """The registry as a table, one row per feed, with its landing path under ``data_dir``."""
    rows = [(f.name, table_path(data_dir, f.name), f"bronze.{f.name}", f.primary_key, f.min_rows, f.active) for f in feeds]
    return spark.createDataFrame(
        rows, "source_name string, file_path string, target_table string, primary_key string, min_rows int, active boolean")


def active_sources(registry: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Active feeds and the Bronze table each loads; with a file listing, whether
    the landing file is there and its size."""
    act = registry.where("active").drop("active")
    if files is None:
        return act
    sizes = files.groupBy("table_path").agg(F.count(F.lit(1)).alias("files"),
                                            F.sum("size_bytes").alias("size_bytes"))
    return (act.join(sizes, act["file_path"] == sizes["table_path"], "left").drop("table_path")
            .withColumn("file_present", F.coalesce(F.col("files") > 0, F.lit(False))))
