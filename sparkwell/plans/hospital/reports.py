"""Reports over the raw hospital feeds and their Silver forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ...functions.numbers import pct
from ...operators.profile import grouped_exact_quantiles, profile_duplicates, profile_nulls, profile_shape
from ...operators.relational import keep_latest
from ...sources.files import RAW_TABLES, file_inventory
from ...sources.tables import read_table
from .feeds import FEED_NAMES, MAX_NULL_PCT, active_sources, source_registry
from .gold import discharges_with_previous
from .silver import lab_flags


def latest_versions(appts: DataFrame) -> DataFrame:
    """One row per appointment id: the version with the latest ``extracted_at``."""
    return keep_latest(appts, ["appointment_id"], ["extracted_at"])


def readmissions(appts: DataFrame, days: int = 30) -> DataFrame:
    """Inpatient discharges within ``days`` of the same patient's previous discharge."""
    needed = appts.select("appointment_id", "patient_id", "visit_type", "discharge_date", "extracted_at")
    d = discharges_with_previous(latest_versions(needed))
    gap = F.datediff("discharge_date", "prev_discharge_date")
    return d.where(gap <= days).select("patient_id", "appointment_id", "discharge_date", "prev_discharge_date",
                                       gap.cast("int").alias("days_since_prev"))


def patient_360(patients: DataFrame, appts: DataFrame, claims: DataFrame, labs: DataFrame,
                meds: DataFrame) -> DataFrame:
    """One activity profile per known patient.  Each feed is reduced to one row
    per patient before the joins, so a busy patient costs one row per join."""
    ids = patients.select("patient_id").where(F.col("patient_id").isNotNull()).distinct()
    a = appts.groupBy("patient_id").agg(F.count_distinct("appointment_id").alias("appointments"),
                                        F.max("appointment_date").alias("last_visit_date"))
    distinct_claims = claims.select("patient_id", "claim_id", "charge_amount").dropDuplicates(["claim_id"])
    c = distinct_claims.groupBy("patient_id").agg(F.count_distinct("claim_id").alias("claims"),
                                                  F.sum("charge_amount").alias("total_charges"))
    lab = labs.groupBy("patient_id").agg(F.count_distinct("lab_id").alias("labs"))
    m = meds.groupBy("patient_id").agg(F.count_distinct("med_id").alias("dispensings"))
    out = ids.join(a, "patient_id", "left").join(c, "patient_id", "left").join(lab, "patient_id", "left") \
        .join(m, "patient_id", "left")
    return out.select(
        "patient_id", F.coalesce("appointments", F.lit(0)).cast("long").alias("appointments"),
        F.coalesce("claims", F.lit(0)).cast("long").alias("claims"),
        F.coalesce(F.col("total_charges"), F.lit(0)).cast("decimal(22,2)").alias("total_charges"),
        F.coalesce("labs", F.lit(0)).cast("long").alias("labs"),
        F.coalesce("dispensings", F.lit(0)).cast("long").alias("dispensings"), "last_visit_date")


def lab_flag_mismatch_by_test(labs: DataFrame) -> DataFrame:
    flagged = lab_flags(labs)
    return flagged.groupBy("test_name").agg(
        F.count(F.lit(1)).alias("results"),
        F.count_if(F.coalesce(F.col("computed_abnormal_flag") == "Y", F.lit(False))).alias("abnormal"),
        F.count_if(F.coalesce(F.col("flag_mismatch"), F.lit(False))).alias("mismatches"),
    ).withColumn("mismatch_pct", pct("mismatches", "results"))


def approx_distinct_patients(appts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct patients per department (about 1% error)."""
    return appts.groupBy("department").agg(
        F.approx_count_distinct("patient_id", rsd).cast("double").alias("approx_patients"))


def approx_charge_quartiles(claims: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles of non-NULL charges per department from mergeable sketches
    (rank error about 1/accuracy)."""
    q = F.percentile_approx(F.col("charge_amount").cast("double"), [0.25, 0.5, 0.75], accuracy)
    return claims.groupBy("department").agg(q.alias("q")).select(
        "department", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))


def null_threshold(df: DataFrame, source: str, max_pct: float = MAX_NULL_PCT) -> DataFrame:
    """Per column: NULL count and share, flagged above ``max_pct``."""
    nulls = profile_nulls(df).where(F.col("column_name") != "*total*")
    total = df.agg(F.count(F.lit(1)).alias("total_rows"))
    share = F.when(F.col("total_rows") > 0, F.col("null_count") / F.col("total_rows"))
    return nulls.crossJoin(total).select(
        F.lit(source).alias("source_name"), "column_name", "null_count", "total_rows", share.alias("null_pct"),
        F.coalesce(share > max_pct, F.lit(False)).alias("over_limit"))


# --- jobs over a data folder ----------------------------------------------------------

def readmissions_30d_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return readmissions(read_table(spark, data_dir, "appointments"))


def patient_360_job(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds = [read_table(spark, data_dir, n) for n in
             ("patient_master", "appointments", "billing_claims", "lab_results", "medications")]
    return patient_360(*feeds)


def lab_flag_mismatch_by_test_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return lab_flag_mismatch_by_test(read_table(spark, data_dir, "lab_results"))


def approx_distinct_patients_by_department_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_patients(read_table(spark, data_dir, "appointments"))


def approx_charge_quartiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_charge_quartiles(read_table(spark, data_dir, "billing_claims"))


def check_null_threshold_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = None
    for name in FEED_NAMES:
        part = null_threshold(read_table(spark, data_dir, name), name)
        out = part if out is None else out.unionByName(part)
    return out


def profile_nulls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_nulls(read_table(spark, data_dir, "patient_master"))


def profile_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = None
    for name in RAW_TABLES:
        part = profile_duplicates(read_table(spark, data_dir, name), name)
        out = part if out is None else out.unionByName(part)
    return out


def active_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active feeds of the registry, with the landing files found for each."""
    files = file_inventory(spark, data_dir, FEED_NAMES)
    return active_sources(source_registry(spark, data_dir), files)


def exact_charge_quartiles(claims: DataFrame) -> DataFrame:
    """Exact quartiles (linear interpolation) of non-NULL charges per department,
    from one distributed sort; the exact counterpart of the sketch-based report."""
    qs = grouped_exact_quantiles(claims, "department", "charge_amount", (0.25, 0.5, 0.75))
    return qs.select("department", F.col("q0").alias("q25"), F.col("q1").alias("q50"), F.col("q2").alias("q75"))


def exact_charge_quartiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return exact_charge_quartiles(read_table(spark, data_dir, "billing_claims"))


def profile_shape_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns, types and row count of every raw table."""
    out = None
    for name in RAW_TABLES:
        part = profile_shape(read_table(spark, data_dir, name)).select(F.lit(name).alias("table_name"), "*")
        out = part if out is None else out.unionByName(part)
    return out
