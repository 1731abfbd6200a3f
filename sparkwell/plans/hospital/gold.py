"""Gold: eight hospital KPIs with targets and traffic lights, and department tables.

Every KPI is an aggregate over all current Silver rows (failed rows and
copies included unless quarantine is switched on upstream).  The three
inputs are each reduced to one row in a single pass; the readmission count
needs each discharge's previous discharge per patient, which is computed per
(patient, day) and stitched across days so a patient with many stays is not
one task.  Values are rounded half-up to 2 places exactly; statuses are
decided on the rounded value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ...context import RunContext
from ...functions.numbers import half_up_ratio, pct, widened
from ...functions.rules import threshold_status, within_status
from ...operators.ranking import previous_in_key

KPI_COLUMNS = ("kpi_name", "kpi_value", "unit", "target_threshold", "threshold_status")
GOLD_LINEAGE = ("_loaded_at", "_load_batch", "_read_from", "_as_of")
READMIT_DAYS = 30


def discharges_with_previous(appts: DataFrame) -> DataFrame:
    """Inpatient discharges with the same patient's previous discharge date.

    Order within a patient: discharge date, then appointment id.  Rows with a
    NULL patient never have a previous discharge."""
    d = appts.where((F.col("visit_type") == "Inpatient") & F.col("discharge_date").isNotNull())
    known = d.where(F.col("patient_id").isNotNull())
    unknown = d.where(F.col("patient_id").isNull()).withColumn("prev_discharge_date", F.lit(None).cast("date"))
    prev = previous_in_key(known, "patient_id", F.col("discharge_date"),
                           ["discharge_date", "appointment_id"], "discharge_date", "prev_discharge_date")
    return prev.unionByName(unknown.select(*prev.columns))


def kpi_summary(appts: DataFrame, bills: DataFrame, meds: DataFrame, stay_per: str = "patient") -> DataFrame:
    """Eight rows of ``kpi_name, kpi_value, unit, target_threshold, threshold_status``.

    Average length of stay divides all stay days by the distinct patients
    with a stay (``stay_per="patient"``), or by the number of stays
    (``stay_per="stay"``, as the department table does).  Readmissions count
    every inpatient discharge, no-shows and invalid stays included."""
    if stay_per not in ("patient", "stay"):
        raise ValueError("stay_per must be 'patient' or 'stay'")
    a = appts.agg(
        F.count(F.lit(1)).alias("appts"),
        F.count_if(F.coalesce(F.col("is_no_show"), F.lit(False))).alias("no_shows"),
        F.sum("length_of_stay_days").alias("stay_days"),
        (F.count_distinct(F.when(F.col("length_of_stay_days").isNotNull(), F.col("patient_id")))
         if stay_per == "patient" else F.count("length_of_stay_days")).alias("stay_patients"),
        F.sum("patient_satisfaction_score").alias("sat_sum"),
        F.count("patient_satisfaction_score").alias("sat_n"),
        # Distinct patients, NULL counting as one patient.
        (F.count_distinct("patient_id") + F.max(F.when(F.col("patient_id").isNull(), 1).otherwise(0)))
        .alias("patients"))
    b = bills.agg(
        F.count(F.lit(1)).alias("bills"),
        F.count_if(F.coalesce(F.col("is_billing_accurate"), F.lit(False))).alias("accurate"),
        F.count_if(F.coalesce(F.col("is_claim_approved"), F.lit(False))).alias("approved"),
        F.coalesce(F.sum("charge_amount"), F.lit(0)).alias("charges"))
    valid = F.col("valid_quantity")
    m = meds.agg(
        F.sum(F.when(valid, F.col("quantity_dispensed_clean"))).alias("units"),
        F.sum(F.when(valid, F.col("inventory_on_hand"))).alias("inv_sum"),
        F.count(F.when(valid, F.col("inventory_on_hand"))).alias("inv_n"),
        F.coalesce(F.sum(F.when(valid, F.col("total_cost"))), F.lit(0)).alias("drug_cost"))
    dis = discharges_with_previous(appts)
    gap = F.datediff("discharge_date", "prev_discharge_date")
    r = dis.agg(F.count(F.lit(1)).alias("discharges"),
                F.count_if(F.coalesce(gap <= READMIT_DAYS, F.lit(False))).alias("readmits"))
    # Four one-row aggregates: joining them is bounded.
    one = a.crossJoin(b).crossJoin(m).crossJoin(r)
    v = {
        "no_show": pct("no_shows", "appts"),
        "los": half_up_ratio("stay_days", "stay_patients"),
        "sat": half_up_ratio("sat_sum", "sat_n"),
        "acc": pct("accurate", "bills"),
        "appr": pct("approved", "bills"),
        # units / (inv_sum / inv_n) = units * inv_n / inv_sum
        "turn": half_up_ratio(widened("units") * F.col("inv_n"), "inv_sum"),
        "cost": half_up_ratio(F.col("charges") + F.col("drug_cost"), "patients"),
        "readmit": pct("readmits", "discharges"),
    }
    vals = one.select(*[e.alias(k) for k, e in v.items()])
    rows = [
        ("patient_no_show_rate", "no_show", "%", "< 10%", threshold_status(F.col("no_show"), 10, "lower")),
        ("average_length_of_stay", "los", "days", "benchmark by dept",
         F.when(F.col("los").isNull(), "AMBER").otherwise("GREEN")),
        ("hcahps_satisfaction_score", "sat", "%", "> 85%", threshold_status(F.col("sat"), 85, "higher")),
        ("billing_accuracy_rate", "acc", "%", "> 98%", threshold_status(F.col("acc"), 98, "higher")),
        ("insurance_claim_approval_rate", "appr", "%", "> 95%", threshold_status(F.col("appr"), 95, "higher")),
        ("medication_inventory_turnover", "turn", "x/year", "4-6x per year", within_status(F.col("turn"), 4, 6)),
        ("operating_cost_per_patient", "cost", "$", "below dept budget", F.lit("AMBER")),
        ("patient_readmission_rate", "readmit", "%", "< 15%", threshold_status(F.col("readmit"), 15, "lower")),
    ]
    structs = [F.struct(F.lit(name).alias("kpi_name"), F.col(col).alias("kpi_value"), F.lit(unit).alias("unit"),
                        F.lit(target).alias("target_threshold"), status.alias("threshold_status"))
               for name, col, unit, target, status in rows]
    return vals.select(F.inline(F.array(*structs)))


def no_show_by_department(appts: DataFrame) -> DataFrame:
    return appts.groupBy("department").agg(
        F.count(F.lit(1)).alias("total_appts"),
        F.count_if(F.coalesce(F.col("is_no_show"), F.lit(False))).alias("no_shows"),
    ).withColumn("no_show_rate_pct", pct("no_shows", "total_appts"))


def stay_by_department(appts: DataFrame) -> DataFrame:
    """Mean stay per department, counted per stay (not per patient)."""
    stays = appts.where(F.col("length_of_stay_days").isNotNull())
    return stays.groupBy("department").agg(
        half_up_ratio(F.sum("length_of_stay_days"), F.count("length_of_stay_days")).alias("avg_length_of_stay_days"))


def gold_lineage(df: DataFrame, run: RunContext, sources: str) -> DataFrame:
    """When, by which run, from which tables and for which day the figures were made."""
    return df.withColumns({"_loaded_at": F.lit(run.started_at).cast("timestamp"), "_load_batch": F.lit(run.batch_id),
                           "_read_from": F.lit(sources), "_as_of": F.lit(run.as_of)})
