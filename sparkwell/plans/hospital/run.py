"""The daily hospital run: Bronze, five Silver steps and Gold, in dependency order.

Tables live under ``<root>/<layer>/<name>``; a rerun overwrites them (each
step reads only the layer below, never the path it writes).  Every step
appends one audit row to ``<root>/audit/audit_log``, all with the run's batch
id.  A step whose input failed is not run and is logged as FAILED.  With
``quarantine=True`` rows that failed a rule go to ``quarantine/<feed>``
instead of ``silver/<feed>``, so Gold sees only rows that passed.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ...context import RunContext, new_output_dir
from ...sources.tables import append_table, read_layer, write_table
from . import bronze as bronze_layer
from . import gold, silver
from .feeds import FEEDS, SLA_CUTOFF, feed

AUDIT_SCHEMA = (
    "audit_id string, batch_id string, source_name string, layer string, pipeline_start_time timestamp, "
    "pipeline_end_time timestamp, rows_read long, rows_written long, rows_rejected long, status string, "
    "error_message string, triggered_by string, created_at timestamp, pipeline_duration_secs long, "
    "notebook_name string, cluster_id string, spark_app_id string, rows_quarantined long, "
    "dq_score_avg double, schema_version string, environment string, retry_attempt int, "
    "data_classification string, sla_met boolean, downstream_notified boolean")
RUN_COLUMNS = ("source_name", "layer", "rows_read", "rows_written", "rows_rejected", "status")


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def audit_rows(spark: SparkSession, facts: list[dict], run: RunContext) -> DataFrame:
    rows = []
    for d in facts:
        start, end = d["started"], d["ended"]
        cutoff = dt.datetime.combine(start.date(), dt.time.fromisoformat(SLA_CUTOFF))
        rows.append((
            f"{run.batch_id}:{d['layer']}:{d['source_name']}", run.batch_id, d["source_name"], d["layer"], start,
            end, d["rows_read"], d["rows_written"], d["rows_rejected"], d["status"], d.get("error_message"),
            run.triggered_by, _now(), int((end - start).total_seconds()), d.get("notebook"), None,
            spark.sparkContext.applicationId, d.get("quarantined"), d.get("dq_score"), None, run.environment, 0,
            None, end <= cutoff, False))
    return spark.createDataFrame(rows, AUDIT_SCHEMA)


def _fact(name: str, layer: str, started: dt.datetime, notebook: str, status: str = "SUCCESS", **kw) -> dict:
    base = {"source_name": name, "layer": layer, "rows_read": None, "rows_written": None, "rows_rejected": None,
            "status": status, "error_message": None, "started": started, "ended": _now(), "notebook": notebook,
            "dq_score": None, "quarantined": None}
    base.update(kw)
    return base


def _silver_step(spark: SparkSession, name: str, build, root: str, quarantine: bool) -> dict:
    """Write one Silver table (and its quarantine) with counts observed on the writes."""
    started = _now()
    try:
        df, rows_read = build()
        passed = F.col("_dq_passed")
        tables = {"silver": df.where(passed), "quarantine": df.where(~passed)} if quarantine else {"silver": df}
        rows, rejected, score = 0, 0, 0.0
        for layer, part in tables.items():
            seen = Observation(f"{layer}_{name}")
            write_table(part.observe(seen, F.count(F.lit(1)).alias("rows"), F.count_if(~passed).alias("rejected"),
                                     F.sum("_dq_score").alias("score")), f"{root}/{layer}/{name}")
            counts = seen.get
            rows, rejected = rows + int(counts["rows"]), rejected + int(counts["rejected"])
            score += counts["score"] or 0.0
        return _fact(name, "silver", started, f"silver_{name}", rows_read=rows_read, rows_written=rows,
                     rows_rejected=rejected, dq_score=score / rows if rows else None,
                     quarantined=rejected if quarantine else 0)
    except Exception as err:  # one failed step must not hide the others
        return _fact(name, "silver", started, f"silver_{name}", "FAILED",
                     error_message=f"{type(err).__name__}: {err}"[:bronze_layer.MESSAGE_LIMIT])


GOLD = ("gold", "gold_kpis")
GOLD_INPUTS = ("appointments", "billing_claims", "medications")
# What each step reads: Silver appointments check patients against Silver
# patients; Silver billing takes departments from Bronze appointments.
STEP_INPUTS = {
    **{("bronze", f.name): () for f in FEEDS},
    ("silver", "patient_master"): (("bronze", "patient_master"),),
    ("silver", "appointments"): (("bronze", "appointments"), ("silver", "patient_master")),
    ("silver", "billing_claims"): (("bronze", "billing_claims"), ("bronze", "appointments")),
    ("silver", "lab_results"): (("bronze", "lab_results"),),
    ("silver", "medications"): (("bronze", "medications"),),
    GOLD: tuple(("silver", n) for n in GOLD_INPUTS),
}
ALL_STEPS = tuple(STEP_INPUTS)


def daily_run(spark: SparkSession, data_dir: str, root: str, run: RunContext | None = None,
              quarantine: bool = False, salt: str | None = None, targets=ALL_STEPS,
              fmt: str = "parquet") -> DataFrame:
    """Run the requested steps and everything they read; return the run's audit rows.

    Feeds are read from ``<data_dir>/<feed>.parquet`` (or ``.csv`` with
    ``fmt="csv"``); ``salt`` hardens the patient pseudonyms.

    Steps are Spark jobs started from one thread each as soon as their inputs
    are written, so independent feeds land and validate at the same time.  A
    step whose input failed is skipped and logged as FAILED."""
    run = run or RunContext()
    wanted: list = []

    def need(step) -> None:
        for dep in STEP_INPUTS[step]:
            need(dep)
        if step not in wanted:
            wanted.append(step)

    for t in targets:
        need(t)

    def bronze(name: str) -> DataFrame:
        # Only this run's load: the partition of its ingestion date.
        return read_layer(spark, root, "bronze", name).where(
            F.col("_ingestion_date") == F.lit(run.started_at.date()))

    builders = {
        "patient_master": lambda: silver.silver_patients(bronze("patient_master"), run, salt),
        # Patients on file are all Silver patients, quarantined ones included.
        "appointments": lambda: silver.silver_appointments(
            bronze("appointments"), validated_rows(spark, root, "patient_master", quarantine), run),
        "billing_claims": lambda: silver.silver_billing(bronze("billing_claims"), bronze("appointments"), run),
        "lab_results": lambda: silver.silver_labs(bronze("lab_results"), run),
        "medications": lambda: silver.silver_medications(bronze("medications"), run),
    }

    def execute(step, inputs: list[dict]) -> dict:
        layer, name = step
        if any(d["status"] == "FAILED" for d in inputs):
            return _fact(name, layer, _now(), f"{layer}_{name}", "FAILED",
                         error_message="skipped: an input step failed")
        if layer == "bronze":
            return bronze_layer.ingest_feed(spark, feed(name), data_dir, root, run, fmt)
        if layer == "silver":
            rows_read = inputs[0]["rows_written"]
            return _silver_step(spark, name, lambda: (builders[name](), rows_read), root, quarantine)
        return _gold_step(spark, root, run, inputs)

    with ThreadPoolExecutor(max_workers=len(wanted)) as pool:
        futures: dict = {}
        for step in wanted:  # inputs come before the steps that read them
            deps = [futures[d] for d in STEP_INPUTS[step]]
            futures[step] = pool.submit(lambda s=step, ds=deps: execute(s, [d.result() for d in ds]))
        facts = [futures[s].result() for s in wanted]
    order = {s: i for i, s in enumerate(ALL_STEPS)}
    facts.sort(key=lambda d: order[(d["layer"], d["source_name"])])
    append_table(audit_rows(spark, facts, run), f"{root}/audit/audit_log")
    return spark.read.parquet(f"{root}/audit/audit_log").where(F.col("batch_id") == run.batch_id)


def quarantined(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Rows of a feed held back by quarantine."""
    return read_layer(spark, root, "quarantine", name)


def validated_rows(spark: SparkSession, root: str, name: str, quarantine: bool) -> DataFrame:
    """All validated rows of a feed; ``quarantine`` states whether the run held failed ones back."""
    rows = read_layer(spark, root, "silver", name)
    return rows.unionByName(quarantined(spark, root, name)) if quarantine else rows


def _gold_step(spark: SparkSession, root: str, run: RunContext, inputs: list[dict]) -> dict:
    started = _now()
    try:
        appts, bills, meds = (read_layer(spark, root, "silver", n) for n in GOLD_INPUTS)
        sources = ",".join(f"silver.{n}" for n in GOLD_INPUTS)
        kpis = write_table(gold.gold_lineage(gold.kpi_summary(appts, bills, meds), run, sources),
                           f"{root}/gold/kpi_summary")
        write_table(gold.gold_lineage(gold.no_show_by_department(appts), run, "silver.appointments"),
                    f"{root}/gold/no_show_by_department")
        write_table(gold.gold_lineage(gold.stay_by_department(appts), run, "silver.appointments"),
                    f"{root}/gold/stay_by_department")
        return _fact("gold_kpis", "gold", started, "gold_kpis", rows_read=sum(d["rows_written"] for d in inputs),
                     rows_written=spark.read.parquet(kpis).count(), rows_rejected=0)
    except Exception as err:  # the audit row records the failure
        return _fact("gold_kpis", "gold", started, "gold_kpis", "FAILED",
                     error_message=f"{type(err).__name__}: {err}"[:bronze_layer.MESSAGE_LIMIT])


# --- jobs over a data folder ----------------------------------------------------------

def _fresh(spark: SparkSession, root: str | None) -> str:
    return root or new_output_dir(spark, "hospital")


def hospital_daily_run(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run the whole pipeline and return one row per step and source."""
    audit = daily_run(spark, data_dir, _fresh(spark, root))
    return audit.select(*RUN_COLUMNS)


def bronze_ingest_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Land the five feeds in Bronze, append their audit rows, report each feed's status."""
    out = _fresh(spark, root)
    run = RunContext()
    audit = daily_run(spark, data_dir, out, run, targets=[("bronze", f.name) for f in FEEDS])
    status = {r.source_name: r.status for r in audit.select("source_name", "status").collect()}
    result = None
    for f in FEEDS:
        if status[f.name] == "FAILED":
            part = spark.createDataFrame([(f.name, None, None, "FAILED")],
                                         "source_name string, rows_read long, duplicate_rows long, status string")
        else:
            part = read_layer(spark, out, "bronze", f.name).where(
                F.col("_ingestion_date") == F.lit(run.started_at.date())).agg(
                F.lit(f.name).alias("source_name"), F.count(F.lit(1)).alias("rows_read"),
                F.count_if("_is_duplicate").alias("duplicate_rows"), F.lit(status[f.name]).alias("status"))
        result = part if result is None else result.unionByName(part)
    return result


def _silver_job(name: str):
    def job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
        out = _fresh(spark, root)
        daily_run(spark, data_dir, out, targets=[("silver", name)])
        keep = name == "patient_master"
        return silver.without_lineage(spark.read.parquet(f"{out}/silver/{name}"), keep_version=keep)
    job.__name__ = f"silver_{name}_job"
    job.__doc__ = f"Run Bronze and Silver for {name} (and what it reads) and return the Silver table."
    return job


silver_patients_job = _silver_job("patient_master")
silver_appointments_job = _silver_job("appointments")
silver_billing_job = _silver_job("billing_claims")
silver_labs_job = _silver_job("lab_results")
silver_medications_job = _silver_job("medications")


def _gold_job(table: str):
    def job(spark: SparkSession, data_dir: str, root: str | None = None, fmt: str = "parquet") -> DataFrame:
        out = _fresh(spark, root)
        # Every feed lands and is validated, those that no KPI reads too.
        daily_run(spark, data_dir, out, fmt=fmt, targets=ALL_STEPS if fmt == "csv" else [GOLD])
        df = spark.read.parquet(f"{out}/gold/{table}")
        return df.select(*[c for c in df.columns if c not in gold.GOLD_LINEAGE])
    job.__name__ = f"{table}_job"
    job.__doc__ = f"Run the pipeline up to Gold and return the Gold {table} table."
    return job


gold_kpi_summary_job = _gold_job("kpi_summary")
no_show_by_department_job = _gold_job("no_show_by_department")
stay_by_department_job = _gold_job("stay_by_department")


def quarantine_split_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run with quarantine on and count passed and quarantined rows per feed."""
    out = _fresh(spark, root)
    daily_run(spark, data_dir, out, quarantine=True)
    result = None
    for f in FEEDS:
        row = validated_rows(spark, out, f.name, quarantine=True).agg(
            F.lit(f.name).alias("source_name"), F.count_if("_dq_passed").alias("passed_rows"),
            F.count_if(~F.col("_dq_passed")).alias("quarantined_rows"))
        result = row if result is None else result.unionByName(row)
    return result
