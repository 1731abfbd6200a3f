"""Incremental loads with Structured Streaming.

``incremental_ingest`` reads a landing folder as a file stream.  The stream's
checkpoint records which files were loaded, so a stopped and restarted run
loads only new files.  Each micro-batch is written with ``foreachBatch`` to a
folder named after its batch id in overwrite mode: if a run dies after the
write but before the checkpoint commit, the replayed batch overwrites the
same folder, so no row is ever loaded twice.  Late rows are plain rows; no
watermark drops them.

``no_show_counts_stream`` keeps appointments and no-shows per department
current: a streaming aggregation keyed by appointment keeps each
appointment's versions in the state store; each micro-batch turns the
appointments it touched into +/- changes per department (previous newest
version out, new newest version in) and adds them to the small department
table.  Late rows replace earlier versions however late they are.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..sources.files import is_complete, subfolders
from ..sources.tables import write_table

APPOINTMENT_COLUMNS = ("appointment_id", "patient_id", "doctor_id", "doctor_name", "department", "appointment_date",
                       "appointment_time", "duration_minutes", "status", "visit_type",
                       "patient_satisfaction_score", "admit_date", "discharge_date", "extracted_at")


ANY_AGE = "36500d"


def _stream(spark: SparkSession, landing: str, schema: StructType, max_files: int | None) -> DataFrame:
    # By default the file source skips files stamped over a week before the newest it has seen.
    reader = spark.readStream.format("parquet").schema(schema).option("maxFileAge", ANY_AGE)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(landing)


def incremental_ingest(spark: SparkSession, landing: str, bronze: str, checkpoint: str, schema: StructType,
                       max_files_per_batch: int | None = None) -> None:
    """Load every file not loaded yet into ``bronze`` (one folder per micro-batch)
    and append one audit row per micro-batch to ``bronze/_loads``; returns when
    all files present at the start are processed."""
    def load(batch: DataFrame, batch_id: int) -> None:
        started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        cols = [c for c in schema.fieldNames()]
        write_table(batch.select(*cols), f"{bronze}/data/batch={batch_id}")
        rows = spark.read.parquet(f"{bronze}/data/batch={batch_id}").count()
        audit = spark.createDataFrame(
            [(str(uuid.uuid4()), int(batch_id), "appointments", "bronze", started,
              dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), rows, "SUCCESS")],
            "audit_id string, batch_no long, source_name string, layer string, pipeline_start_time timestamp, "
            "pipeline_end_time timestamp, rows_written long, status string")
        write_table(audit, f"{bronze}/_loads/batch={batch_id}")

    query = (_stream(spark, landing, schema, max_files_per_batch).writeStream
             .foreachBatch(load)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def read_bronze(spark: SparkSession, bronze: str) -> DataFrame:
    """The loaded rows (all micro-batches)."""
    return spark.read.option("basePath", f"{bronze}/data").parquet(f"{bronze}/data").drop("batch")


def department_counts(latest: DataFrame) -> DataFrame:
    """Appointments and no-shows per department (batch form, over latest versions)."""
    return latest.groupBy("department").agg(
        F.count(F.lit(1)).alias("total_appts"),
        F.count_if(F.coalesce(F.col("status") == "No-Show", F.lit(False))).alias("no_shows"))


def _latest(versions: Column) -> Column:
    """Newest version of an array of (extracted_at, department, status, arrived) structs;
    ties on ``extracted_at`` fall to department, then status (NULL lowest)."""
    return F.array_max(F.transform(versions, lambda v: F.struct(
        v["extracted_at"].alias("extracted_at"), v["department"].alias("department"), v["status"].alias("status"))))


def _no_show(version: Column) -> Column:
    return F.coalesce(version["status"] == "No-Show", F.lit(False)).cast("long")


def department_deltas(updated: DataFrame) -> DataFrame:
    """From appointments updated in a micro-batch (all their versions, each
    stamped with the micro-batch that brought it), the +/- changes to the
    department counts: the newest version arriving before this micro-batch is
    replaced by the newest version overall."""
    now = F.array_max(F.transform("versions", lambda v: v["arrived"]))
    before = F.filter("versions", lambda v: v["arrived"] < now)
    d = updated.select(_latest(F.col("versions")).alias("new"),
                       F.when(F.size(before) > 0, _latest(before)).alias("old"))
    d = d.where(~F.col("old").eqNullSafe(F.col("new")))
    minus = d.where(F.col("old").isNotNull()).select(
        F.col("old.department").alias("department"), F.lit(-1).cast("long").alias("d_total"),
        (-_no_show(F.col("old"))).alias("d_no_shows"))
    plus = d.select(F.col("new.department").alias("department"), F.lit(1).cast("long").alias("d_total"),
                    _no_show(F.col("new")).alias("d_no_shows"))
    return minus.unionByName(plus).groupBy("department").agg(
        F.sum("d_total").alias("d_total"), F.sum("d_no_shows").alias("d_no_shows"))


def no_show_counts_stream(spark: SparkSession, landing: str, state: str, checkpoint: str, schema: StructType,
                          max_files_per_batch: int | None = None) -> None:
    """Process all new files, keeping ``state/counts/v=<batch>`` current; restartable from ``checkpoint``.

    A streaming aggregation keyed by appointment keeps each appointment's
    versions in the state store (no watermark, so rows may arrive any time
    later).  In update mode each micro-batch sees only the appointments it
    touched and adds their departments' +/- changes to the previous counts,
    a table of one row per department.  Versions are told apart by the
    micro-batch timestamp that brought them; micro-batches start at distinct
    milliseconds (each runs several jobs)."""
    versions = (_stream(spark, landing, schema, max_files_per_batch)
                .select("appointment_id", F.struct(
                    "extracted_at", "department", "status",
                    F.current_timestamp().alias("arrived")).alias("v"))
                .groupBy("appointment_id")
                .agg(F.collect_set("v").alias("versions")))

    def merge(batch: DataFrame, batch_id: int) -> None:
        change = department_deltas(batch)
        prev = _latest_snapshot(spark, state, before=batch_id, kind="counts")
        if prev is None:
            base = spark.createDataFrame([], "department string, total_appts long, no_shows long")
        else:
            base = spark.read.parquet(prev)
        joined = base.join(change, base["department"].eqNullSafe(change["department"]), "full")
        counts = joined.select(
            F.coalesce(base["department"], change["department"]).alias("department"),
            (F.coalesce(base["total_appts"], F.lit(0)) + F.coalesce(change["d_total"], F.lit(0)))
            .cast("long").alias("total_appts"),
            (F.coalesce(base["no_shows"], F.lit(0)) + F.coalesce(change["d_no_shows"], F.lit(0)))
            .cast("long").alias("no_shows"))
        write_table(counts.where(F.col("total_appts") > 0), f"{state}/counts/v={batch_id:012d}")

    query = (versions.writeStream
             .outputMode("update")
             .foreachBatch(merge)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def _versions(spark: SparkSession, folder: str) -> list[str]:
    return [f"{folder}/{n}" for n in subfolders(spark, folder, "v=")]


def _latest_snapshot(spark: SparkSession, state: str, before: int, kind: str = "latest") -> str | None:
    """Newest complete snapshot of an earlier micro-batch (a replayed batch never reads its own output)."""
    v = [p for p in _versions(spark, f"{state}/{kind}")
         if int(p.rsplit("v=", 1)[1]) < before and is_complete(spark, p)]
    return v[-1] if v else None


def current_counts(spark: SparkSession, state: str) -> DataFrame:
    """Department counts after the last processed micro-batch."""
    v = [p for p in _versions(spark, f"{state}/counts") if is_complete(spark, p)]
    if not v:
        raise FileNotFoundError(f"no counts under {state}")
    return spark.read.parquet(v[-1])
