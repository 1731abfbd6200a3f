"""Reports over the load audit log (one row per source, layer and run).

The log may hold exact copies of a row; every report counts an audit id once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbers import half_up_mean, pct
from ..operators.ranking import bucketed_row_number
from ..sources.tables import read_table

AUDIT_LOG = "audit_log"


def distinct_log(log: DataFrame) -> DataFrame:
    """One row per audit id (copies of a log row are identical)."""
    return log.dropDuplicates(["audit_id"])


def audit_run_summary(log: DataFrame) -> DataFrame:
    return distinct_log(log).select(
        "audit_id", "source_name", "layer", "batch_id", "status", "rows_read", "rows_written",
        "rows_rejected", "pipeline_duration_secs", "dq_score_avg", "sla_met")


def audit_failures(log: DataFrame) -> DataFrame:
    return distinct_log(log).where(F.col("status") != "SUCCESS").select(
        "audit_id", "source_name", "layer", "status", "error_message", "created_at")


def audit_sla_by_layer(log: DataFrame) -> DataFrame:
    return distinct_log(log).groupBy("layer").agg(
        half_up_mean("pipeline_duration_secs", places=1).alias("avg_duration_secs"),
        F.count_if(F.coalesce(F.col("sla_met"), F.lit(False))).cast("long").alias("runs_met_sla"),
        F.count(F.lit(1)).alias("total_runs"))


def audit_dq_trend(log: DataFrame) -> DataFrame:
    return distinct_log(log).where(F.col("layer") == "silver").select(
        "audit_id", "source_name", "batch_id", "pipeline_start_time", "rows_read", "rows_rejected",
        "dq_score_avg", pct("rows_rejected", "rows_read").alias("reject_pct"))


def table_history(log: DataFrame) -> DataFrame:
    """Numbered loads per table (source, layer), oldest first (ties by audit id).

    Loads are numbered per table and day and offset by the table's earlier
    days, so a table with most of the log's rows is still spread out."""
    d = distinct_log(log).withColumn("_table", F.concat_ws("\u0001", F.coalesce("source_name", F.lit("")),
                                                           F.coalesce("layer", F.lit(""))))
    numbered = bucketed_row_number(d, "_table", F.to_date("created_at"),
                                   [F.col("created_at").asc_nulls_first(), F.col("audit_id")], "version")
    return numbered.select("source_name", "layer", "version", "audit_id", "created_at",
                           F.col("notebook_name").alias("operation"), "rows_written", "status")


def audit_sla_check(log: DataFrame, cutoff: str = "06:00:00") -> DataFrame:
    """Did each load end by the daily cutoff (UTC) of the day it started?"""
    hours, minutes, seconds = map(int, cutoff.split(":"))
    started = F.unix_seconds("pipeline_start_time")
    # Seconds since the epoch count UTC days whatever the session's time zone.
    cutoff_at = F.timestamp_seconds(started - F.pmod(started, F.lit(86400)) + hours * 3600 + minutes * 60 + seconds)
    met = F.coalesce(F.col("pipeline_end_time") <= F.col("cutoff_at"), F.lit(False))
    return (distinct_log(log).select("audit_id", "source_name", "layer", "pipeline_end_time",
                                     cutoff_at.alias("cutoff_at"))
            .select("audit_id", "source_name", "layer", "cutoff_at", met.alias("met_cutoff")))


def _job(report):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return report(read_table(spark, data_dir, AUDIT_LOG))
    job.__name__ = f"{report.__name__}_job"
    job.__doc__ = report.__doc__
    return job


audit_run_summary_job = _job(audit_run_summary)
audit_failures_job = _job(audit_failures)
audit_sla_by_layer_job = _job(audit_sla_by_layer)
audit_dq_trend_job = _job(audit_dq_trend)
table_history_job = _job(table_history)
audit_sla_check_job = _job(audit_sla_check)
