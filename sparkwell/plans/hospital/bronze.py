"""Bronze: land each raw feed unchanged, with identity and lineage columns.

* ``_record_hash``: SHA-256 of all source columns as text joined by ``||``.
* ``_raw_row_number``: 1-based stored position (files in name order, rows in
  file order): the row's index inside its block plus the rows of all earlier
  blocks, a block being a Parquet file or a CSV file split.  The per-block
  counts table has one row per block.
* ``_is_duplicate``: the row's hash occurs more than once; every copy is flagged.
  Rows are screened by a short fingerprint first, so hashes are shuffled and
  counted only for rows that may have a copy.  The repeated fingerprints are
  sent to the rows, which stay where they were read.
* Seven lineage columns fixed once per run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ...context import RunContext
from ...functions.hashing import record_hash, record_text
from ...operators.copies import mark_repeated
from ...sources.tables import read_csv, read_typed_csv, table_path, write_partition
from .feeds import SOURCE_SYSTEM, Feed

BRONZE_SYSTEM_COLUMNS = ("_record_hash", "_raw_row_number", "_is_duplicate", "_ingestion_timestamp",
                         "_source_file_name", "_batch_id", "_layer", "_ingestion_date", "_pipeline_version",
                         "_source_system")
MESSAGE_LIMIT = 500


def scan_feed(spark: SparkSession, path: str, fmt: str = "parquet", columns: str | None = None) -> DataFrame:
    """Raw feed with each row's file (``_file``), a block of the file (``_block``)
    and the row's index inside that block (``_row``).

    Parquet gives the row index inside the file, so the block is the whole
    file.  CSV has no row index: blocks are the file splits (``file_block_start``)
    and rows are counted in stored order inside each split.  CSV columns take the
    types of ``columns`` (``name type, ...``) and stay text without them."""
    if fmt == "parquet":
        return (spark.read.parquet(path)
                .withColumns({"_file": F.col("_metadata.file_path"), "_block": F.lit(0).cast("long"),
                              "_row": F.col("_metadata.row_index")}))
    if fmt != "csv":
        raise ValueError(f"unsupported feed format {fmt!r}")
    scan = read_typed_csv(spark, path, StructType.fromDDL(columns)) if columns else read_csv(spark, path)
    raw = (scan.withColumns({"_file": F.col("_metadata.file_path"), "_block": F.col("_metadata.file_block_start"),
                         "_mid": F.monotonically_increasing_id()}))
    # One row per file split, so the feed need not be shuffled for it.
    first = raw.groupBy("_file", "_block").agg(F.min("_mid").alias("_first"))
    return raw.join(F.broadcast(first), ["_file", "_block"]).withColumn(
        "_row", F.col("_mid") - F.col("_first")).drop("_mid", "_first")


def source_row_numbers(df: DataFrame) -> DataFrame:
    """Add ``_raw_row_number`` from ``_file``, ``_block`` and ``_row`` (see module notes)."""
    counts = df.groupBy("_file", "_block").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_file", "_block", F.coalesce(F.sum("_n").over(
        Window.orderBy("_file", "_block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    return (df.join(F.broadcast(offsets), ["_file", "_block"])
            .withColumn("_raw_row_number", (F.col("_offset") + F.col("_row") + 1).cast("long"))
            .drop("_offset"))


def bronze_frame(raw: DataFrame, source_cols: list[str], run: RunContext) -> DataFrame:
    """Bronze rows for a scanned feed (``scan_feed``)."""
    hashed = raw.withColumn("_record_hash", record_hash(raw, source_cols))
    flagged = source_row_numbers(mark_repeated(hashed, "_record_hash", F.xxhash64(record_text(raw, source_cols)),
                                               "_is_duplicate"))
    lineage = {
        "_ingestion_timestamp": F.lit(run.started_at).cast("timestamp"),
        "_source_file_name": F.element_at(F.split(F.col("_file"), "/"), -1),
        "_batch_id": F.lit(run.batch_id),
        "_layer": F.lit("bronze"),
        "_ingestion_date": F.lit(run.started_at.date()),
        "_pipeline_version": F.lit(run.pipeline_version),
        "_source_system": F.lit(SOURCE_SYSTEM),
    }
    return flagged.withColumns(lineage).select(*source_cols, *BRONZE_SYSTEM_COLUMNS)


def load_status(rows_read: int | None, minimum: int | None) -> str:
    """SUCCESS when at least ``minimum`` rows arrived, PARTIAL below, FAILED when unreadable."""
    if rows_read is None:
        return "FAILED"
    return "SUCCESS" if rows_read >= (minimum or 0) else "PARTIAL"


def ingest_feed(spark: SparkSession, f: Feed, data_dir: str, root: str, run: RunContext,
                fmt: str = "parquet") -> dict:
    """Land one feed (``<data_dir>/<feed>.parquet``, or ``<data_dir>/<feed>.csv``
    with ``fmt="csv"``); never raises.  Returns its audit facts."""
    started = _now()
    target = f"{root}/bronze/{f.name}"
    try:
        path = table_path(data_dir, f.name) if fmt == "parquet" else f"{data_dir.rstrip('/')}/{f.name}.csv"
        raw = scan_feed(spark, path, fmt, f.columns)
        source_cols = [c for c in raw.columns if not c.startswith("_")]
        bronze = bronze_frame(raw, source_cols, run)
        seen = Observation(f"bronze_{f.name}")
        observed = bronze.drop("_ingestion_date").observe(seen, F.count(F.lit(1)).alias("rows"),
                                                          F.count_if("_is_duplicate").alias("dups"))
        # Replace only this run's day: earlier loads stay as history.
        write_partition(observed, target, "_ingestion_date", run.started_at.date())
        metrics = seen.get
        rows, dups = int(metrics["rows"]), int(metrics["dups"])
        status, error = load_status(rows, f.min_rows), None
    except Exception as err:  # a failed feed must not stop the others
        rows, dups, status, error = None, None, "FAILED", f"{type(err).__name__}: {err}"[:MESSAGE_LIMIT]
    return {"source_name": f.name, "layer": "bronze", "rows_read": rows, "rows_written": rows,
            "rows_rejected": 0 if rows is not None else None, "duplicate_rows": dups, "status": status,
            "error_message": error, "started": started, "ended": _now(), "path": target,
            "notebook": "bronze_ingest", "dq_score": None, "quarantined": None}


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
