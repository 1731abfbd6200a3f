"""Customer dimension of the flat store, fed by weekly change batches.

``customer_updates`` holds batch 0 (a full load) and weekly batches of
changed, unchanged and new customers.  Applying batches one by one is a loop
of joins; because every rule here only compares a key's row with that key's
previous accepted row, the whole replay is also expressible at once: clean
all batches, decide which batches are accepted, and compare each key's rows
across batches with a window partitioned by key (at most one row per batch
per key, so no key can grow a hot partition).  ``apply_batches`` runs the
incremental path, writes every snapshot to a new folder and resumes after a
stop; the SCD 1 and SCD 2 jobs use it.  The replay functions give the same
result in a single plan and back the current, as-of and summary views.
"""

from __future__ import annotations

import datetime as dt
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..context import new_output_dir
from ..operators.columns import fill_blanks
from ..operators.changes import scd1_upsert, scd2_as_of, scd2_init, scd2_merge
from ..operators.profile import profile_duplicates
from ..operators.relational import keep_latest
from ..sources.files import is_complete, subfolders
from ..sources.tables import read_table, write_table

UPDATES = "customer_updates"
KEY = "customer_id"
ATTRS = ("customer_name", "segment", "country", "city", "state", "postal_code", "region")
COLUMNS = (KEY, *ATTRS)
# Defaults for blank fields: NULL or empty city, postal code and segment.
BLANK_DEFAULTS = {"city": "Unknown", "postal_code": "00000", "segment": "Consumer"}
AS_OF_DAY = dt.date(2023, 2, 15)


def clean_batches(updates: DataFrame) -> DataFrame:
    """Every batch cleaned: defaults for blank fields, exact copies once."""
    filled = fill_blanks(updates, BLANK_DEFAULTS)
    return filled.select(*COLUMNS, "batch_no", "batch_date").dropDuplicates()


def batch_status(cleaned: DataFrame, check_dates: bool = False, after: dt.date | None = None) -> DataFrame:
    """One row per batch: its date, duplicate keys and whether it is applied.

    A batch holding a key on two different cleaned rows is rejected; with
    ``check_dates`` so is a batch dated on or before an earlier applied batch.
    (A batch rejected for its date is never later than the running maximum,
    so the maximum over earlier batches without duplicates is the maximum
    over earlier applied batches.)  ``after`` is the date of the last batch
    applied before those given.  One row per batch: windows here are small."""
    per_key = cleaned.groupBy("batch_no", KEY).agg(F.count(F.lit(1)).alias("n"))
    dups = per_key.groupBy("batch_no").agg(
        F.count_if(F.col("n") > 1).cast("long").alias("duplicate_keys"))
    dates = cleaned.groupBy("batch_no").agg(F.max("batch_date").alias("batch_date"))
    b = dates.join(dups, "batch_no")
    ok = F.col("duplicate_keys") == 0
    if check_dates:
        prior = F.max(F.when(ok, F.col("batch_date"))).over(
            Window.orderBy("batch_no").rowsBetween(Window.unboundedPreceding, -1))
        prior = F.greatest(prior, F.lit(after).cast("date"))
        ok = ok & (prior.isNull() | (F.col("batch_date") > prior))
    return b.withColumn("applied", ok)


def _applied_rows(cleaned: DataFrame, status: DataFrame) -> DataFrame:
    applied = status.where("applied").select("batch_no")
    return cleaned.join(F.broadcast(applied), "batch_no", "left_semi")


def clean_dimension(updates: DataFrame) -> DataFrame:
    """The dimension from the first full load: cleaned batch 0, one row per key."""
    first = clean_batches(updates).where(F.col("batch_no") == 0)
    return keep_latest(first.select(*COLUMNS), [KEY], list(ATTRS))


def scd1_replay(updates: DataFrame) -> DataFrame:
    """SCD 1 after all applied batches: per key, the row of the latest batch holding it."""
    cleaned = clean_batches(updates)
    rows = _applied_rows(cleaned, batch_status(cleaned))
    return keep_latest(rows, [KEY], ["batch_no"]).select(*COLUMNS)


def _with_previous(rows: DataFrame) -> DataFrame:
    """Each applied row with whether it is the key's first and whether it changed."""
    w = Window.partitionBy(KEY).orderBy("batch_no")
    prev = F.lag(F.struct(*ATTRS)).over(w)
    same = F.lit(True)
    for c in ATTRS:
        same = same & F.col(f"_prev.{c}").eqNullSafe(F.col(c))
    return rows.withColumn("_prev", prev).withColumns({
        "is_first": F.col("_prev").isNull(),
        "is_change": F.col("_prev").isNotNull() & ~same}).drop("_prev")


def scd2_replay(updates: DataFrame) -> DataFrame:
    """Full SCD 2 history after all applied batches."""
    cleaned = clean_batches(updates)
    rows = _with_previous(_applied_rows(cleaned, batch_status(cleaned, check_dates=True)))
    versions = rows.where(F.col("is_first") | F.col("is_change"))
    w = Window.partitionBy(KEY).orderBy("batch_no")
    nxt = F.lead("batch_date").over(w)
    return versions.select(
        *COLUMNS, F.row_number().over(w).cast("int").alias("version"),
        F.col("batch_date").alias("effective_date"), nxt.alias("end_date"),
        nxt.isNull().alias("is_current"))


def merge_summary(updates: DataFrame) -> DataFrame:
    """Per batch after the first, as SCD 1 applies them: rows before and after,
    matched, changed and inserted keys, and duplicate keys.  A rejected batch
    changes nothing, so its matched, changed and inserted counts are 0."""
    cleaned = clean_batches(updates)
    status = batch_status(cleaned)
    rows = _with_previous(_applied_rows(cleaned, status))
    per_batch = rows.groupBy("batch_no").agg(
        F.count_if(~F.col("is_first")).cast("long").alias("matched_keys"),
        F.count_if(F.col("is_change")).cast("long").alias("changed_keys"),
        F.count_if(F.col("is_first")).cast("long").alias("inserted_keys"))
    s = status.join(per_batch, "batch_no", "left").fillna(0, ["matched_keys", "changed_keys", "inserted_keys"])
    before = F.coalesce(F.sum("inserted_keys").over(
        Window.orderBy("batch_no").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    out = s.select("batch_no", before.cast("long").alias("rows_before"), "matched_keys", "changed_keys",
                   "inserted_keys", "duplicate_keys")
    return out.where(F.col("batch_no") > 0).select(
        F.col("batch_no").cast("int"), "rows_before", "matched_keys", "changed_keys", "inserted_keys",
        (F.col("rows_before") + F.col("inserted_keys")).alias("rows_after"), "duplicate_keys")


# --- incremental path ----------------------------------------------------------------

def apply_batches(spark: SparkSession, updates: DataFrame, root: str, kind: str = "scd1") -> DataFrame:
    """Apply batches one at a time, writing each snapshot to ``root/snapshot=<n>``.

    Which batches apply (and each batch's date) is decided once, up front,
    from a table of one row per batch; each applied batch is then one merge
    and one write.  The finished snapshot folders are the progress record
    (a rejected batch leaves a ``rejected=<n>`` folder with the reason), so a
    restart resumes after the last batch handled and cleans only later ones.
    Returns the last snapshot."""
    done = _progress(spark, root)
    snapshots = [(no, path) for no, state, path in done if state == "snapshot"]
    last_applied, last_path = snapshots[-1] if snapshots else (None, None)
    last_date = None
    if done:
        if snapshots and kind == "scd2":
            # Applied batches have rising dates, so the last one's is the latest.
            last_date = updates.where(F.col("batch_no") == last_applied).agg(F.max("batch_date")).first()[0]
        updates = updates.where(F.col("batch_no") > done[-1][0])
    # Clean each new batch once, stored by batch number: each step below reads
    # only its own batch's folder.
    cleaned = spark.read.schema(f"{', '.join(f'{c} string' for c in COLUMNS)}, batch_date date, batch_no int").parquet(
        write_table(clean_batches(updates), f"{root}/_batches", partition_by=["batch_no"]))
    plan = batch_status(cleaned, check_dates=kind == "scd2", after=last_date).orderBy("batch_no").collect()
    for b in plan:
        if not b.applied:
            reason = (f"{b.duplicate_keys} keys on two different rows" if b.duplicate_keys
                      else "not later than an applied batch")
            spark.createDataFrame([(reason,)], "value string").coalesce(1).write.mode("overwrite").text(
                f"{root}/rejected={b.batch_no:06d}")
            continue
        batch = cleaned.where(F.col("batch_no") == b.batch_no).select(*COLUMNS)
        snapshot = spark.read.parquet(last_path) if last_path else None
        if kind == "scd1":
            nxt = batch if snapshot is None else scd1_upsert(snapshot, batch, [KEY], validate=False)
        else:
            nxt = (scd2_init(batch, b.batch_date) if snapshot is None
                   else scd2_merge(snapshot, batch, [KEY], ATTRS, b.batch_date, validate=False))
            nxt = nxt.select(*COLUMNS, "version", "effective_date", "end_date", "is_current")
        last_path = write_table(nxt, f"{root}/snapshot={b.batch_no:06d}")
    return spark.read.parquet(last_path)


def batch_log(spark: SparkSession, root: str) -> DataFrame:
    """What ``apply_batches`` did: per batch, whether it applied, why not, and
    the rows of the snapshot after it."""
    rows = []
    last_path = None
    for n, kind, path in _progress(spark, root):
        if kind == "snapshot":
            last_path = path
            rows.append((n, True, None, spark.read.parquet(path).count()))
        else:
            reason = spark.read.text(path).first()[0]
            rows.append((n, False, reason, spark.read.parquet(last_path).count() if last_path else 0))
    return spark.createDataFrame(rows, "batch_no int, applied boolean, reason string, rows_after long")


def _progress(spark: SparkSession, root: str) -> list[tuple[int, str, str]]:
    """Handled batches in order: (batch number, 'snapshot' or 'rejected', folder).
    A snapshot counts only once its write finished."""
    out = []
    for name in subfolders(spark, root):
        kind, _, n = name.partition("=")
        path = f"{root}/{name}"
        if kind in ("snapshot", "rejected") and n.isdigit() and is_complete(spark, path):
            out.append((int(n), kind, path))
    return sorted(out)


def _updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, UPDATES)


def clean_customer_dimension(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the dimension built from the first full load and return it."""
    out = out_dir or new_output_dir(spark, "customer_dimension")
    return spark.read.parquet(write_table(clean_dimension(_updates(spark, data_dir)), out))


def dimension_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dimension and report rows and surplus copies of the first full load and of the written table."""
    raw = _updates(spark, data_dir).where(F.col("batch_no") == 0)
    before, after = (
        profile_duplicates(table, UPDATES).select(F.col("total_rows").alias(f"rows_{when}"),
                                                  F.col("surplus_rows").alias(f"copies_{when}"))
        for when, table in (("before", raw), ("after", clean_customer_dimension(spark, data_dir))))
    return before.crossJoin(after)


def scd1_upsert_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Apply the weekly batches in order, a new snapshot folder per batch, and
    return the last snapshot (equal to ``scd1_replay``)."""
    return apply_batches(spark, _updates(spark, data_dir), root or new_output_dir(spark, "scd1_snapshots"), "scd1")


def scd2_merge_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Apply the weekly batches in order to the history, a new folder per batch,
    and return the last history (equal to ``scd2_replay``)."""
    return apply_batches(spark, _updates(spark, data_dir), root or new_output_dir(spark, "scd2_snapshots"), "scd2")


def scd2_current_job(spark: SparkSession, data_dir: str) -> DataFrame:
    h = scd2_replay(_updates(spark, data_dir))
    return h.where("is_current").select(*COLUMNS, "version", "effective_date")


def scd2_as_of_job(spark: SparkSession, data_dir: str, day: dt.date = AS_OF_DAY) -> DataFrame:
    """The dimension as it was on ``day``."""
    return scd2_as_of(scd2_replay(_updates(spark, data_dir)), day).select(*COLUMNS, "version", "effective_date")


def merge_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_summary(_updates(spark, data_dir))


def apply_customer_batches(spark: SparkSession, data_dir: str, kind: str = "scd1",
                           root: str | None = None) -> DataFrame:
    """Apply the weekly batches one at a time (a snapshot folder per batch) and
    return the load log: per batch, applied or not, why not, and rows after."""
    out = root or new_output_dir(spark, f"{kind}_snapshots")
    apply_batches(spark, _updates(spark, data_dir), out, kind)
    return batch_log(spark, out)
