"""File inventory and dataset copies.

The inventory lists files with Spark's ``binaryFile`` source without reading
their content (the column is pruned), so the listing itself is distributed.
A copy is one read and one write; the rows read are counted by an
``Observation`` on the same pass that writes them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..context import new_output_dir
from ..sources.tables import table_path


def list_files(spark: SparkSession, path: str, pattern: str | None = None) -> DataFrame:
    """``path, size_bytes, modified_at`` of every file under ``path``."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.load(path).select(
        F.col("path"), F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at"))


def csv_column_counts(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """``path, columns`` for every CSV file under ``path``: the fields of its first line.

    A text scan keeps only the first split of each file and its first line
    (the smallest scan-order id in that split), so each file's header is read
    where the file is."""
    lines = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").text(path)
             .where(F.col("_metadata.file_block_start") == 0)
             .select(F.col("_metadata.file_path").alias("path"), F.monotonically_increasing_id().alias("_id"),
                     "value"))
    first = lines.groupBy("path").agg(F.min(F.struct("_id", "value")).alias("_first"))
    return first.select("path", F.size(F.split(F.col("_first.value"), sep, -1)).alias("columns"))


def csv_inventory(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """Each CSV file under ``path``: name, size, column count from its header and modification time."""
    files = list_files(spark, path, "*.csv")
    counts = csv_column_counts(spark, path, sep)
    return files.join(counts, "path", "left").select(
        F.element_at(F.split("path", "/"), -1).alias("file_name"), "path", "size_bytes", "columns", "modified_at")


def file_inventory(spark: SparkSession, data_dir: str, tables: Sequence[str]) -> DataFrame:
    """Each stored file of the named tables: name, size, column count and modification time.

    The column count comes from the table's schema (Parquet keeps it in the
    file footer), so no data is read."""
    out = None
    for name in tables:
        path = table_path(data_dir, name)
        ncols = len(spark.read.parquet(path).schema.fields)
        files = list_files(spark, path, "*.parquet").select(
            F.lit(name).alias("table_name"), F.lit(path).alias("table_path"),
            F.element_at(F.split("path", "/"), -1).alias("file_name"), "path", "size_bytes",
            F.lit(ncols).alias("columns"), "modified_at")
        out = files if out is None else out.unionByName(files)
    return out


def copy_dataset(spark: SparkSession, src: str, dst: str, fmt: str = "parquet",
                 table_name: str | None = None) -> DataFrame:
    """Check ``src`` exists and read its column count, copy it to ``dst`` in the
    same format, and report rows read, written and skipped."""
    listing = list_files(spark, src)
    if not listing.limit(1).collect():
        raise FileNotFoundError(src)
    df = spark.read.format(fmt).load(src)
    ncols = len(df.schema.fields)
    seen = Observation("copy")
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.format(fmt).mode("errorifexists").save(dst)
    rows_read = int(seen.get["rows"])
    written = spark.read.format(fmt).load(dst).count()
    return spark.createDataFrame(
        [(table_name or src.rstrip("/").split("/")[-1], ncols, rows_read, written, rows_read - written)],
        "table_name string, columns int, rows_read long, rows_written long, rows_skipped long")


RAW_TABLES = ("patient_master", "appointments", "billing_claims", "lab_results", "medications", "audit_log",
              "shop_customers", "shop_products", "shop_orders", "shop_order_items", "retail_lines",
              "customer_updates")


def file_inventory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory of the raw tables' files."""
    return file_inventory(spark, data_dir, RAW_TABLES)


def copy_dataset_job(spark: SparkSession, data_dir: str, name: str = "retail_lines",
                     out_dir: str | None = None) -> DataFrame:
    """Copy one raw table to a new folder and report the counts."""
    dst = f"{out_dir or new_output_dir(spark, 'copy')}/{name}"
    return copy_dataset(spark, table_path(data_dir, name), dst, table_name=name)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def subfolders(spark: SparkSession, path: str, prefix: str = "") -> list[str]:
    """Names of the folders directly under ``path`` starting with ``prefix``, sorted
    (none when ``path`` does not exist).  A metadata listing, no data read."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p)
                  if s.isDirectory() and s.getPath().getName().startswith(prefix))


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    p, fs = _fs(spark, f"{path.rstrip('/')}/_SUCCESS")
    return fs.exists(p)
