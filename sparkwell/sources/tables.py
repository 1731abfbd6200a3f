"""Scans and sinks for stored tables.

Raw tables are Parquet folders or files named ``<data_dir>/<name>.parquet``.
``read_table`` keeps the scan lazy so Catalyst can push filters and prune
columns into it.  ``with_position`` records each row's stored position
(file path, row index inside the file) straight from the scan's hidden
``_metadata`` column; that pair orders rows exactly as stored without a
global sort, so "keep the first copy" can be decided per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ..operators.columns import normalized_names

POSITION = "_pos"
# Quotes inside text are doubled and white space is kept, so text comes back as it was written.
# NULL is an empty field, empty text a pair of quotes.
CSV_TEXT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
# Spark reads text that equals its NULL mark as NULL, so the mark is a character that text doesn't hold.
CSV_READ = CSV_TEXT | {"nullValue": "\0"}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Lazy scan of one stored table."""
    if fmt == "parquet":
        return spark.read.parquet(table_path(data_dir, name))
    return spark.read.format(fmt).load(f"{data_dir.rstrip('/')}/{name}")


def read_layer(spark: SparkSession, root: str, layer: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Scan a table of a layered store laid out as ``<root>/<layer>/<name>``."""
    return spark.read.format(fmt).load(f"{root.rstrip('/')}/{layer}/{name}")


def with_position(scan: DataFrame, name: str = POSITION) -> DataFrame:
    """Add the stored position of each row as a struct (file_path, row_index).

    Must be applied to a file scan.  Structs compare field by field, so the
    smallest position is the first row in file-name order, then file order.
    """
    return scan.withColumn(
        name,
        F.struct(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.row_index").alias("row"),
        ),
    )


def read_positioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return with_position(read_table(spark, data_dir, name))


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    encoding: str = "UTF-8",
    infer: bool = False,
) -> DataFrame:
    """Header CSV.  With a schema the file is read in one pass; ``infer`` samples types.

    Latin-1 files take ``encoding="ISO-8859-1"`` (Spark rejects the alias ``latin1``).
    """
    reader = spark.read.options(**CSV_READ).option("encoding", encoding)
    if schema is not None:
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def read_typed_csv(spark: SparkSession, path: str, schema: StructType, encoding: str = "UTF-8") -> DataFrame:
    """Header CSV with declared types and clean column names; text may hold line breaks.

    Header names are matched to ``schema`` after clean-up (``Sub-Category`` is ``sub_category``), in whatever
    order the file has them.  Raises ``ValueError`` when two names become the same or the columns aren't those
    of the schema.  A value that does not fit its type becomes NULL.  A file with line breaks inside text can't
    be split, so one task reads each file: large feeds should come as many files."""
    options = CSV_READ | {"encoding": encoding, "multiLine": True, "lineSep": "\n"}
    names = normalized_names(spark.read.options(**options).csv(path).columns)
    types = {f.name: f.dataType for f in schema.fields}
    if set(names) != set(types):
        raise ValueError(f"{path}: columns {sorted(set(names) ^ set(types))} are missing or not declared")
    return spark.read.options(**options).schema(StructType([StructField(n, types[n]) for n in names])).csv(path)


def _writer(df: DataFrame, fmt: str) -> DataFrameWriter:
    """Parquet is packed with Zstandard: Spark's usual Snappy leaves hashes, which are hex text, at full size."""
    writer = df.write.format(fmt)
    return writer.option("compression", "zstd") if fmt == "parquet" else writer


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite",
                partition_by: list[str] | None = None) -> str:
    """Write a table and return its path.  ``partition_by`` lays out one folder per value."""
    writer = _writer(df, fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", encoding: str = "UTF-8", compression: str = "none") -> str:
    """CSV with a header line, replacing earlier output; times keep their microseconds.

    ``compression`` (``gzip``, ...) packs each file; ``read_csv`` and ``read_typed_csv`` unpack it."""
    df.write.mode(mode).options(**CSV_TEXT, encoding=encoding, compression=compression,
                                timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(path)
    return path


def append_table(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Append rows, creating the table when it does not exist yet."""
    df.write.format(fmt).mode("append").save(path)
    return path



def write_partitioned(df: DataFrame, path: str, by: list[str], dynamic: bool = False, fmt: str = "parquet") -> str:
    """Overwrite a table laid out by ``by``.  By default every partition is
    replaced; with ``dynamic`` only the partitions present in ``df`` are."""
    writer = df.write.format(fmt).mode("overwrite").partitionBy(*by)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.save(path)
    return path


def write_partition(df: DataFrame, path: str, column: str, value: object, fmt: str = "parquet") -> str:
    """Overwrite one partition of a table laid out by ``column`` with ``df``, its rows of ``value`` without that column.

    They go straight to the partition's folder.  Spark would first sort rows that it has to deal out to folders."""
    _writer(df, fmt).mode("overwrite").save(f"{path}/{column}={value}")
    return path


def create_table(spark: SparkSession, name: str, path: str, schema: StructType | None = None,
                 fmt: str = "parquet") -> DataFrame:
    """Register an external table over ``path`` in the session catalog (replacing a
    registration of the same name) and return it."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    if schema is None:
        return spark.catalog.createTable(name, path=path, source=fmt)
    return spark.catalog.createTable(name, path=path, source=fmt, schema=schema)


def query_views(spark: SparkSession, sql: str, tables: dict[str, DataFrame], args: dict | None = None) -> DataFrame:
    """Name DataFrames as temporary views and run SQL over them with bound
    parameters (``:name`` markers, e.g. ``LIMIT :n``)."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=args) if args else spark.sql(sql)
