"""Typed tables from untyped ones: casts with a report, inferred types, and a catalog table with statistics."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..context import new_output_dir
from ..functions.dates import parse_iso_date, parse_mdy_date
from ..functions.text import strip_ws
from ..sources.tables import CSV_READ, read_table, write_table
from .shop import CUSTOMERS, ITEMS, ORDERS, PRODUCTS
from .store import ledger

WHOLE = r"^-?(0|[1-9][0-9]{0,17})$"
NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?$"
MOST_DIGITS = 38


@dataclass(frozen=True)
class Cast:
    """How a raw column becomes ``target``; ``altered`` tells whether a converted value is another number than before."""

    key: str
    column: str
    target: str
    value: Column
    altered: Column


def _to_price(text: Column) -> tuple[Column, Column]:
    """Number text to two places, half up, and whether that changes it."""
    text = strip_ws(text)
    price = F.when(text.rlike(r"^[+-]?[0-9]+(\.[0-9]+)?$"), text.try_cast("decimal(18,2)"))
    return price, text.rlike(r"\.[0-9]{2}[0-9]*[1-9]")


def shop_casts() -> dict[str, Cast]:
    """The cast of each raw shop table."""
    quantity = F.col("quantity")
    whole = F.when(quantity >= 0, F.floor(quantity)).otherwise(F.ceil(quantity))
    dated = {"target": "date", "altered": F.lit(False)}
    return {
        CUSTOMERS: Cast("customer_id", "signup_date", value=parse_iso_date(strip_ws(F.col("signup_date"))), **dated),
        PRODUCTS: Cast("product_id", "price", "decimal(18,2)", *_to_price(F.col("price"))),
        ORDERS: Cast("order_id", "order_date", value=parse_iso_date(strip_ws(F.col("order_date"))), **dated),
        # Beyond these bounds, which NaN and infinities are too, no INT can hold the value.
        ITEMS: Cast("order_item_id", "quantity", "int",
                    F.when((quantity > -2147483649.0) & (quantity < 2147483648.0), whole.cast("int")), quantity != whole),
    }


def cast_with_report(raw: DataFrame, name: str, cast: Cast, folder: str) -> DataFrame:
    """Write ``raw`` with one column cast, and apart from it the values that do not fit; one row of counts.

    All rows and other columns are kept.  A value that does not fit becomes NULL in the table."""
    old, new = F.col(cast.column), F.col("_cast")
    both = raw.withColumns({"_cast": cast.value, "_altered": cast.altered})
    failed = old.isNotNull() & new.isNull()
    write_table(both.select(*[new.alias(c) if c == cast.column else F.col(c) for c in raw.columns]), f"{folder}/{name}")
    write_table(both.where(failed).select(cast.key, cast.column), f"{folder}/failed/{name}")
    return both.agg(
        F.lit(name).alias("table_name"), F.lit(cast.column).alias("column_name"), F.lit(cast.target).alias("target_type"),
        F.count(F.lit(1)).alias("total_rows"), F.count_if(old.isNull()).alias("nulls"),
        F.count_if(new.isNotNull()).alias("converted"), F.count_if(new.isNotNull() & F.col("_altered")).alias("altered"),
        F.count_if(failed).alias("failed"))


def cast_shop_tables_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The shop's raw tables with typed dates, prices and quantities, and how many values of each fit."""
    folder = out_dir or new_output_dir(spark, "cast_shop_tables")
    reports = [cast_with_report(read_table(spark, data_dir, name), name, cast, folder) for name, cast in shop_casts().items()]
    return reduce(DataFrame.unionByName, reports)


def infer_types(texts: DataFrame) -> DataFrame:
    """The narrowest type that fits all values of each text column, from one pass over all rows.

    NULL and empty fields say nothing.  Types are tried in the order bigint, decimal (``whole_digits`` and
    ``places`` tell how wide), date (month/day/year) and string; ``widened_by`` is the least text that forced a
    wider type.  Only counts and least texts leave a task."""
    parts = []
    for name in texts.columns:
        text = F.when(F.col(name) != "", F.col(name))
        number, date = text.rlike(NUMBER), parse_mdy_date(text).isNotNull()
        parts.append(F.struct(
            F.lit(name).alias("column_name"), F.count(text).alias("filled"), F.count_if(text.rlike(WHOLE)).alias("wholes"),
            F.count_if(number).alias("numbers"), F.count_if(date).alias("dates"),
            F.min(F.when(~text.rlike(WHOLE), text)).alias("no_whole"), F.min(F.when(~number, text)).alias("no_number"),
            F.min(F.when(~date, text)).alias("no_date"),
            F.max(F.when(number, F.length(F.regexp_extract(text, r"^-?([0-9]+)", 1)))).alias("whole_digits"),
            F.max(F.when(number, F.length(F.regexp_extract(text, r"\.([0-9]+)$", 1)))).alias("places")))
    fits = [F.when(F.col("filled") == F.col(count), F.lit(kind))
            for count, kind in (("wholes", "bigint"), ("numbers", "decimal"), ("dates", "date"))]
    kind = F.when(F.col("filled") == 0, F.lit("string")).otherwise(F.coalesce(*fits, F.lit("string")))
    why = (F.when(F.col("inferred_type") == "decimal", F.col("no_whole"))
           .when(F.col("inferred_type") == "string", F.when(F.col("dates") > F.col("numbers"), F.col("no_date")).otherwise(F.col("no_number"))))
    return (texts.agg(F.array(*parts).alias("all")).select(F.inline("all"))
            .withColumn("inferred_type", kind).withColumn("widened_by", why))


def typed_by_inference(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Read a CSV file with a header but no declared types, write it with the types that fit, and report them.

    Numbers of more than 38 digits stay text in the written table."""
    # Text may hold line breaks, so one task reads each file.
    texts = spark.read.options(**CSV_READ, multiLine=True, lineSep="\n").csv(path)
    report = infer_types(texts)
    rows = report.collect()

    def typed(row) -> Column:
        text = F.when(F.col(row.column_name) != "", F.col(row.column_name))
        if row.inferred_type == "date":
            return parse_mdy_date(text)
        if row.inferred_type == "decimal":
            digits = row.whole_digits + row.places
            return text.cast(f"decimal({digits},{row.places})") if digits <= MOST_DIGITS else text
        return text.cast(row.inferred_type)

    write_table(texts.select(*[typed(row).alias(row.column_name) for row in rows]), out_dir or new_output_dir(spark, "inferred"))
    return spark.createDataFrame(rows, report.schema).select("column_name", "inferred_type", "filled", "numbers", "dates", "widened_by")


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def register_table(df: DataFrame, name: str, partition_by: str, path: str) -> DataFrame:
    """Store ``df`` as catalog table ``name``, one partition per value, with table and column statistics; describe it.

    A table of that name is replaced.  Rows of one partition are brought together, large ones split, so that each
    has few files.  Returns one row per column: type, NULLs, approximate distinct values, least and greatest value."""
    spark = df.sparkSession
    (df.hint("rebalance", partition_by).write.mode("overwrite").partitionBy(partition_by).format("parquet")
     .option("path", path).saveAsTable(name))
    spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS")
    # Distinct counts within a few per cent.
    with _setting(spark, "spark.sql.statistics.ndv.maxError", "0.02"):
        spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS FOR ALL COLUMNS")
    rows = []
    for field in spark.table(name).schema:
        kept = {row.info_name: row.info_value for row in spark.sql(f"DESCRIBE EXTENDED {name} `{field.name}`").collect()}
        found = {key: None if value == "NULL" else value for key, value in kept.items()}
        rows.append((field.name, field.dataType.simpleString(), field.name == partition_by, int(found["num_nulls"] or 0),
                     float(found["distinct_count"] or 0), found["min"], found["max"]))
    return spark.createDataFrame(rows, "column_name string, data_type string, is_partition boolean, null_count bigint, "
                                       "distinct_count double, min_value string, max_value string")


def register_store_ledger_job(spark: SparkSession, data_dir: str, name: str = "store_ledger", out_dir: str | None = None) -> DataFrame:
    """The store ledger as a catalog table by order year, so that others can query it by name."""
    dated = ledger(spark, data_dir).withColumns({c: parse_mdy_date(F.col(c)) for c in ("order_date", "ship_date")})
    return register_table(dated.withColumn("order_year", F.year("order_date")), name, "order_year", out_dir or new_output_dir(spark, name))
