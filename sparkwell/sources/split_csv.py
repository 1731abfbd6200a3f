"""CSV files with line breaks inside text, read by many tasks per file.

Spark reads such a file in one task, as a line break may or may not end a row.
The number of quotes before it tells: rows end where that number is even.

One pass over the files stores every line with the number of its row, counted
both for a file split that begins between rows and for one that begins inside a
row.  The splits' own quote counts then tell which of the two holds.  Rows of one
line, mostly all, go straight to Spark's CSV parser; only the lines of longer
rows are shuffled to be joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ..context import new_output_dir
from ..operators.columns import normalized_names
from .tables import CSV_READ

#: A row's file, the split that it begins in, and its index among the rows that begin there.
POSITION_COLUMNS = ("_file", "_block", "_row")
LINES = ("_file string, _block long, line_no long, odd_before boolean, odd boolean, "
         "row_outside long, row_inside long, line binary")
#: Encodings in which line breaks and quotes are single bytes that no other character holds.
SPLITTABLE = ("utf-8", "us-ascii", "iso-8859-", "windows-125")


def number_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the lines and rows of each split, for lines (``_file``, ``_block``, ``line``) in stored order.

    ``row_outside`` is the row that a line belongs to if the split begins between rows, ``row_inside`` if it begins
    inside one; 0 is a row from an earlier split.  Empty lines between rows aren't counted."""
    split, line_no, quotes, outside, inside = None, 0, 0, 0, 0
    for batch in batches:
        file, block = batch["_file"].dictionary_encode(), batch["_block"].to_numpy()
        cuts = np.flatnonzero((np.diff(block) != 0) | (np.diff(file.indices.to_numpy()) != 0)) + 1
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(batch)]):
            if start == end:
                continue
            if (at := (file[start].as_py(), int(block[start]))) != split:
                split, line_no, quotes, outside, inside = at, 0, 0, 0, 0
            part = batch.slice(start, end - start)
            odd = pc.count_substring(part["line"], '"').to_numpy() % 2
            before = (quotes + np.cumsum(odd) - odd) % 2
            filled = ~pc.is_in(part["line"], pa.array([b"", b"\r"], pa.binary())).to_numpy(zero_copy_only=False)
            row_outside = outside + np.cumsum((before == 0) & filled)
            row_inside = inside + np.cumsum((before == 1) & filled)
            yield pa.RecordBatch.from_arrays(
                [part["_file"], part["_block"], pa.array(np.arange(line_no, line_no + len(part))), pa.array(before == 1),
                 pa.array(odd == 1), pa.array(row_outside), pa.array(row_inside), part["line"]],
                ["_file", "_block", "line_no", "odd_before", "odd", "row_outside", "row_inside", "line"])
            line_no, quotes = line_no + len(part), int(quotes + odd.sum())
            outside, inside = int(row_outside[-1]), int(row_inside[-1])


def splits_inside_rows(splits: list[tuple[str, int, int, int, int]]) -> list[tuple[str, int, int, int]]:
    """File and start of every split that begins inside a row, with the split and number of that row.

    ``splits``: file, start, lines with an odd number of quotes, and both row counts of every split.  Raises
    ``ValueError`` where a file ends inside a row."""
    found, last_file, within, began = [], None, False, (0, 0)
    for file, block, odd_lines, outside, inside in [*sorted(splits), ("", 0, 0, 0, 0)]:
        if file != last_file:
            if within:
                raise ValueError(f"{last_file} ends inside quotes; read_typed_csv takes files with single quotes")
            last_file = file
        if within:
            found.append((file, block, *began))
        if rows := inside if within else outside:
            began = (block, rows)
        within ^= odd_lines % 2 == 1
    return found


def read_split_csv(spark: SparkSession, path: str, schema: StructType, encoding: str = "UTF-8",
                   positions: bool = False) -> DataFrame:
    """Header CSV with declared types and clean column names; one file may be read by many tasks.

    Gives the same rows as ``read_typed_csv`` for files in which text with quotes is itself quoted and its quotes
    are doubled, as Spark and spreadsheets write them, and whose first line is the header.  Raises ``ValueError``
    for a file that ends inside quotes, for encodings outside ``SPLITTABLE``, and when the columns, in any order,
    aren't those of the schema.  ``positions`` adds ``POSITION_COLUMNS``.  The lines are kept in the shared folder,
    so a changed file or a lost executor can't mix two states of it."""
    if not encoding.lower().startswith(SPLITTABLE):
        raise ValueError(f"{encoding} files can't be split; use read_typed_csv")
    options = CSV_READ | {"lineSep": "\n"}
    names = normalized_names(spark.read.options(**options, encoding=encoding, multiLine=True).csv(path).columns)
    types = {f.name: f.dataType for f in schema.fields}
    if set(names) != set(types):
        raise ValueError(f"{path}: columns {sorted(set(names) ^ set(types))} are missing or not declared")

    folder = new_output_dir(spark, "csv_lines")
    spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
        F.col("value").cast("binary").alias("line")).mapInArrow(number_lines, LINES).write.parquet(folder)
    lines = spark.read.schema(LINES).parquet(folder)
    # One row per file split, no more than Spark's own list of splits.
    splits = lines.groupBy("_file", "_block").agg(F.count_if("odd"), F.max("row_outside"), F.max("row_inside")).collect()
    inside = spark.createDataFrame(splits_inside_rows([tuple(split) for split in splits]),
                                   "_file string, _block long, began_block long, began_row long")

    text = F.col("line").cast("string") if encoding.lower() == "utf-8" else F.decode("line", encoding)
    within = F.col("began_block").isNotNull()
    row = F.when(within, F.col("row_inside")).otherwise(F.col("row_outside"))
    placed = lines.join(inside, ["_file", "_block"], "left").select(
        "_file", F.when(row == 0, F.col("began_block")).otherwise(F.col("_block")).alias("_block"),
        F.when(row == 0, F.col("began_row")).otherwise(row).alias("row"),
        ((F.col("odd_before") == within) & ~F.col("odd")).alias("alone"),
        F.struct(F.col("_block").alias("block"), "line_no", text.alias("text")).alias("part"))
    alone = placed.where("alone").select("_file", "_block", "row", F.col("part.text").alias("record"))
    longer = placed.where("not alone").groupBy("_file", "_block", "row").agg(
        F.array_join(F.array_sort(F.collect_list("part"))["text"], "\n").alias("record"))
    # The header is the first row of a file's first split.
    number = F.col("row") - F.when(F.col("_block") == 0, 2).otherwise(1)
    records = alone.where("record not in ('', '\r')").unionByName(longer).withColumn("_row", number).where("_row >= 0")
    typed = StructType([StructField(name, types[name]) for name in names])
    values = F.from_csv(F.regexp_replace("record", "\r$", ""), typed.toDDL(),
                        {name: str(value) for name, value in options.items() if name != "header"})
    return records.select(*POSITION_COLUMNS, values.alias("values")).select(
        "values.*", *(POSITION_COLUMNS if positions else ()))
