"""Files read by many tasks give the rows that one task reads."""

import random

import pytest
from pyspark.sql.types import DateType, DecimalType, IntegerType, StringType, StructType

from sparkwell.sources.split_csv import read_split_csv
from sparkwell.sources.tables import read_typed_csv

SCHEMA = (StructType().add("id", IntegerType()).add("note", StringType()).add("day", DateType())
          .add("amount", DecimalType(10, 2)))


def ledger(rows: int, seed: int = 1) -> str:
    """Made-up rows with line breaks, quotes, commas, empty and missing text."""
    rng = random.Random(seed)
    pieces = ["a", "é", ",", '""', "\n", "\n\n", "long " * 9, " "]
    notes = (lambda: "", lambda: '""', lambda: "plain", lambda: '"' + "".join(rng.choices(pieces, k=rng.randint(1, 12))) + '"')
    return "id,Note,day,amount\n" + "".join(
        f"{i},{rng.choice(notes)()},2024-01-{i % 28 + 1:02},{i}.5\n" for i in range(rows))


@pytest.fixture
def small_splits(spark):
    before = {name: spark.conf.get(name) for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield lambda size: spark.conf.set("spark.sql.files.maxPartitionBytes", str(size))
    for name, value in before.items():
        spark.conf.set(name, value)


@pytest.mark.parametrize("size, encoding", [(150, "UTF-8"), (700, "ISO-8859-1")])
def test_split_files_give_equal_rows(spark, out_dir, small_splits, size, encoding):
    for seed in (1, 2):
        with open(f"{out_dir}/{seed}.csv", "w", encoding=encoding, newline="") as out:
            out.write(ledger(40, seed))
    whole = sorted(map(repr, read_typed_csv(spark, out_dir, SCHEMA, encoding).collect()))
    small_splits(size)
    found = read_split_csv(spark, out_dir, SCHEMA, encoding, positions=True)
    assert len({(row._file, row._block) for row in found.select("_file", "_block").collect()}) > 2
    assert sorted(map(repr, found.drop("_file", "_block", "_row").collect())) == whole
    stored = [row.id for row in sorted(found.collect(), key=lambda row: (row._file, row._block, row._row))]
    assert stored == [*range(40)] * 2


def test_open_quotes_empty_files_and_wrong_columns(spark, out_dir):
    def put(name: str, text: str) -> str:
        with open(f"{out_dir}/{name}", "w", newline="") as out:
            out.write(text)
        return f"{out_dir}/{name}"

    assert read_split_csv(spark, put("none.csv", "id,note,day,amount\n"), SCHEMA).collect() == []
    windows = read_split_csv(spark, put("windows.csv", "amount,id,note,day\r\n1.50,1,x,2024-01-01\r\n\r\n"), SCHEMA)
    assert [(row.id, row.note, str(row.day)) for row in windows.collect()] == [(1, "x", "2024-01-01")]
    with pytest.raises(ValueError, match="ends inside quotes"):
        read_split_csv(spark, put("open.csv", 'id,note,day,amount\n1,a,,\n2,"b\nc'), SCHEMA)
    with pytest.raises(ValueError):
        read_split_csv(spark, put("other.csv", "id,remark\n1,a\n"), SCHEMA)
    with pytest.raises(ValueError):
        read_split_csv(spark, f"{out_dir}/none.csv", SCHEMA, "UTF-16")
