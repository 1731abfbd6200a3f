"""Column-level table transforms: names, types and blank values."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def normalized_names(columns: Sequence[str]) -> list[str]:
    """Strip, lower-case and turn spaces and hyphens into '_' (``Sub-Category`` ->
    ``sub_category``).  Raises when two columns would get the same name."""
    names = [re.sub(r"[ \-]+", "_", c.strip().lower()) for c in columns]
    seen: dict[str, str] = {}
    for old, new in zip(columns, names):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {old!r} both become {new!r}")
        seen[new] = old
    return names


def normalize_column_names(df: DataFrame) -> DataFrame:
    return df.toDF(*normalized_names(df.columns))


def cast_columns(df: DataFrame, types: Mapping[str, str], lenient: bool = True) -> DataFrame:
    """Cast columns to the given types.  Lenient casts turn values that do not
    convert into NULL; strict casts raise, as ANSI mode does."""
    return df.withColumns({c: (F.col(c).try_cast(t) if lenient else F.col(c).cast(t)) for c, t in types.items()})


def fill_blanks(df: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    """Replace NULL or empty text by a default per column."""
    return df.withColumns({c: F.when(F.col(c).isNull() | (F.col(c) == ""), F.lit(v)).otherwise(F.col(c))
                           for c, v in defaults.items()})
