"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is either a run of letters or a run of anything else.
_RUNS = r"(\p{L}+|[^\p{L}]+)"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space, tabs and line breaks included."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def title_runs(c: Column) -> Column:
    """Capitalise every run of letters: ``o'VARRICK`` becomes ``O'Varrick``.

    Spark's ``initcap`` only starts a word after a space, so the text is cut
    into letter and non-letter runs and each run is capitalised on its own.
    NULL stays NULL.
    """
    runs = F.regexp_extract_all(c, F.lit(_RUNS), 1)
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(
        F.array_join(F.transform(runs, lambda r: F.initcap(r)), "")
    )


def clean_name(c: Column) -> Column:
    """Trimmed and capitalised name."""
    return title_runs(strip_ws(c))


def blank_to_null(c: Column) -> Column:
    """Empty or all-blank text becomes NULL."""
    return F.when(F.trim(c) == "", F.lit(None)).otherwise(c)


def is_missing(c: Column) -> Column:
    """NULL, or text that is empty once cast to string."""
    return c.isNull() | (c.cast("string") == "")


def clean_currency(c: Column, symbols: str = "\"'₹,$") -> Column:
    """Currency text such as ``"₹1,299"`` to a decimal; junk becomes NULL."""
    return strip_ws(F.translate(c, symbols, "")).try_cast("decimal(18,2)")
