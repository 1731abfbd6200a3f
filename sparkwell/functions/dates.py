"""Strict date parsing and calendar arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO = r"^\d{4}-\d{2}-\d{2}$"
_MDY = r"^\d{1,2}/\d{1,2}/\d{4}$"


def parse_iso_date(c: Column) -> Column:
    """``yyyy-MM-dd`` text to DATE; anything else (``2023-02-30``, ``n/a``, ``31/12/2023``) is NULL."""
    return F.when(c.rlike(_ISO), F.try_to_date(c, "yyyy-MM-dd"))


def parse_mdy_date(c: Column) -> Column:
    """``M/d/yyyy`` text (no leading zeros needed) to DATE; anything else is NULL."""
    return F.when(c.rlike(_MDY), F.try_to_date(c, "M/d/yyyy"))


def month_key(d: Column) -> Column:
    """``yyyy-MM`` of a date; sorts as text in date order."""
    return F.date_format(d, "yyyy-MM")


def months_elapsed(start: Column, end: Column) -> Column:
    """12 x year difference + month difference; days are ignored."""
    return (F.year(end) - F.year(start)) * 12 + (F.month(end) - F.month(start))


def year_range(c: Column, year: int) -> Column:
    """``c`` within the calendar year, written as a range so it can be pushed to the scan."""
    return c.between(F.lit(f"{year}-01-01").cast("date"), F.lit(f"{year}-12-31").cast("date"))
