"""Row hashes and pseudonymisation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_text(df: DataFrame, name: str) -> Column:
    """A column as text: dates ``yyyy-MM-dd``, timestamps in the session time zone,
    decimals as stored, NULL as empty.  A plain cast is the fast path and
    already prints dates as ``yyyy-MM-dd``."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def record_text(df: DataFrame, cols: list[str] | None = None) -> Column:
    """The columns as text joined by ``||``, NULL taken as empty text."""
    names = cols if cols is not None else [c for c in df.columns if not c.startswith("_")]
    return F.concat_ws("||", *[as_text(df, n) for n in names])


def record_hash(df: DataFrame, cols: list[str] | None = None) -> Column:
    """SHA-256 hex of ``record_text``."""
    return F.sha2(record_text(df, cols), 256)


def sha256_hex(c: Column, salt: str | None = None) -> Column:
    """SHA-256 hex of the text of ``c`` (optionally salted); NULL stays NULL."""
    txt = c.cast("string")
    if salt:
        txt = F.concat(F.lit(salt), txt)
    return F.sha2(txt, 256)
