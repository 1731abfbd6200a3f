"""Data-quality rules as column expressions.

A rule is a column holding a reason name when it fires and NULL otherwise.
``with_quality`` collects failing reasons (and, on rows that pass, warning
reasons) into ``_dq_failure_reason`` joined by ',' ('' when none), sets
``_dq_passed`` and a score.  Constraints that storage formats cannot enforce
(defaults, allowed values, minimum row counts) are checks that return rows or
counts instead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import is_missing


def missing_reasons(cols: Sequence[str]) -> list[Column]:
    """One rule per required column, in order: its name when NULL or empty."""
    return [F.when(is_missing(F.col(c)), F.lit(c)) for c in cols]


def rule(cond: Column, name: str) -> Column:
    """A named row rule: ``name`` where ``cond`` is true (NULL counts as not firing)."""
    return F.when(F.coalesce(cond, F.lit(False)), F.lit(name))


def allowed_values(col: str, values: Sequence[str], name: str | None = None) -> Column:
    """Fires for values outside ``values`` (exact text); NULL does not fire."""
    return rule(~F.col(col).isin(*values), name or f"invalid_{col}")


def present_score(cols: Sequence[str], out_of: int, penalty_tenths: Column | None = None) -> Column:
    """present fields / ``out_of`` less a penalty in tenths, computed in thousandths
    so 0.8 - 0.1 is exactly 0.7.  ``out_of`` must divide 1000."""
    if 1000 % out_of:
        raise ValueError("out_of must divide 1000")
    present = sum((F.when(is_missing(F.col(c)), 0).otherwise(1) for c in cols), F.lit(0))
    thousandths = present * F.lit(1000 // out_of)
    if penalty_tenths is not None:
        thousandths = thousandths - penalty_tenths * 100
    return thousandths.cast("double") / 1000.0


def with_quality(df: DataFrame, fails: list[Column], warns: list[Column] | None = None,
                 score: Column | None = None) -> DataFrame:
    """Add ``_dq_failure_reason``, ``_dq_score`` and ``_dq_passed``."""
    fail_arr = F.array_compact(F.array(*fails)) if fails else F.array().cast("array<string>")
    passed = F.size(fail_arr) == 0
    reasons = fail_arr
    if warns:
        reasons = F.when(passed, F.concat(fail_arr, F.array_compact(F.array(*warns)))).otherwise(fail_arr)
    return df.withColumns({
        "_dq_failure_reason": F.array_join(reasons, ","),
        "_dq_score": score if score is not None else F.lit(1.0),
        "_dq_passed": passed,
    })


def dq_summary(df: DataFrame) -> DataFrame:
    """One row: rows, failed rows and mean score of a checked table."""
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  F.count_if(~F.col("_dq_passed")).alias("failed_rows"),
                  F.avg("_dq_score").alias("dq_score_avg"))


def apply_defaults(df: DataFrame, defaults: Mapping[str, object], types: Mapping[str, str] | None = None) -> DataFrame:
    """Add omitted columns with their default values; columns present keep
    their values, explicit NULLs included (as SQL DEFAULT does)."""
    types = types or {}
    add = {c: (F.lit(v).cast(types[c]) if c in types else F.lit(v)) for c, v in defaults.items() if c not in df.columns}
    return df.withColumns(add) if add else df


def row_threshold(rows: Column, minimum: Column) -> Column:
    """'PARTIAL' below the minimum row count (a NULL minimum is 0), else 'SUCCESS'."""
    return F.when(rows < F.coalesce(minimum, F.lit(0)), F.lit("PARTIAL")).otherwise(F.lit("SUCCESS"))
