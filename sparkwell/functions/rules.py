"""Tiers and traffic-light statuses."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def three_tiers(c: Column, lo, hi, labels=("Budget", "Mid-Range", "Premium")) -> Column:
    """``< lo`` first label, ``lo..hi`` inclusive second, anything else (NULL too) third."""
    return (F.when(c < lo, labels[0])
            .when(c.between(lo, hi), labels[1])
            .otherwise(labels[2]))


def threshold_status(value: Column, target: float, direction: str) -> Column:
    """GREEN, AMBER or RED against a target; NULL is AMBER.

    ``lower``: below t GREEN, below 1.25 t AMBER.  ``higher``: above t GREEN,
    above 0.9 t AMBER.  Otherwise RED.
    """
    # Compare as decimals so 0.9 x 98 is exactly 88.2.
    v = value.cast("decimal(30,6)")
    t = Decimal(str(target))
    if direction == "lower":
        green, amber = v < F.lit(t), v < F.lit(t * Decimal("1.25"))
    elif direction == "higher":
        green, amber = v > F.lit(t), v > F.lit(t * Decimal("0.9"))
    else:
        raise ValueError(f"direction must be 'lower' or 'higher', not {direction!r}")
    return (F.when(value.isNull(), "AMBER").when(green, "GREEN").when(amber, "AMBER")
            .otherwise("RED"))


def within_status(value: Column, lo: float, hi: float) -> Column:
    """GREEN inside ``[lo, hi]``, AMBER otherwise and for NULL."""
    return F.when(value.between(lo, hi), "GREEN").otherwise("AMBER")
