"""Exact arithmetic on double prices.

A moving-average crossover compares two means; a one-ulp rounding error can
flip that comparison and change every later order.  Each double is turned
into an exact integer count of 2**-66 units (kept as DECIMAL(38,0)), so
running sums, window sums by prefix difference, and cross-multiplied
comparisons are all exact.  Prices of 2**-14 and above are represented
without any loss, as long as a series adds up to less than 10**18.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNIT_BITS = 66
UNIT_SCALE = float(2**UNIT_BITS)
_HALF = float(2**62)
EXACT_TYPE = "decimal(38,0)"


def exact_units(value: Column, bits: int = UNIT_BITS) -> Column:
    """``value * 2**bits`` as an exact DECIMAL(38,0) integer.

    A plain cast of a large double to decimal goes through its shortest
    decimal text and is not exact, so the scaled value is split into two
    halves that are each exact as BIGINT and recombined in decimal.  Exact
    when ``value * 2**bits`` is an integer below 2**125.
    """
    scaled = value * F.lit(float(2**bits))
    high = F.floor(scaled / F.lit(_HALF))
    low = scaled - high * F.lit(_HALF)
    return (
        high.cast("bigint").cast("decimal(20,0)") * F.lit(2**62).cast("decimal(19,0)")
        + low.cast("bigint").cast("decimal(20,0)")
    ).cast(EXACT_TYPE)


def units_to_double(units: Column) -> Column:
    """Back from 2**-66 units to a double (one correct rounding)."""
    return units.cast("double") / F.lit(UNIT_SCALE)
