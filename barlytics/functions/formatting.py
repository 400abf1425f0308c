"""Printable numbers for text reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barlytics.functions.exact import exact_units

# Magnitudes below 2**35 are scaled by 2**60, larger ones (below 2**70) by
# 2**17; either way the scaled double is an exact integer.
_RANGES = ((35, 60), (70, 17))


def _cents_half_even(magnitude: Column, bits: int) -> Column:
    """round-half-even(magnitude * 100) computed on the exact binary value."""
    scaled = exact_units(magnitude, bits) * F.lit(100).cast("decimal(3,0)")
    denom = F.lit(2**bits).cast("decimal(38,0)")
    rest = F.pmod(scaled, denom)
    whole = ((scaled - rest) / denom).cast("decimal(38,0)")
    twice = rest * F.lit(2).cast("decimal(1,0)")
    up = (twice > denom) | ((twice == denom) & (F.pmod(whole, F.lit(2).cast("decimal(1,0)")) == 1))
    return F.when(up, whole + F.lit(1).cast("decimal(1,0)")).otherwise(whole).cast("decimal(38,0)")


def two_decimals(value: Column) -> Column:
    """Comma-grouped text with exactly two decimals, e.g. '-1,234.57'.

    Rounds the exact binary value half to even (as Python's ``format`` does),
    keeps the sign of negative values that round to zero, prints infinities
    as 'inf' / '-inf' and NaN or NULL as 'nan'.  Magnitudes of 2**125 and
    above, beyond any decimal, show their shortest digits padded with zeros.
    """
    v = value.cast("double")
    magnitude = F.abs(v)
    negative = v.cast("string").startswith("-")
    cents = None
    for limit, bits in _RANGES:
        branch = _cents_half_even(magnitude, bits)
        cond = magnitude < F.lit(float(2**limit))
        cents = F.when(cond, branch) if cents is None else cents.when(cond, branch)
    units = F.pmod(cents, F.lit(100).cast("decimal(3,0)")).cast("int")
    whole = ((cents - F.pmod(cents, F.lit(100).cast("decimal(3,0)"))) / F.lit(100)).cast("decimal(38,0)")
    text = F.concat(F.format_number(whole, 0), F.lit("."), F.lpad(units.cast("string"), 2, "0"))
    large = F.concat(F.format_number(exact_units(magnitude, 0), 0), F.lit(".00"))
    text = F.when(magnitude >= F.lit(float(2**70)), large).otherwise(text)
    signed = F.concat(F.when(negative, F.lit("-")).otherwise(F.lit("")), text)
    return (
        F.when(v.isNull() | F.isnan(v), F.lit("nan"))
        .when(v == F.lit(float("inf")), F.lit("inf"))
        .when(v == F.lit(float("-inf")), F.lit("-inf"))
        .when(magnitude >= F.lit(float(2**125)), F.format_number(v, 2))
        .otherwise(signed)
    )


def metric_label(name: Column) -> Column:
    """'max_drawdown_pct' -> 'Max Drawdown Pct', right-padded to 25 characters."""
    return F.rpad(F.initcap(F.translate(name, "_", " ")), 25, " ")
