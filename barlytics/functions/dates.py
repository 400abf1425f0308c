"""Bar dates from vendor date text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date text: YYYY-MM-DD, optionally a space or 'T' and HH:MM:SS,
# optionally followed by a zone offset +HH:MM or -HH:MM (ASCII digits only).
BAR_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}(?:[ T]\d{2}:\d{2}:\d{2}(?:[+-]\d{2}:\d{2})?)?\z"


def _field_at_most(text: Column, position: int, largest: str) -> Column:
    """A two-digit field (already known to be digits) compared as text, e.g. hour <= '23'."""
    return F.substring(text, position, 2) <= largest


def parse_bar_date(text: Column | str) -> Column:
    """The calendar date written at the start of a bar's date text, or NULL.

    The zone offset never shifts the day, so '2022-01-03 23:00:00-05:00' is
    2022-01-03.  Text of any other shape, and dates or times that do not
    exist (year 0000, month 13, February 30, hour 24), give NULL.

    One regular-expression match checks the shape, which fixes every
    field's position (lengths 10, 19 or 25); time and offset fields are then
    bounded by plain text comparison, and the date goes through Spark's
    strict date cast.  No number cast or exception happens per row.
    """
    text = F.col(text) if isinstance(text, str) else text
    size = F.length(text)
    time_ok = (size == 10) | (
        _field_at_most(text, 12, "23") & _field_at_most(text, 15, "59") & _field_at_most(text, 18, "59")
    )
    offset_ok = (size <= 19) | (_field_at_most(text, 21, "23") & _field_at_most(text, 24, "59"))
    valid = text.rlike(BAR_DATE_PATTERN) & time_ok & offset_ok & (F.substring(text, 1, 4) != "0000")
    return F.when(F.coalesce(valid, F.lit(False)), F.substring(text, 1, 10).try_cast("date"))
