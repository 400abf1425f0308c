"""Normalisation of a sentiment classifier's free-text answer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three labels a classifier answer can map to.
SENTIMENT_LABELS = ("Positive", "Negative", "Neutral")
NEUTRAL = "Neutral"
NEGATIVE = "Negative"

# Leading or trailing characters with the Unicode White_Space property
# (spaces, tabs, newlines, no-break and ideographic spaces, ...).  Spark's
# trim() only removes ASCII spaces.
_OUTER_WHITE_SPACE = r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+$"


def without_outer_white_space(text: Column | str) -> Column:
    """A text without leading and trailing white space of any kind."""
    return F.regexp_replace(text, _OUTER_WHITE_SPACE, "")


def capitalized_reply(reply: Column | str) -> Column:
    """Outer white space removed, first character upper case, the rest lower."""
    stripped = without_outer_white_space(reply)
    return F.concat(F.upper(F.substring(stripped, 1, 1)), F.lower(F.substring(stripped, 2, 1 << 30)))


def normalize_sentiment(reply: Column | str) -> Column:
    """One of Positive, Negative or Neutral; anything unrecognised (or NULL) is Neutral."""
    word = capitalized_reply(reply)
    return F.when(word.isin(*SENTIMENT_LABELS), word).otherwise(F.lit(NEUTRAL))
