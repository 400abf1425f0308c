"""A word-list model of a headline's tone, for use where no language model is at hand."""

from __future__ import annotations

import pandas as pd

# Words that mark good and bad business news in English headlines.
GOOD_WORDS = ["approval", "beats", "buyback", "gains", "growth", "outperforms", "profit", "rally", "rallies", "record",
              "rises", "soars", "strong", "surges", "upgraded", "wins"]
BAD_WORDS = ["bankruptcy", "cuts", "downgraded", "falls", "fears", "fraud", "lawsuit", "loses", "loss", "plunges", "probe",
             "recall", "recession", "shutdown", "slide", "slumps", "tumble", "warns", "weak", "weakens"]


def headline_tone(texts: pd.Series) -> pd.Series:
    """Positive or Negative where words of one list outnumber those of the other, else Neutral."""
    lower = texts.str.lower()
    tone = lower.str.count(rf"\b(?:{'|'.join(GOOD_WORDS)})\b") - lower.str.count(rf"\b(?:{'|'.join(BAD_WORDS)})\b")
    return tone.map(lambda t: "Positive" if t > 0 else "Negative" if t < 0 else "Neutral")
