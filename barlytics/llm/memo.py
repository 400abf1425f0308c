"""Results remembered in a Python worker for texts that recur, such as words."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

ENTRIES = 500_000  # texts in each of the two generations, unless told otherwise
LONGEST = 40  # longer texts are computed anew each time


class Memo(dict):
    """``memo[text]`` is ``compute(text)``; recent short texts are not computed again."""

    def __init__(self, compute: Callable[[str], Any], entries: int = ENTRIES):
        super().__init__()
        self.compute = compute
        self.entries = entries
        self.earlier: dict[str, Any] = {}

    def __missing__(self, text: str) -> Any:
        result = self.earlier[text] if text in self.earlier else self.compute(text)
        if len(text) <= LONGEST:
            if len(self) >= self.entries:
                self.earlier = dict(self)
                self.clear()
            self[text] = result
        return result
