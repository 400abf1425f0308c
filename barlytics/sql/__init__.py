"""Expected-result SQL (DuckDB dialect) stating what some jobs return.

Each ``.sql`` file is named after the job it describes and reads the tables
as views named after them.  A line ``@name`` stands for the subqueries in
``parts/name.sql``, which several jobs share.  Tests run these statements and
compare.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent


def _with_parts(path: Path) -> str:
    text = path.read_text(encoding="utf-8")
    return re.sub(r"^@(\w+)", lambda part: _with_parts(_HERE / "parts" / f"{part[1]}.sql").rstrip(), text, flags=re.MULTILINE)


def statements() -> dict[str, str]:
    """Job name -> SQL text, for every statement in this folder."""
    return {path.stem: _with_parts(path) for path in sorted(_HERE.glob("*.sql"))}
