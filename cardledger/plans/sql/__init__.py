"""DuckDB statements of what some reports return, used to test the Spark jobs.

Each `<job>.sql` file is one SELECT over `loaded_lines` (or `staged_lines`),
which `staged_lines.sql` defines from the landing table `fatura_linhas` with
the same cleaning rules, written independently in SQL.  Rounded ratios use
integer arithmetic on cents so the oracle is exact, as the Spark jobs are.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "staged_lines")


def statement(name: str) -> str:
    """The full DuckDB statement for job `name`: the cleaning CTEs, then its SELECT."""
    ctes = (_HERE / "staged_lines.sql").read_text(encoding="utf-8").strip()
    body = (_HERE / f"{name}.sql").read_text(encoding="utf-8").strip().rstrip(";")
    if body.upper().startswith("WITH "):
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"
