"""Reference SQL for the jobs, in the DuckDB dialect.

Each job with an exactly stated result has a file ``sql/<job>.sql`` holding
the final query; it is appended to ``sql/star_model.sql``, which rebuilds the
cleaned star schema from the raw exports as common table expressions. The SQL
is written independently of the DataFrame code and serves as its test: run
over the same raw tables (registered as views under their export names), it
must return the same rows.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
PRELUDE = "star_model"


def _read(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    lines = [line for line in text.splitlines() if not line.startswith("--")]
    return "\n".join(lines).strip()


def available() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != PRELUDE)


def reference_sql(name: str) -> str:
    """The complete reference query for job ``name``."""
    body = _read(name)
    joiner = "\n" if body.upper().startswith("SELECT") else ",\n"
    return f"WITH {_read(PRELUDE)}{joiner}{body}"
