"""Reference SQL for the reports whose result SQL can state exactly.

Each ``NAME.sql`` file computes what the job of the same name returns, written independently in
portable SQL over the tables registered as views under their own names. The test suite runs it
in DuckDB and compares the rows with the Spark job's.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
