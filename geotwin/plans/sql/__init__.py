"""Reference SQL for the jobs, one file per result, to check them against.

Each file is plain SQL over views named after the tables (``account_weeks``,
``lead_events`` ...), written in the literal ordered-pair form rather than
with the shortcuts the Spark jobs take.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load(name: str) -> str:
    """The SQL text of ``<name>.sql``."""
    return (_HERE / f"{name}.sql").read_text()


def names() -> list[str]:
    """Every result that has reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
