"""DuckDB statements of what some jobs return, used by the tests as independent checks.

Each ``.sql`` file in ``clinicflow/sql`` is named for the job it states (``_silver.sql``
is a shared building block). Files may use
``{silver}`` and ``{completed}``, replaced by the silver appointments query, and ``{changed}``,
the same with the change feed applied, so each
statement reads only the raw tables, registered as views under their own names.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def oracle_queries() -> dict[str, str]:
    if not SQL_DIR.exists():
        return {}
    silver = _read("_silver")
    completed = f"(SELECT * FROM ({silver}) WHERE status = 'completed')"
    out = {}
    for path in sorted(SQL_DIR.glob("*.sql")):
        if path.stem.startswith("_"):
            continue
        text = path.read_text()
        text = text.replace("{changed}", f"({_read('appointment_change_merge')})")
        out[path.stem] = text.replace("{silver}", f"({silver})").replace("{completed}", completed)
    return out
