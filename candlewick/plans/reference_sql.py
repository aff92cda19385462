"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``.sql`` file beside this module is named for the query it describes and
runs over the tables registered as views under their own names.  Tests run
both sides and compare.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def all_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
