"""Reference SQL for the named queries, one ``.sql`` file per query in ``sql/``.

Each file is DuckDB SQL over the tables registered as views under their own
names (``passengers``, ``unlabelled_passengers``, ``outcomes``,
``submissions``). The statements restate what a query returns in plain SQL and
serve as an independent check of the Spark plans; queries whose result SQL
cannot state exactly (fitted models, sketches, streams) have no file.
"""

from __future__ import annotations

from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    return (SQL_FOLDER / f"{name}.sql").read_text()


def reference_queries() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_FOLDER.glob("*.sql"))}
