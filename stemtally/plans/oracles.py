"""SQL statements of query results, one ``.sql`` file per query in ``sql/``.

Each file states, in DuckDB SQL over views named after the tables, the rows a
job must return; the tests compare the Spark jobs with them. Files whose name
starts with ``_`` are shared fragments (common table expressions), pulled into
a statement by ``{{name}}``.
"""

from __future__ import annotations

import os
import re

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")
INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def _read(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()


def resolve(text: str, depth: int = 0) -> str:
    if depth > 8:
        raise ValueError("fragments include each other too deeply")
    return INCLUDE.sub(lambda m: resolve(_read(m.group(1)).strip(), depth + 1), text)


def oracle_sql(name: str) -> str:
    return resolve(_read(name))


def oracle_queries() -> dict[str, str]:
    out = {}
    for file in sorted(os.listdir(SQL_DIR)):
        if file.endswith(".sql") and not file.startswith("_"):
            out[file[:-4]] = oracle_sql(file[:-4])
    return out
