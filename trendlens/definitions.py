"""Reference DuckDB SQL definitions of the queries, used to test the Spark plans.

Each is stored in the ``sql`` folder of its query's package and favours readability over performance.
A statement may use the relations ``snapshots``, ``deliveries`` and ``categories``, and may reference
another statement as ``$name``.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_RELATIONS = ("snapshots", "deliveries", "categories")


def has_definition(name: str) -> bool:
    """Return whether the query ``name`` has a reference SQL definition."""
    return name in _SQL_FILES


def load_definition(name: str) -> str:
    """Return the expanded SQL for ``name``, ready to run on views named after the tables."""
    return build_standalone_sql(f"SELECT * FROM ${name}")


def build_standalone_sql(statement: str) -> str:
    """Define the base relations as CTEs and inline all ``$name`` references."""
    ctes = ", ".join(f"{name} AS ${name}" for name in _RELATIONS)
    return _expand_references(f"WITH {ctes} SELECT * FROM (\n{statement}\n)")


def _expand_references(statement: str) -> str:
    return re.sub(
        r"\$([a-z_]+)",
        lambda match: f"(\n{_expand_references(_SQL_FILES[match[1]].read_text(encoding='utf-8'))})",
        statement,
    )
