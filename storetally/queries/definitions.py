"""Reference DuckDB SQL for the built-in queries, defining their expected results independently of the Spark code.

``sql/<query>.sql`` is a single statement over the input tables and the shared CTEs in ``sql/common``.
DuckDB divides decimals as doubles, so rates use integer arithmetic:
``(2 * a + b) // (2 * b)`` is a / b, rounded half up.
"""

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"


def load_sql_definitions(folder: Path = SQL_FOLDER) -> dict[str, str]:
    """Load a folder's SQL statements, keyed by query name, with their required CTEs prepended."""
    return {
        path.stem: prepend_common_ctes(path.read_text())
        for path in sorted(folder.glob("*.sql"))
    }


def prepend_common_ctes(statement: str) -> str:
    """Prepend the shared CTEs that a statement references, directly or transitively, in dependency order."""
    available_ctes = {
        path.stem: path.read_text() for path in (SQL_FOLDER / "common").glob("*.sql")
    }
    required_ctes: dict[str, str] = {}

    def resolve_dependencies(sql: str) -> None:
        for name in re.findall(r"(?:FROM|JOIN) (\w+)", sql):
            if name in available_ctes and name not in required_ctes:
                resolve_dependencies(available_ctes[name])
                required_ctes[name] = available_ctes[name]

    resolve_dependencies(statement)
    if not required_ctes:
        return statement
    cte_sql = ",\n".join(
        f"{name} AS (\n{body})" for name, body in required_ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM (\n{statement})"
