"""Reference DuckDB SQL for the queries, written independently of the Spark code.

The tests compare each query with its SQL statement. A statement reads the snapshot's tables by
name, and may declare dependencies on other statements with a line '-- uses: first, second'.
"""

import re
from pathlib import Path

_SQL_FOLDER = Path(__file__).parent / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_statement_names() -> list[str]:
    return sorted(path.stem for path in _SQL_FOLDER.glob("*.sql"))


def load_statement(name: str) -> str:
    """Load a statement as a self-contained SELECT, with its dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def collect_ctes(cte_name: str) -> None:
        sql = (_SQL_FOLDER / f"{cte_name}.sql").read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                collect_ctes(dependency)
        ctes.setdefault(cte_name, sql)

    collect_ctes(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
