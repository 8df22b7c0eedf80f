"""Reference SQL definitions used to document and validate job output.

Each definition is a DuckDB `.sql` file stored next to its job's code. It references input tables
by name and declares any dependencies on other definitions in a line starting with `-- uses:`.
The jobs never execute these queries.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_definition_names() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(_SQL_FILES)


def build_sql_definition(name: str) -> str:
    """Build a self-contained query for `name`, with its dependencies inlined as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _SQL_FILES[cte_name].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_sql = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
