"""Independent DuckDB reference implementations of the queries.

Each ``.sql`` file contains one SELECT and is named after its result. It can reference the input
tables and any other SQL file by name.
"""

import re
from pathlib import Path


class SqlQueryCatalog:
    """Catalog of the SQL files in this package and any additional folders."""

    def __init__(self, *extra_folders: Path):
        folders = (Path(__file__).parent, *extra_folders)
        self._selects = {
            path.stem: path.read_text(encoding="utf-8")
            for folder in folders
            for path in sorted(folder.rglob("*.sql"))
        }

    def __contains__(self, name: str) -> bool:
        return name in self._selects

    def statement(self, name: str) -> str:
        """Build a self-contained statement that includes the query's dependencies as CTEs."""
        ctes = [
            f"{cte_name} AS (\n{self._selects[cte_name]})"
            for cte_name in self._steps(name)
        ]
        return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"

    def _steps(self, name: str) -> list[str]:
        table_refs = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", self._selects[name])
        dependencies = [
            dep for ref in table_refs if ref in self for dep in self._steps(ref)
        ]
        return list(dict.fromkeys([*dependencies, name]))
