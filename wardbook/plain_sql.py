"""Reference implementations of the queries, in plain DuckDB SQL over the raw tables.

The statements live in `sql/` next to each query's code. They define the expected results without
regard for scale, and the tests validate the Spark code against them. No job runs them.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from pathlib import Path


class SqlCatalog:
    """SQL statements from the package and any extra directories, keyed by file stem.

    A statement may select from another statement by name.
    """

    def __init__(self, *extra_dirs: Path) -> None:
        self._texts = {
            file.stem: file.read_text(encoding="utf-8").strip()
            for directory in (Path(__file__).parent, *extra_dirs)
            for file in directory.rglob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def statement(self, name: str) -> str:
        """Build a self-contained statement that includes all of its dependencies as CTEs."""
        dependencies: dict[str, list[str]] = {}
        pending = [name]
        while pending:
            current = pending.pop()
            relations = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", self._texts[current])
            dependencies[current] = sorted(set(relations) & self._texts.keys())
            pending += [
                relation
                for relation in dependencies[current]
                if relation not in dependencies
            ]
        cte_names = TopologicalSorter(dependencies).static_order()
        ctes = ",\n".join(
            f"{cte_name} AS (\n{self._texts[cte_name]}\n)" for cte_name in cte_names
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"
