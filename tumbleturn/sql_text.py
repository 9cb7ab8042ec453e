"""Reference SQL definitions, stored alongside the queries in each package's ``sql`` folder.

They specify each query's result in DuckDB SQL, without regard to scale, and the tests check the
Spark code against them. A definition may reference another by name, like a view.
"""

import re
from collections.abc import Mapping
from pathlib import Path

_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def load_sql_definitions(root: Path = Path(__file__).parent) -> dict[str, str]:
    """Load every SQL definition in the packages under ``root``, keyed by file stem."""
    return {
        path.stem: path.read_text(encoding="utf-8") for path in root.glob("*/sql/*.sql")
    }


def build_standalone_sql(name: str, definitions: Mapping[str, str]) -> str:
    """Build one statement over the base tables, with a definition and its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        for dependency in _RELATION_PATTERN.findall(definitions[cte_name]):
            if dependency in definitions and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = f"{cte_name} AS (\n{definitions[cte_name]})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
