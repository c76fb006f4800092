"""DuckDB SQL reference implementations of the named queries.

Each package stores them in `sql/<name>.sql`. They express the Spark logic as directly as possible,
ignoring scalability, and so serve as both a specification and a test oracle. A first line of
`-- needs: a, b` declares other statements that the file reads as tables. `$name` inlines another
file's SQL so that it can be reused against different tables.
"""

from functools import cache
from pathlib import Path
from string import Template

_DEPENDENCY_PREFIX = "-- needs:"


def build_sql(name: str) -> str:
    """Build a self-contained query over the input tables, with its dependencies as CTEs."""
    ctes = [
        f"{cte_name} AS ({_expand_template(cte_name)})"
        for cte_name in dict.fromkeys(_resolve_dependencies(name))
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of `name` in dependency order, followed by `name`."""
    first_line = _load_sql_files()[name].partition("\n")[0]
    direct_deps = (
        first_line.removeprefix(_DEPENDENCY_PREFIX).split(",")
        if first_line.startswith(_DEPENDENCY_PREFIX)
        else []
    )
    return [
        *(
            dep
            for direct_dep in direct_deps
            for dep in _resolve_dependencies(direct_dep.strip())
        ),
        name,
    ]


def _expand_template(name: str) -> str:
    template = Template(_load_sql_files()[name])
    return template.substitute(
        {key: f"({_expand_template(key)})" for key in template.get_identifiers()}
    )


@cache
def _load_sql_files() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}
