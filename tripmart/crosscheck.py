"""DuckDB reference SQL for validating query results. It shares no code with the Spark jobs.

Each statement lives in the ``sql`` folder of its query's package and reads input tables by name.
A first line of ``-- uses: a, b`` declares other statements to include as CTEs. ``${a}`` inlines the
full statement ``a``, which then sees any input table shadowed by the enclosing query.
"""

from pathlib import Path
from string import Template

_USES_DIRECTIVE = "-- uses:"


def crosscheck_sql(*more_folders: Path) -> dict[str, str]:
    """Return all reference SQL statements, keyed by name, with their dependencies resolved."""
    folders = (Path(__file__).parent, *more_folders)
    paths = sorted(path for folder in folders for path in folder.rglob("*.sql"))
    sql_by_name = {path.stem: path.read_text(encoding="utf-8") for path in paths}

    def resolve_dependencies(name: str) -> list[str]:
        header = sql_by_name[name].partition("\n")[0]
        direct_deps = (
            header.removeprefix(_USES_DIRECTIVE).split(",")
            if header.startswith(_USES_DIRECTIVE)
            else []
        )
        return [
            *(
                cte_name
                for dep in direct_deps
                for cte_name in resolve_dependencies(dep.strip())
            ),
            name,
        ]

    def build_statement(name: str) -> str:
        ctes = (
            f"{cte_name} AS (\n{sql_by_name[cte_name]})"
            for cte_name in dict.fromkeys(resolve_dependencies(name))
        )
        return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"

    statements = {name: build_statement(name) for name in sql_by_name}
    return {
        name: Template(sql).safe_substitute(statements)
        for name, sql in statements.items()
    }
