"""Reference SQL implementations of the queries, in DuckDB's dialect.

They share no code with the Spark jobs, so comparing results validates both. Each query's SQL is stored next to its code
as ``sql/<query>.sql``. A first line of ``-- uses: a, b`` declares other statements that it reads as tables.
"""

from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def find_statement_files() -> dict[str, Path]:
    """Map each SQL statement name in the package to its file path."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def statement(name: str) -> str:
    """Load the named statement as a self-contained query over the input tables."""
    return expand_dependencies(find_statement_files()[name].read_text())


def expand_dependencies(sql: str) -> str:
    """Prepend a statement's direct and transitive dependencies as common table expressions."""
    files, dependencies = find_statement_files(), {}

    def collect_dependencies(source: str) -> None:
        header = source.partition("\n")[0]
        for name in (
            header.removeprefix(_USES_DIRECTIVE).replace(",", " ").split()
            if header.startswith(_USES_DIRECTIVE)
            else ()
        ):
            if name not in dependencies:
                body = files[name].read_text()
                collect_dependencies(body)
                dependencies[name] = body

    collect_dependencies(sql)
    ctes = ",\n".join(f"{name} AS (\n{body})" for name, body in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if dependencies else sql
