"""Reference implementations of the jobs in DuckDB SQL.

These queries prioritize clarity over performance, and the tests compare job output against their results.
They read views named after the input tables and build on the definitions in ``shared_definitions.sql``.
"""

from importlib.resources import files

_SHARED_DEFINITIONS_NAME = "shared_definitions"


def names() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    stems = (
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )
    return sorted(stem for stem in stems if stem != _SHARED_DEFINITIONS_NAME)


def build_query(job_name: str) -> str:
    """Build a self-contained reference query for the given job."""
    return with_shared_definitions(f"SELECT * FROM {_build_subquery(job_name)}")


def with_shared_definitions(query: str) -> str:
    """Prepend the shared definitions to a SELECT statement."""
    return _read_sql_file(_SHARED_DEFINITIONS_NAME) + query


def _build_subquery(job_name: str) -> str:
    """Wrap a job's SQL in parentheses, recursively expanding ``{other_job}`` placeholders into subqueries."""
    query = _read_sql_file(job_name)
    for other_job in names():
        if f"{{{other_job}}}" in query:
            query = query.replace(f"{{{other_job}}}", _build_subquery(other_job))
    return f"(\n{query})"


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
