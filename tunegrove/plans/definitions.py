"""Reference DuckDB SQL queries over the input tables, for the jobs that return exact results.

Each query is named after its job and stored in the ``sql`` folder next to it. The queries favour
readability over performance, and no job runs them: the tests compare job output with their results.
"""

from importlib.resources import files

_PACKAGES = ("tunegrove.plans.music", "tunegrove.plans.cover", "tunegrove.streaming")
_SHARED_VIEWS = ("listening_views", "scoring_views", "cover_views")


def with_views(query: str) -> str:
    """Wrap ``query`` in a complete statement that defines the shared views as CTEs."""
    sql_dir = files("tunegrove.plans") / "sql"
    views = ",\n".join(
        (sql_dir / f"{name}.sql").read_text("utf-8") for name in _SHARED_VIEWS
    )
    return f"WITH\n{views}SELECT * FROM (\n{query}\n)"


def sql_definitions() -> dict[str, str]:
    """Return the complete reference SQL statement for each job that has one, keyed by job name."""
    return {
        file.name.removesuffix(".sql"): with_views(file.read_text("utf-8"))
        for package in _PACKAGES
        for file in sorted(
            (files(package) / "sql").iterdir(), key=lambda file: file.name
        )
    }
