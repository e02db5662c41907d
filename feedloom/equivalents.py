"""Reference SQL equivalents of the built-in queries.

Each package stores them in its ``sql`` directory, named after the query. They run on DuckDB against
views named after the tables, share no code with the Spark jobs, and serve as test oracles.
"""

from pathlib import Path

from feedloom.catalog import PACKAGES


def get_equivalent_sql() -> dict[str, str]:
    """Return all available reference SQL, keyed by query name."""
    sql_files = sorted(
        path
        for package in PACKAGES
        for path in Path(__file__).parent.glob(f"{package}/sql/*.sql")
    )
    return {path.stem: path.read_text(encoding="utf-8") for path in sql_files}
