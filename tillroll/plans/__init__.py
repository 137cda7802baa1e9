"""Reports and jobs, each a plain function over DataFrames.

Next to the code, ``<name>.sql`` files state in plain SQL (DuckDB dialect)
what some of the jobs return; the test suite runs them over the same
tables and compares.
"""

from pathlib import Path


def job_sql(name: str) -> str:
    """The SQL statement describing job ``name``'s result."""
    return (Path(__file__).parent / f"{name}.sql").read_text()


def job_sql_names() -> list:
    return sorted(p.stem for p in Path(__file__).parent.glob("*.sql"))
