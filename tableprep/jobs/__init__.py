"""Built-in jobs for a film industry dataset.

Each job is a function of ``(spark, data_dir)`` that returns a DataFrame. A job that writes results
also takes ``output``, which defaults to a new folder under the session's shared folder. Pass the
same ``output`` again to overwrite or resume an earlier run.

The columns that a preparation drops or adds depend on the data. Persisted tables contain only the
columns that exist, while a job returns a fixed schema with nulls for absent columns.
"""

from importlib.resources import files


def expected_sql(job_name: str) -> str:
    """Return the independent DuckDB reference query that tests compare a job's result against."""
    return (files(__name__) / "sql" / f"{job_name}.sql").read_text(encoding="utf-8")


def jobs_with_sql() -> list[str]:
    """List the names of jobs that have a reference query for :func:`expected_sql`."""
    return sorted(
        entry.name.removesuffix(".sql") for entry in (files(__name__) / "sql").iterdir()
    )
