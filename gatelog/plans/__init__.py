"""Named jobs over a folder of tables.

``reports`` holds the read-only questions, ``jobs`` the jobs that write new
snapshots, stores and quarantine folders. Each reads its tables from a
folder holding ``<table>.parquet`` files.
"""

from importlib import resources


def reference_sql(name: str) -> str:
    """DuckDB SQL stating what query ``name`` returns, for testing.

    The SQL reads views named after the tables (``accounts``,
    ``login_logs``, ...). It states the result, not how Spark computes it.
    """
    return resources.files(__name__).joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of the queries that have reference SQL."""
    folder = resources.files(__name__).joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
