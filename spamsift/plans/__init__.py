"""End-to-end jobs over a data folder of Parquet tables.

Each public function takes ``(spark, data_dir)`` plus keyword parameters and
returns a DataFrame; side outputs (tables, documents, logs, checkpoints) go
to a fresh folder under the session's ``spark.checkpoint.dir`` unless an
output folder is given.
"""

from importlib import resources


def reference_sql(name: str) -> str:
    """The DuckDB reference SQL that states what query ``name`` returns.

    The SQL reads the tables as views under their own names; tests run it
    over the same Parquet folder and compare its rows with the Spark job's.
    """
    return resources.files(__name__).joinpath("sql", f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).joinpath("sql").iterdir()
                  if p.name.endswith(".sql"))
