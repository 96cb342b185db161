"""Reference SQL (DuckDB dialect) for the jobs whose result plain SQL can state.

Each ``NAME.sql`` file computes what the job of the same name returns, over
the landed tables registered as views under their own names. The test suite
runs both and compares the results; the SQL is never used by the jobs.
"""

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
