"""SQL statements (DuckDB dialect) of what each query returns.

Each ``<query>.sql`` file reads the source tables as views named after them.
``{as_of}`` stands for the business date literal. The SQL is a second,
independent statement of each query's rules, used by the tests to check the
Spark jobs; it is not executed by the jobs.
"""

from __future__ import annotations

import datetime as dt
from importlib import resources

from campaignlake import AS_OF


def statement_sql(name: str, as_of: dt.date = AS_OF) -> str:
    """The SQL statement of query ``name`` with ``as_of`` filled in."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    return text.replace("{as_of}", f"DATE '{as_of.isoformat()}'")


def available() -> list[str]:
    """Names of queries that have an SQL statement."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
