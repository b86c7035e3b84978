"""Expected SQL of the jobs, one ``sql/<job>.sql`` file each, for DuckDB over the input tables.

Each file states what its job returns in plain SQL, with the input tables as
views named after them.  Tests run both and compare the rows.  Jobs whose
result depends on the run time (new batch ids) have no file.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the jobs that have expected SQL."""
    folder = resources.files("varejo.jobs") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def expected_sql(name: str) -> str:
    """The expected SQL text of one job."""
    return (resources.files("varejo.jobs") / "sql" / f"{name}.sql").read_text(encoding="utf-8")
