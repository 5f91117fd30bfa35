"""Named jobs over a folder of tables.

Each public function takes (spark, base) where ``base`` is the folder holding
scan_train, scan_test, trip_scores and department_codes, and returns the
job's result as a DataFrame.  Where a job's result can be stated in SQL, the
statement sits beside the code as ``<name>.sql`` and is used by the tests.
"""

from __future__ import annotations

from importlib import resources


def sql_text(name: str) -> str:
    """The SQL statement of a job, for cross-checking against another engine."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
