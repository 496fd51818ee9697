"""Reference SQL (DuckDB dialect) stating what some queries return.

Each `<name>.sql` computes the same rows as the operator of that name, over
views named after the tables.  The test suite runs both and compares them.
DuckDB divides decimals in double precision, so where a report rounds a
percentage or a mean, the SQL rounds half away from zero in exact integer
units of 1e-8 instead.
"""

from importlib import resources


def sql_for(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
