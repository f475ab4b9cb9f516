"""DuckDB statements that state independently what some queries return.

Each ``NAME.sql`` file reads the input tables registered as views under their
own names and returns the rows the query of the same name must return. The
test suite runs both and compares them.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The DuckDB statement stored as ``{name}.sql``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def names() -> list[str]:
    """Names of all stored statements."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
