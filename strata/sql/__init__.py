"""What the jobs return, stated a second time in plain SQL for DuckDB, to test them against.

A job's ``.sql`` file lies beside its module and reads the input datasets as views under their own names.
It may also name the definitions in this folder, such as ``newest_orders``. The SQL is written for
clarity, not speed: it forms the pairs and sorts the tables that the jobs take care to avoid.
"""

from __future__ import annotations

import re
from importlib.resources import files


def load_sql(path: str) -> str:
    """The statement at a path such as ``reports/top_products``, with the shared definitions it needs."""
    return with_definitions(files("strata").joinpath(f"{path}.sql").read_text())


def with_definitions(statement: str) -> str:
    """A statement with the shared definitions that it needs put in front."""
    definitions: dict[str, str] = {}
    _collect_definitions(statement, definitions)
    if not definitions:
        return statement
    named = ",\n".join(f"{name} AS (\n{text})" for name, text in definitions.items())
    return f"WITH {named}\nSELECT * FROM (\n{statement})"


def _collect_definitions(statement: str, found: dict[str, str]) -> None:
    """Add the definitions that ``statement`` reads from, each after those that it reads from itself."""
    for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statement):
        source = files(__name__).joinpath(f"{name}.sql")
        if name not in found and source.is_file():
            _collect_definitions(source.read_text(), found)
            found[name] = source.read_text()
