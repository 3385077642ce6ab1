"""DuckDB statements of what the queries return, for checking them with a second engine.

Each ``sql/<name>.sql`` file in the package holds one SELECT over the input tables. It may select
from other such files by their names, as if they were views.
"""

import re
from functools import cache
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def expected_sql(name: str) -> str:
    """The self-contained statement for a named result."""
    return prepend_ctes(f"SELECT * FROM {name}")


def prepend_ctes(select: str) -> str:
    """A SELECT preceded by the definitions of all the named results that it draws on."""
    definitions: dict[str, str] = {}

    def define_sources(text: str) -> None:
        for name in _TABLE_REFERENCE_PATTERN.findall(text):
            if name in _find_sql_files() and name not in definitions:
                body = _find_sql_files()[name].read_text(encoding="utf-8")
                define_sources(body)
                definitions[name] = f"{name} AS (\n{body})"

    define_sources(select)
    return (
        f"WITH {', '.join(definitions.values())}\nSELECT * FROM (\n{select}\n)"
        if definitions
        else select
    )


def has_expected_sql(name: str) -> bool:
    return name in _find_sql_files()


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}
