"""Reference SQL for the library's results, used to validate the Spark jobs against DuckDB.

Each package has one ``sql/NAME.sql`` file per result. A file can include another as ``{NAME}`` and
override its inputs: ``{gold_sales_summary bronze_orders=current_orders}``. A name with no matching file
is treated as a table name.
"""

import re
from collections.abc import Mapping
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{([a-z]\w*)((?:\s+\w+=\w+)*)\}")


@cache
def statement_files() -> dict[str, Path]:
    """Map each statement name to its SQL file."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def statement(name: str, overrides: Mapping[str, str] | None = None) -> str:
    """Render a self-contained DuckDB statement over an extract's tables, expanding all includes."""
    overrides = overrides or {}

    def expand_include(match: re.Match) -> str:
        if match[1] in overrides:
            return overrides[match[1]]
        pairs = (pair.split("=") for pair in match[2].split())
        return _resolve_include(
            match[1],
            {**overrides, **{old: _resolve_include(new, {}) for old, new in pairs}},
        )

    return _INCLUDE_PATTERN.sub(
        expand_include, statement_files()[name].read_text(encoding="utf-8")
    )


def _resolve_include(name: str, overrides: Mapping[str, str]) -> str:
    return f"(\n{statement(name, overrides)})" if name in statement_files() else name
