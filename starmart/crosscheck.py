"""DuckDB reference queries used in tests to cross-check job results.

Each query is named after its job and stored in the ``sql`` directory of the job's package. Queries
require the definitions from :func:`load_shared_sql` and the input tables registered by name.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).parent
_SHARED_SQL_FILES = (
    _PACKAGE / "warehouse" / "sql" / "readers.sql",
    _PACKAGE / "warehouse" / "sql" / "cleansed_tables.sql",
    _PACKAGE / "plans" / "sql" / "extract_lines.sql",
)


def load_shared_sql() -> str:
    """Load the SQL macros and views shared by the reference queries."""
    return "\n".join(path.read_text(encoding="utf-8") for path in _SHARED_SQL_FILES)


def load_job_queries() -> dict[str, str]:
    """Load all available reference queries, keyed by job name."""
    paths = sorted(set(_PACKAGE.glob("*/sql/*.sql")) - set(_SHARED_SQL_FILES))
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}
