"""Independent DuckDB reference queries that the tests compare with each job's output.

A job's query is stored in ``sql/<job>.sql`` next to its code and references the lender's tables by name.
A ``$name`` placeholder expands to the contents of ``plans/sql/parts/<name>.sql`` in parentheses.
"""

import re
from importlib.resources import files

_SQL_DIRS = [files(__package__) / package / "sql" for package in ("plans", "streaming")]
_FRAGMENTS_DIR = _SQL_DIRS[0] / "parts"


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have a reference query."""
    return sorted(
        path.name.removesuffix(".sql")
        for folder in _SQL_DIRS
        for path in folder.iterdir()
        if path.is_file()
    )


def load_job_sql(job: str) -> str:
    """Load a job's reference query with all fragments expanded."""
    (path,) = (
        folder / f"{job}.sql"
        for folder in _SQL_DIRS
        if (folder / f"{job}.sql").is_file()
    )
    return _expand_fragments(path.read_text("utf-8"))


def _expand_fragments(sql: str) -> str:
    return re.sub(
        r"\$([a-z_]+)",
        lambda match: f"({_expand_fragments((_FRAGMENTS_DIR / f'{match[1]}.sql').read_text('utf-8'))})",
        sql,
    )
