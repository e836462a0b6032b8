"""DuckDB reference SQL for the named queries, using naive self-joins, cross joins and unpartitioned windows.

The SQL files expect one view per table in the data folder. `$name` expands to the subquery in `shared/<name>.sql`.
They avoid calling `isnan` on stored columns because DuckDB may constant-fold it to false from Parquet statistics.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__name__)


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_DIR.iterdir()
        if file.name.endswith(".sql")
    )


def load_sql(name: str) -> str:
    """Load a query's SQL, recursively expanding its shared subqueries."""
    template = _SQL_DIR.joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\$([a-z0-9_]+)",
        lambda match: f"(\n{load_sql(f'shared/{match[1]}')})",
        template,
    )
