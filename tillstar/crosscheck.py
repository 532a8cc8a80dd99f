"""Reference SQL for validating query results on a second engine (DuckDB).

Each query's SQL is stored in its package as ``sql/<query name>.sql``. It reads the input tables by
name and may use the CTEs in ``operators/sql/warehouse_tables.sql``. The statements
favour readability over performance and share no logic with the Spark code.
"""

import sys
from collections.abc import Callable
from importlib import resources


def get_crosscheck_sql(query: Callable[..., object]) -> str | None:
    """Return the self-contained reference SQL for a query function, or None if it has no SQL equivalent."""
    package = sys.modules[query.__module__].__package__
    if (
        not package
        or not (
            sql_file := resources.files(package) / "sql" / f"{query.__name__}.sql"
        ).is_file()
    ):
        return None
    cte_file = resources.files("tillstar.operators") / "sql" / "warehouse_tables.sql"
    return f"{cte_file.read_text(encoding='utf-8')}SELECT * FROM (\n{sql_file.read_text(encoding='utf-8')})"
