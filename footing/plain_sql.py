"""Reference SQL for each query, written for DuckDB and not optimised for scale.

Each statement is stored next to its query's module as ``<query>.sql``. Tests compare their results.
"""

from collections.abc import Callable
from importlib.resources import files


def get_plain_sql(query: Callable) -> str | None:
    """Return the SQL for ``query``, or None for estimates and models, which have no exact result."""
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    sql_file = files(package) / f"{query.__name__}.sql"
    return with_decoded_feed_ctes(sql_file.read_text()) if sql_file.is_file() else None


def with_decoded_feed_ctes(statement: str) -> str:
    """Prepend the common table expressions in ``decoded_feeds.sql`` to ``statement``."""
    ctes = (files("footing.operators") / "decoded_feeds.sql").read_text()
    return f"{ctes}SELECT * FROM (\n{statement}\n)"
