"""Reference SQL (DuckDB dialect) for the reports whose result SQL states exactly.

Each query's SQL lives beside its plan (``courtside.plans.reference_sql``) as a
module constant named ``<REPORT>_SQL``; this module collects them by name.
"""

from __future__ import annotations

from courtside.plans import reference_sql


def oracle_queries() -> dict[str, str]:
    return {name[:-4].lower(): sql for name, sql in vars(reference_sql).items()
            if name.endswith("_SQL") and isinstance(sql, str)}
