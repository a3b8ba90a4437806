"""Reference implementations of the jobs in plain DuckDB SQL.

Each job's `.sql` file sits next to its code and is written for clarity, not for scale. The tests run both
on the same tables and compare the results. A `{{job}}` placeholder expands to another job's full statement,
whose input table names resolve in the scope where it is inserted.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_sql_statements() -> dict[str, str]:
    """Return the expanded SQL for each job with a `.sql` file. It reads views named after the input tables."""
    feed_terms_sql = (_PACKAGE_DIR / "sources" / "feed_terms.sql").read_text(
        encoding="utf-8"
    )
    sql_paths = {
        path.stem: path
        for path in sorted(
            [*_PACKAGE_DIR.glob("plans/*/*.sql"), *_PACKAGE_DIR.glob("streaming/*.sql")]
        )
    }

    def render_sql(job_name: str) -> str:
        job_sql = re.sub(
            r"\{\{(\w+)}}",
            lambda match: render_sql(match[1]),
            sql_paths[job_name].read_text(encoding="utf-8"),
        )
        return f"{feed_terms_sql}SELECT * FROM (\n{job_sql})"

    return {job_name: render_sql(job_name) for job_name in sql_paths}
