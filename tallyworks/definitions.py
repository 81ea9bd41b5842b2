"""Reference SQL definitions of the queries, in the DuckDB dialect.

Each definition is in the ``sql`` directory next to its query and is written for clarity, not speed. Tests
compare the Spark jobs against them. ``{{name}}`` expands to another definition as a subquery, and
``{{name past}}`` expands to that definition for the comparison period.
"""

import re
from pathlib import Path

from tallyworks.period import Period
from tallyworks.plans.marketplace.settings import COMPARISON_PERIOD, REPORT_PERIOD


def find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("sql/*.sql")}


def render_sql(template: str, period: Period = REPORT_PERIOD) -> str:
    """Expand the subquery, ``$first_day`` and ``$last_day`` placeholders in a SQL template."""
    sql = template.replace("$first_day", f"DATE '{period.start}'").replace(
        "$last_day", f"DATE '{period.end}'"
    )
    return re.sub(
        r"\{\{(\w+)( past)?\}\}",
        lambda match: f"(\n{sql_definition(match[1], COMPARISON_PERIOD if match[2] else period)})",
        sql,
    )


def sql_definition(name: str, period: Period = REPORT_PERIOD) -> str:
    """Return the rendered SQL for a query. The SQL reads from views named after the input tables."""
    return render_sql(find_sql_files()[name].read_text(encoding="utf-8"), period)
