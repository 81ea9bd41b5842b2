"""Registry of jobs that read a data directory. ``JOBS`` need only input tables; ``EXPORT_JOBS`` need other files."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.demand import queries as demand
from tallyworks.plans.marketplace import queries as marketplace
from tallyworks.plans.marketplace.deliveries import report_from_deliveries
from tallyworks.plans.marketplace.extract import read_worksheets
from tallyworks.plans.marketplace.restatement import compare_versions, restate_report
from tallyworks.plans.scoring import queries as scoring
from tallyworks.plans.scoring.study import run_score_study
from tallyworks.streaming import queries as streaming

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (marketplace, demand, scoring, streaming)
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
# These jobs update a table incrementally and return that table, so the result needs no separate copy.
INCREMENTAL_JOBS = {
    "finance_daily_merge",
    "weekly_revenue_backfill",
    "marketplace_report_publish",
    "wb_catalog",
    *(name for name, job in JOBS.items() if job.__module__ == streaming.__name__),
}


def score_study(
    spark: SparkSession, data_dir: str, output_dir: str, line_breaks: bool | None = None
) -> DataFrame:
    """Run the full credit-score study on a directory containing applications.csv and outcomes.csv."""
    return run_score_study(
        spark,
        f"{data_dir}/applications.csv",
        f"{data_dir}/outcomes.csv",
        output_dir,
        line_breaks,
    )


EXPORT_JOBS: dict[str, Callable[..., DataFrame]] = {
    "marketplace_report_run": report_from_deliveries,
    "report_restatement": restate_report,
    "compare_versions": compare_versions,
    "score_study": score_study,
    "read_worksheets": read_worksheets,
}
