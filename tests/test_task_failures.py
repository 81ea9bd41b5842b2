"""Tests that results are unchanged when Spark retries failed tasks."""

from tallyworks.definitions import sql_definition
from tallyworks.plans.marketplace import history, wb_finance
from tallyworks.plans.marketplace.settings import REPORT_PERIOD
from tallyworks.sources.tables import read_table
from tests.support import assert_same_rows, run_sql, inject_task_failures


def test_task_retries_do_not_change_ranking_or_merge_results(
    spark, awkward_dir, tmp_path
):
    finance = inject_task_failures(read_table(spark, awkward_dir, "wb_finance"))
    results = {
        "wb_sku_shares": wb_finance.rank_skus_by_revenue(finance, REPORT_PERIOD),
        "finance_daily_merge": history.merge_daily_finance(finance, str(tmp_path)),
    }
    for job_name, df in results.items():
        assert_same_rows(df, run_sql(sql_definition(job_name), awkward_dir))
