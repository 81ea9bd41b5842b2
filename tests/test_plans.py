"""Test the physical plan properties that determine whether a job scales to large tables."""

import re

import pytest

from tallyworks.jobs import JOBS
from tallyworks.plans.marketplace.advertising import (
    daily_campaign_stats,
    campaign_owners,
)
from tallyworks.plans.marketplace.settings import REPORT_PERIOD
from tallyworks.plans.scoring.loans import DEFAULTED, LoanBook
from tests.support import get_executed_plan, collect_sorted


@pytest.fixture(scope="module")
def plan_of(spark, sample_dir):
    """Return a function that gets a job's executed plan, with auto-broadcast disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return lambda name: get_executed_plan(JOBS[name](session, sample_dir))


def find_file_scans(plan: str, table: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}.parquet" in line
    ]


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("wb_stock_daily", "wb_stock"),
        ("wb_allocated_costs", "wb_stock"),
        ("wb_period_pnl", "wb_stock"),
        ("rule_screening", "applications"),
        ("rule_target_correlation", "applications"),
        ("score_correlations", "outcomes"),
        ("sku_baseline_backtest", "daily_sales"),
        ("wb_stockout_losses", "wb_stock"),
        ("score_cutoff_policies", "outcomes"),
    ],
)
def test_large_table_is_scanned_once_without_python_udfs_or_nested_loop_joins(
    plan_of, name, table
):
    plan = plan_of(name)
    assert len(find_file_scans(plan, table)) == 1
    assert not re.search("Python|CartesianProduct|NestedLoop", plan)


@pytest.mark.parametrize(
    ("name", "table", "day", "unused"),
    [
        ("wb_stock_levels", "wb_stock", "created_at", "barcode"),
        ("oz_stock_levels", "oz_stock", "created_at", "organization_id"),
        ("oz_ledger_charges", "oz_ledger", "accrual_date", "quantity"),
        ("wb_ad_spend", "wb_ad_stats", "stat_date", "view_count"),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    plan_of, name, table, day, unused
):
    [scan] = find_file_scans(plan_of(name), table)
    assert f"GreaterThanOrEqual({day}," in scan
    assert unused not in scan


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [("forecast_baselines", 1), ("stock_balance", 1), ("wb_stock_calendar", 2)],
)
def test_per_product_steps_reuse_partitioning(plan_of, name, shuffles):
    assert plan_of(name).count("Exchange hashpartitioning") == shuffles


@pytest.mark.parametrize(
    "name",
    [
        "forecast_ets_intervals",
        "forecast_auto_ets",
        "arima_diagnostics",
        "arima_order_selection",
    ],
)
def test_model_is_fitted_once_after_series_aggregation(plan_of, name):
    plan = plan_of(name)
    assert plan.count("ArrowEvalPython") == 1
    assert len(re.findall("Exchange (hashpartitioning|shufflepartitionid)", plan)) == 2


def test_selected_arima_forecast_reads_saved_fits_without_refitting(plan_of):
    plan = plan_of("forecast_selected_arima")
    assert (
        "chosen_arima_fits" in plan
        and "Python" not in plan
        and not find_file_scans(plan, "daily_sales")
    )
    assert plan.count("Exchange hashpartitioning") == 2


def test_arima_order_search_checkpoints_series_once_and_only_parameters_per_pass(
    plan_of, spark, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    checkpointed_dfs = []
    original_checkpoint = dataframe_cls.checkpoint

    def spy_checkpoint(df):
        checkpointed_dfs.append(original_checkpoint(df))
        return checkpointed_dfs[-1]

    monkeypatch.setattr(dataframe_cls, "checkpoint", spy_checkpoint)
    assert "min_by(" in plan_of("arima_order_selection")
    series_df, *pass_dfs = checkpointed_dfs
    assert len(pass_dfs) == 5
    for total_order, fits_df in enumerate(pass_dfs, 1):
        orders = [
            (p, total_order - p) for p in range(4) if 0 <= total_order - p < 4
        ] + [(0, 0)] * (total_order == 1)
        assert collect_sorted(fits_df, "p", "q") == sorted(orders * series_df.count())
        assert fits_df.toArrow().nbytes < 300 * fits_df.count()


def test_two_period_report_parses_each_catalog_and_selects_snapshots_once(
    spark, sample_dir, monkeypatch
):
    dataframe_cls, plans = type(spark.range(0)), []
    original_checkpoint = dataframe_cls.checkpoint

    def spy_checkpoint(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", spy_checkpoint)
    JOBS["two_period_report"](spark, sample_dir)
    for pattern in (r"kind#\d+ = cards", r"kind#\d+ = offers", r"Window \[max\(minute"):
        assert len(re.findall(pattern, "".join(plans))) == 1


def test_rule_arrays_are_never_broadcast(spark, sample_dir):
    defaulted_df = (
        LoanBook.read(spark, sample_dir)
        .rows.where(f"{DEFAULTED} = 1")
        .select("rule_values", "ltv_60")
    )
    assert "Broadcast" not in get_executed_plan(defaulted_df)


def test_skewed_campaign_triggers_aqe_skew_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    stats_df = session.range(60_000).selectExpr(
        "if(id % 3 = 0, 0, id) as external_id",
        "date '2025-02-01' as stat_date",
        "id as sku",
        *(f"1 as {name}" for name in ("stat_sum", "click_count", "view_count")),
    )
    owners_df = campaign_owners(
        session.range(60_000).selectExpr("id as external_id", "12 as organization_id")
    )
    assert "skew=true" in get_executed_plan(
        daily_campaign_stats(stats_df, owners_df, REPORT_PERIOD.start)
    )
