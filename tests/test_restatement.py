"""Test restating a period after late-arriving data, and the resulting diff of measures."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, raise_error, when

from tallyworks import cli
from tallyworks.operators.comparison import diff_measures
from tallyworks.plans.marketplace import restatement
from tallyworks.plans.marketplace.publish import report_table
from tallyworks.plans.marketplace.report import Report
from tallyworks.plans.marketplace.restatement import compare_versions, restate_report
from tallyworks.sources.schemas import SCHEMAS
from tests.support import frame, collect_sorted, write_tables

ORG = "Организация 1"
DAY = date(2025, 5, 12)
LATE_CHANGES = [
    ("OZ", "coat-red", None, "sales_spp", "changed", 70, 100),
    ("WB", None, 1, "sales_spp", "changed", 100, 150),
    ("WB", None, 3, "sales_spp", "removed", 9, None),
    ("WB", None, 4, "sales_spp", "added", None, 40),
]


def write_shop_tables(
    data_dir, wb_sales: list[tuple[int, int]], oz_sales: list[int]
) -> str:
    accrual = {
        "article": "coat-red-42",
        "org": ORG,
        "accrual_date": DAY,
        "accrual_type": "Выручка",
    }
    tables = {name: [] for name in SCHEMAS} | {
        "wb_finance": [
            {"sku": sku, "org": ORG, "date_sales": DAY, "sales_spp": Decimal(sales)}
            for sku, sales in wb_sales
        ],
        "oz_ledger": [accrual | {"amount": Decimal(amount)} for amount in oz_sales],
    }
    return write_tables(data_dir, **tables)


def write_initial_snapshot(data_dir) -> str:
    return write_shop_tables(data_dir, [(1, 100), (2, 20), (3, 9)], [70])


def write_complete_snapshot(data_dir) -> str:
    return write_shop_tables(data_dir, [(1, 100), (1, 50), (2, 20), (4, 40)], [70, 30])


def test_diff_measures_reports_only_changes_exceeding_both_tolerances(spark):
    schema = "key string, money decimal(28,4), share double"
    old_rows = [
        (None, Decimal("1000.1"), 1e9),
        ("gone", None, 0.0),
        ("gap", None, 2.0),
        ("noise", Decimal(0), 1e9),
    ]
    new_rows = [
        (None, Decimal("1000.105"), 1e9 + 2),
        ("new", Decimal(0), -1.0),
        ("gap", Decimal("0.0051"), None),
    ]
    new_rows.append(("noise", None, 1e9 + 0.5))
    diff_df = diff_measures(
        frame(spark, schema, *old_rows),
        frame(spark, schema, *new_rows),
        ["key"],
        ["money", "share"],
    )
    assert collect_sorted(diff_df) == [
        (None, "share", "changed", 1e9, 1e9 + 2),
        ("gap", "money", "changed", None, 0.0051),
        ("gap", "share", "changed", 2, None),
        ("new", "share", "added", None, -1),
    ]


def test_retry_of_failed_restatement_is_idempotent(spark, tmp_path, monkeypatch):
    initial_dir = write_initial_snapshot(tmp_path / "early")
    complete_dir = write_complete_snapshot(tmp_path / "all")
    output_dir = str(tmp_path / "out")
    table = report_table(spark, output_dir)

    def run_restatement(**options):
        return collect_sorted(
            restate_report(
                spark,
                complete_dir,
                output_dir=output_dir,
                provisional_dir=initial_dir,
                **options,
            ).drop("org")
        )

    def fail_on_complete_snapshot(
        sources, period, owners, original_build=restatement.build_oz_report
    ):
        sales_expr = when(col("sales_spp") == 100, raise_error("disk full")).otherwise(
            col("sales_spp")
        )
        return Report(
            "OZ",
            period,
            original_build(sources, period, owners).rows.withColumn(
                "sales_spp", sales_expr
            ),
            {},
            "",
        )

    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk full"):
        patch.setattr(restatement, "build_oz_report", fail_on_complete_snapshot)
        run_restatement()
    assert collect_sorted(table.read(), "mp", "sales_spp") == [
        ("OZ", 70),
        ("WB", 9),
        ("WB", 20),
        ("WB", 100),
    ]
    assert run_restatement() == LATE_CHANGES

    monkeypatch.delattr(restatement, "build_wb_report")
    assert run_restatement(refreshed_on=date(2025, 6, 1)) == LATE_CHANGES
    assert table.numbers() == [1, 2]


def test_nightly_run_reports_changes_since_previous_version(
    spark, tmp_path, monkeypatch
):
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    initial_diff_df = restate_report(
        spark, write_initial_snapshot(input_dir), output_dir=output_dir
    )
    assert collect_sorted(initial_diff_df, "change_type", "new_value") == [
        ("added", value) for value in (9, 20, 70, 100)
    ]
    assert (
        collect_sorted(
            restate_report(
                spark, write_complete_snapshot(input_dir), output_dir=output_dir
            ).drop("org")
        )
        == LATE_CHANGES
    )

    version_diff_df = compare_versions(spark, output_dir)
    assert (
        all("/out/" in path for path in version_diff_df.inputFiles())
        and collect_sorted(version_diff_df.drop("org")) == LATE_CHANGES
    )
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)
    cli.main(["compare_versions", output_dir, output_dir, "--new-version", "1"])
    assert collect_sorted(
        spark.read.parquet(f"{output_dir}/results/compare_versions")
    ) == collect_sorted(initial_diff_df)
