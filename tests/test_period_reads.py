"""Test partition pruning: a job must not open date partitions outside its period."""

import shutil
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyworks import Period
from tallyworks.definitions import sql_definition
from tallyworks.jobs import JOBS
from tallyworks.sources.schemas import DATE_COLUMN_BY_TABLE
from tallyworks.sources.tables import read_table
from tests.support import assert_same_rows, collect_sorted, run_sql, make_arrow_table

WEEK = Period(date(2025, 5, 12), date(2025, 5, 18))


def add_file_without_sku(table_path: Path, partition: str) -> None:
    (table_path / partition).mkdir(exist_ok=True)
    arrow_table = make_arrow_table(table_path.stem, [{}]).drop_columns(
        ["sku", DATE_COLUMN_BY_TABLE[table_path.stem]]
    )
    pq.write_table(arrow_table, table_path / partition / "narrow.parquet")


@pytest.mark.parametrize("faulty_day", [WEEK.start, WEEK.end])
def test_schema_validation_only_checks_partitions_in_period(
    spark, tmp_path, faulty_day
):
    data_dir = tmp_path / "stat_date=2001-01-01"
    table_path = data_dir / "wb_ad_stats.parquet"
    daily_stats = make_arrow_table(
        "wb_ad_stats",
        [{"sku": day, "stat_date": date(2025, 5, day)} for day in range(1, 31)] + [{}],
    )
    pq.write_to_dataset(daily_stats, table_path, partition_cols=["stat_date"])
    for day in "2025-05-11", "2025-05-19":
        add_file_without_sku(table_path, f"stat_date={day}")
    assert collect_sorted(
        read_table(spark, str(data_dir), "wb_ad_stats", WEEK), "sku"
    ) == list(zip(range(12, 19)))
    with pytest.raises(ValueError, match="lacks the columns sku"):
        read_table(spark, str(data_dir), "wb_ad_stats")

    add_file_without_sku(table_path, f"stat_date={faulty_day}")
    with pytest.raises(ValueError, match="lacks the columns sku"):
        read_table(spark, str(data_dir), "wb_ad_stats", WEEK)


def test_read_without_date_partitions_validates_all_files_and_filters_by_timestamp(
    spark, tmp_path
):
    timestamps = [
        datetime(2025, 5, 11, 23, 59),
        datetime(2025, 5, 12),
        datetime(2025, 5, 18, 23, 59, 59, 999_999),
    ]
    snapshots = [
        {"created_at": timestamp, "organization_id": 12}
        for timestamp in (*timestamps, datetime(2025, 5, 19))
    ]
    table_path = tmp_path / "wb_stock.parquet"
    pq.write_to_dataset(
        make_arrow_table("wb_stock", snapshots),
        table_path,
        partition_cols=["organization_id"],
    )
    assert collect_sorted(
        read_table(spark, str(tmp_path), "wb_stock", WEEK), "created_at"
    ) == list(zip(timestamps[1:]))
    add_file_without_sku(table_path, "organization_id=13")
    with pytest.raises(ValueError, match="lacks the columns .*sku"):
        read_table(spark, str(tmp_path), "wb_stock", WEEK)


@pytest.mark.parametrize("job", ["wb_period_pnl", "oz_period_pnl", "two_period_report"])
def test_report_ignores_corrupt_file_outside_period(spark, awkward_dir, tmp_path, job):
    partitioned_tables = "wb_finance", "wb_ad_stats", "oz_ledger"
    for source_path in Path(awkward_dir).glob("*.parquet"):
        if source_path.stem in partitioned_tables:
            date_col = DATE_COLUMN_BY_TABLE[source_path.stem]
            pq.write_to_dataset(
                pq.read_table(source_path),
                tmp_path / source_path.name,
                partition_cols=[date_col],
            )
            old_partition = tmp_path / source_path.name / f"{date_col}=2001-01-01"
            old_partition.mkdir()
            # Simulate a corrupt Parquet file.
            (old_partition / "damaged.parquet").write_text("no footer")
        else:
            shutil.copy(source_path, tmp_path)
    assert_same_rows(
        JOBS[job](spark, str(tmp_path)), run_sql(sql_definition(job), awkward_dir)
    )
