"""Tests that streaming jobs match batch results regardless of arrival order or interruptions."""

import json
import os
import random
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyworks.definitions import render_sql, sql_definition
from tallyworks.plans.marketplace.queries import wb_catalog
from tallyworks.streaming import marketplace, queries
from tallyworks.streaming.runner import read_stream
from tests.support import (
    assert_same_rows,
    list_data_files,
    collect_sorted,
    run_sql,
    stopping_while_copying,
    make_arrow_table,
)


def deliver(input_dir: Path, table_name: str, table: pa.Table) -> Path:
    table_dir = input_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(table, path)
    return path


@pytest.mark.parametrize(
    ("job", "streamed", "stopped_table"),
    [
        (queries.stream_wb_stock, ["wb_stock"], "wb_stock_current"),
        (queries.stream_ledger_daily, ["oz_ledger"], "oz_ledger_daily"),
        (queries.stream_ad_spend, ["wb_ad_stats"], "wb_ad_spend_weekly"),
        (queries.stream_catalog_upsert, ["api_pages"], "wb_cards_current"),
        (queries.stream_loan_bands, ["applications", "outcomes"], "loan_bands"),
        (queries.stream_loan_bands, ["applications", "outcomes"], "loans_waiting"),
        (queries.stream_demand_forecast, ["daily_sales"], "sku_forecasts"),
    ],
)
def test_stream_matches_batch_after_out_of_order_input_and_restart(
    spark, awkward_dir, tmp_path, job, streamed, stopped_table
):
    rng = random.Random(3)
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    deliver(input_dir, "wb_ad_ids", pq.read_table(f"{awkward_dir}/wb_ad_ids.parquet"))
    tables = {name: pq.read_table(f"{awkward_dir}/{name}.parquet") for name in streamed}
    shuffled_indices = {
        name: rng.sample(range(len(table)), len(table))
        for name, table in tables.items()
    }
    for batch_index in range(3):
        for name, table in tables.items():
            deliver(input_dir, name, table.take(shuffled_indices[name][batch_index::3]))
        if batch_index == 1:
            with stopping_while_copying(stopped_table), pytest.raises(
                StreamingQueryException, match="Stopped"
            ):
                job(spark, str(input_dir), output_dir)
        else:
            result = job(spark, str(input_dir), output_dir)
    assert_same_rows(result, run_sql(sql_definition(job.__name__), awkward_dir))


def test_newer_snapshot_in_excluded_warehouse_removes_daily_stock(spark, tmp_path):
    def ingest_snapshot(hour: int, warehouse: str) -> list[tuple]:
        row = {
            "sku": 1,
            "created_at": datetime(2025, 1, 1, hour),
            "warehouse_name": warehouse,
            "organization_id": 12,
            "quantity": hour,
        }
        deliver(tmp_path / "in", "wb_stock", make_arrow_table("wb_stock", [row]))
        return collect_sorted(
            queries.stream_wb_stock(spark, str(tmp_path / "in"), str(tmp_path / "out")),
            "on_hand",
        )

    assert ingest_snapshot(9, "Тула") == [(9,)]
    assert ingest_snapshot(11, "Санкт-Петербург Шушары") == []
    assert ingest_snapshot(10, "Тула") == []


def test_stream_reads_backlog_and_files_with_old_mtime(spark, tmp_path):
    input_dir = tmp_path / "in"
    accrual = make_arrow_table("oz_ledger", [{"accrual_date": date(2025, 1, 1)}])

    def run_and_get_row_counts() -> list[tuple]:
        ledger = read_stream(spark, str(input_dir), "oz_ledger", files_per_batch=1)
        return collect_sorted(
            marketplace.update_daily_ledger(ledger, str(tmp_path / "out")), "row_count"
        )

    for _ in range(2):
        deliver(input_dir, "oz_ledger", accrual)
    assert run_and_get_row_counts() == [(2,)]
    os.utime(deliver(input_dir, "oz_ledger", accrual), (0, 0))
    assert run_and_get_row_counts() == [(3,)]


def test_redelivered_daily_sales_are_upserted(spark, tmp_path):
    def ingest_sales(*daily_sales: tuple[int, int]) -> list[tuple]:
        rows = [
            {
                "sku": "a",
                "sale_date": date(2024, 1, day),
                "sales_count": units,
                "return_count": 0,
            }
            for day, units in daily_sales
        ]
        deliver(tmp_path / "in", "daily_sales", make_arrow_table("daily_sales", rows))
        forecasts = queries.stream_demand_forecast(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        )
        return collect_sorted(
            forecasts, "series_days", "last_forecast", "mean_forecast"
        )

    assert ingest_sales((1, 9), (4, 3)) == [(4, 3, 3)]
    assert ingest_sales((1, 5)) == [(4, 3, 2)]


def test_malformed_card_pages_are_quarantined_once(spark, awkward_dir, tmp_path):
    for _ in range(2):
        queries.stream_catalog_upsert(spark, awkward_dir, str(tmp_path))
    malformed_pages_sql = """SELECT fetch_id, body FROM {{parsed_pages}}
        WHERE kind = 'cards' AND json_type(doc, '$.cards') IS DISTINCT FROM 'ARRAY'"""
    quarantined_df = spark.read.parquet(str(tmp_path / "unreadable_card_pages")).select(
        "fetch_id", "body"
    )
    assert_same_rows(
        quarantined_df, run_sql(render_sql(malformed_pages_sql), awkward_dir)
    )


def make_keyed_rows(keys: range, version: int) -> dict[str, list[dict]]:
    cards = [
        {"nmID": key, "vendorCode": "a", "subjectName": "s", "title": f"v{version}"}
        for key in keys
    ]
    day = date(2024, 1, 1 + version)
    return {
        "api_pages": [
            {
                "fetch_id": version,
                "kind": "cards",
                "org": "o",
                "body": json.dumps({"cards": cards}),
            }
        ],
        "daily_sales": [{"sku": str(key), "sale_date": day} for key in keys],
        "applications": [
            {"application_id": key, "application_date": day, "score": 1}
            for key in keys
            if not version
        ],
        "outcomes": [{"loan_id": key} for key in keys if version],
    }


@pytest.mark.parametrize(
    "job",
    [
        queries.stream_loan_bands,
        queries.stream_demand_forecast,
        queries.stream_catalog_upsert,
        wb_catalog,
    ],
)
def test_incremental_batch_writes_only_affected_rows(spark, tmp_path, job):
    output_dir, rows_written = tmp_path / "out", []
    for version, keys in enumerate((range(5000), range(0, 5000, 100))):
        # Streaming jobs track processed files; the batch job gets a directory containing only the new files.
        input_dir, existing_files = (
            tmp_path / f"in{version if job is wb_catalog else ''}",
            list_data_files(output_dir),
        )
        for name, rows in make_keyed_rows(keys, version).items():
            deliver(input_dir, name, make_arrow_table(name, rows))
        result = job(spark, str(input_dir), str(output_dir))
        rows_written.append(
            sum(
                pq.read_metadata(path).num_rows
                for path in list_data_files(output_dir) - existing_files
            )
        )
    assert rows_written[0] == 5000 and 50 <= rows_written[1] <= 51
    assert (
        result.first().matched_count == 50
        if job is queries.stream_loan_bands
        else result.count() == 5000
    )


def test_stream_rejects_file_with_missing_column(spark, tmp_path):
    accrual = make_arrow_table("oz_ledger", [{"accrual_date": date(2025, 1, 1)}])
    for table in (accrual, accrual.drop_columns("amount")):
        deliver(tmp_path, "oz_ledger", table)
    with pytest.raises(ValueError, match="oz_ledger lacks the columns amount"):
        queries.stream_ledger_daily(spark, str(tmp_path))
