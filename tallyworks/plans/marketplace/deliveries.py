"""End-to-end pipeline: load the workbooks, land all sources, and build the report from the landed tables."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyworks.period import Period
from tallyworks.plans.marketplace.extract import (
    LANDED_SOURCES,
    land_tables,
    read_landed,
)
from tallyworks.plans.marketplace.oz_report import OzSources
from tallyworks.plans.marketplace.publish import publish_period_comparison
from tallyworks.plans.marketplace.settings import (
    COMPARISON_PERIOD,
    FEE_PERIOD,
    REFRESH_DATE,
    REPORT_PERIOD,
)
from tallyworks.plans.marketplace.wb_report import WbSources
from tallyworks.runtime import materialize_all, resolve_output_dir
from tallyworks.sources.schemas import SCHEMAS
from tallyworks.sources.tables import read_table
from tallyworks.sources.workbooks import read_sheets, require_sheets

# Tables sourced from workbooks, as {table: {worksheet: {column: header}}}.
WORKBOOK_TABLES = {
    "oz_ledger": {
        "oz_ledger": {
            "accrual_date": "Дата начисления",
            "org": "Организация",
            "article": "Артикул",
            "sku": "SKU",
            "service_group": "Группа услуг",
            "accrual_type": "Тип начисления",
            "quantity": "Количество",
            "amount": "Сумма итого, руб",
        }
    },
    "wb_weekly": {
        "wb_weekly": {
            "org": "ИП",
            "start_date": "Дата начала",
            "end_date": "Дата конца",
            "transit": "Транзит",
            "acceptance": "Стоимость платной приемки",
            "storage": "Стоимость хранения",
            "ads": "Реклама ВБ",
            "promotion": "Продвижение",
            "media": "Медиа",
        }
    },
    "sheet_rows": {
        "external_ads": {
            "date_text": "Дата выхода",
            "wb_sku": "артикул",
            "amount": "Цена",
        },
        "blogger_ads": {
            "date_text": "Дата выхода",
            "wb_sku": "артикул",
            "amount": "Цена",
        },
        "giveaways": {
            "date_text": "дата выплаты",
            "wb_sku": "артикул",
            "amount": "сумма+комис.",
        },
        "oz_ads": {
            "org": "organization",
            "date_text": "date",
            "oz_sku": "SKU",
            "amount": "internal_ads_sum",
        },
    },
}


def report_from_deliveries(
    spark: SparkSession,
    data_dir: str,
    workbook_dir: str | None = None,
    period: Period = REPORT_PERIOD,
    comparison: Period = COMPARISON_PERIOD,
    refreshed_on: date = REFRESH_DATE,
    output_dir: str | None = None,
    fee_period: Period = FEE_PERIOD,
) -> DataFrame:
    """Land all sources and publish the two-period report, reading the ledger, charges and spend from workbooks.

    ``workbook_dir`` defaults to ``workbooks`` under ``data_dir``. The workbooks are fully materialised and
    the other sources opened before anything is overwritten, so a missing worksheet, header or column
    leaves the previous output intact. The landed tables and their manifest are written to ``landed``.
    """
    output_path = resolve_output_dir(spark, output_dir)
    workbook_path = workbook_dir or f"{data_dir}/workbooks"
    require_sheets(
        spark,
        workbook_path,
        [sheet for sheets in WORKBOOK_TABLES.values() for sheet in sheets],
    )
    workbook_dfs = materialize_all(
        *(load_workbook_table(spark, workbook_path, name) for name in WORKBOOK_TABLES)
    )
    other_tables = {
        name: read_table(spark, data_dir, name)
        for name in LANDED_SOURCES
        if name not in WORKBOOK_TABLES
    }
    land_tables(
        other_tables | dict(zip(WORKBOOK_TABLES, workbook_dfs)),
        period.spanning(comparison),
        f"{output_path}/landed",
    )

    read_landed_table = partial(read_landed, spark, f"{output_path}/landed")
    wb_sources = WbSources(
        *map(read_landed_table, WbSources.TABLES), fee_period=fee_period
    )
    oz_sources = OzSources(*map(read_landed_table, OzSources.TABLES))
    return publish_period_comparison(
        wb_sources, oz_sources, period, comparison, output_path, refreshed_on
    ).drop("refreshed_on")


def load_workbook_table(
    spark: SparkSession, workbook_dir: str, table_name: str
) -> DataFrame:
    """Load one of ``WORKBOOK_TABLES`` with its declared schema. Columns not mapped for a worksheet are null."""
    schema = SCHEMAS[table_name]
    data_fields = [field for field in schema if field.name != "sheet"]
    return read_sheets(
        spark, workbook_dir, data_fields, WORKBOOK_TABLES[table_name], ["date_text"]
    ).select(schema.names)
