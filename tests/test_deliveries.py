"""Test ingestion of delivered workbooks and exports into tables and the report."""

from datetime import date
from pathlib import Path
from zipfile import ZipFile

import pytest

from tallyworks.plans.marketplace.deliveries import WORKBOOK_TABLES
from tallyworks.plans.scoring.loans import LoanBook
from tallyworks.sources.schemas import RULES, SCHEMAS
from tallyworks.sources.workbooks import MAIN_NS, RELATIONSHIP_ID_ATTR
from tests.support import collect_sorted

ORG = "Организация 1"
# Excel serial dates: 12 May 2025 and a date in the previous year.
MONDAY, LONG_AGO = 45789, 45400
LEDGER_HEADERS = list(WORKBOOK_TABLES["oz_ledger"]["oz_ledger"].values())
DELIVERED_SHEETS = {
    "oz_ledger": [
        LEDGER_HEADERS,
        *(
            [day, ORG, "hat-blue-1", 3, "Продажи", "Выручка", 1, 100.5]
            for day in (MONDAY, MONDAY, LONG_AGO, "скоро")
        ),
    ],
    "wb_weekly": [
        list(WORKBOOK_TABLES["wb_weekly"]["wb_weekly"].values()),
        [ORG, LONG_AGO, LONG_AGO + 6, 0, 0, 700],
    ],
    "external_ads": [
        ["Цена", "заметка", "артикул", "Дата выхода"],
        [1, "-", 7, "26.12.2024"],
    ],
    "blogger_ads": [["Дата выхода", "артикул", "Цена"], [MONDAY - 7, 7, 20]],
    "giveaways": [["дата выплаты", "артикул", "сумма+комис."], ["01/02/25", 7, 300]],
    "oz_ads": [
        ["organization", "date", "SKU", "internal_ads_sum"],
        [ORG, "13.05.2025", 3, 9],
        [ORG, MONDAY, 3, 1],
    ],
}


def write_workbook(path: Path, sheets: dict[str, list[list]]) -> None:
    def format_cell(value) -> str:
        return (
            f'<c t="inlineStr"><is><t>{value}</t></is></c>'
            if isinstance(value, str)
            else f"<c><v>{value}</v></c>"
        )

    namespaces = f'xmlns="{MAIN_NS.strip("{}")}" xmlns:r="{RELATIONSHIP_ID_ATTR.removesuffix("id").strip("{}")}"'
    sheets_xml = "".join(f'<sheet name="{name}" r:id="{name}"/>' for name in sheets)
    relationships_xml = "".join(
        f'<Relationship Id="{name}" Target="{name}.xml"/>' for name in sheets
    )
    path.parent.mkdir(exist_ok=True)
    with ZipFile(path, "w") as archive:
        archive.writestr(
            "xl/workbook.xml",
            f"<workbook {namespaces}><sheets>{sheets_xml}</sheets></workbook>",
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{relationships_xml}</Relationships>",
        )
        for name, rows in sheets.items():
            rows_xml = "".join(
                f"<row>{''.join(map(format_cell, row))}</row>" for row in rows
            )
            archive.writestr(
                f"xl/{name}.xml",
                f"<worksheet {namespaces}><sheetData>{rows_xml}</sheetData></worksheet>",
            )


def test_loan_exports_are_joined_into_flat_rows(spark, tmp_path):
    rule_values = ",".join(["1", "", *["0"] * (len(RULES) - 2)])
    csv_lines = {
        "applications": [
            f"0,1,2024-01-02,{rule_values},500",
            f"1,2,2024-01-03,{rule_values},",
        ],
        "outcomes": ["0,1,,0,,u,,LoanIssued ,NaN,,,,,1.0", "1,9,,,,,,,,,,,,"],
    }
    for name, rows in csv_lines.items():
        (tmp_path / name).write_text(
            "\n".join([",".join(["", *SCHEMAS[name].names]), *rows])
        )
    flat_df = LoanBook.read_csv(
        spark, *(str(tmp_path / name) for name in csv_lines)
    ).flat_rows()
    assert collect_sorted(
        flat_df,
        "application_id",
        "rule_values",
        "score",
        "loan_status",
        "vendor_score",
        "dpd_20_75",
    ) == [
        (1, rule_values, 500, "LoanIssued ", None, 1),
        (2, rule_values, None, None, None, None),
    ]
