import csv
import math
import uuid
from datetime import date, datetime
from zipfile import ZipFile

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType
from tallyworks.sources.csv_files import read_csv, write_csv
from tallyworks.sources.pages import is_readable, explode_page_entries
from tallyworks.sources.tables import read_table
from tallyworks.sources.workbooks import read_workbooks
from tests.support import frame, collect_sorted, make_arrow_table

SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_XMLNS = (
    'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
)


def test_read_table_accepts_partition_columns_and_rejects_missing_columns(
    spark, tmp_path
):
    campaigns = make_arrow_table(
        "wb_ad_ids", [{"external_id": 1, "organization_id": 12}]
    )
    data_dir = tmp_path / "дни 100%"
    pq.write_to_dataset(
        campaigns, data_dir / "wb_ad_ids.parquet", partition_cols=["organization_id"]
    )
    assert collect_sorted(read_table(spark, str(data_dir), "wb_ad_ids")) == [(1, 12)]
    pq.write_table(
        campaigns.drop_columns("organization_id"), tmp_path / "wb_ad_ids.parquet"
    )
    with pytest.raises(ValueError, match="wb_ad_ids lacks the columns organization_id"):
        read_table(spark, str(tmp_path), "wb_ad_ids")


@pytest.mark.parametrize(("count", "mounted"), [(3, False), (40, True), (600, False)])
def test_read_table_raises_when_middle_file_is_missing_column(
    spark, tmp_path, monkeypatch, count, mounted
):
    campaigns = make_arrow_table(
        "wb_ad_ids", [{"external_id": 1, "organization_id": 12}]
    )
    data_dir = str(tmp_path / "дни 100%")
    partition_dir = tmp_path / "дни 100%" / "wb_ad_ids.parquet" / "organization_id=12"
    partition_dir.mkdir(parents=True)
    partition_data = campaigns.drop_columns("organization_id")
    for file_index in range(count):
        pq.write_table(partition_data, partition_dir / f"{file_index:03}.parquet")
    if mounted:
        mount = f"mount{uuid.uuid4().hex}"
        spark._jsc.hadoopConfiguration().set(
            f"fs.viewfs.mounttable.{mount}.link./data", tmp_path.as_uri()
        )
        data_dir = f"viewfs://{mount}/data/дни 100%"
    elif count > 100:
        monkeypatch.delattr("tallyworks.sources.files.Location.parquet_columns")
    assert len(read_table(spark, data_dir, "wb_ad_ids").inputFiles()) == count
    pq.write_table(
        partition_data.rename_columns(["other"]),
        partition_dir / f"{count - 2:03}.parquet",
    )
    with pytest.raises(ValueError, match="wb_ad_ids lacks the columns external_id$"):
        read_table(spark, data_dir, "wb_ad_ids")


@pytest.mark.parametrize(
    ("last_note", "is_split"), [('say "hi", twice', True), ("two\nlines", False)]
)
def test_csv_file_is_split_into_partitions_unless_multiline(
    spark, tmp_path, last_note, is_split
):
    session = spark.newSession()
    path = tmp_path / "export.csv"
    session.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    rows = [*((row_id, "plain") for row_id in range(3000)), (3000, last_note)]
    with path.open("w", newline="") as file:
        csv.writer(file).writerows([("id", "note"), *rows])
    df = read_csv(session, str(path), StructType.fromDDL("id int, note string"))
    assert collect_sorted(df) == rows and (df.rdd.getNumPartitions() > 5) == is_split


@pytest.mark.parametrize("index", [False, True])
def test_csv_round_trip_preserves_strings_timestamps_and_numbers(
    spark, tmp_path, index
):
    preserved_rows = [
        (1, ' "Quoted", and\\ spaced ', 0.1 + 0.2, datetime(2024, 3, 10, 2, 30, 0, 1)),
        (2, "две\nстроки\r\nи\0 🎁", math.inf, None),
        (3, "#not a comment", -math.inf, None),
    ]
    df = frame(
        spark,
        "id int, note string, x double, at timestamp_ntz",
        *preserved_rows,
        (4, "", math.nan, None),
    )
    path = write_csv(df, str(tmp_path), "rows", index)
    assert collect_sorted(read_csv(spark, path, df.schema, index)) == [
        *preserved_rows,
        (4, None, None, None),
    ]


def test_read_csv_parses_pandas_export_and_rejects_schema_mismatch(spark, tmp_path):
    path = tmp_path / "export.csv"
    path.write_text(",id,flag,at\n0,7,1.0,2024-01-02 03:00:00\n1,8,,\n")

    def read_with_schema(schema_ddl: str) -> list[tuple]:
        return collect_sorted(
            read_csv(spark, str(path), StructType.fromDDL(schema_ddl), index=True)
        )

    assert read_with_schema("id int, flag double, at timestamp_ntz") == [
        (7, 1, datetime(2024, 1, 2, 3)),
        (8, None, None),
    ]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_with_schema("flag double, id double, at timestamp_ntz")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_with_schema("id int, flag double, at int")


def write_workbook(path, settings: str = "") -> None:
    """Write a two-sheet XLSX file with shared strings, rich text, a date serial, a formula, an error and empty cells."""
    rich_text = "<r><t>two_x000D_</t></r><r><t xml:space='preserve'> runs</t></r>"
    shared_strings = f"<si><t>Дата</t></si><si><t>sku</t></si><si>{rich_text}</si>"
    sheets = '<sheet name="Расходы" r:id="b"/><sheet name="Черновик" r:id="a"/>'
    relationships = '<Relationship Id="a" Target="sheets/1.xml"/><Relationship Id="b" Target="/xl/sheets/2.xml"/>'
    expense_rows = """
        <row><c r="A1" t="s"><v>0</v></c><c t="s"><v>1</v></c><c r="AB1" t="inlineStr"><is><t>note</t></is></c></row>
        <row><c r="A2"><v>45658.75</v></c><c r="B2"><v>9007199254740993</v></c><c r="AB2" t="s"><v>2</v></c></row>
        <row><c r="A3" t="str"><f>B9</f><v>02.01.2025</v></c><c r="B3"><v>1.2E3</v></c>
            <c r="AB3" t="e"><v>#N/A</v></c></row>
        <row><c r="A4" t="inlineStr"><is><t>45658</t></is></c><c r="B4"><v>1.5</v></c></row>"""
    with ZipFile(path, "w") as archive:
        archive.writestr(
            "xl/workbook.xml",
            f"<workbook {SPREADSHEET_XMLNS} {RELATIONSHIPS_XMLNS}>{settings}<sheets>{sheets}</sheets></workbook>",
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels",
            f"<Relationships>{relationships}</Relationships>",
        )
        archive.writestr(
            "xl/sharedStrings.xml", f"<sst {SPREADSHEET_XMLNS}>{shared_strings}</sst>"
        )
        archive.writestr(
            "xl/sheets/1.xml",
            f"<worksheet {SPREADSHEET_XMLNS}><sheetData/></worksheet>",
        )
        archive.writestr(
            "xl/sheets/2.xml",
            f"<worksheet {SPREADSHEET_XMLNS}><sheetData>{expense_rows}</sheetData></worksheet>",
        )


@pytest.mark.parametrize(
    ("sheets", "settings", "serial_day"),
    [
        (["Расходы"], "", date(2025, 1, 1)),
        (None, '<workbookPr date1904="1"/>', date(2029, 1, 2)),
    ],
)
def test_read_workbooks_matches_headers_and_casts_cells(
    spark, tmp_path, sheets, settings, serial_day
):
    write_workbook(tmp_path / "export.xlsx", settings)
    (tmp_path / "~$export.xlsx").write_text("lock file")
    df = read_workbooks(
        spark,
        str(tmp_path),
        StructType.fromDDL("sku bigint, day date, note string"),
        sheets,
        {"day": "Дата"},
    )
    assert collect_sorted(df) == [
        ("Расходы", None, None, None),
        ("Расходы", 1200, date(2025, 1, 2), None),
        ("Расходы", 2**53 + 1, serial_day, "two\r runs"),
    ]


def test_read_workbooks_raises_on_missing_header(spark, tmp_path):
    write_workbook(tmp_path / "export.xlsx")
    with pytest.raises(Exception, match="lacks the headers amount"):
        read_workbooks(
            spark, str(tmp_path), StructType.fromDDL("sku bigint, amount double")
        ).collect()


def test_json_type_mismatch_nulls_only_affected_field(spark):
    # The malformed page is synthetic test data.
    body = '{"report": [{"nmID": "many", "total": 1.5}, 7, {"nmID": 2, "total": []}]}'
    pages = frame(
        spark,
        "fetch_id bigint, kind string, org string, body string",
        (1, "acceptance", "a", body),
        (2, "news", "a", body),
    )
    assert collect_sorted(
        explode_page_entries(pages, "acceptance"), "entry_no", "entry.*"
    ) == [
        (1, None, 1.5),
        (2, None, None),
        (3, 2, None),
    ]
    assert collect_sorted(pages.select("fetch_id", is_readable())) == [
        (1, True),
        (2, False),
    ]
