"""Read worksheets from a directory of Excel workbooks.

Spark distributes the files across tasks, which stream each sheet's XML and emit the cells as strings.
The strings are then cast to their target types, so IDs and monetary amounts never lose precision as floats.
"""

import io
import posixpath
import re
import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from datetime import date, timedelta
from itertools import batched
from typing import NamedTuple
from xml.etree import ElementTree
from zipfile import ZipFile

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DateType, NumericType, StructField, StructType

from tallyworks.functions.dates import parse_date
from tallyworks.functions.numbers import parse_number

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAIN_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
RELATIONSHIP_ID_ATTR = (
    "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
)
# Epochs for Excel serial dates: the default 1900 system and the legacy Mac 1904 system.
EPOCH_1900 = date(1899, 12, 30)
EPOCH_1904 = date(1904, 1, 1)
ROWS_PER_BATCH = 10_000


class ColumnSpec(NamedTuple):
    header: str | None
    is_date: bool


class NumericText(str):
    """The text of a numeric cell, as opposed to text that only looks like a number."""


def read_workbooks(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    sheets: Sequence[str] | None = None,
    headers: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read ``sheets`` (by default each workbook's first sheet), with the sheet name as the first column.

    Columns are matched by name against the sheet's first row; ``headers`` overrides the expected header.
    A missing header raises an error. Empty cells and values of the wrong type become null.
    A date column may mix Excel date cells with dates entered as text.
    """
    layout = {name: (headers or {}).get(name, name) for name in schema.names}
    return read_sheets(
        spark,
        folder,
        schema.fields,
        dict.fromkeys([None] if sheets is None else sheets, layout),
    )


def read_sheets(
    spark: SparkSession,
    folder: str,
    fields: Sequence[StructField],
    layouts: Mapping[str | None, Mapping[str, str]],
    text_date_columns: Sequence[str] = (),
) -> DataFrame:
    """Read sheets like ``read_workbooks``, with a column-to-header mapping per sheet in ``layouts``.

    Columns omitted from a layout are null for that sheet. The key None selects each workbook's first sheet.
    ``text_date_columns`` are string columns of manually entered dates; their date cells become ``dd.MM.yyyy``.
    """
    date_columns = {
        *text_date_columns,
        *(field.name for field in fields if field.dataType == DateType()),
    }
    specs_by_sheet = {
        sheet: [
            ColumnSpec(headers.get(field.name), field.name in date_columns)
            for field in fields
        ]
        for sheet, headers in layouts.items()
    }
    text_columns = ["sheet", *(f"cell_{position}" for position in range(len(fields)))]

    def parse_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                for rows in batched(
                    _iter_workbook_rows(path.as_py(), content.as_py(), specs_by_sheet),
                    ROWS_PER_BATCH,
                ):
                    yield pa.record_batch(
                        [pa.array(cells, pa.string()) for cells in zip(*rows)],
                        names=text_columns,
                    )

    raw_df = _read_binary_files(spark, folder).mapInArrow(
        parse_workbooks, ", ".join(f"{name} string" for name in text_columns)
    )
    return raw_df.select(
        "sheet",
        *(
            _cast_to_field(col(column), field)
            for column, field in zip(text_columns[1:], fields)
        ),
    )


def require_sheets(spark: SparkSession, folder: str, sheets: Iterable[str]) -> None:
    """Raise unless each sheet exists in at least one workbook. A missing sheet would otherwise read as empty."""
    required = set(sheets)

    def list_sheets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (content for batch in batches for content in batch["content"]):
            with ZipFile(io.BytesIO(content.as_py())) as archive:
                names = {
                    sheet.get("name")
                    for sheet in _iter_elements(archive, "xl/workbook.xml", "sheet")
                }
            yield pa.record_batch({"sheet": pa.array(names & required, pa.string())})

    found = (
        _read_binary_files(spark, folder)
        .mapInArrow(list_sheets, "sheet string")
        .distinct()
        .collect()
    )
    if missing := sorted(required - {row.sheet for row in found}):
        raise ValueError(
            f"The workbooks in {folder} lack the sheets {', '.join(missing)}"
        )


def _read_binary_files(spark: SparkSession, folder: str) -> DataFrame:
    # Skip the tilde-prefixed lock files that Excel creates for open workbooks.
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="[!~]*.xlsx", recursiveFileLookup=True
    )
    return reader.load(folder).select("path", "content")


def _cast_to_field(text: Column, field: StructField) -> Column:
    if isinstance(field.dataType, DateType):
        value = parse_date(text)
    elif isinstance(field.dataType, NumericType):
        value = parse_number(text, field.dataType)
    else:
        value = text.try_cast(field.dataType)
    return value.alias(field.name)


def _iter_workbook_rows(
    path: str, content: bytes, layouts: Mapping[str | None, list[ColumnSpec]]
) -> Iterator[tuple]:
    with ZipFile(io.BytesIO(content)) as archive:
        workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
        relationships = ElementTree.fromstring(
            archive.read("xl/_rels/workbook.xml.rels")
        )
        part_paths = {
            rel.get("Id"): posixpath.join("/xl", rel.get("Target"))[1:]
            for rel in relationships
        }
        uses_1904_epoch = any(
            props.get("date1904") in ("1", "true")
            for props in workbook.iter(f"{MAIN_NS}workbookPr")
        )
        epoch = EPOCH_1904 if uses_1904_epoch else EPOCH_1900
        shared_strings = []
        if "xl/sharedStrings.xml" in archive.namelist():
            shared_strings = [
                _parse_rich_text(item)
                for item in _iter_elements(archive, "xl/sharedStrings.xml", "si")
            ]

        sheets = {
            sheet.get("name"): sheet for sheet in workbook.iter(f"{MAIN_NS}sheet")
        }
        sheets[None] = next(iter(sheets.values()))
        for sheet, specs in (
            (sheets[name], specs) for name, specs in layouts.items() if name in sheets
        ):
            rows = (
                _parse_cells(row, shared_strings)
                for row in _iter_elements(
                    archive, part_paths[sheet.get(RELATIONSHIP_ID_ATTR)], "row"
                )
            )
            positions = {
                header: position
                for position, header in next(rows, {}).items()
                if header
            }
            if missing := [
                header for header, _ in specs if header and header not in positions
            ]:
                raise ValueError(
                    f"Sheet {sheet.get('name')} of {path} lacks the headers {', '.join(missing)}"
                )
            for row in rows:
                cells = (
                    (row.get(positions.get(header)), is_date)
                    for header, is_date in specs
                )
                yield sheet.get("name"), *(
                    _date_cell_to_text(cell, epoch) if is_date else cell
                    for cell, is_date in cells
                )


def _date_cell_to_text(cell: str | None, epoch: date) -> str | None:
    """Format an Excel serial date (days since ``epoch``) as ``dd.MM.yyyy``. Return other values unchanged."""
    if isinstance(cell, NumericText) and 0 <= float(cell) < (date.max - epoch).days:
        return f"{epoch + timedelta(float(cell)):%d.%m.%Y}"
    return cell


def _iter_elements(
    archive: ZipFile, part_path: str, tag: str
) -> Iterator[ElementTree.Element]:
    with archive.open(part_path) as xml:
        for _, element in ElementTree.iterparse(xml):
            if element.tag == MAIN_NS + tag:
                yield element
                element.clear()


def _parse_cells(
    row: ElementTree.Element, shared_strings: Sequence[str]
) -> dict[int, str | None]:
    """Return a row's cell text keyed by column number. A cell without a reference takes the next column."""
    cells, position = {}, 0
    for cell in row.iterfind(f"{MAIN_NS}c"):
        position = _column_number(cell.get("r", "")) or position + 1
        cell_type = cell.get("t")
        text = cell.findtext(f"{MAIN_NS}v")
        if cell_type == "s" and text:
            text = shared_strings[int(text)]
        elif cell_type == "inlineStr":
            text = "".join(map(_parse_rich_text, cell.findall(f"{MAIN_NS}is")))
        elif cell_type in (None, "n") and text:
            text = NumericText(text)
        cells[position] = text if text and cell_type != "e" else None
    return cells


def _column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    return number


def _parse_rich_text(item: ElementTree.Element) -> str:
    """Concatenate all text runs and decode the ``_x000D_``-style escapes for characters XML cannot represent."""
    text = "".join(
        run.findtext(f"{MAIN_NS}t", "") for run in (item, *item.findall(f"{MAIN_NS}r"))
    )
    return re.sub(
        "_x((?![Dd][89A-Fa-f])[0-9A-Fa-f]{4})_",
        lambda match: chr(int(match[1], 16)),
        text,
    )
