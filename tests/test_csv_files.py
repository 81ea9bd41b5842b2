"""Test that the CSV reader is selected per file based on its content."""

import csv
import random

import pytest
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from tallyworks.sources.csv_files import read_csv, profile_csv_files
from tests.support import collect_sorted

SCHEMA = StructType().add("id", "integer").add("note", "string")
NOTES = [
    "plain",
    'say "hi", twice',
    "two\nlines",
    '"\n\n"\n',
    "a,\n7,b\n8,c",
    "две\nстроки 🎁",
    " x\\",
    None,
]


@pytest.fixture
def small_splits(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def export_csv(
    path, rows, header=("id", "note"), line_ending="\r\n", encoding="utf-8"
) -> list[tuple]:
    with path.open("w", newline="", encoding=encoding) as file:
        csv.writer(file, lineterminator=line_ending).writerows([header, *rows])
    return rows


def count_partitions(df, ids: range) -> int:
    return len(
        {
            partition_id
            for row_id, partition_id in collect_sorted(
                df.select("id", spark_partition_id())
            )
            if row_id in ids
        }
    )


def test_large_single_line_csv_is_split_when_read_with_multiline_csv(
    small_splits, tmp_path
):
    single_line_rows = export_csv(
        tmp_path / "clean [1].csv", [(row_id, 'say "hi"') for row_id in range(3000)]
    )
    multiline_rows = export_csv(
        tmp_path / "май 100% {*}.csv",
        [(row_id, "two\nlines") for row_id in range(3000, 4000)],
    )
    (tmp_path / "empty.csv").touch()
    df = read_csv(small_splits, str(tmp_path), SCHEMA)
    assert collect_sorted(df) == single_line_rows + multiline_rows
    assert (
        count_partitions(df, range(3000)) > 10
        and count_partitions(df, range(3000, 4000)) == 1
    )
    assert collect_sorted(
        profile_csv_files(small_splits, str(tmp_path)), "broken_records"
    ) == [(0,), (1000,)]


@pytest.mark.parametrize(
    ("ending", "encoding"), [("\n", "utf-8"), ("\r\n", "utf-8-sig")]
)
def test_large_multiline_csv_is_split(small_splits, tmp_path, ending, encoding):
    rng, expected = random.Random(0), []
    for name, ids in {
        "one": range(1500),
        "other": range(1500, 3000),
        "small": range(3000, 3020),
    }.items():
        rows = [
            (row_id, "spans\nsplits\n" * 900 if row_id == 700 else rng.choice(NOTES))
            for row_id in ids
        ]
        export_csv(
            tmp_path / name,
            [(0, *row) for row in rows] + [()],
            ("", "ID", "note"),
            ending,
            encoding,
        )
        expected += rows
    df = read_csv(
        small_splits, str(tmp_path), SCHEMA, index=True, one_task_bytes=10_000
    )
    assert collect_sorted(df) == expected
    assert count_partitions(df, range(1500)) > 3


@pytest.mark.parametrize(
    ("header", "last_id", "complaint"),
    [(("note", "id"), 2, "header is not id,note"), (("id", "note"), "x", "MALFORMED")],
)
def test_split_multiline_csv_is_validated_against_schema(
    small_splits, tmp_path, header, last_id, complaint
):
    export_csv(tmp_path / "export.csv", [(1, "two\nlines"), (last_id, "plain")], header)
    with pytest.raises(Exception, match=complaint):
        read_csv(small_splits, str(tmp_path), SCHEMA, one_task_bytes=0).collect()
