"""Tests that table versions are published atomically, even when a writer fails."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error, when

from tallyworks.runtime import run_concurrently
from tallyworks.sources.files import Location
from tallyworks.sources.versions import VersionedTable, publish_table, read_published
from tests.support import (
    Stopped,
    list_data_files,
    frame,
    collect_sorted,
    inject_task_failures,
)


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(
        spark, str(tmp_path / "отчёты 100%"), "sales", ("year", "shop")
    )


@pytest.fixture
def sold(spark):
    return lambda *quantities: frame(spark, "units long", *zip(quantities))


def units(rows) -> list[int]:
    return [count for (count,) in collect_sorted(rows)]


def make_failing_df(spark):
    return spark.range(0, 1000, 1, 4).select(
        when(col("id") == 900, raise_error("disk full"))
        .otherwise(col("id"))
        .alias("units")
    )


def test_failed_write_preserves_previous_version(spark, sold, tmp_path):
    publish_table(sold(1, 2), str(tmp_path), "report")
    with pytest.raises(Exception, match="disk full"):
        publish_table(make_failing_df(spark), str(tmp_path), "report")
    assert units(read_published(spark, str(tmp_path), "report")) == [1, 2]
    assert units(
        publish_table(inject_task_failures(sold(3, 4)), str(tmp_path), "report")
    ) == [3, 4]
    assert units(read_published(spark, str(tmp_path), "report", version=1)) == [1, 2]


def test_multi_partition_publish_is_atomic(spark, table, sold):
    table.publish({(2025, "a"): sold(1), (2025, "b"): sold(2)})
    assert table.abandoned() == []
    with pytest.raises(Exception, match="disk full"):
        table.publish({(2025, "a"): sold(10), (2025, "b"): make_failing_df(spark)})
    assert table.numbers() == [1] and units(table.read()) == [1, 2]
    assert units(spark.read.parquet(table.abandoned()[0])) == [10]


def test_crash_before_commit_does_not_expose_new_version(table, sold, monkeypatch):
    def fail_commit(commit_file: Location, text: str):
        Path(f"{commit_file.path}.0.draft").write_text(text[:20])
        raise Stopped

    table.publish({(2025, "a"): sold(1)})
    with monkeypatch.context() as patched, pytest.raises(Stopped):
        patched.setattr(Location, "create", fail_commit)
        table.publish({(2025, "a"): sold(2)}, "second")
    assert units(table.read()) == [1] and table.labelled("second") is None
    assert table.publish({(2025, "a"): sold(2)}, "second").number == 2


def test_publish_overwrites_only_given_partitions_with_snapshot_isolation(table, sold):
    first_version = table.publish(
        {(2024, "a"): sold(1), (2025, "a"): sold(2), (2025, "a/*b"): sold(3)}
    )
    snapshot_df = table.read()
    second_version = table.publish({(2025, "a"): sold(), (20, "a"): sold(4)})
    assert units(snapshot_df) == units(table.read(first_version)) == [
        1,
        2,
        3,
    ] and units(table.read()) == [1, 3, 4]
    assert [
        units(table.read(within=prefix))
        for prefix in [(20,), (2025,), (2025, "a"), (1999,)]
    ] == [[4], [3], [], []]
    assert list(map(units, table.read_differing(first_version, second_version))) == [
        [2],
        [4],
    ]


def test_publish_is_idempotent_per_label(spark, table, sold):
    first_version = table.publish({(2025, "a"): sold(1)}, "early")
    table.publish({(2025, "a"): sold(2)}, "late")
    assert (
        table.publish({(2025, "a"): make_failing_df(spark)}, "early") == first_version
    )
    assert table.numbers() == [1, 2] and units(table.read()) == [2]


def test_restore_is_metadata_only_and_preserves_history(table, sold, tmp_path):
    table.publish({(2024, "a"): sold(1), (2025, "a"): sold(2)})
    table.publish({(2024, "a"): sold(10), (2025, "a"): sold(20), (2025, "b"): sold(30)})
    existing_files = list_data_files(tmp_path)
    assert units(table.read(table.restore(1, within=(2025,)))) == [2, 10]
    assert units(table.read(table.restore(1))) == [1, 2]
    assert (
        units(table.read(table.version(2))) == [10, 20, 30]
        and list_data_files(tmp_path) == existing_files
    )


def test_concurrent_writers_do_not_lose_updates(spark, table, sold):
    run_concurrently(
        spark, *(partial(table.publish, {(year, "a"): sold(year)}) for year in range(5))
    )
    assert table.numbers() == [1, 2, 3, 4, 5] and units(table.read()) == [0, 1, 2, 3, 4]


def test_schema_change_requires_overwriting_all_partitions(spark, table, sold):
    renamed_df = sold(5).toDF("pieces sold")
    with pytest.raises(LookupError, match="no version"):
        table.read()
    with pytest.raises(ValueError, match="by partitions"):
        table.publish(sold(1))
    table.publish({(2024, "a"): sold(1), (2025, "a"): sold(2)})
    with pytest.raises(ValueError, match="other partitions"):
        table.publish({(2025, "a"): renamed_df})
    table.publish({(2024, "a"): renamed_df, (2025, "a"): renamed_df})
    assert [
        table.read(table.version(number)).columns for number in table.numbers()
    ] == [["units"], ["pieces sold"]]


def test_dynamic_partition_overwrite_preserves_other_partitions(spark, table):
    make_sales_df = partial(frame, spark, "year int, shop string, units long")
    special_char_shop = "a/b=c 5% [север]*"
    first_version = table.publish_occurring(
        make_sales_df((2024, "x", 1), (2025, "x", 2), (2025, special_char_shop, 3)),
        "first",
    )
    assert collect_sorted(table.read(within=(2025, special_char_shop))) == [
        (2025, special_char_shop, 3)
    ]
    table.publish(
        {(2025, special_char_shop): make_sales_df((2025, special_char_shop, 30))}
    )
    table.publish_occurring(
        inject_task_failures(make_sales_df((2025, "x", 20), (2026, "x", 40)))
    )
    assert (
        table.publish_occurring(make_sales_df((2024, "x", 9)), "first") == first_version
    )
    assert units(table.read().select("units")) == [1, 20, 30, 40]
    assert units(table.read(first_version).select("units")) == [1, 2, 3]
    assert not table.abandoned()
    assert units(
        table.read(table.publish_occurring(make_sales_df())).select("units")
    ) == [1, 20, 30, 40]


def test_dynamic_partition_overwrite_aborts_on_failure_or_null_partition_value(
    spark, table
):
    make_sales_df = partial(frame, spark, "year int, shop string, units long")
    table.publish_occurring(make_sales_df((0, "x", 1)))
    with pytest.raises(Exception, match="disk full"):
        table.publish_occurring(
            make_failing_df(spark).selectExpr(
                "int(units % 3) year", "'x' shop", "units"
            )
        )
    with pytest.raises(ValueError, match="lack a value"):
        table.publish_occurring(make_sales_df((0, "x", 2), (0, None, 3)))
    assert collect_sorted(table.read()) == [(0, "x", 1)]
    assert units(
        spark.read.option("recursiveFileLookup", True)
        .parquet(*table.abandoned())
        .select("units")
    ) == [2, 3]
