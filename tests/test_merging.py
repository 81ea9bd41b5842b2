import pytest

from tallyworks.sources.merging import MergedTable, accumulate_by, upsert_by
from tests.support import (
    Stopped,
    list_data_files,
    frame,
    collect_sorted,
    stopping_while_copying,
)

TABLE_SCHEMA = "part int, key string, total bigint"
KEY = ("part", "key")


@pytest.fixture(params=["part", None])
def table(request, spark, tmp_path):
    initial_df = frame(spark, TABLE_SCHEMA, (1, "a", 1), (1, None, 2), (2, "a", 3))
    merged_table = MergedTable(
        spark, str(tmp_path), "totals", initial_df.schema, request.param
    )
    assert collect_sorted(merged_table.read()) == []
    merged_table.merge(initial_df, accumulate_by(*KEY), batch_id=0)
    return merged_table


def test_upsert_updates_inserts_and_preserves_other_rows(spark, table, tmp_path):
    files_before = list_data_files(tmp_path / "totals" / "part=2")
    table.merge(
        frame(spark, TABLE_SCHEMA, (1, None, 20), (3, "a", 30)), upsert_by(*KEY)
    )
    assert collect_sorted(table.read()) == [
        (1, None, 20),
        (1, "a", 1),
        (2, "a", 3),
        (3, "a", 30),
    ]
    assert list_data_files(tmp_path / "totals" / "part=2") == files_before
    assert not list_data_files(tmp_path / "totals.pending")


def test_batch_replay_is_idempotent(spark, table):
    for _ in range(2):
        table.merge(
            frame(spark, TABLE_SCHEMA, (1, "a", 10)), accumulate_by(*KEY), batch_id=1
        )
    assert collect_sorted(table.read()) == [(1, None, 2), (1, "a", 11), (2, "a", 3)]


@pytest.mark.parametrize(("next_batch", "total"), [(1, 11), (2, 21)])
def test_interrupted_merge_is_recovered_by_next_merge(spark, table, next_batch, total):
    changes_df = frame(spark, TABLE_SCHEMA, (1, "a", 10))
    with stopping_while_copying("totals"), pytest.raises(Stopped):
        table.merge(changes_df, accumulate_by(*KEY), batch_id=1)
    assert (1, "a", 1) not in collect_sorted(table.read())
    table.merge(changes_df, accumulate_by(*KEY), batch_id=next_batch)
    assert collect_sorted(table.read()) == [(1, None, 2), (1, "a", total), (2, "a", 3)]


def test_read_returns_complete_merge_after_interrupted_copy(spark, table):
    changes_df = frame(spark, TABLE_SCHEMA, (1, "a", 10), (3, "b", 30))
    with stopping_while_copying("totals"), pytest.raises(Stopped):
        table.merge(changes_df, accumulate_by(*KEY), batch_id=1)
    assert collect_sorted(table.read()) == [
        (1, None, 2),
        (1, "a", 11),
        (2, "a", 3),
        (3, "b", 30),
    ]


def test_merge_handles_null_partition_values(spark, table):
    table.merge(
        frame(spark, TABLE_SCHEMA, (None, "a", 5), (None, "b", 6)), accumulate_by(*KEY)
    )
    table.merge(frame(spark, TABLE_SCHEMA, (None, "a", 50)), accumulate_by(*KEY))
    assert collect_sorted(table.read().where("part is null"), "key", "total") == [
        ("a", 55),
        ("b", 6),
    ]
    assert table.read().count() == 5
