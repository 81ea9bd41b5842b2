from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from tallyworks.operators.ordering import latest_per_key
from tallyworks.sources import changelog
from tallyworks.sources.changelog import ChangeLog
from tests.support import (
    Stopped,
    list_data_files,
    frame,
    collect_sorted,
    stopping_while_copying,
)

SCHEMA = "key long, version long"


@pytest.fixture
def log(spark, tmp_path):
    schema = frame(spark, SCHEMA).schema
    return ChangeLog(
        spark,
        str(tmp_path),
        "log",
        schema,
        lambda df: latest_per_key(df, ["key"], ["version"]),
    )


def test_append_is_atomic_and_ignores_replayed_batches(spark, log):
    assert (
        collect_sorted(log.read())
        == collect_sorted(log.look_up(frame(spark, SCHEMA), "key"))
        == []
    )
    log.append(frame(spark, SCHEMA, (1, 0), (2, 0), (3, 0)), 0)
    changes_df = frame(spark, SCHEMA, (1, 1), (3, 1))
    with stopping_while_copying("log"), pytest.raises(Stopped):
        log.append(changes_df, 1)
    assert collect_sorted(log.look_up(changes_df, "key")) == [(1, 0), (3, 0)]
    log.append(changes_df, 1)
    log.append(frame(spark, SCHEMA, (2, 9)), 1)
    assert collect_sorted(log.read()) == [(1, 1), (2, 0), (3, 1)]
    assert len(log.superseded()) == 1


def test_compaction_merges_small_segments_and_skips_large_ones(
    spark, log, tmp_path, monkeypatch
):
    monkeypatch.setattr(changelog, "SEGMENTS_PER_COMPACTION", 3)
    log.append(spark.range(100_000).selectExpr("id as key", "0L as version"))
    large_segment_files = list_data_files(tmp_path)
    snapshot_df = None
    for version in (1, 2, 3):
        snapshot_df = log.read()
        log.append(frame(spark, SCHEMA, (0, version), (version, version)))
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in list_data_files(tmp_path) - large_segment_files
        )
        == 3 * 2 + 4
    )
    assert len(log.superseded()) == 3
    assert collect_sorted(log.read().where("key < 5")) == [
        (0, 3),
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 0),
    ]
    assert collect_sorted(snapshot_df.where("key = 0")) == [(0, 2)]


@pytest.mark.parametrize("key", ["id", "format_string('SKU-%07d', id)"])
def test_sparse_key_lookup_scans_small_fraction_of_large_log(
    spark, log, monkeypatch, key
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    stored_df = session.range(1_000_000).selectExpr(f"{key} as key", "id as version")
    log = replace(log, spark=session, schema=stored_df.schema, sorted_by="key")
    log.append(stored_df.repartition(5))
    lookup_df = stored_df.where("version % 20000 = 7")
    matched_df = log.look_up(lookup_df, "key")
    assert sorted(map(tuple, matched_df.collect())) == collect_sorted(lookup_df)
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 50 <= scan.metrics().apply("numOutputRows").value() <= 60_000

    monkeypatch.setattr(changelog, "PUSHED_KEYS", 10)
    assert collect_sorted(log.look_up(lookup_df, "key")) == collect_sorted(lookup_df)
