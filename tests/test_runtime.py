from unittest import mock

import pytest

from tallyworks.runtime import (
    run_concurrently,
    resolve_output_dir,
    get_shared_dir,
    with_shuffle_partitions,
)


def make_mock_session(master: str, checkpoint_dir: str | None) -> mock.Mock:
    spark = mock.Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_output_dir_defaults_to_unique_path_under_checkpoint_dir():
    spark = make_mock_session("yarn", "hdfs:///scratch/")
    first_dir = resolve_output_dir(spark)
    second_dir = resolve_output_dir(spark)
    assert (
        first_dir.startswith("hdfs:///scratch/tallyworks-") and first_dir != second_dir
    )
    spark.sparkContext.setCheckpointDir.assert_called_with("hdfs:///scratch/")


def test_checkpoint_dir_is_optional_only_in_local_mode():
    assert get_shared_dir(make_mock_session("local[2]", None))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_mock_session("yarn", None))


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


def test_shuffle_partition_override_is_isolated_to_new_session(spark):
    session = spark.newSession()
    settings = {
        "spark.sql.session.timeZone": "Asia/Tokyo",
        "own.setting": "kept",
        "spark.sql.shuffle.partitions": "9",
    }
    for key, value in settings.items():
        session.conf.set(key, value)
    new_session = with_shuffle_partitions(session, 2)
    assert [new_session.conf.get(key) for key in settings] == [
        "Asia/Tokyo",
        "kept",
        "2",
    ]
    assert session.conf.get("spark.sql.shuffle.partitions") == "9"
