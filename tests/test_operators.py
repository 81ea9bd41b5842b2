import random
from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, desc, lit

from tallyworks import Period
from tallyworks.operators import (
    allocation,
    joins,
    ordering,
    prepare,
    quality,
    scaling,
    series,
    snapshots,
)
from tests.support import frame, collect_sorted


def january_date(day: int) -> date:
    return date(2025, 1, day)


def test_period_rejects_end_before_start():
    with pytest.raises(ValueError, match="before it starts"):
        Period(january_date(2), january_date(1))


def test_conform_to_schema_reorders_casts_and_adds_missing_columns(spark):
    df = frame(spark, "b int, old string, extra int", (1, "x", 9))
    schema = {"new": "string", "a": "double", "b": "double"}
    assert collect_sorted(prepare.conform_to_schema(df, schema, {"old": "new"})) == [
        ("x", None, 1.0)
    ]
    with pytest.raises(AnalysisException):
        prepare.conform_to_schema(df, schema, {"old": "new"}, strict=True)


def test_exclude_values_keeps_or_drops_nulls(spark):
    df = frame(spark, "name string", ("a",), ("b",), (None,))
    assert collect_sorted(prepare.exclude_values(df, "name", ["a"])) == [
        (None,),
        ("b",),
    ]
    assert collect_sorted(
        prepare.exclude_values(df, "name", ["a"], keep_null=False)
    ) == [("b",)]


def test_null_safe_full_join_coalesces_join_keys(spark):
    left_df = frame(spark, "key string, a int", (None, 1), ("x", 2))
    right_df = frame(spark, "key string, b int", (None, 3), ("y", 4))
    assert collect_sorted(joins.join_null_safe(left_df, right_df, ["key"], "full")) == [
        (None, 1, 3),
        ("x", 2, None),
        ("y", None, 4),
    ]


@pytest.mark.parametrize(
    ("tolerance", "on_the_31st"),
    [(None, january_date(13)), (18, january_date(13)), (17, None)],
)
def test_as_of_calendar_finds_latest_date_within_tolerance(
    spark, tolerance, on_the_31st
):
    reports_df = frame(
        spark,
        "start date",
        (january_date(6),),
        (january_date(13),),
        (january_date(13),),
        (None,),
    )
    as_of_dates = dict(
        collect_sorted(
            joins.build_as_of_calendar(
                reports_df,
                "start",
                Period(january_date(5), january_date(31)),
                "day",
                tolerance,
            )
        )
    )
    assert [as_of_dates[january_date(day)] for day in (5, 6, 12, 13, 31)] == [
        None,
        january_date(6),
        january_date(6),
        january_date(13),
        on_the_31st,
    ]


def test_latest_snapshot_does_not_cross_hour_boundary(spark):
    snapshots_df = frame(
        spark,
        "key string, minute int",
        ("a", 600),
        ("a", 601),
        ("a", 605),
        ("b", 599),
        ("b", 601),
    )
    assert collect_sorted(
        snapshots.latest_snapshot(snapshots_df, ["key"], "minute", 5)
    ) == [("a", 601), ("a", 605), ("b", 601)]


def test_interpolation_is_partitioned_by_key(spark):
    observed_df = frame(
        spark,
        "key string, day date, level bigint",
        ("a", january_date(2), 10),
        ("a", january_date(5), 40),
        ("b", january_date(2), 100),
    )
    args = (
        observed_df,
        ["key"],
        "day",
        "level",
        Period(january_date(1), january_date(6)),
    )
    levels = [level for *_, level in collect_sorted(snapshots.interpolate_days(*args))]
    assert levels == [None, 10, 20, 30, 40, 40, None, 100, 100, 100, 100, 100]
    assert collect_sorted(
        snapshots.with_level_days(*args).groupBy("key").sum("level_days")
    ) == [("a", 140), ("b", 500)]


def test_share_is_null_when_total_is_zero(spark):
    df = frame(
        spark,
        "id int, org string, weight int",
        (1, None, 1),
        (2, None, 3),
        (3, "a", 2),
        (4, "a", -2),
    )
    assert collect_sorted(
        allocation.with_share(df, "weight", "share", ["org"]), "id", "share"
    ) == [
        (1, 0.25),
        (2, 0.75),
        (3, None),
        (4, None),
    ]
    assert collect_sorted(
        allocation.with_share(df, "weight", "share"), "id", "share"
    ) == [
        (1, 0.25),
        (2, 0.75),
        (3, 0.5),
        (4, -0.5),
    ]


def test_reallocate_preserves_group_totals_unless_weights_sum_to_zero(spark):
    df = frame(
        spark,
        "id int, org string, fee int, weight int",
        (1, None, 10, 1),
        (2, None, 0, 3),
        (3, None, 30, 0),
        (4, "a", 8, 0),
    )
    assert collect_sorted(
        allocation.reallocate(df, {"fee": "weight"}, ["org"]), "id", "fee"
    ) == [
        (1, 10),
        (2, 30),
        (3, 0),
        (4, 0),
    ]
    assert collect_sorted(
        allocation.reallocate(df, {"fee": "weight"}), "id", "fee"
    ) == [(1, 12), (2, 36), (3, 0), (4, 0)]


@pytest.mark.parametrize(
    ("own_revenue", "penalties"),
    [(0, [(1, 80), (2, 25)]), (100, [(1, 65), (2, 20)]), (-400, [(1, 5), (2, 0)])],
)
def test_unattributed_amounts_are_allocated_pro_rata(spark, own_revenue, penalties):
    df = frame(
        spark,
        "sku int, revenue int, penalty int",
        (0, own_revenue, 100),
        (1, 300, 5),
        (2, 100, 0),
    )
    allocated_df = allocation.allocate_unattributed(
        df, "penalty", "revenue", col("sku") == 0, "share"
    )
    assert collect_sorted(allocated_df, "sku", "penalty") == penalties


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_totals_accumulate_across_partitions(spark, keys):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "9")
    rng = random.Random(1)
    rows = [
        (
            rng.choice([None, None, None, "hot", "hot", f"rare {position}"]),
            position,
            rng.randint(-5, 9),
        )
        for position in range(500)
    ]
    totals, expected = Counter(), []
    for key, position, value in reversed(rows):
        totals[key if keys else None] += value
        expected.append((position, totals[key if keys else None]))
    shuffled_df = frame(session, "key string, place int, value int", *rows).repartition(
        3
    )
    totals_df = ordering.with_running_totals(
        shuffled_df, keys, [desc("place")], so_far=col("value")
    )
    assert collect_sorted(totals_df, "place", "so_far") == expected[::-1]


@pytest.mark.parametrize(("places", "balanced"), [(None, False), (0, True)])
def test_reconcile_totals_with_and_without_rounding(spark, places, balanced):
    source_df = frame(spark, "revenue decimal(18,4)", (Decimal("2.5"),), (None,))
    report_df = frame(spark, "revenue decimal(18,4)", (Decimal("1.5"),))
    reconciliation_df = quality.reconcile_totals(
        {"revenue": source_df}, report_df, places
    )
    assert collect_sorted(reconciliation_df) == [
        ("revenue", Decimal("2.5"), Decimal("1.5"), -1, balanced)
    ]


def test_rescale_and_reverse_scale(spark):
    scaled_df = scaling.rescale(
        frame(spark, "raw double", (0.0,), (5.0,), (10.0,)), "raw", "score", 999, 100
    )
    assert collect_sorted(scaling.reverse_scale(scaled_df, "score", "flipped")) == [
        (0, 999, 100),
        (5, 550, 549),
        (10, 100, 999),
    ]
    assert collect_sorted(
        scaling.rescale(frame(spark, "raw double", (1.0,)), "raw", "score", 999, 100)
    ) == [(1, None)]


def test_equal_width_bins_handle_max_value_and_constant_column(spark):
    binned_df = scaling.with_equal_width_bins(
        frame(spark, "x double", (0.0,), (5.0,), (10.0,), (None,)), "x", 2
    )
    assert collect_sorted(binned_df) == [
        (None,) * 4,
        (0, 0, 0, 5),
        (5, 1, 5, 10),
        (10, 1, 5, 10),
    ]
    assert collect_sorted(
        scaling.with_equal_width_bins(frame(spark, "x double", (3.0,)), "x", 2)
    ) == [(3, 0, 3, 3)]


@pytest.mark.parametrize(
    ("deltas", "balances"),
    [([-2, -6, 4, -1], [3, 0, 4, 3]), ([-9, 1, 7], [-4, 0, 7]), ([-9, 6], [-4, 2])],
)
def test_balance_is_floored_at_zero_after_first_row(spark, deltas, balances):
    deltas_df = frame(
        spark,
        "key int, ds date, delta int",
        *((1, january_date(day), delta) for day, delta in enumerate(deltas, 1)),
    )
    balances_df = series.floored_balance(deltas_df, ["key"], opening=lit(5))
    assert [
        balance for _, balance in collect_sorted(balances_df, "ds", "balance")
    ] == balances


def test_pack_series_sorts_by_date_and_zero_fills_gaps(spark):
    daily_df = frame(
        spark,
        "key string, ds date, y bigint",
        ("a", january_date(5), 7),
        ("a", january_date(1), 3),
        ("a", january_date(2), -1),
        ("b", january_date(9), 4),
    )
    assert collect_sorted(series.pack_series(daily_df, ["key"])) == [
        ("a", january_date(1), 5, [3, -1, 0, 0, 7]),
        ("b", january_date(9), 1, [4]),
    ]
