import math
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, corr, explode, lit, sequence

from tallyworks.functions import aggregates, arrays, dates, distributions, numbers, text
from tests.support import frame


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a column function and returns its results in input order."""

    def evaluate(column_fn, data_type, values):
        rows = (
            frame(spark, f"place int, x {data_type}", *enumerate(values))
            .select("place", column_fn(col("x")))
            .collect()
        )
        return [value for _, value in sorted(rows)]

    return evaluate


def test_parse_date_requires_full_match_and_valid_date(apply):
    cases = {
        "2025-03-09": date(2025, 3, 9),
        "2025-03-09 02:30:00": date(2025, 3, 9),
        " 29.02.2024 ": date(2024, 2, 29),
        "31/12/99": date(2099, 12, 31),
        **dict.fromkeys(
            [
                "29.02.2025",
                "1.2.2025",
                "01.02.2025?",
                "01.02.2025\n",
                "01/02/2025",
                "0000-01-01",
                "",
                None,
            ]
        ),
    }
    assert apply(dates.parse_date, "string", cases) == list(cases.values())


def test_timestamps_are_converted_to_utc(apply):
    cases = {
        "2024-11-03T06:30:00Z": datetime(2024, 11, 3, 6, 30),
        "2025-03-09T02:30:00.25Z": datetime(2025, 3, 9, 2, 30, 0, 250000),
        "2025-01-01T01:00:00+03:00": datetime(2024, 12, 31, 22),
        **dict.fromkeys(
            ["2025-01-01T10:00Z", "2025-01-01T13+03", "20250101T083000,0-0130"],
            datetime(2025, 1, 1, 10),
        ),
        **dict.fromkeys(["2025", "2025-01-01T10:00", "2025-02-30T00:00:00Z", "", None]),
    }
    assert apply(dates.utc_clock_time, "string", cases) == list(cases.values())


def test_size_suffix_is_stripped_at_last_hyphen(apply):
    assert apply(
        text.strip_size_suffix, "string", ["A-red-42", "A", "A-", "-A", None]
    ) == ["A-red", "A", "A", "", None]


def test_keyword_match_is_case_insensitive_but_otherwise_exact(apply):
    def matches(title):
        return text.keyword_match(
            title, all_of=["куртка"], any_of=["зимн", "лёгк"], none_of=["стеган"]
        )

    cases = {
        "ЗИМНЯЯ КУРТКА": True,
        "куртка легкая": False,
        "куртка зимняя стеганая": False,
        "Kуртка зимняя": False,
        None: False,
    }
    assert apply(matches, "string", cases) == list(cases.values())


def test_first_tag_falls_back_to_default(apply):
    tags = [[{"name": "a"}, {"name": "b"}], [{"name": None}, {"name": "b"}], [], None]
    assert apply(
        lambda column: text.first_tag(column, "none"),
        "array<struct<name: string>>",
        tags,
    ) == ["a", *["none"] * 3]


def test_floor_bin_rounds_down_and_returns_null_for_non_finite_values(apply):
    values = [149.9, 150.0, -1.0, math.inf, math.nan, None]
    assert apply(lambda column: numbers.floor_bin(column, 50), "double", values) == [
        100,
        150,
        -50,
        None,
        None,
        None,
    ]


def test_ratio_of_decimals_preserves_precision(apply):
    ratios = apply(
        lambda divisor: numbers.ratio(lit(Decimal("0.0001")), divisor),
        "decimal(38,4)",
        [Decimal(3000), Decimal(0)],
    )
    assert ratios == [pytest.approx(1 / 3e7, rel=1e-12), None]


def test_number_formatting_rounds_half_to_even(apply):
    percent_cases = {
        0.1234: "12.3%",
        0.3125: "31.2%",
        0.1235 - 1e-13: "12.4%",
        12.0: "1200.0%",
        -0.5: "-50.0%",
        None: None,
    }
    integer_cases = {
        12345.6: "12,346",
        2.5: "2",
        3.5: "4",
        -1234567.0: "-1,234,567",
        0.0: "0",
        None: None,
    }
    assert apply(numbers.format_percent, "double", percent_cases) == list(
        percent_cases.values()
    )
    assert apply(numbers.format_whole, "double", integer_cases) == list(
        integer_cases.values()
    )


def test_student_t_tail_matches_closed_forms(apply):
    values = [0.0, -1.0, 40.0, None]
    one_dof = apply(
        lambda t: distributions.student_t_two_sided(t, lit(1.0)), "double", values
    )
    assert one_dof == pytest.approx([1, 0.5, 2 * math.atan(1 / 40) / math.pi, None])
    fractional_dof = apply(
        lambda t: distributions.student_t_two_sided(t, lit(4.411765)),
        "double",
        [-1.732051],
    )
    assert fractional_dof == pytest.approx([0.1516], abs=1e-4)
    large_dof = apply(
        lambda t: distributions.student_t_two_sided(t, lit(1e9)),
        "double",
        [2.0, 20.0, 38.0],
    )
    assert large_dof == pytest.approx(
        [math.erfc(2**0.5), math.erfc(200**0.5), 0], rel=1e-3, abs=0
    )


def test_chi_square_tail_matches_closed_form(apply):
    *tails, null_result = apply(
        lambda x: distributions.chi_square_tail(x, lit(2)),
        "double",
        [0.0, 7.2, 1200.0, 1400.0, None],
    )
    assert tails == pytest.approx(
        [1, math.exp(-3.6), math.exp(-600), 0], rel=1e-9, abs=0
    )
    assert null_result is None


def test_dickey_fuller_p_values_match_critical_values_and_are_monotonic(apply):
    critical_p_values = apply(
        distributions.dickey_fuller_p_value, "double", [-3.43, -2.86, -2.57]
    )
    assert critical_p_values == pytest.approx([0.01, 0.05, 0.10], abs=0.001)
    p_values = apply(
        distributions.dickey_fuller_p_value,
        "double",
        [step / 100 for step in range(-2500, 500)],
    )
    assert p_values == sorted(p_values)
    assert (p_values[0], p_values[-1]) == (0, 1)


def test_acf_and_pacf_of_short_linear_series(apply):
    [acf] = apply(
        lambda values: arrays.autocorrelations(arrays.mean_centre(values), 2),
        "array<bigint>",
        [[1, 2, 3, 4, 5]],
    )
    assert acf == pytest.approx([0.4, -0.1])
    [pacf] = apply(arrays.partial_autocorrelations, "array<double>", [acf])
    assert pacf == pytest.approx([0.4, -0.309524], abs=1e-6)


def test_correlation_drops_nulls_pairwise_and_is_null_for_constant_column(spark):
    rows = [
        (1.0, 2.0, 0.1, 2),
        (2.0, 1.0, 0.1, 1),
        (4.0, 9.0, 0.1, 46),
        (None, 5.0, 7.0, 3),
        (8.0, None, None, 1),
    ]
    counts_df = frame(spark, "x double, y double, flat double, n int", *rows)
    exploded_df = counts_df.select("*", explode(sequence(lit(1), "n"))).repartition(3)
    x, y, constant, n = map(col, counts_df.columns)
    unweighted = exploded_df.agg(
        aggregates.pearson(x, y), aggregates.pearson(x, constant), corr(x, y)
    ).first()
    pairs = [(x + 1e9, y, n), (x, constant, n)]
    means = counts_df.agg(*(aggregates.weighted_means(*pair) for pair in pairs)).first()
    weighted = counts_df.agg(
        *(
            aggregates.weighted_pearson(*pair, lit(mean))
            for pair, mean in zip(pairs, means)
        )
    ).first()
    assert unweighted[:2] == pytest.approx((unweighted[2], None))
    assert weighted[:] == pytest.approx((unweighted[2], None))
