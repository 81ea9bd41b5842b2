"""Exact binomial confidence bounds, as column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, exp, lit, log, log1p, sequence, when

from tallyworks.functions.arrays import let

BISECTION_STEPS = 40


def upper_bound(events: Column, trials: Column, alpha: float) -> Column:
    """Return the Clopper-Pearson upper bound: the rate at which P(X <= ``events``) equals ``alpha``.

    ``alpha`` must be below 0.5. The result overestimates the exact bound by less than 1e-12.
    """
    counts = sequence(lit(0).cast("long"), events)

    def add_log_factor(acc: Column, count: Column) -> Column:
        return when(count > 0, acc + log((trials - count + 1) / count)).otherwise(acc)

    def binomial_cdf(rate: Column, log_binom_coeff: Column) -> Column:
        # Scale the terms by the last (largest) one to avoid overflow.
        scaled_sum = aggregate(
            counts,
            lit(0.0),
            lambda acc, count: 1
            + acc * count * (1 - rate) / ((trials - count + 1) * rate),
        )
        return scaled_sum * exp(
            log_binom_coeff + events * log(rate) + (trials - events) * log1p(-rate)
        )

    def bisect(log_binom_coeff: Column) -> Column:
        def tighten_bound(bound: Column, step: Column) -> Column:
            mid = bound - (1 - events / trials) / F.pow(2.0, step)
            return let(
                mid,
                lambda rate: when(
                    binomial_cdf(rate, log_binom_coeff) <= alpha, rate
                ).otherwise(bound),
            )

        return aggregate(
            sequence(lit(1), lit(BISECTION_STEPS)), lit(1.0), tighten_bound
        )

    return when(
        events < trials, let(aggregate(counts, lit(0.0), add_log_factor), bisect)
    ).otherwise(1.0)
