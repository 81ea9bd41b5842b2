"""Approval and default metrics per month and score band, updated as applications and outcomes arrive in any order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyworks.functions.aggregates import UNITS, sum_measures
from tallyworks.functions.dates import month_start
from tallyworks.functions.numbers import floor_bin, ratio
from tallyworks.operators.prepare import union_by_name
from tallyworks.plans.scoring.bands import BAND_WIDTH
from tallyworks.plans.scoring.loans import DEFAULTED, is_issued
from tallyworks.runtime import materialize
from tallyworks.sources.changelog import ChangeLog
from tallyworks.sources.merging import MergedTable, accumulate_by
from tallyworks.streaming.runner import process_available_files

BAND_KEYS = ("month_start", "band")
# month_start comes only from applications, and issued only from outcomes.
IS_MATCHED = "month_start is not null and issued is not null"


def update_loan_bands(
    applications: DataFrame, outcomes: DataFrame, output_dir: str
) -> DataFrame:
    """Update the band totals, counting each application once its outcome has also arrived, however late.

    Each batch looks up only its own IDs in the pending table and appends the rows with no match within
    the batch. IDs are unique on both sides, so matched rows are no longer pending and compaction
    removes them. A stream-stream join would keep every row in state.
    """
    events = union_by_name(
        [
            applications.select(
                col("application_id").alias("loan_id"),
                month_start("application_date").alias("month_start"),
                floor_bin(col("score"), BAND_WIDTH).alias("band"),
            ),
            outcomes.select(
                "loan_id", is_issued().cast("int").alias("issued"), DEFAULTED
            ),
        ]
    )
    pending_table = ChangeLog(
        events.sparkSession,
        output_dir,
        "loans_waiting",
        events.schema,
        _get_unmatched,
        "loan_id",
    )
    bands_table = MergedTable(
        events.sparkSession, output_dir, "loan_bands", _aggregate_by_band(events).schema
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        incoming = materialize(_merge_by_loan_id(batch))
        unmatched = incoming.where(f"not ({IS_MATCHED})")
        loans = incoming.unionByName(
            _merge_by_loan_id(
                unmatched.unionByName(pending_table.look_up(unmatched, "loan_id"))
            )
        )
        # Count matches before they leave the pending table, so a replay finds them in one table or the other.
        bands_table.merge(
            _aggregate_by_band(loans.where(IS_MATCHED)),
            accumulate_by(*BAND_KEYS),
            batch_id,
        )
        pending_table.append(unmatched, batch_id)

    totals = process_available_files(events, bands_table, process_batch)
    return totals.withColumn(
        "default_rate", ratio(col("defaults"), col("labelled_count"))
    ).drop("defaults")


def _merge_by_loan_id(halves: DataFrame) -> DataFrame:
    return halves.groupBy("loan_id").agg(
        *(F.max(name).alias(name) for name in halves.columns if name != "loan_id")
    )


def _get_unmatched(halves: DataFrame) -> DataFrame:
    return _merge_by_loan_id(halves).where(f"not ({IS_MATCHED})")


def _aggregate_by_band(matched: DataFrame) -> DataFrame:
    counts = {
        "matched_count": "1",
        "issued_count": "issued",
        "labelled_count": f"int({DEFAULTED} is not null)",
        "defaults": DEFAULTED,
    }
    return (
        matched.dropna(subset="band")
        .groupBy(*BAND_KEYS)
        .agg(*sum_measures(counts, UNITS))
    )
