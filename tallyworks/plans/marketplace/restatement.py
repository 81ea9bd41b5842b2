"""Restate a published period to include late-arriving data, and report which measures changed."""

from dataclasses import dataclass
from datetime import date
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators.comparison import diff_measures
from tallyworks.period import Period
from tallyworks.plans.marketplace.catalog import article_owners
from tallyworks.plans.marketplace.oz_report import OzSources, build_oz_report
from tallyworks.plans.marketplace.publish import (
    KEY,
    REPORT_SCHEMA,
    publish_reports,
    report_table,
)
from tallyworks.plans.marketplace.settings import (
    FEE_PERIOD,
    REFRESH_DATE,
    REPORT_PERIOD,
)
from tallyworks.plans.marketplace.wb_report import (
    Groundwork,
    WbSources,
    build_wb_report,
)
from tallyworks.runtime import run_concurrently, materialize_all, resolve_output_dir
from tallyworks.sources.tables import fingerprint_inputs
from tallyworks.sources.versions import Version

MEASURES = [
    name
    for name, data_type in REPORT_SCHEMA.items()
    if name not in KEY and data_type != "string"
]


@dataclass(frozen=True)
class Edition:
    """A snapshot of both marketplaces' sources. Editions with the same fingerprint (``stamp``) have the same rows."""

    wb: WbSources
    oz: OzSources
    stamp: str

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        data_dir: str,
        fee_period: Period = FEE_PERIOD,
        span: Period | None = None,
    ) -> "Edition":
        fingerprint = fingerprint_inputs(
            spark, data_dir, {*WbSources.TABLES, *OzSources.TABLES}
        )
        return cls(
            WbSources.read(spark, data_dir, fee_period, span=span),
            OzSources.read(spark, data_dir, span),
            fingerprint,
        )

    def has_stock_and_pages_of(self, other: "Edition") -> bool:
        return (
            self.wb.stock is other.wb.stock
            and self.wb.pages is other.wb.pages
            and self.oz.pages is other.oz.pages
        )


def restate_report(
    spark: SparkSession,
    data_dir: str,
    period: Period = REPORT_PERIOD,
    output_dir: str | None = None,
    provisional_dir: str | None = None,
    refreshed_on: date = REFRESH_DATE,
    fee_period: Period = FEE_PERIOD,
) -> DataFrame:
    """Publish the period from the current sources and return every measure value that changed.

    If ``provisional_dir`` points to an earlier snapshot of the sources, publish that first as the baseline.
    """
    provisional = (
        Edition.read(spark, provisional_dir, fee_period, period)
        if provisional_dir
        else None
    )
    final = Edition.read(spark, data_dir, fee_period, period)
    return publish_restatement(
        provisional, final, period, resolve_output_dir(spark, output_dir), refreshed_on
    )


def publish_restatement(
    provisional: Edition | None,
    final: Edition,
    period: Period,
    output_dir: str,
    refreshed_on: date = REFRESH_DATE,
) -> DataFrame:
    """Publish each edition as a version of ``marketplace_report`` and diff the two stored versions.

    Without a provisional edition, the final one is compared with the preceding version. Publishing is idempotent:
    an already published edition is not rebuilt or republished, so an interrupted run can be retried on any later day.
    Daily stock and the catalogues are computed once if both editions derive them from the same DataFrames.
    """
    spark = final.wb.finance.sparkSession
    table = report_table(spark, output_dir)

    @cache
    def materialize_shared_inputs(edition: Edition) -> list[DataFrame]:
        return materialize_all(
            *edition.wb.groundwork(period), article_owners(edition.oz.pages)
        )

    def get_or_publish_version(edition: Edition) -> Version:
        label = (
            f"{period}, with the fees of {edition.wb.fee_period}, from {edition.stamp}"
        )
        if version := table.labelled(label):
            return version
        *wb_inputs, owners = materialize_shared_inputs(
            final if edition.has_stock_and_pages_of(final) else edition
        )
        reports = run_concurrently(
            spark,
            lambda: build_wb_report(edition.wb, period, Groundwork(*wb_inputs)),
            lambda: build_oz_report(edition.oz, period, owners),
        )
        return publish_reports(reports, output_dir, refreshed_on, label)

    old_version = get_or_publish_version(provisional).number if provisional else None
    return compare_versions(
        spark, output_dir, period, old_version, get_or_publish_version(final).number
    )


def compare_versions(
    spark: SparkSession,
    published_dir: str,
    period: Period = REPORT_PERIOD,
    old_version: int | None = None,
    new_version: int | None = None,
) -> DataFrame:
    """Diff a period's measures between two stored report versions, without reading the source tables.

    Defaults to the current and previous versions; version 0 is the empty table.
    """
    table = report_table(spark, published_dir)
    new = table.version(new_version)
    old_number = new.number - 1 if old_version is None else old_version
    old = (
        table.version(old_number)
        if old_number
        else Version(0, new.committed_at, None, new.columns, {})
    )
    return diff_measures(
        *table.read_differing(old, new, (period.start, period.end)), list(KEY), MEASURES
    )
