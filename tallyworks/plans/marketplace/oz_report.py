"""The OZ unit-economics report: one row per organisation and colour-level article."""

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from tallyworks.functions.aggregates import MONEY, REAL, UNITS, sum_typed_columns
from tallyworks.functions.numbers import ratio
from tallyworks.functions.text import strip_size_suffix
from tallyworks.operators.allocation import reallocate, with_share
from tallyworks.operators.joins import enrich_from_lookup
from tallyworks.operators.prepare import exclude_values, union_by_name
from tallyworks.period import Period
from tallyworks.plans.marketplace.advertising import oz_spend
from tallyworks.plans.marketplace.catalog import article_owners
from tallyworks.plans.marketplace.oz_ledger import REVENUE_MEASURES, ledger_totals
from tallyworks.plans.marketplace.oz_stock import article_stock_levels
from tallyworks.plans.marketplace.report import Report
from tallyworks.plans.marketplace.settings import PLACEHOLDER_ARTICLE
from tallyworks.runtime import materialize, materialize_all
from tallyworks.sources.tables import read_table

# Charges that the ledger books to arbitrary articles or to none, mapped to their allocation weight columns.
POOLED_OVERALL = {
    "reviews": "revenue_op",
    "other_services": "avg_stock",
    "log_inbound": "avg_stock",
    "log_to_seller": "avg_stock",
}
POOLED_PER_ORG = {"storage": "avg_stock"}
POOLED_CHARGES = (
    "reviews",
    "storage",
    "other_services",
    "log_inbound",
    "log_to_seller",
)

FLOW_MEASURES = {
    **{name: measure.data_type for name, measure in REVENUE_MEASURES.items()},
    **dict.fromkeys(
        ("commission", "log_sales", "promotion", "internal_ads", *POOLED_CHARGES), MONEY
    ),
}
STOCK_MEASURES = {"closing_stock": UNITS, "avg_stock": REAL}
FACT_MEASURES = FLOW_MEASURES | STOCK_MEASURES
MEASURES = FACT_MEASURES | dict.fromkeys(POOLED_CHARGES, REAL)


@dataclass(frozen=True)
class OzSources:
    """The raw inputs of the report."""

    TABLES: ClassVar = ("oz_ledger", "oz_stock", "sheet_rows", "api_pages")

    ledger: DataFrame
    stock: DataFrame
    sheets: DataFrame
    pages: DataFrame

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, span: Period | None = None
    ) -> "OzSources":
        """Read the source data for reports within ``span``, or all source data if ``span`` is None."""
        return cls(*(read_table(spark, data_dir, name, span) for name in cls.TABLES))


@dataclass(frozen=True)
class OzTotals:
    """The sources for a period, each aggregated to its own grain."""

    period: Period
    ledger: DataFrame
    stock: DataFrame
    spend: DataFrame
    owners: DataFrame

    @classmethod
    def of(
        cls, sources: OzSources, period: Period, owners: DataFrame | None = None
    ) -> "OzTotals":
        """Aggregate each source in one scan. Ledger and spend are materialised for reuse by the joins and checks."""
        ledger_df, spend_df = materialize_all(
            ledger_totals(sources.ledger, period), oz_spend(sources.sheets, period)
        )
        owners = article_owners(sources.pages) if owners is None else owners
        return cls(
            period,
            ledger_df,
            article_stock_levels(sources.stock, period),
            spend_df,
            owners,
        )

    def facts(self) -> DataFrame:
        """Combine ledger measures, stock and ad spend per size-level article and organisation.

        Each ledger row (one per article, SKU and organisation) is assigned its SKU's ad spend and its
        article's stock. Unmatched ad spend and closing stock are kept as separate rows. Rows are
        aggregated before any join on article, so an article with many SKUs does not become a hot key.
        """
        ledger_keys_df = self.ledger.select("article", "org", "sku")
        matched_spend_df = ledger_keys_df.join(self.spend, "sku")
        unmatched_spend_df = self.spend.join(
            ledger_keys_df.select("sku").distinct(), "sku", "anti"
        )
        facts_df = (
            union_by_name(
                [
                    self.ledger.withColumn("lines", lit(1)),
                    matched_spend_df,
                    unmatched_spend_df,
                ]
            )
            .groupBy("article", "org")
            .agg(*sum_typed_columns(FLOW_MEASURES | {"lines": UNITS}))
            .join(self.stock, "article", "full")
            .where(col("lines").isNotNull() | col("closing_stock").isNotNull())
            .withColumns(
                {name: col(name) * coalesce("lines", lit(1)) for name in STOCK_MEASURES}
            )
        )
        return _fill_missing_orgs(facts_df, self.owners, FACT_MEASURES)

    def report(self, facts_df: DataFrame) -> Report:
        """Allocate the pooled charges in the materialised ``facts_df``, then roll up to colour level."""
        colour_totals_df = (
            reallocate_charges(facts_df)
            .withColumns({"mp": lit("OZ"), "article": strip_size_suffix("article")})
            .groupBy("mp", "org", "article")
            .agg(*sum_typed_columns(MEASURES))
        )
        report_df = exclude_values(colour_totals_df, "article", [PLACEHOLDER_ARTICLE])
        return Report(
            "OZ",
            self.period,
            report_df,
            {"revenue_op": self.ledger, "internal_ads": self.spend},
            "revenue_op",
        )


def build_oz_report(
    sources: OzSources, period: Period, owners: DataFrame | None = None
) -> Report:
    """Report revenue, charges, ad spend and stock per article. Rows with no article hold unattributed amounts.

    Pass ``owners`` to reuse the result of ``article_owners`` across periods.
    """
    totals = OzTotals.of(sources, period, owners)
    return totals.report(materialize(totals.facts()))


def reallocate_charges(facts_df: DataFrame) -> DataFrame:
    """Replace each pooled charge with the row's pro rata allocation. ``facts_df`` is scanned twice."""
    return reallocate(
        facts_df,
        POOLED_OVERALL | POOLED_PER_ORG,
        ["org"],
        across_groups=list(POOLED_OVERALL),
    )


def allocation_shares(facts_df: DataFrame) -> DataFrame:
    """Return the three allocation shares used by ``reallocate_charges``. A share is null if its weights sum to 0."""
    shares_df = with_share(facts_df, "revenue_op", "revenue_share")
    shares_df = with_share(shares_df, "avg_stock", "stock_share")
    shares_df = with_share(shares_df, "avg_stock", "org_stock_share", ["org"])
    return shares_df.select(
        "article",
        "org",
        "revenue_op",
        "avg_stock",
        "revenue_share",
        "stock_share",
        "org_stock_share",
    )


def order_value(ledger_df: DataFrame, pages_df: DataFrame, period: Period) -> DataFrame:
    """Compute each article's realised price per net unit and the value of its orders at that price."""
    measures = {
        name: REVENUE_MEASURES[name]
        for name in ("orders", "sales_with_return", "revenue_op")
    }
    measure_types = {name: FACT_MEASURES[name] for name in measures}
    article_totals_df = ledger_totals(
        ledger_df, period, measures, keys=("article", "org")
    )
    net_units = col("sales_with_return")
    return (
        _fill_missing_orgs(article_totals_df, article_owners(pages_df), measure_types)
        .withColumn(
            "price",
            when(net_units > 0, ratio(col("revenue_op"), net_units)).otherwise(0.0),
        )
        .withColumn("order_value", col("orders") * col("price"))
    )


def _fill_missing_orgs(
    articles_df: DataFrame, owners: DataFrame, measure_types: dict[str, str]
) -> DataFrame:
    """Fill null organisations from the article owner lookup where a match exists, then re-aggregate."""
    return (
        enrich_from_lookup(articles_df, owners, "article")
        .groupBy("article", "org")
        .agg(*sum_typed_columns(measure_types))
    )
