"""Product catalogues for both marketplaces, built from raw ingested pages."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, when

from tallyworks.functions.dates import utc_clock_time
from tallyworks.functions.text import first_tag, keyword_match
from tallyworks.operators.ordering import latest_per_key
from tallyworks.plans.marketplace.settings import NO_CATEGORY, NO_MANAGER
from tallyworks.runtime import prepare_for_skew_join
from tallyworks.sources.changelog import ChangeLog
from tallyworks.sources.pages import explode_page_entries, payload


class KeywordRule(NamedTuple):
    """Substrings that a title must contain (all or any) or must not contain, and that the subject must contain."""

    label: str
    all_of: tuple[str, ...]
    any_of: tuple[str, ...] = ()
    none_of: tuple[str, ...] = ()
    in_subject: tuple[str, ...] = ()


# The seller's outerwear subcategories. The first matching rule takes precedence.
SUBCATEGORY_RULES = (
    KeywordRule("Куртки кожаные", ("куртка", "кожан"), in_subject=("куртк",)),
    KeywordRule("Куртки зимние", ("куртка", "зимн"), none_of=("стеган",)),
    KeywordRule("Куртки демисезон", ("куртка", "демисез")),
    KeywordRule("Куртки стеганные", ("куртка", "стеган")),
    KeywordRule("Пальто-пиджак", ("пальто", "пиджак")),
    KeywordRule("Дубленки авиатор", ("дублен", "авиатор")),
    KeywordRule("Дубленки двухсторонние", ("дублен",), any_of=("двух", "двуст")),
)

# Columns that order cards by recency, and columns that distinguish variants of a SKU.
RECENCY_COLUMNS = ("updated_at", "fetch_id", "card_no")
VARIANT_COLUMNS = ("org", "article", "title", "subject", "manager")


def flatten_cards(pages: DataFrame) -> DataFrame:
    """Flatten parseable pages into one row per WB product card, keeping duplicates."""
    return explode_page_entries(pages, "cards").select(
        "fetch_id",
        col("entry_no").alias("card_no"),
        "org",
        col("entry.nmID").alias("sku"),
        col("entry.vendorCode").alias("article"),
        col("entry.subjectName").alias("subject"),
        "entry.brand",
        "entry.title",
        first_tag(col("entry.tags"), NO_MANAGER).alias("manager"),
        utc_clock_time(col("entry.createdAt")).alias("created_at"),
        utc_clock_time(col("entry.updatedAt")).alias("updated_at"),
    )


def subcategory(rules: tuple[KeywordRule, ...] = SUBCATEGORY_RULES) -> Column:
    """Derive a card's subcategory from its ``title``, falling back to ``subject`` when no rule matches."""
    title, subject = col("title"), col("subject")
    labels = [
        when(
            keyword_match(title, rule.all_of, rule.any_of, rule.none_of)
            & keyword_match(subject, rule.in_subject),
            rule.label,
        )
        for rule in rules
    ]
    return coalesce(
        when(title.isNotNull(), coalesce(*labels, subject)), lit(NO_CATEGORY)
    ).alias("subcategory")


def get_complete_cards(pages: DataFrame) -> DataFrame:
    """Return cards with a non-null SKU, article, title and subject."""
    return (
        flatten_cards(pages)
        .select("sku", *VARIANT_COLUMNS, *RECENCY_COLUMNS)
        .dropna(subset=["sku", "article", "title", "subject"])
    )


def card_variants(pages: DataFrame) -> DataFrame:
    """Return each distinct variant of a SKU with its card count and latest update time."""
    aggregations = count("*").alias("card_count"), F.max("updated_at").alias(
        "updated_at"
    )
    return (
        get_complete_cards(pages)
        .groupBy("sku", *VARIANT_COLUMNS)
        .agg(*aggregations)
        .select("*", subcategory())
    )


def get_latest_cards(cards: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the latest card for each SKU across organisations, with its subcategory."""
    return latest_per_key(cards, ["sku"], RECENCY_COLUMNS, *extra_aggs).select(
        "*", subcategory()
    )


def upsert_catalog(pages: DataFrame, output_dir: str) -> DataFrame:
    """Upsert pages into the stored catalogue and return the current card for each SKU.

    The ``wb_card_versions`` change log keeps the latest card for each variant of a SKU. That is enough to
    count variants and find the current one, even when pages arrive out of order or are replayed.
    Each upsert writes only the incoming cards.
    """

    def get_latest_variants(cards: DataFrame) -> DataFrame:
        return latest_per_key(cards, ["sku", *VARIANT_COLUMNS], RECENCY_COLUMNS)

    changes = get_latest_variants(get_complete_cards(pages))
    changelog = ChangeLog(
        pages.sparkSession,
        output_dir,
        "wb_card_versions",
        changes.schema,
        get_latest_variants,
    )
    changelog.append(changes)
    return get_latest_cards(changelog.read(), count("*").alias("variant_count")).select(
        "sku",
        "org",
        "article",
        "title",
        "subject",
        "subcategory",
        "manager",
        "updated_at",
        "variant_count",
    )


def listed_offers(pages: DataFrame) -> DataFrame:
    """Return one row per entry in the OZ product lists."""
    return explode_page_entries(pages, "offers").select(
        "org", "entry.product_id", col("entry.offer_id").alias("article")
    )


def offer_catalog(pages: DataFrame) -> DataFrame:
    """Join distinct OZ offers to the name and SKU from their latest valid detail page; ``has_detail`` flags matches."""
    offers = (
        listed_offers(pages)
        .groupBy("org", "product_id", "article")
        .agg(count("*").alias("listed_count"))
    )
    has_detail = col("detail").isNotNull()
    details = (
        pages.where(col("kind") == "offer_detail")
        .withColumn("detail", payload("offer_detail"))
        .groupBy("org", "product_id")
        .agg(max_by("detail", when(has_detail, col("fetch_id"))).alias("detail"))
    )
    return offers.join(
        prepare_for_skew_join(details), ["org", "product_id"], "left"
    ).select(
        *offers.columns, "detail.name", "detail.sku", has_detail.alias("has_detail")
    )


def article_owners(pages: DataFrame) -> DataFrame:
    """Map each OZ article to the alphabetically first organisation that lists it."""
    return listed_offers(pages).groupBy("article").agg(F.min("org").alias("org"))
