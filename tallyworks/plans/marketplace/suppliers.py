"""Map suppliers to marketplace articles."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, trim


def map_supplier_articles(
    articles: DataFrame,
    supplier_products: DataFrame,
    suppliers: DataFrame,
    marketplaces: DataFrame,
) -> DataFrame:
    """Return distinct (supplier_name, article, marketplace) rows for products that have a supplier article.

    ``articles`` has columns product_id, marketplace_id and article; ``supplier_products`` has product_id,
    supplier_id and supplier_article; ``suppliers`` and ``marketplaces`` have id and name. Lookups are
    left joins, so unmatched rows are kept with nulls.
    """
    supplied_products = supplier_products.where(
        col("supplier_article").isNotNull()
    ).select("product_id", "supplier_id")
    return (
        supplied_products.distinct()
        .join(articles, "product_id", "left")
        .join(
            suppliers.selectExpr("id as supplier_id", "name as supplier_name"),
            "supplier_id",
            "left",
        )
        .join(
            marketplaces.selectExpr("id as marketplace_id", "name as marketplace"),
            "marketplace_id",
            "left",
        )
        .select("supplier_name", trim("article").alias("article"), "marketplace")
        .distinct()
    )
