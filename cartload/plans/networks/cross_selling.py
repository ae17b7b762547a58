"""Market basket analysis over all order lines, regardless of quantity or missing parent rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.operators import baskets
from cartload.operators.frames import scalar_aggregate
from cartload.operators.sales_model import get_order_lines
from cartload.sources.tables import SourceTables


def products_bought_together(
    spark: SparkSession, data_dir: str, min_orders: int = 5
) -> DataFrame:
    """Find product pairs that co-occur in at least `min_orders` orders, with their confidence and lift."""
    order_products = _read_order_products(spark, data_dir)
    n_orders = scalar_aggregate(order_products, F.count_distinct("basket")).cast(
        "double"
    )
    lift = F.col("n_both") * n_orders / (F.col("n_a").cast("double") * F.col("n_b"))
    return (
        baskets.frequent_pairs(order_products, min_orders)
        .withColumnsRenamed({"name_a": "product_a", "name_b": "product_b"})
        .withColumns({"confidence": F.col("n_both") / F.col("n_a"), "lift": lift})
    )


def frequent_bundles(
    spark: SparkSession, data_dir: str, min_orders: int = 10, min_percent: int = 5
) -> DataFrame:
    """Find all frequent itemsets of three or more products as bundle candidates.

    An itemset must appear in at least `min_orders` orders and in at least `min_percent` percent of each of its
    products' orders. The second threshold prevents bestsellers from appearing in every itemset by chance.
    """
    itemsets = baskets.frequent_sets(
        _read_order_products(spark, data_dir), min_orders, min_percent
    )
    bundles = itemsets.selectExpr(
        "array_join(names, '|') AS bundle", "size(names) AS n_products", "n_baskets"
    )
    return bundles.filter("n_products >= 3")


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by PageRank in the co-purchase graph, to identify anchor products for promotions."""
    return baskets.centrality(_read_order_products(spark, data_dir)).withColumnRenamed(
        "name", "product_key"
    )


def _read_order_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read (order, product) pairs. They form the order lines' primary key, so no deduplication is needed."""
    return get_order_lines(SourceTables(spark, data_dir)).selectExpr(
        "order_number AS basket", "product_key AS name"
    )
