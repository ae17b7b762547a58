"""Entity resolution and lookalike detection for customer accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.functions.text import fold
from cartload.operators.components import connected_components
from cartload.operators.frames import join_summary
from cartload.operators.sales_model import get_sales
from cartload.operators.similarity import find_similar_texts, find_similar_sets
from cartload.sources.tables import SourceTables, read_table

_MIN_PHONE_LENGTH = 7


def duplicate_customer_pairs(
    spark: SparkSession, data_dir: str, max_distance: int = 2
) -> DataFrame:
    """Find all pairs of accounts in the same city whose names are within an edit distance of `max_distance`."""
    names = read_table(spark, data_dir, "customers").select(
        F.col("customer_number").alias("id"),
        F.array(fold("country"), fold("city")).alias("block"),
        fold("customer_name").alias("text"),
    )
    return find_similar_texts(names.filter("text != ''"), max_distance).toDF(
        "customer_a", "customer_b", "distance"
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts that are transitively linked by a shared phone number or address.

    Each account is linked only to the lowest customer number with the same phone or address, avoiding all-pairs edges.
    """
    customers = read_table(spark, data_dir, "customers")
    digits = F.regexp_replace("phone", "[^0-9]+", "")
    street = fold("address_line1")
    phone = F.when(F.length(digits) >= _MIN_PHONE_LENGTH, F.array(digits))
    address = F.when(street != "", F.array(fold("country"), fold("city"), street))
    match_keys = customers.select(
        F.col("customer_number").alias("a"),
        F.explode(F.array(phone, address)).alias("trait"),
    )
    shared_keys = (
        match_keys.dropna()
        .groupBy("trait")
        .agg(F.min("a").alias("b"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    components = connected_components(
        join_summary(match_keys, shared_keys, ["trait"], "inner")
    )
    members = components.toDF("customer_number", "cluster_id")
    clustered = customers.join(members, "customer_number", "left").selectExpr(
        "customer_number", "coalesce(cluster_id, customer_number) AS cluster_id"
    )
    return join_summary(
        clustered, members.groupBy("cluster_id").count(), ["cluster_id"]
    ).selectExpr(
        "customer_number", "cluster_id", "coalesce(count, 0) + 1 AS cluster_size"
    )


def lookalike_customers(
    spark: SparkSession,
    data_dir: str,
    min_similarity: float = 0.2,
    min_products: int = 5,
) -> DataFrame:
    """Find all pairs of similar customers by the Jaccard similarity of their purchased products."""
    purchases = get_sales(SourceTables(spark, data_dir)).selectExpr(
        "customer_number AS owner", "product_key AS item"
    )
    pairs = find_similar_sets(purchases.distinct(), min_similarity, min_products)
    return pairs.toDF("customer_a", "customer_b", "n_shared", "similarity")
