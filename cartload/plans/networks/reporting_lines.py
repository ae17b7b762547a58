"""Traverse the employee hierarchy to any depth, allowing for cycles and missing managers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.functions.money import to_money
from cartload.operators.chains import resolve_chains, compute_subtree_totals
from cartload.operators.sales_model import aggregate_customer_sales
from cartload.sources.scratch import materialize
from cartload.sources.tables import SourceTables, Tables


def employee_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each employee's reporting chain to its root, and flag broken or cyclic chains."""
    chains = resolve_chains(_get_reporting_edges(SourceTables(spark, data_dir)))
    return chains.toDF(
        "employee_number", "chain_status", "top_employee", "depth", "chain_path"
    )


def manager_team_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up team size, customer count and revenue over each employee and their direct and indirect reports."""
    tables = SourceTables(spark, data_dir)
    sales_rep_totals = (
        tables["customers"]
        .join(aggregate_customer_sales(tables), "customer_number", "left")
        .groupBy(F.col("sales_rep_employee_number").alias("node"))
        .agg(F.count("*").alias("n_customers"), F.sum("revenue").alias("revenue"))
    )
    employee_totals = materialize(
        _get_reporting_edges(tables)
        .join(sales_rep_totals, "node", "left")
        .select(
            "node",
            "parent",
            F.lit(1).cast("bigint").alias("team_size"),
            F.coalesce("n_customers", F.lit(0)).alias("team_customers"),
            to_money("revenue").alias("team_revenue"),
        )
    )
    team_totals = compute_subtree_totals(
        employee_totals, ["team_size", "team_customers", "team_revenue"]
    )
    joined = employee_totals.selectExpr("node", "team_revenue AS own_revenue").join(
        team_totals, "node"
    )
    return joined.withColumnRenamed("node", "employee_number")


def _get_reporting_edges(tables: Tables) -> DataFrame:
    return tables["employees"].selectExpr(
        "employee_number AS node", "reports_to AS parent"
    )
