"""Build the aggregate tables for the sales dashboard."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.functions.money import sum_money
from cartload.naming import NameMapping, build_shop_name_mapping
from cartload.operators.conform import admit, screen
from cartload.operators.dumps import (
    IS_VALID_TUPLE,
    LINE_KEY,
    filter_latest_files,
    parse_dumps,
    rejected_lines,
)
from cartload.operators.frames import union_all
from cartload.operators.profiling import HLL_PRECISION
from cartload.operators.records import bind_columns, partition_by_table
from cartload.operators.sales_model import build_sales_fact
from cartload.plans.warehouse.star import write_star_model
from cartload.retail import TABLE_NAMES, TABLES
from cartload.schema import TableSpec
from cartload.session import run_concurrently
from cartload.sources.dump_files import read_dump_lines
from cartload.sources.lake import Lake
from cartload.sources.scratch import materialize
from cartload.sources.tables import SourceTables

DIMENSIONS = ("line_key", "country_key", "order_year")
_SOURCE_KEY = ["source_id"]


def dashboard_cube(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dimensions: Sequence[str] = DIMENSIONS,
) -> DataFrame:
    """Write a cube of order line counts and revenue by product line, country and year, with all subtotals.

    `subtotal_level` is a bitmask of the rolled-up dimensions, with the first dimension in the most significant bit.
    It distinguishes subtotal nulls from nulls caused by a missing product or customer.
    """
    # The cube copies each input row once per grouping set, so pre-aggregate the order lines to its finest grain.
    base_aggregates = (
        build_sales_fact(SourceTables(spark, data_dir))
        .groupBy(*dimensions)
        .agg(F.count("*").alias("n_lines"), F.sum("revenue").alias("revenue"))
    )
    cube = base_aggregates.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("subtotal_level"),
        F.sum("n_lines").alias("n_lines"),
        sum_money("revenue").alias("revenue"),
    )
    result = cube.select("subtotal_level", *dimensions, "n_lines", "revenue")
    return Lake(spark, output_dir).write("dashboard_cube", result)


def approx_customer_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct customers at every level of the dashboard's cube.

    Distinct counts are not additive, but HyperLogLog sketches can be merged. `customer_sketches` stores one
    bounded-size sketch per product line, country and month, and every level is computed from that table alone.
    """
    sketches = (
        build_sales_fact(SourceTables(spark, data_dir))
        .groupBy(*DIMENSIONS, "order_month")
        .agg(
            F.count("*").alias("n_lines"),
            F.hll_sketch_agg("customer_number", HLL_PRECISION).alias("customers"),
        )
    )
    stored_sketches = Lake(spark, output_dir).write("customer_sketches", sketches)
    cube = stored_sketches.cube(*DIMENSIONS).agg(
        F.grouping_id().cast("int").alias("subtotal_level"),
        F.sum("n_lines").alias("n_lines"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("approx_customers"),
    )
    return cube.select("subtotal_level", *DIMENSIONS, "n_lines", "approx_customers")


def dumps_to_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    camel_case: bool = False,
) -> DataFrame:
    """Run the full pipeline from each source's latest dump to the dashboard's sales by product line and by country.

    Loading is strict: unparseable lines go to `rejected_lines`, and rows with missing or invalid values or a
    duplicate key to `rejected_rows`. Accepted rows are loaded into the star schema, the only source for the panels.
    """
    lake = Lake(spark, output_dir)
    tables = _load_with_quarantine(
        filter_latest_files(read_dump_lines(spark, data_dir)),
        build_shop_name_mapping(camel_case),
        lake,
    )
    fact = write_star_model(tables, lake, _SOURCE_KEY)["fact_sales"]
    order_key = [*_SOURCE_KEY, "order_number"]
    panels = (
        fact.withColumnsRenamed({"line_key": "product_line", "country_key": "country"})
        .unpivot(
            [*order_key, "quantity_ordered", "revenue"],
            ["product_line", "country"],
            "panel",
            "label",
        )
        .groupBy("panel", "label")
        .agg(
            F.count_distinct(*order_key).alias("n_orders"),
            F.sum("quantity_ordered").alias("units"),
            sum_money("revenue").alias("revenue"),
        )
    )
    return lake.write("dashboard_panels", panels)


def _load_with_quarantine(
    lines: DataFrame, name_mapping: NameMapping, lake: Lake
) -> dict[str, DataFrame]:
    """Return the accepted rows of each declared table, with `source_id`, and quarantine the rest."""
    parsed = partition_by_table(
        parse_dumps(lines, TABLES, name_mapping).filter("is_tuple")
    )
    records = parsed.filter(IS_VALID_TUPLE)
    raw_columns = [*LINE_KEY, "table_name", "column_names", "raw_values"]

    def validate_table(spec: TableSpec) -> DataFrame:
        return materialize(
            admit(
                screen(bind_columns(records, spec, raw_columns), spec),
                spec,
                "line_no",
                _SOURCE_KEY,
            )
        )

    validated_tables = dict(
        zip(TABLE_NAMES, run_concurrently(lake.spark, validate_table, TABLES))
    )
    validation_results = [
        df.select(*raw_columns, "verdict", "first_bad_column")
        for df in validated_tables.values()
    ]
    unknown_table_rows = records.filter("declared_table IS NULL").selectExpr(
        *raw_columns, "'unknown_table' AS verdict"
    )
    lake.table("rejected_lines").replace(rejected_lines(parsed))
    lake.table("rejected_rows").replace(
        union_all([*validation_results, unknown_table_rows]).filter(
            "verdict != 'accepted'"
        )
    )
    return {
        spec.name: validated_tables[spec.name]
        .filter("verdict = 'accepted'")
        .selectExpr(*_SOURCE_KEY, *spec.column_names)
        for spec in TABLES
    }
