"""Test physical plans for properties that matter at scale: column pruning, skew handling and no nested loop joins."""

import re

import pytest
from pyspark.sql import functions as F

from cartload.jobs import JOB_GROUPS
from cartload.operators import similarity
from cartload.operators.dumps import filter_latest_files, parse_dumps
from cartload.operators.frames import join_summary
from cartload.operators.sales_model import build_sales_fact
from cartload.plans.loading.dump_text import dump_ingest
from cartload.plans.quality.row_counts import (
    table_row_counts,
    validate_tables,
    validation_summary,
)
from cartload.plans.reports.sales import sales_by_country
from cartload.retail import TABLES
from cartload.streaming.revenue import find_new_duplicate_payments
from tests.support import get_final_plan, settings

# Simulate a cluster where no table is small enough to broadcast, with skew thresholds scaled down to the test data.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
}


def make_skewed_df(spark, *columns):
    """Select `columns` from synthetic data where `hot` is 0 for a third of the rows and unique otherwise."""
    return (
        spark.range(90_000, numPartitions=12)
        .withColumn("hot", F.expr("IF(id % 3 = 0, 0, id)"))
        .selectExpr(*columns)
    )


def count_rows_per_partition(df):
    return [n for _, n in df.groupBy(F.spark_partition_id()).count().collect()]


def max_partition_share(df):
    """Return the fraction of rows in the largest partition."""
    sizes = count_rows_per_partition(df)
    return max(sizes) / sum(sizes)


def get_scanned_columns(plan):
    return {
        name
        for scan in re.findall(r"FileScan parquet \[(.*?)\]", plan)
        for name in re.findall(r"(\w+)#", scan)
    }


def test_report_scans_prune_unused_columns(spark, sample_dir):
    assert (
        get_scanned_columns(get_final_plan(table_row_counts(spark, sample_dir)))
        == set()
    )
    required_columns = {
        "order_number",
        "quantity_ordered",
        "price_each",
        "customer_number",
        "country",
    }
    assert (
        get_scanned_columns(get_final_plan(sales_by_country(spark, sample_dir)))
        == required_columns
    )


def test_counting_dump_lines_does_not_decode_values(spark, sample_dir):
    assert "raw_values" not in get_final_plan(validation_summary(spark, sample_dir))


def test_dump_ingest_decodes_each_tuple_once(spark, sample_dir):
    optimized_plan = (
        dump_ingest(spark, sample_dir)._jdf.queryExecution().optimizedPlan().toString()
    )
    assert sum("split(replace(" in node for node in optimized_plan.split("+- ")) == 1


@pytest.mark.parametrize(
    "job", JOB_GROUPS["Checks"] + JOB_GROUPS["Profiles"] + JOB_GROUPS["Reports"]
)
def test_plan_has_no_nested_loop_joins_or_python_udfs(spark, awkward_dir, job):
    options = {"expected_rows": {"offices": 4}} if job is validate_tables else {}
    plan = (
        job(spark, awkward_dir, **options)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)


def test_join_summary_uses_skew_join_even_before_aggregation_on_join_key(spark):
    df = make_skewed_df(spark, "hot", "xxhash64(id) AS value")
    with settings(spark, LARGE_SCALE_SETTINGS):
        joined_df = join_summary(df, df.groupBy("hot").count(), ["hot"])
        assert "skew=true" in get_final_plan(
            joined_df.groupBy("hot", "count").agg(F.max("value"))
        )


def test_sales_fact_uses_skew_joins_for_product_order_and_customer(spark):
    line_exprs = [
        "md5(hot || '') AS product_code",
        "id AS quantity_ordered",
        "1 AS price_each",
        "1 AS order_line_number",
    ]
    order_exprs = [
        "current_date() AS order_date",
        "current_date() AS shipped_date",
        "'x' AS status",
    ]
    tables = {
        "orderdetails": make_skewed_df(
            spark, "IF(id % 3 = 1, 0, id) AS order_number", *line_exprs
        ),
        "order_headers": make_skewed_df(
            spark,
            "xxhash64(id) AS order_number",
            "hot AS customer_number",
            *order_exprs,
        ),
        "customers": make_skewed_df(spark, "id AS customer_number", "'x' AS country"),
        "products": make_skewed_df(
            spark,
            "md5(id || '') AS product_code",
            "'x' AS product_line",
            "'x' AS product_vendor",
        ),
    }
    with settings(
        spark,
        LARGE_SCALE_SETTINGS
        | {"spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"},
    ):
        assert get_final_plan(build_sales_fact(tables)).count("skew=true") == 3


def test_single_large_dump_is_parsed_in_parallel(spark):
    line_expr = "IF(id = 0, 'insert into `t`(`a`) values', concat('(', id, '),'))"
    lines_df = make_skewed_df(
        spark,
        "1L + id DIV 80000 AS source_id",
        "current_date() AS dump_date",
        "id AS line_no",
        line_expr,
    )
    lines_df = lines_df.toDF("source_id", "dump_date", "line_no", "line_bytes")
    with settings(spark, LARGE_SCALE_SETTINGS):
        parsed_df = parse_dumps(
            filter_latest_files(lines_df), TABLES, lines_per_slice=500
        ).filter("raw_values IS NOT NULL")
        assert parsed_df.count() == 79_999 and max_partition_share(parsed_df) < 0.15


def test_duplicate_payment_detection_spreads_hot_key_across_tasks(spark):
    payment_exprs = [
        "7L AS customer_number",
        "10 AS amount",
        "0 AS day",
        "string(id) AS check_number",
        "true AS is_new",
    ]
    with settings(spark, LARGE_SCALE_SETTINGS):
        pairs_df = find_new_duplicate_payments(
            spark.range(2_500).selectExpr(*payment_exprs), 3
        )
        assert (
            pairs_df.count() == 2_500 * 2_499 // 2
            and max_partition_share(pairs_df) < 0.4
        )


def match_names_with_common_prefix(spark):
    names_df = spark.range(200).selectExpr(
        "id", "0 AS block", "concat(repeat('x', 16), md5(string(id))) AS text"
    )
    return similarity.find_similar_texts(names_df, max_distance=2)


def match_sets_with_hot_item(spark):
    return similarity.find_similar_sets(
        spark.range(200).selectExpr("id AS owner", "'x' AS item"), 0.2, min_size=1
    )
