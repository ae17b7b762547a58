"""Tests for job outputs in the lake and the catalog, including crash recovery and reruns."""

import shutil
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from cartload.plans.loading.staged import (
    coerce_lenient,
    conform_schema,
    strict_load_quarantine,
    upsert_customers,
)
from cartload.plans.networks.referential import orphan_cascade, referential_subset
from cartload.plans.quality.constraints import check_foreign_keys
from cartload.plans.warehouse.order_changes import (
    etl_incremental_refresh,
    merge_order_changes,
)
from cartload.plans.warehouse.storage import (
    lake_compaction,
    write_daily_change_files,
    replace_tables,
)
from cartload.retail import TABLE_NAMES, TABLES
from cartload.sources.lake import Lake
from cartload.sources.tables import read_table
from tests.awkward_shop import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    crash_before_publishing,
    query_duckdb,
    append_parquet_file,
    to_sorted_rows,
    write_tables,
)


@pytest.mark.parametrize("job", [conform_schema, coerce_lenient])
def test_staged_rows_are_written_with_declared_schemas(
    spark, awkward_dir, output_dir, job
):
    job(spark, awkward_dir, output_dir)
    for spec in TABLES:
        expected_dtypes = [(column.name, column.spark_type) for column in spec.columns]
        assert Lake(spark, output_dir).read(spec.name).dtypes[:-2] == expected_dtypes


def test_strict_load_preserves_existing_rows_and_quarantines_raw_values(
    spark, awkward_dir, output_dir
):
    strict_load_quarantine(spark, awkward_dir, output_dir)
    lake = Lake(spark, output_dir)
    for spec in TABLES:
        stored_df = lake.read(spec.name)
        assert set(
            to_sorted_rows(query_duckdb(awkward_dir, f"FROM {spec.name}"))
        ) <= set(to_sorted_rows(stored_df))
        keys = [
            tuple(str(part).rstrip(" ").lower() for part in key)
            for key in to_sorted_rows(stored_df.select(*spec.key))
        ]
        assert len(keys) == len(set(keys))
    rejected_sql = "FROM staged_rows SEMI JOIN (FROM {strict_load_quarantine} WHERE verdict <> 'accepted') USING (row_id)"
    quarantined_df = lake.read("quarantine").select("row_id", "table_name", "cells")
    assert to_sorted_rows(quarantined_df) == to_sorted_rows(
        query_duckdb(awkward_dir, rejected_sql)
    )


def test_upsert_customers_is_idempotent(spark, awkward_dir, output_dir):
    first_run_rows = to_sorted_rows(
        upsert_customers(spark, awkward_dir, output_dir).drop("outcome")
    )
    second_run_df = upsert_customers(spark, awkward_dir, output_dir)
    assert to_sorted_rows(second_run_df.drop("outcome")) == first_run_rows
    assert to_sorted_rows(second_run_df.select("outcome").distinct()) == [
        ("unchanged",)
    ]


def test_replace_tables_overwrites_definitions_and_preserves_unrelated_tables(
    spark, awkward_dir, output_dir
):
    spark.sql("CREATE DATABASE refreshed")
    spark.range(3).write.saveAsTable("refreshed.customers")
    spark.range(4).write.saveAsTable("refreshed.notes")
    assert_matches_sql(
        replace_tables(spark, awkward_dir, output_dir, "refreshed"),
        "replace_tables",
        awkward_dir,
    )
    assert spark.table("refreshed.notes").count() == 4


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (merge_order_changes, "order_states"),
        (etl_incremental_refresh, "fact_sales_by_month"),
        (etl_incremental_refresh, "applied_changes"),
    ],
)
def test_cdc_handles_out_of_order_changes_duplicates_and_crashes(
    spark, awkward_dir, tmp_path, output_dir, job, table
):
    tables = generate_edge_case_tables()
    changes = sorted(tables["order_changes"], key=lambda change: change["changed_at"])
    newer_dir = write_tables(
        tmp_path / "newer", tables | {"order_changes": changes[200:]}
    )
    older_dir = write_tables(
        tmp_path / "older", tables | {"order_changes": changes[:250]}
    )

    assert_matches_sql(job(spark, newer_dir, output_dir), job.__name__, newer_dir)
    first_run_rows = to_sorted_rows(Lake(spark, output_dir).read(table))
    with crash_before_publishing(table):
        job(spark, older_dir, output_dir)
    assert to_sorted_rows(Lake(spark, output_dir).read(table)) == first_run_rows
    assert_matches_sql(job(spark, older_dir, output_dir), job.__name__, awkward_dir)
    assert_matches_sql(job(spark, newer_dir, output_dir), job.__name__, awkward_dir)


def test_incremental_refresh_rewrites_only_affected_month_partitions(
    spark, tmp_path, output_dir
):
    def make_order(number, month):
        day = date(2024, month, 5)
        return {
            "order_number": number,
            "order_date": day,
            "required_date": day,
            "status": "x",
            "customer_number": 1,
        }

    line = {
        "product_code": "P",
        "quantity_ordered": 1,
        "price_each": Decimal(1),
        "order_line_number": 1,
    }
    tables = {
        "order_headers": [make_order(1, 1), make_order(2, 2)],
        "orderdetails": [line | {"order_number": n} for n in (1, 2)],
    }
    data_dir = write_tables(tmp_path / "shop", tables)
    etl_incremental_refresh(spark, data_dir, output_dir)
    fact_table = Lake(spark, output_dir).table("fact_sales_by_month")
    january_file, _ = sorted(fact_table.read().inputFiles())

    timestamp = datetime(2025, 1, 1)
    move_to_march = {
        "change_id": 1,
        "op": "U",
        "changed_at": timestamp,
        "received_at": timestamp,
    } | make_order(2, 3)
    append_parquet_file(data_dir, "order_changes", [move_to_march])
    totals_df = etl_incremental_refresh(spark, data_dir, output_dir)
    assert sorted(row.order_month.month for row in totals_df.collect()) == [1, 3]
    refreshed_manifest = fact_table.manifest()
    assert january_file in fact_table.read().inputFiles()
    etl_incremental_refresh(spark, data_dir, output_dir)
    assert fact_table.manifest() == refreshed_manifest


def test_landing_writes_one_file_per_change_month_and_received_date(
    spark, sample_dir, output_dir
):
    landing_table = Lake(spark, output_dir).table("landed", ["change_month"])
    write_daily_change_files(
        read_table(spark, sample_dir, "order_changes"), landing_table
    )
    month_date_pairs = query_duckdb(
        sample_dir,
        "SELECT DISTINCT date_trunc('month', changed_at), received_at::DATE FROM order_changes",
    )
    assert len(landing_table.read().inputFiles()) == month_date_pairs.num_rows


def test_compaction_writes_one_file_per_small_partition_and_preserves_rows(
    spark, any_dir, output_dir
):
    expected_sql = """
        SELECT date_trunc('month', changed_at)::DATE, count(*), count(DISTINCT change_id),
               count(DISTINCT received_at::DATE), max(received_at), 1
        FROM order_changes GROUP BY 1
    """
    monthly_stats = to_sorted_rows(lake_compaction(spark, any_dir, output_dir))
    assert monthly_stats == to_sorted_rows(query_duckdb(any_dir, expected_sql))
    assert len(list(Path(output_dir).rglob("*.parquet"))) == len(monthly_stats)


def test_orphan_cascade_removes_all_orphans_and_row_counts_reconcile(
    spark, awkward_dir, output_dir
):
    n_removed = orphan_cascade(spark, awkward_dir, output_dir).count()
    assert check_foreign_keys(spark, output_dir).filter("n_orphans > 0").isEmpty()
    n_before = sum(read_table(spark, awkward_dir, name).count() for name in TABLE_NAMES)
    n_after = sum(read_table(spark, output_dir, name).count() for name in TABLE_NAMES)
    assert n_after + n_removed == n_before


def test_referential_subset_copies_rows_unchanged(spark, awkward_dir, output_dir):
    referential_subset(spark, awkward_dir, output_dir)
    for name in TABLE_NAMES:
        subset = set(to_sorted_rows(read_table(spark, output_dir, name)))
        assert subset and subset <= set(
            to_sorted_rows(query_duckdb(awkward_dir, f"FROM {name}"))
        )
