"""Tests that an incremental refresh joins only the lines of changed orders."""

from datetime import date, datetime
from decimal import Decimal

from cartload.plans.warehouse.order_changes import etl_incremental_refresh
from tests.support import (
    assert_matches_sql,
    append_parquet_file,
    measure_shuffled_rows,
    write_tables,
)


def test_unchanged_lines_are_shuffled_only_for_write(spark, tmp_path, output_dir):
    base_order = {"order_date": date(2024, 1, 5), "status": "x", "customer_number": 1}
    base_line = {"quantity_ordered": 2, "price_each": Decimal("1.25")}
    lines = [
        base_line | {"order_number": n, "product_code": str(p)}
        for n in range(500)
        for p in range(20)
    ]
    tables = {
        "order_headers": [base_order | {"order_number": n} for n in range(500)],
        "orderdetails": lines,
    }
    data_dir = write_tables(tmp_path / "shop", tables)
    results = []
    etl_incremental_refresh(spark, data_dir, output_dir)

    base_change = base_order | {
        "op": "U",
        "changed_at": datetime(2025, 1, 1),
        "status": "y",
    }
    append_parquet_file(
        data_dir,
        "order_changes",
        [base_change | {"change_id": n, "order_number": n} for n in (0, 255, 256, 499)],
    )
    shuffle_counts = measure_shuffled_rows(
        spark,
        lambda: results.append(etl_incremental_refresh(spark, data_dir, output_dir)),
    )
    assert sum(n >= 9_000 for n in shuffle_counts) == 1
    assert_matches_sql(results[0], "etl_incremental_refresh", data_dir)
