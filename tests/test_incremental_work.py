"""Test that the number of rows read by a small incremental batch does not grow with history size."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from cartload.jobs import JOBS
from cartload.streaming import batches
from tests.support import append_parquet_file, settings, write_tables

ROWS_PER_FILE = 100


def make_shop_tables(order_numbers):
    """Build one order, order line, payment and CDC insert event per order number, with ten orders per day."""
    order_dates = {n: date(2020, 1, 1) + timedelta(n // 10) for n in order_numbers}
    orders = [
        {
            "order_number": n,
            "order_date": order_dates[n],
            "status": "Open",
            "customer_number": n % 5,
        }
        for n in order_numbers
    ]
    lines = [
        {
            "order_number": n,
            "product_code": "P",
            "quantity_ordered": 1,
            "price_each": Decimal(1),
        }
        for n in order_numbers
    ]
    payments = [
        {"customer_number": n, "payment_date": order_dates[n], "amount": Decimal(1)}
        for n in order_numbers
    ]
    changes = [
        {
            "change_id": n,
            "op": "I",
            "changed_at": datetime(2020, 1, 1) + timedelta(hours=n),
        }
        for n in order_numbers
    ]
    order_changes = [change | order for change, order in zip(changes, orders)]
    return {
        "order_headers": orders,
        "orderdetails": lines,
        "payments": payments,
        "order_changes": order_changes,
    }


def get_input_row_counts(spark):
    """Return the number of rows each recent stage read from files, keyed by stage ID."""
    jvm_sc = spark.sparkContext._jsc.sc()
    no_filter = spark._jvm.java.util.ArrayList()
    jvm_sc.listenerBus().waitUntilEmpty()
    no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
    stages = (
        jvm_sc.statusStore()
        .stageList(no_filter, False, False, no_quantiles, no_filter)
        .take(300)
    )
    return {
        stage.stageId(): stage.inputRecords()
        for stage in map(stages.apply, range(stages.size()))
    }


@pytest.mark.parametrize(
    ("name", "feed"),
    [
        ("stream_status_board", "order_changes"),
        ("stream_shipment_watch", "order_changes"),
        ("stream_order_sessions", "order_changes"),
        ("stream_sales_dashboard", "orderdetails"),
        ("stream_double_payments", "payments"),
        ("etl_incremental_refresh", "order_changes"),
    ],
)
def test_batch_input_rows_stay_bounded_with_10x_history(
    spark, tmp_path, monkeypatch, name, feed
):
    def measure_batch_input_rows(n_orders):
        data_dir, output_dir = (
            str(tmp_path / f"{prefix}-{n_orders}") for prefix in ("shop", "lake")
        )
        for start in range(0, n_orders, 300):
            write_tables(data_dir, make_shop_tables(range(start, start + 300)))
        JOBS[name](spark, data_dir, output_dir)
        append_parquet_file(
            data_dir,
            feed,
            [
                row | {"change_id": 10**6}
                for row in make_shop_tables([n_orders - 150])[feed]
            ],
        )
        metric_snapshots.append(get_input_row_counts(spark))
        JOBS[name](spark, data_dir, output_dir)
        return sum(
            n_rows
            for stage_id, n_rows in get_input_row_counts(spark).items()
            if stage_id > max(metric_snapshots[-1])
        )

    def record_metrics_at_batch_start():
        metric_snapshots.append(get_input_row_counts(spark))
        return original_releasing()

    metric_snapshots = []
    original_releasing = batches.releasing
    monkeypatch.setattr(batches, "releasing", record_metrics_at_batch_start)
    monkeypatch.setattr("cartload.sources.lake.ROWS_PER_FILE", ROWS_PER_FILE)
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": ROWS_PER_FILE}):
        assert (
            0 < measure_batch_input_rows(3_000) <= 1.5 * measure_batch_input_rows(300)
        )
