"""Test that streaming jobs match batch results regardless of arrival order, restarts and mid-batch crashes."""

import os
from pathlib import Path

import pytest

from cartload.jobs import JOBS
from cartload.streaming.landing import stream_dump_loads
from tests.awkward_shop import generate_edge_case_tables
from tests.dump_samples import CAMEL_CASE_DUMP
from tests.support import (
    assert_matches_sql,
    crash_before_publishing,
    append_parquet_file,
    to_sorted_rows,
    write_tables,
)

# (job name, source table, last table written per micro-batch). A crash on that write leaves a partial batch.
STREAMS = [
    ("stream_dump_loads", "dump_lines", "arrived_holdings"),
    ("stream_quality_gate", "staged_rows", "gate_quarantine"),
    ("stream_change_landing", "order_changes", "landed_changes"),
    ("stream_order_upsert", "order_changes", "changed_orders"),
    ("stream_daily_order_intake", "order_changes", "daily_order_intake"),
    ("stream_status_board", "order_changes", "status_board_orders"),
    ("stream_shipment_watch", "order_changes", "shipment_watch"),
    ("stream_order_sessions", "order_changes", "order_sessions"),
    ("stream_sales_dashboard", "orderdetails", "monthly_sales"),
    ("stream_double_payments", "payments", "seen_payments"),
    ("stream_credit_holds", "line_changes", "credit_orderdetails"),
]


def split_into_four_batches(feed, rows):
    if feed != "dump_lines":
        return [rows[i::4] for i in range(4)]
    dump_keys = list(
        dict.fromkeys((row["source_id"], row["dump_date"]) for row in rows)
    )
    return [
        [row for row in rows if (row["source_id"], row["dump_date"]) in dump_keys[i::4]]
        for i in range(4)
    ]


@pytest.mark.parametrize(
    ("name", "feed"),
    [("stream_order_upsert", "order_changes"), ("stream_quality_gate", "staged_rows")],
)
def test_stream_starts_with_empty_source_directory(
    spark, tmp_path, output_dir, name, feed
):
    (tmp_path / f"{feed}.parquet").mkdir()
    assert JOBS[name](spark, str(tmp_path), output_dir).isEmpty()
    write_tables(tmp_path, generate_edge_case_tables())
    assert_matches_sql(JOBS[name](spark, str(tmp_path), output_dir), name, tmp_path)


def test_new_file_with_old_modification_time_is_not_skipped(
    spark, tmp_path, output_dir
):
    tables = generate_edge_case_tables()
    name = "stream_sales_dashboard"
    data_dir = write_tables(
        tmp_path / "landing", tables | {"orderdetails": tables["orderdetails"][:100]}
    )
    JOBS[name](spark, data_dir, output_dir)
    os.utime(
        append_parquet_file(data_dir, "orderdetails", tables["orderdetails"][100:]),
        (0, 0),
    )
    assert_matches_sql(JOBS[name](spark, data_dir, output_dir), name, data_dir)


def test_stream_preserves_session_config(spark, awkward_dir):
    conf_before = spark.conf.getAll
    JOBS["stream_change_landing"](spark, awkward_dir)
    assert spark.conf.getAll == conf_before


@pytest.mark.parametrize("files_per_batch", [1, None])
def test_multipart_dump_is_fully_loaded_at_any_batch_size(
    spark, tmp_path, files_per_batch
):
    dump_dir = tmp_path / "the landing" / "source_id=3" / "dump_date=2025-01-02"
    dump_dir.mkdir(parents=True)
    split_index = CAMEL_CASE_DUMP.index("(2,'2024-01-03'")
    (dump_dir / "part-0.sql").write_text(CAMEL_CASE_DUMP[:split_index])
    (dump_dir / "part-1.sql").write_text(CAMEL_CASE_DUMP[split_index:])
    summary_df = stream_dump_loads(
        spark, str(tmp_path / "the landing"), None, files_per_batch, camel_case=True
    )
    assert to_sorted_rows(
        summary_df.select("table_name", "n_files", "n_rows", "n_rejected")
    ) == [
        ("customers", 1, 2, 0),
        ("order_headers", 1, 2, 0),
        ("orderdetails", 1, 2, 0),
        ("payments", 1, 0, 0),
    ]


def test_interrupted_change_log_completes_before_other_logs_resume(
    spark, tmp_path, output_dir
):
    tables = generate_edge_case_tables()
    name = "stream_credit_holds"
    data_dir = write_tables(tmp_path / "landing", tables | {"order_changes": []})
    with crash_before_publishing("credit_order_values", after_writes=1):
        JOBS[name](spark, data_dir, output_dir)
    append_parquet_file(data_dir, "order_changes", tables["order_changes"])
    assert_matches_sql(JOBS[name](spark, data_dir, output_dir), name, data_dir)


def test_completed_batches_clean_up_intermediate_results(
    spark, awkward_dir, output_dir
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.glob("cartload/step-*"))
    JOBS["stream_double_payments"](spark, awkward_dir, output_dir, files_per_batch=2)
    assert set(checkpoint_dir.glob("cartload/step-*")) == paths_before
