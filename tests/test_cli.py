"""Test the command-line interface."""

import json

import pytest

from cartload.cli import build_parser, main
from cartload.jobs import JOBS
from tests.support import query_duckdb, append_parquet_file, to_sorted_rows


def test_every_job_has_help(capsys):
    parser = build_parser()
    for name in JOBS:
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert name in capsys.readouterr().out and name in parser.format_help()


def test_cli_passes_options_to_job_and_saves_result(spark, awkward_dir, tmp_path):
    output_path = str(tmp_path / "result")
    options = [
        "--exclude-statuses",
        "Cancelled",
        "ON HOLD ",
        "--top",
        "2",
        "--save",
        output_path,
    ]
    assert main(["sales_by_product_line", awkward_dir, *options], spark) == 0
    expected_sql = """
        SELECT line_key, sum(revenue) FROM {sold_lines} WHERE status_key NOT IN ('cancelled', 'on hold')
        GROUP BY 1 ORDER BY 2 DESC LIMIT 2
    """
    assert to_sorted_rows(
        spark.read.parquet(output_path).select("line_key", "revenue")
    ) == to_sorted_rows(query_duckdb(awkward_dir, expected_sql))


def test_stored_tables_are_validated_even_if_some_are_missing(spark, tmp_path):
    append_parquet_file(tmp_path, "offices", [{"office_code": "1"}])
    append_parquet_file(tmp_path, "payments", [])
    expected_counts = {"offices": 1, "payments": 2, "products": 0, "visits": 0}
    output_path = str(tmp_path / "report")
    options = ["--expected-rows", json.dumps(expected_counts), "--save", output_path]
    assert main(["validate_tables", str(tmp_path), *options], spark) == 1
    assert to_sorted_rows(spark.read.parquet(output_path)) == [
        ("offices", 1, 1, "ok", True),
        ("payments", 2, 0, "empty", False),
        ("products", 0, None, "missing", False),
        ("visits", 0, None, "missing", False),
    ]
