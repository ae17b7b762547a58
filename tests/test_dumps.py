"""Test SQL dump parsing, ingestion, validation and export."""

import random
from datetime import date

import pytest

from cartload.operators.counts import ReconciliationError
from cartload.operators.dumps import parse_definition_lines, parse_dumps
from cartload.plans.loading import dump_text
from cartload.plans.loading.dump_text import (
    dump_export,
    dump_ingest,
    dump_rejects,
    dump_schema_drift,
    dump_snapshot_diff,
)
from cartload.plans.quality.row_counts import check_tables_present
from cartload.plans.reports.sales import sales_by_country
from cartload.retail import TABLES
from cartload.sources.dump_files import read_dump_lines, write_dump
from cartload.sources.lake import Lake
from cartload.sources.tables import read_table
from tests.dump_samples import CAMEL_CASE_DUMP, write_single_dump, write_as_text_files
from tests.support import (
    assert_matches_sql,
    query_duckdb,
    to_sorted_rows,
    settings,
    write_tables,
)


def test_string_literals_are_unescaped_once_from_left_to_right(spark, tmp_path):
    literals = {
        "NULL": None,
        "'NULL'": "NULL",
        "-007.50": "-007.50",
        "''": "",
        "''''": "'",
        r"'a\\n\n\r\t\q\"'": 'a\\n\n\r\tq"',
        r"'ends\''": "ends'",
        r"'ends\\'": "ends\\",
        "'),(; insert into `x`(`y`) values'": "),(; insert into `x`(`y`) values",
        "'" + r"long\'" * 100_000 + "'": "long'" * 100_000,
    }
    path = write_single_dump(
        tmp_path,
        "Insert Into `t` ( `v` ) Values",
        *(f"({literal}), \r" for literal in literals),
    )
    assert [
        row.raw_value for row in dump_ingest(spark, path).orderBy("line_no").collect()
    ] == list(literals.values())


def test_parser_matches_crosscheck_sql_on_random_lines(spark, tmp_path):
    # Generate lines from syntactically significant fragments, including invalid UTF-8.
    rng = random.Random(5)
    fragments = [
        b"'",
        b"'",
        b"''",
        b",",
        b",",
        b"\\",
        b"NULL",
        b"n",
        b"1",
        b"-",
        b".",
        b")",
        b" ",
        b"\r",
        b"\xe2\x80",
    ]

    def generate_value():
        content = b"".join(rng.choices(fragments, k=rng.randint(0, 3)))
        return rng.choice(
            [content, b"'" + content + b"'", b"'" + content + b"'", b"NULL", b"-1.5"]
        )

    lines = [b"insert into `t`(`a`,`b`) values"]
    lines += [
        b"("
        + generate_value()
        + b","
        + generate_value()
        + rng.choice([b"),", b");", b"), \r", b")"])
        for _ in range(20_000)
    ]
    file_key = {"source_id": 1, "dump_date": date(2025, 1, 1)}
    rows = [
        file_key | {"line_no": line_no, "line_bytes": line}
        for line_no, line in enumerate(lines)
    ]
    data_dir = write_tables(tmp_path, {"dump_lines": rows})
    assert_matches_sql(dump_ingest(spark, data_dir), "dump_ingest", data_dir)
    assert_matches_sql(dump_rejects(spark, data_dir), "dump_rejects", data_dir)


def test_rejected_lines_report_first_reason_and_preserve_raw_bytes(
    spark, tmp_path, output_dir
):
    # Deliberately malformed input; the surrogate escape encodes the invalid byte 0xE9.
    path = write_single_dump(
        tmp_path,
        "(1,",
        "insert into `t`(`a`,`b`) values",
        "(1,'\udce9),",
        "(1,2)",
        "(1,2,3),",
        "(1,2);",
    )
    rejected_df = dump_rejects(spark, path, output_dir).select(
        "line_no", "reason", "n_columns", "n_values"
    )
    assert to_sorted_rows(rejected_df) == [
        (1, "no_header", None, None),
        (3, "malformed", 2, None),
        (4, "malformed", 2, None),
        (5, "wrong_count", 2, 3),
    ]
    assert (
        Lake(spark, output_dir)
        .read("rejected_lines")
        .filter("line_no = 3")
        .first()
        .line_bytes
        == b"(1,'\xe9),"
    )


@pytest.mark.parametrize("split_bytes", ["700", "128m"])
def test_read_dump_lines_is_independent_of_split_size(
    spark, awkward_dir, tmp_path, split_bytes
):
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": split_bytes,
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        lines = to_sorted_rows(
            read_dump_lines(spark, write_as_text_files(awkward_dir, tmp_path))
        )
    assert lines == to_sorted_rows(query_duckdb(awkward_dir, "FROM dump_lines"))


@pytest.mark.parametrize("lines_per_slice", [1, 7])
def test_headers_and_definitions_propagate_across_slices(
    spark, awkward_dir, lines_per_slice
):
    lines_df = read_dump_lines(spark, awkward_dir)
    assert to_sorted_rows(
        parse_dumps(lines_df, TABLES, lines_per_slice=lines_per_slice)
    ) == to_sorted_rows(parse_dumps(lines_df, TABLES))
    assert to_sorted_rows(
        parse_definition_lines(lines_df, lines_per_slice)
    ) == to_sorted_rows(parse_definition_lines(lines_df))


def test_export_fails_reconciliation_when_values_change(
    spark, awkward_dir, monkeypatch
):
    def write_without_nulls(tables, specs, folder):
        write_dump({name: df.fillna("") for name, df in tables.items()}, specs, folder)

    monkeypatch.setattr(dump_text, "write_dump", write_without_nulls)
    with pytest.raises(ReconciliationError, match="customers"):
        dump_export(spark, awkward_dir)


def test_ingest_rejects_multiple_files_in_unpartitioned_directory(spark, tmp_path):
    (tmp_path / "a.sql").write_text("insert into `t`(`v`) values\n(1);\n")
    (tmp_path / "b.sql").write_text("(2);\n")
    with pytest.raises(ValueError, match="b.sql is one of several files"):
        dump_ingest(spark, str(tmp_path))


def test_dump_checks_handle_camel_case_and_implicitly_nullable_columns(spark, tmp_path):
    columns = (
        "  `orderNumber` bigint NOT NULL,\n  `comments` text,\n  `status` varchar(15)"
    )
    ddl = f"CREATE TABLE `orders` (\n{columns}\n);\n"
    for day, price in ((1, "0.70"), (2, "0.75")):
        partition_dir = tmp_path / "source_id=1" / f"dump_date=2025-01-0{day}"
        partition_dir.mkdir(parents=True)
        write_single_dump(partition_dir, ddl + CAMEL_CASE_DUMP.replace("0.70", price))
    changes_df = dump_snapshot_diff(spark, str(tmp_path), camel_case=True)
    assert [row[2:] for row in to_sorted_rows(changes_df)] == [
        ("orderdetails", "2|t-1", "update", "price_each")
    ]
    orders_filter = "table_name = 'order_headers' AND dump_date = '2025-01-02'"
    assert (
        check_tables_present(spark, str(tmp_path), camel_case=True)
        .filter(orders_filter)
        .first()
        .status
        == "ok"
    )
    drift_df = (
        dump_schema_drift(spark, str(tmp_path), camel_case=True)
        .filter(orders_filter)
        .select("column_name", "drift")
    )
    dropped_columns = dict.fromkeys(
        ["order_date", "required_date", "shipped_date", "customer_number"], "dropped"
    )
    assert dict(drift_df.collect()) == dropped_columns | {"status": "changed"}
