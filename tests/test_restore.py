"""Test restoring dumps from their embedded DDL against hand-computed results and a sequential reference parser."""

import re
from collections import Counter
from datetime import date
from decimal import Decimal
from itertools import permutations

from pyspark.sql import functions as F

from cartload.operators import exports
from cartload.plans.loading.restore import restore_exports
from cartload.sources.dump_files import read_dump_lines
from cartload.sources.lake import Lake
from tests.dump_samples import write_single_dump
from tests.support import query_duckdb, to_sorted_rows, write_tables

# Synthetic dump, intentionally malformed.
SAMPLE_EXPORT = r"""(0,'before any header'),
INSERT INTO `Visits` VALUES (1,'before its definition');
CREATE TABLE `Visits` (
  `note` varchar(9),
  `id` int(11)
);
INSERT INTO `Visits` VALUES ('a),(b',7),(NULL,99999);
CREATE TABLE IF NOT EXISTS `Visits` (
  `id` smallint(6) NOT NULL AUTO_INCREMENT,
  `note` varchar(3) NOT NULL,
  `Note` mediumblob,
  `note` int NOT NULL,
  `source_id` decimal(4,2) DEFAULT NULL,
  `seen on` date NOT NULL,
  PRIMARY KEY (`note`,`id`),
  KEY `x` (`id`),
  CONSTRAINT `a` FOREIGN KEY (`id`) REFERENCES `guests` (`no`),
  CONSTRAINT `b` FOREIGN KEY (`id`) REFERENCES `other` (`no`)
) ENGINE=InnoDB;
insert  into `Visits`(`Note`,`note`,`source_id`,`seen on`,`extra`) values
(0xFF00,0xC3A9FF,'123.456','1970-01-11',1),(1,2),('x','y',-0.005,'never',1), (1,2,3,4,5);
INSERT INTO `undefined` (`a`) VALUES (1);
CREATE TABLE `guests` (
  `no` datetime"""


def test_schema_and_catalog_use_last_table_definition(spark, tmp_path, output_dir):
    result_df = restore_exports(
        spark, write_single_dump(tmp_path, SAMPLE_EXPORT), output_dir
    )
    assert [
        row[2:] for row in result_df.orderBy("table_name", "position").collect()
    ] == [
        ("Visits", "id", 1, "smallint(6)", True, 2, "guests", 4, 0, 7 + 32767),
        ("Visits", "note", 2, "varchar(3)", True, 1, None, 4, 0, 6),
        ("Visits", "Note", 3, "mediumblob", False, None, None, 4, 2, 3),
        (
            "Visits",
            "source_id",
            4,
            "decimal(4,2)",
            False,
            None,
            None,
            4,
            2,
            Decimal("99.98"),
        ),
        ("Visits", "seen on", 5, "date", True, None, None, 4, 3, 10),
        ("guests", "no", 1, "datetime", False, None, None, 0, 0, 0),
    ]
    lake = Lake(spark, output_dir)
    assert sorted(
        to_sorted_rows(
            lake.read("export_rejects").select("line_no", "tuple_no", "reason")
        )
    ) == [
        (1, 1, "no_header"),
        (2, 1, "wrong_count"),
        (21, 2, "wrong_count"),
        (21, 4, "broken"),
        (22, 1, "no_definition"),
    ]
    lake_table_name = (
        lake.read("export_catalogue").filter("parent_column = 'no'").first().stored_as
    )
    stored_rows = [row[:5] for row in to_sorted_rows(lake.read(lake_table_name))]
    assert (
        0,
        "é\N{REPLACEMENT CHARACTER}",
        b"\xff\x00",
        Decimal("99.99"),
        date(1970, 1, 11),
    ) in stored_rows

    assert restore_exports(
        spark, write_single_dump(tmp_path, "-- nothing is left"), output_dir
    ).isEmpty()
    assert lake.read(lake_table_name).isEmpty()


def test_definitions_and_headers_propagate_across_slices(spark, tmp_path):
    lines_df = read_dump_lines(spark, write_single_dump(tmp_path, SAMPLE_EXPORT))
    definitions_df = exports.parse_definitions(lines_df)
    assert to_sorted_rows(
        exports.parse_definitions(lines_df, lines_per_slice=2)
    ) == to_sorted_rows(definitions_df)
    sliced_df, unsliced_df = (
        exports.parse_records(lines_df, definitions_df, n_lines)
        for n_lines in (1, 1_000)
    )
    binary_cast = {"raw_values": F.col("raw_values").cast("array<binary>")}
    assert to_sorted_rows(sliced_df.withColumns(binary_cast)) == to_sorted_rows(
        unsliced_df.withColumns(binary_cast)
    )


def test_row_counts_match_sequential_parser(spark, sample_dir):
    value_pattern = (
        r"NULL|0x(?:[0-9A-Fa-f]{2})*|-?[0-9]+(?:\.[0-9]+)?|'(?:[^'\\]|\\.|'')*+'"
    )
    tuple_regex = re.compile(
        rf"\((?:{value_pattern})(?:,(?:{value_pattern}))*\)[,;]", re.DOTALL
    )
    latest_dumps_sql = "FROM export_lines QUALIFY dump_date = max(dump_date) OVER (PARTITION BY source_id) ORDER BY 1, 3"
    columns = {}
    row_counts = Counter()
    open_definitions = {}
    headers = {}
    for source, _, _, line_bytes in zip(
        *query_duckdb(sample_dir, latest_dumps_sql).to_pydict().values()
    ):
        line = line_bytes.decode(errors="replace").rstrip(" \r")
        if match := re.fullmatch(r"CREATE TABLE (?:IF NOT EXISTS )?`(\w+)` \(", line):
            open_definitions[source] = columns[source, match[1]] = set()
        elif line.startswith(")"):
            open_definitions[source] = set()
        elif match := re.match(r"  `(\w+)` \S", line):
            open_definitions.get(source, set()).add(match[1])
        elif match := re.match(
            r"(?i)insert +into `(\w+)` ?(\([^)]*\))? *values *", line
        ):
            insert_columns = (
                match[2].split(",") if match[2] else columns.get((source, match[1]), ())
            )
            headers[source] = match[1], len(insert_columns)
            line = line[match.end() :]
        (table, n_columns), offset = headers.get(source, (None, 0)), 0
        while match := tuple_regex.match(line, offset):
            row_counts[source, table] += (
                len(re.findall(value_pattern, match[0], re.DOTALL)) == n_columns
            )
            offset = match.end()
    expected = {
        (*table, name, row_counts[table])
        for table, names in columns.items()
        for name in names
    }
    result_df = restore_exports(spark, sample_dir).select(
        "source_id", "table_name", "column_name", "n_rows"
    )
    assert set(to_sorted_rows(result_df)) == expected


def test_sources_differing_only_in_column_order_share_a_table(
    spark, tmp_path, output_dir
):
    # Synthetic dumps: one per permutation of the three columns.
    columns = [
        ("a", "int", "7", 7),
        ("b", "varchar(2)", "'xyz'", 2),
        ("c", "date", "'1970-01-06'", 5),
    ]
    lines, expected = [], []
    for source, permutation in enumerate(permutations(columns)):
        column_defs = [
            f"  `{name}` {column_type}," for name, column_type, _, _ in permutation
        ]
        dump = [
            "CREATE TABLE `t` (",
            *column_defs,
            ");",
            f"INSERT INTO `t` VALUES ({','.join(c[2] for c in permutation)});",
        ]
        dump_key = {"source_id": source, "dump_date": date(2024, 1, 1)}
        lines += [
            dump_key | {"line_no": line_no, "line_bytes": line.encode()}
            for line_no, line in enumerate(dump, 1)
        ]
        expected += [
            (source, position, c[0], c[3]) for position, c in enumerate(permutation, 1)
        ]
    result_df = restore_exports(
        spark, write_tables(tmp_path / "dumps", {"export_lines": lines}), output_dir
    )
    assert (
        sorted(
            to_sorted_rows(
                result_df.select("source_id", "position", "column_name", "total")
            )
        )
        == expected
    )
    lake = Lake(spark, output_dir)
    (name,) = {row.stored_as for row in lake.read("export_catalogue").collect()}
    assert (
        to_sorted_rows(lake.read(name).select("a", "b", "c"))
        == [(7, "xy", date(1970, 1, 6))] * 6
    )
