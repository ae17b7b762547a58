"""Test helpers for writing input tables, querying them with DuckDB and comparing results."""

import math
import threading
import uuid
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cartload.crosscheck import get_crosscheck_sql
from cartload.retail import CHANGE_LOGS, TABLES
from cartload.sources.lake import LakeTable

_ARROW_TYPES = {
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "decimal(10,2)": pa.decimal128(10, 2),
    "date": pa.date32(),
    "string": pa.string(),
    "binary": pa.binary(),
}
_FILE_FIELDS = [("source_id", pa.int64()), ("dump_date", pa.date32())]
_CELL_TYPE = pa.struct([("column_name", pa.string()), ("raw_value", pa.string())])
_TIMESTAMP_TYPE = pa.timestamp("us")
_CHANGE_FIELDS = [
    ("change_id", pa.int64()),
    ("op", pa.string()),
    ("changed_at", _TIMESTAMP_TYPE),
    ("received_at", _TIMESTAMP_TYPE),
]
_FIELDS = {
    spec.name: [(c.name, _ARROW_TYPES[c.spark_type]) for c in spec.columns]
    for spec in TABLES
}
_FIELDS |= {
    "dump_lines": [*_FILE_FIELDS, ("line_no", pa.int64()), ("line_bytes", pa.binary())],
    "expected_counts": [
        *_FILE_FIELDS,
        ("table_name", pa.string()),
        ("expected_rows", pa.int64()),
    ],
    "staged_rows": [
        ("row_id", pa.int64()),
        ("table_name", pa.string()),
        ("cells", pa.list_(_CELL_TYPE)),
    ],
    "export_lines": [
        *_FILE_FIELDS,
        ("line_no", pa.int64()),
        ("line_bytes", pa.binary()),
    ],
    "order_notes": [
        ("note_id", pa.int64()),
        ("order_number", pa.int64()),
        ("note_text", pa.string()),
    ],
    **{
        log: [*_CHANGE_FIELDS, *_FIELDS[spec.name]] for spec, log in CHANGE_LOGS.items()
    },
}


def append_parquet_file(folder, table_name, rows):
    """Write `rows` (a list of dicts) to a new Parquet file in the table's directory."""
    table_dir = Path(folder) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(_FIELDS[table_name])), path)
    return path


def write_tables(folder, tables, n_files=1):
    """Write all tables and feeds as Parquet. Any missing from `tables` are written with no rows."""
    for name in _FIELDS:
        for file_index in range(n_files):
            append_parquet_file(folder, name, tables.get(name, [])[file_index::n_files])
    return str(folder)


def query_duckdb(data_dir, query):
    """Query the tables in `data_dir` with DuckDB. A `{name}` placeholder expands to that cross-check query."""
    with duckdb.connect() as connection:
        for name in _FIELDS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return pa.table(connection.sql(query.format_map(_CrossChecks())))


class _CrossChecks(dict):
    def __missing__(self, name):
        return f"({get_crosscheck_sql(name)})"


def to_sorted_rows(result):
    """Convert a DataFrame or Arrow table to a list of tuples, sorted by their non-float values."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows):
    return sorted(
        map(tuple, rows),
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def assert_same_rows(actual, expected):
    """Assert that two `to_sorted_rows` results match: floats to nine significant digits, other values exactly."""
    assert len(actual) == len(expected)
    assert [
        (got, wanted)
        for got, wanted in zip(actual, expected)
        if not all(map(_values_match, got, wanted))
    ] == []


def assert_matches_sql(result_df, name, data_dir):
    """Assert that a job's column names, types and rows match its cross-check query."""
    actual = result_df.toArrow()
    expected = query_duckdb(data_dir, f"FROM {{{name}}}")
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(to_sorted_rows(actual), to_sorted_rows(expected))


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted


def get_final_plan(df):
    """Execute a DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("\n+- == Initial Plan ==")[0]
    )


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config values."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def crash_before_publishing(table_name, after_writes=0):
    """Inject a failure between a lake table's data write and its commit, and assert that the wrapped job raises it."""
    original_publish = LakeTable.publish
    attempted_manifests = []

    def publish_or_crash(table, manifest):
        if table.path.endswith(f"/{table_name}"):
            attempted_manifests.append(manifest)
            if len(attempted_manifests) > after_writes:
                raise RuntimeError("made-up crash")
        original_publish(table, manifest)

    with mock.patch.object(LakeTable, "publish", publish_or_crash), pytest.raises(
        Exception, match="made-up crash"
    ):
        yield


def simulate_new_run():
    """Return a patch that makes jobs treat existing lake files as output from a previous run."""
    return mock.patch("cartload.sources.lake._own_writes", set())


@contextmanager
def losing_shuffle_output(spark):
    """Simulate executor loss by repeatedly unregistering shuffle output."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = threading.Event()

    def drop_shuffle_output_until_stopped():
        # Back off exponentially so that jobs can finish even on a slow machine.
        delay_seconds = 0.2
        while not stop_event.wait(delay_seconds):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            delay_seconds *= 1.1

    fault_injector = threading.Thread(target=drop_shuffle_output_until_stopped)
    fault_injector.start()
    try:
        yield
        assert fault_injector.is_alive()
    finally:
        stop_event.set()
        fault_injector.join()


def measure_shuffled_rows(spark, action, broadcast_up_to="-1"):
    """Run `action` and return the shuffle read record count per stage. Auto-broadcast is disabled by default."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_up_to}):
            action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [
        status_store.lastStageAttempt(stage_id).shuffleReadRecords()
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
