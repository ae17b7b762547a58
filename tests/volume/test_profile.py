"""Tests that profiling does not shuffle the distinct values of all tables in a single stage."""

from cartload.plans.quality.profiles import profile_tables
from tests.support import measure_shuffled_rows, write_tables


def test_no_stage_shuffles_values_from_multiple_tables_or_types(spark, tmp_path):
    payments = [{"customer_number": n, "check_number": str(n)} for n in range(1_000)]
    orders = [{"order_number": n} for n in range(1_000)]
    data_dir = write_tables(tmp_path, {"payments": payments, "order_headers": orders})
    profiles = []
    shuffle_counts = measure_shuffled_rows(
        spark, lambda: profiles.extend(profile_tables(spark, data_dir).collect())
    )
    assert (
        sum(row.n_distinct for row in profiles) == 3_000 and max(shuffle_counts) < 1_100
    )
