"""Tests that order lines are pre-aggregated to a few rows per order before the shuffle."""

from cartload.plans.quality.constraints import check_order_rules
from tests.support import to_sorted_rows, measure_shuffled_rows, write_tables


def test_detects_duplicate_line_numbers_without_shuffling_every_line(spark, tmp_path):
    line_numbers = [
        [1, 65, -63, 0, None],
        [70, 3, 70],
        [None, None],
        [-1, -1],
        *[range(20)] * 200,
    ]
    lines = [
        {"order_number": n, "order_line_number": num}
        for n, nums in enumerate(line_numbers)
        for num in nums
    ]
    orders = [
        {"order_number": n, "customer_number": 1} for n in range(len(line_numbers))
    ]
    data_dir = write_tables(tmp_path, {"orderdetails": lines, "order_headers": orders})
    violations = []
    shuffle_counts = measure_shuffled_rows(
        spark,
        lambda: violations.extend(to_sorted_rows(check_order_rules(spark, data_dir))),
    )
    assert violations == [(n, "repeated_line_number", 1) for n in (1, 2, 3)] and max(
        shuffle_counts
    ) < 3 * len(orders)
