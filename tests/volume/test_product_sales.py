"""Tests that product sales reports shuffle order lines only once."""

from decimal import Decimal

import pytest

from cartload.jobs import JOBS
from cartload.operators import sales_model as model
from cartload.sources.tables import SourceTables
from tests.support import to_sorted_rows, measure_shuffled_rows, write_tables

PRODUCT = {"product_line": "L", "buy_price": Decimal(1), "msrp": Decimal(3)}


def write_shop_tables(folder, order_numbers, line_order_numbers):
    base_line = {"product_code": "p ", "quantity_ordered": 2, "price_each": Decimal(2)}
    orders = [{"order_number": n} for n in order_numbers]
    lines = [base_line | {"order_number": n} for n in line_order_numbers]
    products = [
        PRODUCT | {"product_code": code} for code in ["P", *map(str, range(3_000))]
    ]
    return write_tables(
        folder, {"order_headers": orders, "orderdetails": lines, "products": products}
    )


def test_missing_duplicate_and_null_orders_follow_inner_join_semantics(spark, tmp_path):
    tables = SourceTables(
        spark, write_shop_tables(tmp_path, [1, 2, 2, 4, None], [1, 2, 3, None])
    )
    assert to_sorted_rows(
        model.get_product_sales(tables).select("order_number", "revenue")
    ) == [(1, 4), (2, 4), (2, 4)]


@pytest.mark.parametrize("name", ["margin_by_vendor", "price_elasticity"])
def test_lines_are_shuffled_once(spark, tmp_path, name):
    data_dir = write_shop_tables(tmp_path, range(1, 3_000), [*range(3_000)] * 10)
    shuffle_counts = measure_shuffled_rows(
        spark, lambda: JOBS[name](spark, data_dir).collect(), broadcast_up_to="1k"
    )
    assert sum(n >= 25_000 for n in shuffle_counts) == 1
