"""Test that estimates and samples match exact results within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest

from cartload.plans.networks.cross_selling import product_centrality
from cartload.plans.quality.profiles import approx_heavy_keys, profile_tables_approx
from cartload.plans.reports.customers import stratified_order_sample
from cartload.plans.reports.sales import approx_order_value_quantiles
from cartload.plans.warehouse.dashboard import approx_customer_reach
from cartload.retail import TABLES
from tests.awkward_shop import generate_edge_case_tables
from tests.support import query_duckdb, to_sorted_rows, write_tables


def is_close_count(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approximate_profile(spark, any_dir):
    profile = {
        (row.table_name, row.column_name): row
        for row in profile_tables_approx(spark, any_dir).collect()
    }
    assert len(profile) == 59
    for spec in TABLES:
        table = query_duckdb(any_dir, f"FROM {spec.name}")
        for column in spec.columns:
            row, values = profile[spec.name, column.name], sorted(
                table[column.name].drop_null().to_pylist()
            )
            assert (row.n_rows, row.n_null) == (
                table.num_rows,
                table.num_rows - len(values),
            )
            assert is_close_count(row.approx_distinct, len(set(values))) and bool(
                row.approx_distinct
            ) == bool(values)
            if column.is_number and values:
                lower_rank = bisect_left(values, row.approx_median)
                upper_rank = bisect_right(values, row.approx_median)
                assert lower_rank < upper_rank and max(
                    lower_rank, len(values) - upper_rank
                ) <= 0.51 * len(values)
            else:
                assert row.approx_median is None


def test_customer_reach(spark, any_dir):
    exact_sql = """
        SELECT grouping(line_key, country_key, order_year), line_key, country_key, order_year, count(*),
               count(DISTINCT customer_number)
        FROM {sold_lines} GROUP BY CUBE (line_key, country_key, order_year) HAVING count(*) > 0
    """
    expected = {
        row[:-1]: row[-1] for row in to_sorted_rows(query_duckdb(any_dir, exact_sql))
    }
    estimates = {
        row[:-1]: row[-1]
        for row in to_sorted_rows(approx_customer_reach(spark, any_dir))
    }
    assert estimates.keys() == expected.keys()
    assert all(
        is_close_count(estimates[group_key], expected[group_key])
        for group_key in expected
    )


def test_order_value_quantiles(spark, any_dir):
    exact_sql = """
        SELECT country_key, list(order_value ORDER BY order_value)
        FROM {valued_orders} SEMI JOIN orderdetails USING (order_number) GROUP BY ALL
    """
    values_by_country = dict(to_sorted_rows(query_duckdb(any_dir, exact_sql)))
    rows = approx_order_value_quantiles(spark, any_dir).collect()
    assert Counter(row[:2] for row in rows) == Counter(
        (c, p) for c in values_by_country for p in (25, 50, 75, 90, 99)
    )
    for country, percentile, n_orders, value in rows:
        lower_rank = bisect_left(values_by_country[country], value)
        upper_rank = bisect_right(values_by_country[country], value)
        assert n_orders == len(values_by_country[country]) and lower_rank < upper_rank
        assert (
            100 * lower_rank <= (percentile + 0.5) * n_orders
            and 100 * upper_rank >= (percentile - 0.5) * n_orders
        )


def test_quantiles_preserve_input_values_beyond_double_precision(spark, tmp_path):
    order_number = 2**62 + 1
    quantity = 2**31 - 1
    price = Decimal("99999999.99")
    order_line = {
        "order_number": order_number,
        "quantity_ordered": quantity,
        "price_each": price,
    }
    data_dir = write_tables(
        tmp_path,
        {
            "orderdetails": [order_line],
            "order_headers": [{"order_number": order_number}],
        },
    )
    assert {
        row.order_value
        for row in approx_order_value_quantiles(spark, data_dir).collect()
    } == {quantity * price}
    medians = {
        row.approx_median for row in profile_tables_approx(spark, data_dir).collect()
    }
    assert medians == {None, order_number, quantity, price}


def test_heavy_keys(spark, any_dir):
    rows = approx_heavy_keys(spark, any_dir).collect()
    key_columns = {
        "orderdetails": "product_code",
        "order_headers": "customer_number",
        "payments": "customer_number",
    }
    for table, column in key_columns.items():
        counts_sql = f"SELECT lower(rtrim({column}::TEXT, ' ')), count(*) FROM {table} GROUP BY 1"
        exact_counts = dict(to_sorted_rows(query_duckdb(any_dir, counts_sql)))
        n_rows, heavy_hitters = sum(exact_counts.values()), {
            row.key_text: row for row in rows if row[:2] == (table, column)
        }
        assert {
            key for key, n in exact_counts.items() if n >= 0.002 * n_rows
        } <= heavy_hitters.keys()
        for key, row in heavy_hitters.items():
            assert (
                exact_counts[key]
                >= 0.001 * n_rows
                >= abs(row.approx_rows - exact_counts[key])
                and row.table_rows == n_rows
            )


def test_stratified_sample_meets_quotas_and_preserves_date_distribution(spark, any_dir):
    orders_by_country = defaultdict(dict)
    samples_by_country = defaultdict(list)
    all_orders = query_duckdb(
        any_dir, "SELECT country_key, order_number, order_date FROM {valued_orders}"
    )
    for country, order_number, order_date in to_sorted_rows(all_orders):
        orders_by_country[country][order_number] = order_date
    for row in stratified_order_sample(spark, any_dir).collect():
        samples_by_country[row.country_key].append(row)
    for country, order_dates in orders_by_country.items():
        quota = min(len(order_dates), max(30, math.ceil(len(order_dates) / 10)))
        assert (
            len(samples_by_country[country])
            == len({row.order_number for row in samples_by_country[country]})
            == quota
        )
        assert {row[2:] for row in samples_by_country[country]} == {
            (len(order_dates), quota, len(order_dates) / quota)
        }
        population, sample = sorted(order_dates.values()), sorted(
            order_dates[row.order_number] for row in samples_by_country[country]
        )
        cdf_diffs = [
            bisect_right(sample, day) / quota
            - bisect_right(population, day) / len(order_dates)
            for day in population
        ]
        assert max(map(abs, cdf_diffs)) <= 3 / math.sqrt(quota)


def test_stratified_sample_depends_on_seed_but_not_row_order(
    spark, awkward_dir, tmp_path
):
    reordered_dir = write_tables(
        tmp_path,
        {name: rows[::-1] for name, rows in generate_edge_case_tables().items()},
    )
    sample = to_sorted_rows(stratified_order_sample(spark, awkward_dir))
    assert to_sorted_rows(stratified_order_sample(spark, reordered_dir)) == sample
    assert to_sorted_rows(stratified_order_sample(spark, awkward_dir, seed=1)) != sample


def test_centrality_matches_exact_pagerank(spark, any_dir):
    entries = to_sorted_rows(
        query_duckdb(any_dir, "SELECT order_number, product_key FROM {basket_entries}")
    )
    result = {
        row.product_key: row for row in product_centrality(spark, any_dir).collect()
    }
    assert result.keys() == {product for _, product in entries}
    if not entries:
        return
    product_index = {product: index for index, product in enumerate(result)}
    basket_index = {
        basket: index for index, basket in enumerate({basket for basket, _ in entries})
    }
    incidence_matrix = np.zeros((len(basket_index), len(product_index)))
    for basket, product in entries:
        incidence_matrix[basket_index[basket], product_index[product]] = 1
    weights = incidence_matrix.T @ incidence_matrix
    np.fill_diagonal(weights, 0)
    n = len(product_index)
    weighted_degree = weights.sum(axis=0)
    transition_matrix = np.where(
        weighted_degree > 0, weights / np.maximum(weighted_degree, 1), 1 / n
    )
    expected_scores = np.linalg.solve(
        np.eye(n) - 0.85 * transition_matrix, np.full(n, 0.15 / n)
    )
    assert [row.n_partners for row in result.values()] == list(
        (weights > 0).sum(axis=0)
    )
    assert [row.score for row in result.values()] == pytest.approx(
        expected_scores, rel=0.001
    )
    assert sum(row.score for row in result.values()) == pytest.approx(1)
