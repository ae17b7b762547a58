"""Tests for model accuracy on held-out data, data leakage and edge-case inputs."""

import math
import os
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from cartload.jobs import JOB_GROUPS
from cartload.operators.learning import cross_predict_labels
from cartload.plans.learning.order_models import (
    late_shipment_prediction,
    order_comment_topics,
)
from cartload.plans.learning.product_models import (
    product_line_classifier,
    product_line_forecast,
)
from cartload.retail import TABLE_NAMES
from tests.support import assert_same_rows, query_duckdb, to_sorted_rows, write_tables

BEFORE_CUTOFF = "order_date < '2024-07-01'"


@pytest.fixture(params=["sf0.01", "sf0.1"])
def shop_dir(request, test_data_dir):
    return os.path.join(test_data_dir, request.param)


def area_under_curve(scores, labels):
    labels = np.asarray(labels, dtype=bool)
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (
        (pd.Series(scores).rank()[labels].sum() - n_pos * (n_pos + 1) / 2)
        / n_pos
        / n_neg
    )


def copy_with_overrides(data_dir, folder, **queries):
    """Copy the eight tables to `folder`, replacing each table named in `queries` with its query result."""
    tables = {
        name: query_duckdb(data_dir, queries.get(name, f"FROM {name}")).to_pylist()
        for name in TABLE_NAMES
    }
    return write_tables(folder, tables)


def get_purchases_by_customer(data_dir, predicate):
    query = f"SELECT customer_number, list(DISTINCT product_code) FROM {{sold_lines}} WHERE {predicate}"
    rows = to_sorted_rows(
        query_duckdb(
            data_dir,
            f"{query} AND country_key IS NOT NULL AND product_code IS NOT NULL GROUP BY 1",
        )
    )
    return {customer: set(codes) for customer, codes in rows}


def test_late_shipment_prediction_meets_auc_threshold(spark, shop_dir):
    result_df = late_shipment_prediction(spark, shop_dir)
    expected_sql = f"SELECT order_number, shipped_date > required_date FROM order_headers WHERE NOT {BEFORE_CUTOFF}"
    assert to_sorted_rows(result_df.drop("probability")) == to_sorted_rows(
        query_duckdb(shop_dir, expected_sql)
    )
    labeled_pdf = result_df.dropna().toPandas()
    assert area_under_curve(labeled_pdf.probability, labeled_pdf.was_late) >= 0.8


def test_forecast_outperforms_prior_year_average(spark, shop_dir):
    result_df = product_line_forecast(spark, shop_dir)
    expected_sql = f"""
        SELECT line_key, month, coalesce(sum(revenue) FILTER (order_month = month), 0),
               coalesce(sum(revenue) FILTER (order_date >= '2023-07-01' AND {BEFORE_CUTOFF}), 0) / 12
        FROM (SELECT *, make_date(2024, unnest(range(7, 13)), 1) AS month FROM {{sold_lines}})
        WHERE line_key IS NOT NULL GROUP BY 1, 2 HAVING bool_or({BEFORE_CUTOFF})
    """
    assert_same_rows(
        to_sorted_rows(result_df.drop("forecast")),
        to_sorted_rows(query_duckdb(shop_dir, expected_sql)),
    )
    pdf = result_df.toPandas().astype({"actual": float})
    assert (pdf.forecast - pdf.actual).abs().sum() <= 0.75 * (
        pdf.baseline - pdf.actual
    ).abs().sum()


def test_product_line_classifier_meets_accuracy_threshold(spark, shop_dir):
    labeled_pdf = (
        product_line_classifier(spark, shop_dir).dropna(subset="filed_line").toPandas()
    )
    assert (
        len(labeled_pdf) >= 500
        and (labeled_pdf.filed_line == labeled_pdf.predicted_line).mean() >= 0.85
    )


def test_product_label_does_not_leak_into_its_own_prediction(spark, tmp_path):
    def make_product(code, line, text):
        return {
            "product_code": code,
            "product_line": line,
            "product_name": "",
            "product_description": text,
        }

    products = [make_product(f"T{n}", "Trams", "rail") for n in range(20)]
    products += [make_product(f"B{n}", "Boats", "sail") for n in range(20)]
    unique_text = "rail " + " ".join(f"only{letter}" for letter in "abcdefgh")
    lines = [{"product_line": "Trams"}, {"product_line": "Boats"}]
    data_dir = write_tables(
        tmp_path,
        {
            "products": [*products, make_product("X", "Boats", unique_text)],
            "productlines": lines,
        },
    )
    assert product_line_classifier(spark, data_dir).where(
        "product_code = 'X'"
    ).collect() == [("X", "boats", "trams")]


@pytest.mark.parametrize(
    ("job", "outcome"),
    [(product_line_forecast, "actual")],
)
def test_orders_after_cutoff_do_not_affect_predictions(
    spark, sample_dir, tmp_path, job, outcome
):
    pre_cutoff_dir = copy_with_overrides(
        sample_dir, tmp_path, order_headers=f"FROM order_headers WHERE {BEFORE_CUTOFF}"
    )
    assert_same_rows(
        *(
            to_sorted_rows(job(spark, folder).drop(outcome))
            for folder in (pre_cutoff_dir, sample_dir)
        )
    )


def test_scored_order_outcomes_do_not_leak_into_predictions(
    spark, sample_dir, tmp_path
):
    masked_sql = f"SELECT * REPLACE (if({BEFORE_CUTOFF}, shipped_date, NULL) AS shipped_date, 'x' AS status) FROM order_headers"
    folders = (
        copy_with_overrides(sample_dir, tmp_path, order_headers=masked_sql),
        sample_dir,
    )
    assert_same_rows(
        *(
            to_sorted_rows(late_shipment_prediction(spark, folder).drop("was_late"))
            for folder in folders
        )
    )


def test_topic_model_recovers_known_topics(spark, tmp_path):
    # Synthetic comments: three topics, each with several phrasings.
    texts_by_status = {
        "Disputed": [
            "Boxes arrived crushed",
            "12 crushed boxes",
            "crushed boxes again!",
        ],
        "On Hold": [
            "Waiting for overdue invoices",
            "invoices overdue",
            "the invoices are long overdue",
        ],
        "Shipped": [
            "Leave the pallet at gate 4",
            "pallet to the back gate",
            None,
            "",
            "17",
        ],
    }
    comments = [
        (status, text) for status, texts in texts_by_status.items() for text in texts
    ] * 10
    orders = [
        {"order_number": n, "status": status, "comments": text}
        for n, (status, text) in enumerate(comments)
    ]
    topics = order_comment_topics(
        spark, write_tables(tmp_path, {"order_headers": orders}), n_topics=3
    ).collect()
    actual = {
        " ".join(row.top_words.split()[:2]): (
            row.n_orders,
            row.n_on_hold,
            row.n_disputed,
        )
        for row in topics
    }
    assert actual == {
        "boxes crushed": (30, 0, 30),
        "invoices overdue": (30, 30, 0),
        "gate pallet": (20, 0, 0),
    }


def test_topics_separate_problem_orders_without_using_status(spark, shop_dir):
    topics_pdf = order_comment_topics(spark, shop_dir).toPandas()
    problem_counts = topics_pdf.n_orders * topics_pdf.troubled_share
    assert (
        problem_counts[topics_pdf.troubled_share > 0.5].sum()
        >= 0.9 * problem_counts.sum()
    )


@pytest.mark.parametrize("job", JOB_GROUPS["Learning"])
def test_models_handle_edge_case_and_empty_datasets(spark, awkward_dir, empty_dir, job):
    edge_case_df = job(spark, awkward_dir)
    empty_df = job(spark, empty_dir)
    assert empty_df.isEmpty() and empty_df.dtypes == edge_case_df.dtypes
    pdf = edge_case_df.toPandas()
    assert len(pdf) > 0
    for column, (lower, upper) in {
        "probability": (0, 1),
        "segment": (0, 4),
        "forecast": (0, 1e30),
    }.items():
        assert column not in pdf or pdf[column].between(lower, upper).all()
    assert "predicted_line" not in pdf or set(pdf.predicted_line) <= {
        "trams",
        "coupés",
        "unused",
    }


def write_shop_tables(folder, sales, **tables):
    """Write shop tables with one order per (customer, date, product codes, quantity) tuple in `sales`."""
    orders = [
        {"order_number": n, "customer_number": sale[0], "order_date": sale[1]}
        for n, sale in enumerate(sales)
    ]
    lines = [
        {
            "order_number": n,
            "product_code": code,
            "quantity_ordered": quantity,
            "price_each": Decimal(1),
        }
        for n, (_, _, codes, quantity) in enumerate(sales)
        for code in codes
    ]
    products = [
        {"product_code": code, "product_line": "Trams"}
        for code in {line["product_code"] for line in lines}
    ]
    return write_tables(
        folder,
        {"order_headers": orders, "orderdetails": lines, "products": products} | tables,
    )


def test_forecast_uses_six_years_of_history_and_extends_beyond_twelve_months(
    spark, tmp_path
):
    months = {
        date(year, month, 1) for year in range(2018, 2025) for month in range(1, 13)
    } - {date(2023, 3, 1)}
    sales = [
        (1, month, "P", 400 if month == date(2018, 7, 1) else 100) for month in months
    ]
    result_df = product_line_forecast(
        spark, write_shop_tables(tmp_path, sales), n_months=14
    )
    forecast = dict(result_df.select("order_month", "forecast").collect())
    assert forecast[date(2025, 7, 1)] > 1.2 * forecast[date(2025, 8, 1)] > 0


def test_late_shipment_prediction_distinguishes_long_lead_times(spark, tmp_path):
    def make_order(order_number, day, lead_days):
        dates = {
            "order_date": day,
            "required_date": day + timedelta(lead_days),
            "shipped_date": day + timedelta(60),
        }
        return {"order_number": order_number} | dates

    orders = [
        make_order(n, date(2024, 1 if n > 1 else 8, 1), 90 if n % 2 else 40)
        for n in range(40)
    ]
    short_lead, long_lead = to_sorted_rows(
        late_shipment_prediction(
            spark, write_tables(tmp_path, {"order_headers": orders})
        )
    )
    assert short_lead[-1] > 0.9 and long_lead[-1] < 0.1


def test_rare_term_remains_predictive_in_large_vocabulary(spark):
    common_terms_expr = "transform(sequence(1, 1000), n -> string(id DIV 4 * 1000 + n))"
    documents_df = spark.range(1_083).selectExpr(
        "id",
        "IF(id < 1080, 'usual', 'rare') AS label",
        f"IF(id < 1080, {common_terms_expr}, array('telling')) AS terms",
    )
    assert (
        cross_predict_labels(documents_df, None, 2)
        .where("label = 'rare' AND predicted = 'rare'")
        .count()
        == 3
    )
