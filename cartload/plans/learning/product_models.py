"""Product line models: revenue forecasting, price elasticity and product classification."""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.functions.dates import months_apart
from cartload.functions.money import to_money, sum_money
from cartload.functions.text import fold, extract_words
from cartload.operators import sales_model as model
from cartload.operators.learning import cross_predict_labels
from cartload.sources.scratch import materialize
from cartload.sources.tables import SourceTables

# Extrapolate only this fraction of the fitted growth, since trends tend to flatten.
_TREND_DAMPING = 0.5
_SEASON_PENALTY = 1e-3
_TREND_PENALTY = 0.1


def product_line_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2024, 7, 1),
    n_months: int = 6,
) -> DataFrame:
    """Return forecast and actual revenue per product line for the `n_months` starting at `cutoff`.

    `baseline` is the line's mean monthly revenue over the previous year. `forecast` scales it by seasonality and
    trend pooled across all lines, which are far less noisy than per-line estimates. The model is fitted on all months
    before the cutoff month and no later data.
    """
    tables = SourceTables(spark, data_dir)
    first_month = F.lit(cutoff.replace(day=1))
    monthly = materialize(
        model.get_sales(tables)
        .join(model.get_products(tables), "product_key")
        .groupBy("line_key", months_apart(first_month, "order_date").alias("month_no"))
        .agg(sum_money("revenue").alias("actual"))
    )
    history = monthly.filter("month_no < 0").withColumn(
        "revenue", F.col("actual").cast("double")
    )
    totals = dict(history.groupBy("month_no").agg(F.sum("revenue")).collect())
    return (
        history.groupBy("line_key")
        .agg(F.expr("sum(IF(month_no >= -12, revenue, 0)) / 12 AS baseline"))
        .withColumn("month_no", F.explode(F.sequence(F.lit(0), F.lit(n_months - 1))))
        .join(monthly, ["line_key", "month_no"], "left")
        .withColumn(
            "factor",
            F.get(F.lit(_forecast_seasonal_factors(totals, n_months)), "month_no"),
        )
        .select(
            "line_key",
            F.add_months(first_month, "month_no").alias("order_month"),
            to_money("actual").alias("actual"),
            "baseline",
            F.greatest(F.expr("baseline * factor"), F.lit(0.0)).alias("forecast"),
        )
    )


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand for each product line.

    `elasticity` is the least-squares slope of log quantity on log(price / list price). Order lines with a
    non-positive quantity, price or list price are excluded because the logarithm is undefined.
    """
    tables = SourceTables(spark, data_dir)

    def has_variance(column_name: str) -> Column:
        return F.min(column_name) < F.max(column_name)

    return (
        model.get_product_sales(tables)
        .filter("quantity_ordered > 0 AND price_each > 0 AND msrp > 0")
        # Integer cents are exactly representable as doubles, so equal discounts produce identical values of x.
        .selectExpr(
            "line_key",
            "ln(bigint(price_each * 100) / bigint(msrp * 100)) AS x",
            "ln(quantity_ordered) AS y",
        )
        .groupBy("line_key")
        .agg(
            F.count("*").alias("n_lines"),
            F.when(has_variance("x"), F.regr_slope("y", "x")).alias("elasticity"),
            F.when(has_variance("x"), F.regr_intercept("y", "x")).alias("intercept"),
            F.when(has_variance("x") & has_variance("y"), F.regr_r2("y", "x")).alias(
                "r_squared"
            ),
        )
    )


def product_line_classifier(
    spark: SparkSession, data_dir: str, n_folds: int = 5
) -> DataFrame:
    """Predict each product's line from its name and description, to fill in missing labels and detect wrong ones.

    Predictions are out-of-fold, so the model that scores a product was not trained on its label.
    """
    tables = SourceTables(spark, data_dir)
    known_lines = tables["productlines"].select(fold("product_line").alias("label"))
    # Words in the name are more informative than words in the description, so prefix them as separate features.
    name_terms = F.transform(
        extract_words("product_name"), lambda word: F.concat(F.lit("name:"), word)
    )
    documents = (
        model.get_products(tables)
        .join(known_lines, F.col("line_key") == F.col("label"), "left")
        .select(
            F.col("product_code").alias("id"),
            "label",
            F.concat(name_terms, extract_words("product_description")).alias("terms"),
        )
    )
    (first_line,) = known_lines.agg(F.min("label")).first()
    return cross_predict_labels(documents, first_line, n_folds).toDF(
        "product_code", "filed_line", "predicted_line"
    )


def _forecast_seasonal_factors(totals: dict[int, float], n_months: int) -> list[float]:
    """Forecast each of the next `n_months` as a multiple of the previous year's monthly mean.

    `totals` maps month offsets (-1 is the latest) to total revenue. Log revenue is fitted by ridge regression on a
    trend and month-of-year effects. Months are weighted by revenue so that a partial first month does not distort the
    seasonality. Months without revenue carry no seasonal information and are excluded.
    """
    months = np.array(
        sorted(month for month, revenue in totals.items() if revenue > 0), int
    )
    if not len(months):
        return [1.0] * n_months
    revenues = np.array([totals[month] for month in months])
    design = np.column_stack(
        [np.ones(len(months)), months / 12, np.eye(12)[months % 12]]
    )
    weighted = design.T * revenues / revenues.mean()
    penalties = np.diag([0, _TREND_PENALTY] + [_SEASON_PENALTY] * 12)
    _, trend, *seasonality = np.linalg.solve(
        weighted @ design + penalties, weighted @ np.log(revenues)
    )
    month_offsets = np.arange(-12, n_months)
    levels = np.exp(
        _TREND_DAMPING * trend * month_offsets / 12
        + np.array(seasonality)[month_offsets % 12]
    )
    return (levels[12:] / levels[:12].mean()).tolist()
