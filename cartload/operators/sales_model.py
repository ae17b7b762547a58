"""The star schema over the source tables, and the transformations it shares with reports.

Text is joined and grouped on normalized `*_key` columns. Orphaned order lines do not count as sales and are dropped;
a missing product, customer, rep or office yields nulls. When tables combine several source databases,
`source_cols` names the columns that identify the source.

No join here has a broadcast hint, because customers and products grow with the data. Both sides of each join come
from a shuffle or a scan, which lets adaptive query execution handle skewed customer, product or order keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.functions.dates import each_day, month_start
from cartload.functions.money import to_money, sum_money
from cartload.functions.text import fold
from cartload.sources.scratch import materialize
from cartload.sources.tables import Tables

NOT_CANCELLED = "status_key != 'cancelled'"


def get_order_lines(tables: Tables) -> DataFrame:
    """Return order lines with `product_key` and exact `revenue`."""
    revenue = F.expr("quantity_ordered * price_each")
    return tables["orderdetails"].withColumns(
        {"product_key": fold("product_code"), "revenue": revenue}
    )


def get_orders(tables: Tables, exclude_statuses: Sequence[str] = ()) -> DataFrame:
    """Return orders with `status_key` and `order_year`, filtering out `exclude_statuses` after normalization."""
    orders = tables["order_headers"].withColumns(
        {"status_key": fold("status"), "order_year": F.year("order_date")}
    )
    if not exclude_statuses:
        return orders
    return orders.filter(
        ~F.col("status_key").isin([fold(F.lit(status)) for status in exclude_statuses])
    )


def get_products(tables: Tables) -> DataFrame:
    """Return products with `product_key`, `line_key` and `vendor_key`."""
    key_mapping = {
        "product_key": "product_code",
        "line_key": "product_line",
        "vendor_key": "product_vendor",
    }
    return tables["products"].withColumns(
        {key: fold(name) for key, name in key_mapping.items()}
    )


def with_country(
    df: DataFrame, tables: Tables, source_cols: Sequence[str] = ()
) -> DataFrame:
    """Add the `country_key` of each row's customer."""
    join_keys = [*source_cols, "customer_number"]
    return df.join(
        tables["customers"].select(*join_keys, fold("country").alias("country_key")),
        join_keys,
        "left",
    )


def with_product_line(
    df: DataFrame, tables: Tables, source_cols: Sequence[str] = ()
) -> DataFrame:
    """Add the `line_key` of each row's product."""
    join_keys = [*source_cols, "product_key"]
    return df.join(
        get_products(tables).select(*join_keys, "line_key"), join_keys, "left"
    )


def get_sales(tables: Tables) -> DataFrame:
    """Join order lines to their orders."""
    return get_order_lines(tables).join(get_orders(tables), "order_number")


def get_product_sales(tables: Tables) -> DataFrame:
    """Return the lines of `get_sales` joined to their products, without the order columns.

    Nearly every line matches exactly one order, so only missing or duplicated order numbers are joined to the lines.
    A shuffle hash join with products as the build side then streams the lines, so no task has to buffer or sort them.
    """
    order_keys = tables["orderdetails"].selectExpr("order_number", "0 AS n_orders")
    order_keys = order_keys.unionByName(
        tables["order_headers"].selectExpr("order_number", "1 AS n_orders")
    )
    anomalies = (
        order_keys.groupBy("order_number")
        .agg(F.expr("int(sum(n_orders)) AS n_orders"))
        .filter("n_orders != 1")
    )
    return (
        get_order_lines(tables)
        .filter("order_number IS NOT NULL")
        .join(materialize(anomalies), "order_number", "left")
        .withColumn("copy", F.expr("explode(array_repeat(0, coalesce(n_orders, 1)))"))
        .drop("copy", "n_orders", "product_code", "revenue")
        .join(get_products(tables).hint("shuffle_hash"), "product_key")
        .withColumn("revenue", F.expr("quantity_ordered * price_each"))
    )


def get_orders_with_totals(
    tables: Tables, exclude_statuses: Sequence[str] = ()
) -> DataFrame:
    """Return orders with `order_value`, `n_lines` and `units`. Orders without lines have value 0 and null counts."""
    totals = (
        get_order_lines(tables)
        .groupBy("order_number")
        .agg(
            F.sum("revenue").alias("order_value"),
            F.count("*").alias("n_lines"),
            F.sum("quantity_ordered").alias("units"),
        )
    )
    joined = get_orders(tables, exclude_statuses).join(totals, "order_number", "left")
    return joined.withColumn("order_value", to_money("order_value"))


def aggregate_customer_sales(
    tables: Tables, exclude_statuses: Sequence[str] = ()
) -> DataFrame:
    """Compute `last_order_date`, `n_orders` and `revenue` per customer number, known or not, from orders with lines."""
    return (
        get_orders_with_totals(tables, exclude_statuses)
        .filter("n_lines IS NOT NULL")
        .groupBy("customer_number")
        .agg(
            F.max("order_date").alias("last_order_date"),
            F.count("*").alias("n_orders"),
            sum_money("order_value").alias("revenue"),
        )
    )


def build_sales_fact(tables: Tables, source_cols: Sequence[str] = ()) -> DataFrame:
    """Build the fact table, with one row per line that has an order. Payments have no order key and are excluded."""
    joined = with_product_line(get_order_lines(tables), tables, source_cols).join(
        with_country(get_orders(tables), tables, source_cols),
        [*source_cols, "order_number"],
    )
    return joined.select(
        *source_cols,
        "order_number",
        "product_key",
        "order_line_number",
        "customer_number",
        "order_date",
        "shipped_date",
        "order_year",
        F.quarter("order_date").alias("order_quarter"),
        F.month("order_date").alias("order_month"),
        "status_key",
        "line_key",
        "country_key",
        "quantity_ordered",
        "price_each",
        "revenue",
    )


def build_customer_dimension(
    tables: Tables, source_cols: Sequence[str] = ()
) -> DataFrame:
    """Build the customer dimension, with each customer's sales rep and the rep's office and territory."""
    offices = tables["offices"].select(
        *source_cols,
        fold("office_code").alias("office_key"),
        fold("territory").alias("territory_key"),
    )
    reps = tables["employees"].select(
        *source_cols,
        F.col("employee_number").alias("rep_number"),
        F.col("last_name").alias("rep_last_name"),
        fold("office_code").alias("office_key"),
    )
    return (
        tables["customers"]
        .withColumnRenamed("sales_rep_employee_number", "rep_number")
        .join(
            reps.join(offices, [*source_cols, "office_key"], "left"),
            [*source_cols, "rep_number"],
            "left",
        )
        .select(
            *source_cols,
            "customer_number",
            "customer_name",
            fold("country").alias("country_key"),
            fold("city").alias("city_key"),
            "credit_limit",
            "rep_number",
            "rep_last_name",
            "office_key",
            "territory_key",
        )
    )


def build_product_dimension(
    tables: Tables, source_cols: Sequence[str] = ()
) -> DataFrame:
    """Build the product dimension, including unsold products, with the product line name and description."""
    product_lines = tables["productlines"].select(
        *source_cols,
        fold("product_line").alias("line_key"),
        F.col("product_line").alias("line_name"),
        F.col("text_description").alias("line_description"),
    )
    product_cols = ["product_key", "product_name", "product_scale", "vendor_key"]
    joined = get_products(tables).join(
        product_lines, [*source_cols, "line_key"], "left"
    )
    return joined.select(
        *source_cols,
        *product_cols,
        "line_key",
        "line_name",
        "line_description",
        "buy_price",
        "msrp",
    )


def build_date_dimension(tables: Tables) -> DataFrame:
    """Build the date dimension, with one row per day from the earliest to the latest date on any order."""
    date_cols = ["order_date", "required_date", "shipped_date"]
    day = F.col("calendar_date")
    return (
        tables["order_headers"]
        .agg(
            F.min(F.least(*date_cols)).alias("first_day"),
            F.max(F.greatest(*date_cols)).alias("last_day"),
        )
        .select(each_day("first_day", "last_day").alias("calendar_date"))
        .select(
            day,
            F.year(day).alias("calendar_year"),
            F.quarter(day).alias("calendar_quarter"),
            F.month(day).alias("calendar_month"),
            F.dayofmonth(day).alias("day_of_month"),
            (F.weekday(day) + 1).alias("iso_weekday"),
            month_start(day).alias("month_start"),
        )
    )


def build_star_schema(
    tables: Tables, source_cols: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Build the fact table and its three dimensions, keyed by their data lake table names."""
    return {
        "fact_sales": build_sales_fact(tables, source_cols),
        "dim_customers": build_customer_dimension(tables, source_cols),
        "dim_products": build_product_dimension(tables, source_cols),
        "dim_dates": build_date_dimension(tables),
    }
