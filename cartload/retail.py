"""Schemas for the eight retail tables and the raw feeds that populate them."""

from cartload.schema import ColumnSpec, TableSpec

CUSTOMERS = TableSpec(
    "customers",
    key=("customer_number",),
    columns=(
        ColumnSpec("customer_number", "bigint"),
        ColumnSpec("customer_name", "varchar(50)"),
        ColumnSpec("contact_last_name", "varchar(50)"),
        ColumnSpec("contact_first_name", "varchar(50)"),
        ColumnSpec("phone", "varchar(50)"),
        ColumnSpec("address_line1", "varchar(50)"),
        ColumnSpec("address_line2", "varchar(50)", required=False),
        ColumnSpec("city", "varchar(50)"),
        ColumnSpec("state", "varchar(50)", required=False),
        ColumnSpec("postal_code", "varchar(15)", required=False),
        ColumnSpec("country", "varchar(50)"),
        ColumnSpec(
            "sales_rep_employee_number", "bigint", required=False, parent="employees"
        ),
        ColumnSpec("credit_limit", "decimal(10,2)", required=False),
    ),
)

EMPLOYEES = TableSpec(
    "employees",
    key=("employee_number",),
    columns=(
        ColumnSpec("employee_number", "bigint"),
        ColumnSpec("last_name", "varchar(50)"),
        ColumnSpec("first_name", "varchar(50)"),
        ColumnSpec("extension", "varchar(10)"),
        ColumnSpec("email", "varchar(100)"),
        ColumnSpec("office_code", "varchar(10)", parent="offices"),
        ColumnSpec("reports_to", "bigint", required=False, parent="employees"),
        ColumnSpec("job_title", "varchar(50)"),
    ),
)

OFFICES = TableSpec(
    "offices",
    key=("office_code",),
    columns=(
        ColumnSpec("office_code", "varchar(10)"),
        ColumnSpec("city", "varchar(50)"),
        ColumnSpec("phone", "varchar(50)"),
        ColumnSpec("address_line1", "varchar(50)"),
        ColumnSpec("address_line2", "varchar(50)", required=False),
        ColumnSpec("state", "varchar(50)", required=False),
        ColumnSpec("country", "varchar(50)"),
        ColumnSpec("postal_code", "varchar(15)"),
        ColumnSpec("territory", "varchar(10)"),
    ),
)

ORDER_DETAILS = TableSpec(
    "orderdetails",
    key=("order_number", "product_code"),
    columns=(
        ColumnSpec("order_number", "bigint", parent="order_headers"),
        ColumnSpec("product_code", "varchar(15)", parent="products"),
        ColumnSpec("quantity_ordered", "int"),
        ColumnSpec("price_each", "decimal(10,2)"),
        ColumnSpec("order_line_number", "smallint"),
    ),
)

ORDER_HEADERS = TableSpec(
    "order_headers",
    key=("order_number",),
    columns=(
        ColumnSpec("order_number", "bigint"),
        ColumnSpec("order_date", "date"),
        ColumnSpec("required_date", "date"),
        ColumnSpec("shipped_date", "date", required=False),
        ColumnSpec("status", "varchar(15)"),
        ColumnSpec("comments", "text", required=False),
        ColumnSpec("customer_number", "bigint", parent="customers"),
    ),
)

PAYMENTS = TableSpec(
    "payments",
    key=("customer_number", "check_number"),
    columns=(
        ColumnSpec("customer_number", "bigint", parent="customers"),
        ColumnSpec("check_number", "varchar(50)"),
        ColumnSpec("payment_date", "date"),
        ColumnSpec("amount", "decimal(10,2)"),
    ),
)

PRODUCT_LINES = TableSpec(
    "productlines",
    key=("product_line",),
    columns=(
        ColumnSpec("product_line", "varchar(50)"),
        ColumnSpec("text_description", "varchar(4000)", required=False),
        ColumnSpec("html_description", "text", required=False),
        ColumnSpec("image", "blob", required=False),
    ),
)

PRODUCTS = TableSpec(
    "products",
    key=("product_code",),
    columns=(
        ColumnSpec("product_code", "varchar(15)"),
        ColumnSpec("product_name", "varchar(70)"),
        ColumnSpec("product_line", "varchar(50)", parent="productlines"),
        ColumnSpec("product_scale", "varchar(10)"),
        ColumnSpec("product_vendor", "varchar(50)"),
        ColumnSpec("product_description", "text"),
        ColumnSpec("quantity_in_stock", "smallint"),
        ColumnSpec("buy_price", "decimal(10,2)"),
        ColumnSpec("msrp", "decimal(10,2)"),
    ),
)

TABLES = (
    CUSTOMERS,
    EMPLOYEES,
    OFFICES,
    ORDER_DETAILS,
    ORDER_HEADERS,
    PAYMENTS,
    PRODUCT_LINES,
    PRODUCTS,
)
TABLE_NAMES = [spec.name for spec in TABLES]

# Change log name for each table that has one. Change IDs are per log; timestamps are comparable across logs.
CHANGE_LOGS = {
    ORDER_HEADERS: "order_changes",
    ORDER_DETAILS: "line_changes",
    PAYMENTS: "payment_changes",
}

_FILE_LINES_SCHEMA = (
    "source_id bigint, dump_date date, line_no bigint, line_bytes binary"
)
_CHANGE_METADATA_SCHEMA = (
    "change_id bigint, op string, changed_at timestamp_ntz, received_at timestamp_ntz"
)
FEED_SCHEMAS = {
    "dump_lines": _FILE_LINES_SCHEMA,
    "export_lines": _FILE_LINES_SCHEMA,
    "expected_counts": "source_id bigint, dump_date date, table_name string, expected_rows bigint",
    "staged_rows": "row_id bigint, table_name string, cells array<struct<column_name: string, raw_value: string>>",
    "order_notes": "note_id bigint, order_number bigint, written_at timestamp_ntz, note_text string",
    **{
        log: f"{_CHANGE_METADATA_SCHEMA}, {spec.ddl}"
        for spec, log in CHANGE_LOGS.items()
    },
}

SCHEMAS = {spec.name: spec.ddl for spec in TABLES} | FEED_SCHEMAS
