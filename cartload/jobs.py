"""Registry of CLI jobs, grouped as they appear in the help output."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from cartload.plans.learning import customer_models, order_models, product_models
from cartload.plans.loading import (
    databases,
    dump_load,
    dump_text,
    restore,
    snapshot,
    staged,
)
from cartload.plans.networks import (
    accounts,
    cross_selling,
    referential,
    reporting_lines,
)
from cartload.plans.quality import constraints, profiles, row_counts
from cartload.plans.reports import customers, inventory, receivables, sales, shipping
from cartload.plans.warehouse import dashboard, order_changes, star, storage
from cartload.streaming import credit, landing, orders, revenue

Job = Callable[..., DataFrame]

JOB_GROUPS: dict[str, list[Job]] = {
    "SQL dumps": [
        dump_load.load_and_validate,
        dump_load.load_dumps,
        dump_load.load_and_audit,
        dump_load.resume_load,
        dump_load.load_restart,
        restore.restore_exports,
        dump_text.dump_ingest,
        dump_text.dump_rejects,
        dump_text.repair_encoding,
        dump_text.dump_schema_drift,
        dump_text.dump_snapshot_diff,
        dump_text.dump_export,
    ],
    "Staged rows": [
        staged.conform_schema,
        staged.coerce_lenient,
        staged.strict_load_quarantine,
        staged.upsert_customers,
    ],
    "Databases": [
        databases.jdbc_load,
        databases.dumps_to_database,
        databases.validate_database,
        databases.extract_tables,
        databases.extract_new_orders,
        snapshot.extract_snapshot,
        databases.database_to_dashboard,
    ],
    "Checks": [
        row_counts.table_row_counts,
        row_counts.validate_tables,
        row_counts.check_tables_present,
        row_counts.validate_row_counts,
        row_counts.validation_summary,
        row_counts.reconcile_counts,
        constraints.check_not_null,
        constraints.check_domains,
        constraints.check_charset,
        constraints.check_primary_keys,
        constraints.check_foreign_keys,
        constraints.check_order_rules,
        constraints.normalize_keys,
    ],
    "Profiles": [
        profiles.profile_tables,
        profiles.profile_tables_approx,
        profiles.column_top_values,
        profiles.discover_foreign_keys,
        profiles.approx_heavy_keys,
    ],
    "Warehouse": [
        star.etl_sales_lake,
        star.build_sales_model,
        star.dim_customers,
        star.dim_products,
        star.dim_dates,
        star.serve_sql,
        star.query_lake,
        star.lake_reconciliation,
        dashboard.dashboard_cube,
        dashboard.approx_customer_reach,
        dashboard.dumps_to_dashboard,
        storage.refresh_tables,
        storage.replace_tables,
        storage.lake_write,
        storage.lake_compaction,
        storage.maintain_lake,
        order_changes.merge_order_changes,
        order_changes.order_status_history,
        order_changes.etl_incremental_refresh,
        order_changes.revenue_restatements,
    ],
    "Reports": [
        sales.sales_by_product_line,
        sales.sales_by_country,
        sales.territory_sales_rollup,
        sales.monthly_sales_trend,
        sales.top_products_by_country,
        sales.margin_by_vendor,
        sales.daily_revenue_anomalies,
        sales.approx_order_value_quantiles,
        receivables.customer_balances,
        receivables.payment_allocation,
        receivables.receivables_aging,
        receivables.credit_limit_breaches,
        customers.customer_rfm_scores,
        customers.cohort_retention,
        customers.rolling_active_customers,
        customers.stratified_order_sample,
        inventory.product_abc_classes,
        inventory.stock_cover,
        shipping.shipping_performance,
        shipping.daily_order_backlog,
    ],
    "Networks": [
        reporting_lines.employee_hierarchy,
        reporting_lines.manager_team_revenue,
        referential.orphan_cascade,
        referential.referential_subset,
        accounts.duplicate_customer_pairs,
        accounts.customer_identity_clusters,
        accounts.lookalike_customers,
        cross_selling.products_bought_together,
        cross_selling.frequent_bundles,
        cross_selling.product_centrality,
    ],
    "Learning": [
        customer_models.customer_segments,
        customer_models.repurchase_prediction,
        customer_models.product_recommendations,
        order_models.late_shipment_prediction,
        order_models.order_comment_topics,
        order_models.order_note_topics,
        product_models.product_line_forecast,
        product_models.price_elasticity,
        product_models.product_line_classifier,
    ],
    "Streams": [
        landing.stream_dump_loads,
        landing.stream_quality_gate,
        landing.stream_change_landing,
        orders.stream_order_upsert,
        orders.stream_daily_order_intake,
        orders.stream_status_board,
        orders.stream_shipment_watch,
        orders.stream_order_sessions,
        revenue.stream_sales_dashboard,
        revenue.stream_double_payments,
        credit.stream_credit_holds,
    ],
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOB_GROUPS.values() for job in jobs
}
