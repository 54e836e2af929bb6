"""Catalog of all library queries. Those with an exact expected result map to a reference SQL statement."""

from ordermill.plans.bronze import queries as bronze
from ordermill.plans.gold import queries as gold
from ordermill.plans.marts import queries as marts
from ordermill.plans.medallion import queries as medallion
from ordermill.plans.models import queries as models
from ordermill.plans.quality import queries as quality
from ordermill.plans.silver import queries as silver
from ordermill.streaming import queries as streaming

STATEMENTS = {
    bronze.bronze_assemble_orders: "assembled_orders",
    bronze.bronze_unmatched_orders: "unmatched_orders",
    bronze.bronze_export_csv: "exported_orders",
    bronze.bronze_load_large_file: "monthly_control_totals",
    bronze.bronze_ingest_csv: "accepted_lines",
    bronze.bronze_rejected_lines: "rejected_lines",
    bronze.bronze_infer_column_types: "inferred_column_types",
    bronze.catalog_weight_share: "weight_shares",
    silver.silver_clean_orders: "cleaned_orders",
    silver.silver_clean_deliveries: "cleaned_deliveries",
    silver.silver_run_metrics: "cleaning_metrics",
    silver.silver_rejected_orders: "rejected_orders",
    silver.silver_recoverable_orders: "recoverable_orders",
    silver.silver_repair_audit: "repairs",
    silver.silver_duplicate_conflicts: "duplicate_conflicts",
    silver.silver_price_imputation: "price_statistics",
    silver.silver_email_collisions: "email_collisions",
    silver.layer_reconciliation: "monthly_reconciliation",
    silver.silver_merge_updates: "merged_orders",
    silver.silver_snapshot_diff: "changed_orders",
    silver.order_status_transitions: "status_transitions",
    quality.quality_report_raw: "raw_report",
    quality.quality_report_clean: "clean_report",
    quality.quality_summary: "layer_verdicts",
    quality.quality_report_by_month: "monthly_report",
    quality.quality_row_violations: "row_violations",
    quality.quality_gate_daily: "daily_verdicts",
    quality.quality_feed_delays: "daily_delays",
    quality.quality_unexpected_values: "unexpected_values",
    quality.quality_column_profile: "column_profiles",
    quality.quality_catalog_mismatches: "catalog_mismatches",
    quality.quality_distribution_drift: "distribution_drift",
    quality.quality_price_outliers: "price_outliers",
    quality.quality_order_id_gaps: "order_id_gaps",
    quality.quality_double_submissions: "double_submissions",
    gold.gold_fact_order: "fact_order",
    gold.gold_dim_date: "dim_date",
    gold.gold_dim_order_status: "dim_order_status",
    gold.gold_dim_payment_method: "dim_payment_method",
    gold.gold_dim_product: "dim_product",
    gold.gold_dim_customer: "dim_customer",
    gold.gold_dim_location: "dim_location",
    gold.gold_publish_star: "star_key_counts",
    gold.gold_foreign_key_audit: "foreign_key_audit",
    gold.gold_dim_key_violations: "key_violations",
    gold.gold_dim_customer_history: "customer_versions",
    gold.gold_dim_product_history: "product_versions",
    gold.gold_publish_history_star: "facts_then_and_now",
    gold.orders_location_as_of: "locations_as_of",
    gold.gold_append_dim_members: "extended_dimension_sizes",
    gold.gold_refresh_fact_months: "refreshed_fact_months",
    gold.gold_revenue_restatements: "restated_months",
    medallion.orders_end_to_end: "sales_by_month_and_category",
    medallion.orders_restart_after_failure: "layer_table_sizes",
    medallion.orders_erase_expired_customers: "rows_after_erasure",
    marts.category_monthly_growth: "monthly_growth",
    marts.daily_value_trend: "daily_trend",
    marts.top_products_per_category: "top_products",
    marts.payment_status_cube: "payment_status_totals",
    marts.location_value_rollup: "location_totals",
    marts.order_ship_weekday_matrix: "weekday_matrix",
    marts.shipping_lead_times: "lead_times",
    marts.unshipped_backlog_daily: "daily_backlog",
    marts.supplier_scorecard: "supplier_ratings",
    marts.customer_rfm_scores: "rfm_scores",
    marts.customer_value_pareto: "value_classes",
    marts.customer_cohort_retention: "cohort_retention",
    marts.customer_order_sequence: "order_sequence",
    marts.customer_identity_clusters: "identity_clusters",
    marts.product_copurchase_pairs: "copurchase_pairs",
    marts.frequent_product_sets: "frequent_bundles",
    streaming.stream_ingest_csv: "file_receipts",
    streaming.stream_clean_updates: "cleaned_updates",
    streaming.stream_latest_order_state: "order_states",
    streaming.stream_daily_order_value: "daily_order_values",
    streaming.stream_quality_monitor: "fault_windows",
    streaming.stream_overdue_shipments: "overdue_orders",
    streaming.stream_load_star: "star_row_counts",
    streaming.stream_customer_sessions: "shopping_visits",
}

OPEN_QUERIES = [
    bronze.assign_products_by_weight,
    bronze.sample_orders,
    bronze.inject_order_defects,
    silver.silver_compact_files,
    quality.quality_failure_examples,
    quality.quality_suggest_rules,
    marts.product_purchase_rank,
    marts.approx_distinct_customers,
    marts.approx_order_value_quantiles,
    marts.approx_heavy_keys,
    marts.approx_known_orders,
    models.customer_segments,
    models.predict_cancellation,
    models.predict_shipping_days,
    models.predict_customer_churn,
    models.estimate_unit_prices,
    models.recommend_products,
    models.forecast_category_demand,
    models.customer_fuzzy_matching,
    models.order_anomaly_scores,
    models.review_complaint_topics,
]

ALL_QUERIES = [*STATEMENTS, *OPEN_QUERIES]
