"""SQL statements of expected results, for checking the Spark jobs with DuckDB.

Each statement reads the input tables as views under their own names
(``order_lines``, ``order_file_lines``, ``order_messages``) and restates one
job's result independently of the Spark code: the layer typing rules are
written out in SQL once and shared through common table expressions.
"""

from __future__ import annotations

from orderflow.operators import baskets, cleanse, curate, messages, raw, recover, reports

LAYER_CTES = (
    f"WITH raw AS ({raw.RAW_LAYER_SQL}), "
    f"cleansed AS ({cleanse.CLEANSED_LAYER_SQL}), "
    f"curated AS ({curate.CURATED_LAYER_SQL}) "
)


# The raw layer with the time of arrival, which the later layers pass on.
ARRIVAL_CTES = LAYER_CTES.replace(" FROM order_lines)", ", received_at FROM order_lines)").replace(" FROM raw)", ", received_at FROM raw)")


def layered(sql: str) -> str:
    """Prefix a statement over ``raw`` / ``cleansed`` / ``curated`` with the layer definitions."""
    return LAYER_CTES + sql.strip()


EXPECTED_SQL: dict[str, str] = {
    "missing_value_profile": layered(cleanse.MISSING_VALUE_PROFILE_SQL),
    "top_products": layered(reports.TOP_PRODUCTS_SQL),
    "order_flow_run": layered(reports.TOP_PRODUCTS_SQL),
    "top_product_categories": layered(reports.TOP_PRODUCT_CATEGORIES_SQL),
    "net_sales_by_category": layered(reports.NET_SALES_BY_CATEGORY_SQL),
    "top_subcategories": layered(reports.TOP_SUBCATEGORIES_SQL),
    "top_products_per_category": layered(reports.TOP_PRODUCTS_PER_CATEGORY_SQL),
    "top_products_per_region": layered(reports.TOP_PRODUCTS_PER_REGION_SQL),
    "net_sales_by_region": layered(reports.NET_SALES_BY_REGION_SQL),
    "sales_by_promotion": layered(reports.SALES_BY_PROMOTION_SQL),
    "discount_flag_summary": layered(reports.DISCOUNT_FLAG_SUMMARY_SQL),
    "monthly_net_sales": layered(reports.MONTHLY_NET_SALES_SQL),
    "net_sales_rollup": layered(reports.NET_SALES_ROLLUP_SQL),
    "net_sales_year_over_year": layered(reports.NET_SALES_YEAR_OVER_YEAR_SQL),
    "monthly_sales_restatements": ARRIVAL_CTES + reports.MONTHLY_SALES_RESTATEMENTS_SQL,
    "products_bought_together": LAYER_CTES + baskets.PRODUCTS_BOUGHT_TOGETHER_SQL,
    "order_totals": layered(reports.ORDER_TOTALS_SQL),
    "largest_orders": layered(reports.LARGEST_ORDERS_SQL),
    "distinct_products_by_region": layered(reports.DISTINCT_PRODUCTS_BY_REGION_SQL),
    "product_first_last_order": layered(reports.PRODUCT_FIRST_LAST_ORDER_SQL),
    "running_net_sales_by_region": layered(reports.RUNNING_NET_SALES_BY_REGION_SQL),
    "pareto_products": layered(reports.PARETO_PRODUCTS_SQL),
    "color_share_by_category": layered(reports.COLOR_SHARE_BY_CATEGORY_SQL),
    "product_category_conflicts": layered(reports.PRODUCT_CATEGORY_CONFLICTS_SQL),
    "net_sales_region_category_pivot": layered(reports.NET_SALES_PIVOT_SQL),
    "ship_delay_by_region": layered(reports.SHIP_DELAY_BY_REGION_SQL),
    "daily_shipping_backlog": LAYER_CTES + reports.DAILY_SHIPPING_BACKLOG_SQL,
    "recover_missing_values": layered(recover.RECOVER_MISSING_SQL),
    "stale_sales_amounts": layered(reports.STALE_SALES_AMOUNTS_SQL),
    "deduplicate_order_lines": layered(reports.DEDUPLICATE_ORDER_LINES_SQL),
    "color_counts": layered(cleanse.COLOR_COUNTS_SQL),
    "color_vocabulary": layered(cleanse.COLOR_VOCABULARY_SQL),
    "split_size": layered(cleanse.SPLIT_SIZE_SQL),
    "late_message_report": messages.LATE_MESSAGE_REPORT_SQL,
    "top_products_dedup": (
        f"WITH raw AS ({raw.RAW_LAYER_SQL}), cleansed AS ({cleanse.CLEANSED_LAYER_DEDUP_SQL}), "
        f"curated AS ({curate.CURATED_LAYER_SQL}) " + reports.TOP_PRODUCTS_SQL.strip()
    ),
}
