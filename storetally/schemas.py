"""Column groups and input table schemas.

Timestamps are timezone-naive UTC. Dates and hours are in the business's local time zone.
"""

BRAND_DAY_KEY = ("brand", "date")
BRAND_HOUR_KEY = ("brand", "date", "hour")
PRODUCT_KEY = ("brand", "product_id")
PRODUCT_DAY_KEY = ("brand", "date", "product_id")
PRODUCT_HOUR_KEY = ("brand", "date", "hour", "product_id")

PATH = "landing_page_path"
ATTRIBUTION_TAGS = (
    "utm_source",
    "utm_medium",
    "utm_campaign",
    "utm_content",
    "utm_term",
    "referrer_name",
)
DIMENSIONS = ("landing_page_type", PATH, *ATTRIBUTION_TAGS)

CARTS = "sessions_with_cart_additions"
COUNT_MEASURES = ("sessions", CARTS)

# Placeholders for a missing type or title, and for a missing campaign tag.
UNKNOWN = "Unknown"
NO_TAG = "(none)"

# Job state key for a brand's sync marker: the date of its last catalog sync.
SYNC_MARKER_KEY = "last_product_sync_date"

DIMENSION_COLUMNS = dict.fromkeys(DIMENSIONS, "string")

# Analytics response metadata computed during landing. When present, load planning skips parsing response bodies.
CLASSIFICATION_COLUMNS = {"response_class": "string", "entries": "int"}

INPUT_COLUMNS = {
    "brands": {
        "brand": "string",
        "brand_index": "bigint",
        "brand_name": "string",
        "shop_name": "string",
        "api_version": "string",
        "db_database": "string",
    },
    "sync_state": {"brand": "string", "key_name": "string", "key_value": "string"},
    "store_sessions": {
        "session_id": "bigint",
        "brand": "string",
        "started_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        **DIMENSION_COLUMNS,
        "human_or_bot_session": "string",
        "added_to_cart": "boolean",
    },
    "order_lines": {
        "brand": "string",
        "order_id": "string",
        "created_dt": "date",
        "created_hr": "int",
        "product_id": "string",
        "line_item": "string",
        "line_item_quantity": "int",
        "line_item_price": "decimal(12,2)",
        "line_item_total_discount": "decimal(12,2)",
        "loaded_at": "timestamp_ntz",
    },
    "product_mapping": {
        "mapping_id": "bigint",
        "brand": "string",
        "product_id": "bigint",
        PATH: "string",
        "status": "string",
        "title": "string",
        "product_type": "string",
        "last_synced_at": "timestamp_ntz",
    },
    "session_snapshot": {
        "snapshot_id": "bigint",
        "brand": "string",
        "report_date": "date",
        **DIMENSION_COLUMNS,
        "product_id": "string",
        "product_title": "string",
        "sessions": "int",
        CARTS: "int",
        "created_at": "timestamp_ntz",
    },
    "catalog_pages": {
        "brand": "string",
        "run_at": "timestamp_ntz",
        "page": "int",
        "attempt": "int",
        "request_url": "string",
        "status": "int",
        "link": "string",
        "body": "string",
    },
    "report_pages": {
        "brand": "string",
        "report_date": "date",
        "report": "string",
        "run_at": "timestamp_ntz",
        "page_offset": "int",
        "attempt": "int",
        "status": "int",
        "retry_after": "string",
        "body": "string",
    },
}


def to_ddl(columns: dict[str, str]) -> str:
    """Convert a mapping of column names to data types into a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
