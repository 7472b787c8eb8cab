"""Schemas and partitioning for all output tables."""

from dataclasses import dataclass, field, replace

from storetally.schemas import (
    CARTS,
    DIMENSION_COLUMNS,
    INPUT_COLUMNS,
    CLASSIFICATION_COLUMNS,
    PATH,
    UNKNOWN,
)

# Metadata columns populated by the warehouse.
SHARD = "shard"
COPY = "copy"
GENERATION = "generation"
WRITE_ID = "write_id"


@dataclass(frozen=True, eq=False)
class Table:
    """A warehouse table definition.

    ``defaults`` replace null on read for rows written before a string column was added. Writes must include
    all columns except the ``optional`` ones. A table with a ``key`` is updated by upserts and is
    partitioned by ``SHARD`` and ``COPY``.
    """

    name: str
    columns: dict[str, str]
    partitioned_by: tuple[str, ...] = ("date", SHARD)
    defaults: dict[str, str] = field(default_factory=dict)
    optional: tuple[str, ...] = ()
    key: tuple[str, ...] = ()

    @property
    def stored_columns(self) -> dict[str, str]:
        """The table's declared columns plus the warehouse metadata columns."""
        shard_columns = {SHARD: "string"} if SHARD in self.partitioned_by else {}
        upsert_columns = {COPY: "int", GENERATION: "int"} if self.key else {}
        return self.columns | shard_columns | upsert_columns | {WRITE_ID: "string"}

    def without(self, *column_names: str) -> "Table":
        """Return a copy without the given columns, representing the schema before they were added."""
        return replace(
            self,
            columns={
                name: data_type
                for name, data_type in self.columns.items()
                if name not in column_names
            },
        )


_DAY_COLUMNS = {"brand": "string", "date": "date"}
_HOUR_COLUMNS = _DAY_COLUMNS | {"hour": "int"}
_COUNT_COLUMNS = {"sessions": "bigint", CARTS: "bigint"}
_PRODUCT_COLUMNS = {"product_id": "string", "product_title": "string"}
_FACT_COLUMNS = (
    DIMENSION_COLUMNS
    | _PRODUCT_COLUMNS
    | _COUNT_COLUMNS
    | {"created_at": "timestamp_ntz"}
)
_RATE_PCT_COLUMNS = {
    "add_to_cart_rate_pct": "decimal(18,4)",
    "conversion_rate_pct": "decimal(18,4)",
}
_FETCH_COLUMNS = _DAY_COLUMNS | {"report": "string", "run_at": "timestamp_ntz"}
_RESPONSE_COLUMNS = _FETCH_COLUMNS | {"page_offset": "int", "attempt": "int"}
_REPORT_ROW_COLUMNS = _FETCH_COLUMNS | {"page_offset": "int", "position": "int"}

# Catalog. The listing column is a mapping row's position in the sync that wrote it; it is null for imported rows.

PRODUCT_MAPPING = Table(
    "product_mapping",
    {
        "brand": "string",
        PATH: "string",
        "product_id": "bigint",
        "status": "string",
        "title": "string",
        "product_type": "string",
        "last_synced_at": "timestamp_ntz",
        "listing": "struct<page:int,attempt:int,position:int>",
    },
    partitioned_by=(SHARD, COPY),
    optional=("listing",),
    key=("brand", PATH),
)
SYNC_STATE = Table(
    "sync_state",
    INPUT_COLUMNS["sync_state"],
    partitioned_by=(SHARD, COPY),
    key=("brand", "key_name"),
)
PATH_HISTORY = Table(
    "path_history",
    {
        "brand": "string",
        PATH: "string",
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
        "product_id": "bigint",
        "syncs": "bigint",
    },
    partitioned_by=(SHARD,),
)

# Facts. Only imported snapshot rows have a snapshot_id.

SESSION_SNAPSHOT = Table(
    "session_snapshot",
    _DAY_COLUMNS | _FACT_COLUMNS | {"snapshot_id": "bigint"},
    optional=("snapshot_id",),
)
HOURLY_FACTS = Table("hourly_facts", _HOUR_COLUMNS | _FACT_COLUMNS)

# Reports

TYPE_REPORT = Table(
    "daily_by_type",
    _DAY_COLUMNS
    | {"landing_page_type": "string", "product_type": "string"}
    | _COUNT_COLUMNS
    | {"add_to_cart_rate": "decimal(18,4)"},
    defaults={"product_type": UNKNOWN},
)
PATH_REPORT = Table(
    "daily_by_path",
    _DAY_COLUMNS
    | {PATH: "string", "product_id": "string"}
    | _COUNT_COLUMNS
    | {"add_to_cart_rate": "decimal(18,4)"}
    | _RATE_PCT_COLUMNS,
)
CAMPAIGN_REPORT = Table(
    "daily_by_campaign",
    _DAY_COLUMNS
    | dict.fromkeys((PATH, "utm_campaign", "referrer_name", "product_id"), "string")
    | _COUNT_COLUMNS
    | _RATE_PCT_COLUMNS,
)
HOURLY_SUMMARY = Table(
    "hourly_summary",
    _HOUR_COLUMNS
    | dict.fromkeys(
        ("number_of_sessions", "number_of_atc_sessions", "adjusted_number_of_sessions"),
        "bigint",
    ),
)
PRODUCT_PERFORMANCE = Table(
    "product_performance",
    {
        **_HOUR_COLUMNS,
        **_PRODUCT_COLUMNS,
        **_COUNT_COLUMNS,
        "orders": "bigint",
        "units_sold": "bigint",
        "total_sales": "decimal(18,2)",
        "add_to_cart_rate": "decimal(18,4)",
        "cvr": "decimal(18,4)",
        "updated_at": "timestamp_ntz",
    },
)
HOURLY_TOTALS = Table("hourly_totals", _HOUR_COLUMNS | _COUNT_COLUMNS)
TRENDING_PRODUCTS = Table(
    "trending_products",
    _HOUR_COLUMNS | {"position": "int", "product_id": "bigint"} | _COUNT_COLUMNS,
)
ORDER_SKETCHES = Table(
    "order_sketches", _DAY_COLUMNS | {"product_id": "string", "sketch": "binary"}
)

# Landing and quarantine tables

REPORT_PAGES = Table(
    "report_pages",
    _RESPONSE_COLUMNS
    | {"status": "int", "retry_after": "string", "body": "string"}
    | CLASSIFICATION_COLUMNS,
)
CATALOG_PAGES = Table(
    "catalog_pages", INPUT_COLUMNS["catalog_pages"] | {"date": "date"}
)
ARCHIVED_PAGES = replace(REPORT_PAGES, name="archived_pages")
HELD_PAGES = Table("held_pages", REPORT_PAGES.columns | {"batch": "bigint"})
LOADED_FETCHES = Table("loaded_fetches", _FETCH_COLUMNS)
REPORT_ROWS = Table(
    "report_rows",
    _REPORT_ROW_COLUMNS | {"hour": "int"} | DIMENSION_COLUMNS | _COUNT_COLUMNS,
)
ACCEPTED_REPORT_ROWS = replace(REPORT_ROWS, name="accepted_report_rows")
REFUSED_REPORT_ROWS = Table(
    "refused_report_rows",
    _REPORT_ROW_COLUMNS | {"reason": "string", "raw_row": "string"},
)
ACCEPTED_VISITS = Table(
    "accepted_visits", _DAY_COLUMNS | INPUT_COLUMNS["store_sessions"]
)
REFUSED_VISITS = replace(ACCEPTED_VISITS, name="refused_visits")
ORDER_LINES = Table(
    "order_lines", INPUT_COLUMNS["order_lines"], partitioned_by=("created_dt", SHARD)
)
ACCEPTED_LINES = replace(ORDER_LINES, name="accepted_order_lines")
REFUSED_LINES = Table(
    "refused_order_lines",
    INPUT_COLUMNS["order_lines"] | {"verdict": "string"},
    partitioned_by=("verdict",),
)

# Job state

# Partitioned by week: a plan stores only a few bytes per response, so daily partitions would be too small.
PLANNED_PAGES = Table(
    "planned_pages",
    _RESPONSE_COLUMNS | {"entries": "int", "week": "date"},
    partitioned_by=("week", SHARD),
)
FINISHED_STEPS = Table(
    "finished_steps",
    {"finished_at": "timestamp_ntz", "run_id": "string", "step": "string"},
    partitioned_by=("run_id", "step"),
)
SKIPPED_BRANDS = Table(
    "skipped_brands",
    {"brand": "string", "brand_index": "bigint", "missing_settings": "string"},
    partitioned_by=(SHARD,),
)
# Per source: one row for its watermark (cutoff), plus one per brand-day with rows already seen past the watermark.
ARRIVAL_CUTOFFS = Table(
    "arrival_cutoffs",
    {
        "cutoff": "timestamp_ntz",
        **_DAY_COLUMNS,
        "seen_ahead": "bigint",
        "source": "string",
    },
    partitioned_by=("source",),
)

DAILY_REPORTS = (TYPE_REPORT, PATH_REPORT, CAMPAIGN_REPORT)
IMPORTED_TABLES = (PRODUCT_MAPPING, SYNC_STATE, SESSION_SNAPSHOT)
SERVED_TABLES = (
    SESSION_SNAPSHOT,
    HOURLY_FACTS,
    *DAILY_REPORTS,
    HOURLY_SUMMARY,
    PRODUCT_PERFORMANCE,
)
CORE_TABLES = (PRODUCT_MAPPING, SYNC_STATE, *SERVED_TABLES)
