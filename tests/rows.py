"""Input row factories and assertion helpers for tests. All shops, products and responses are synthetic."""

import json
from collections import Counter
from collections.abc import Iterable
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from storetally.schemas import CARTS, INPUT_COLUMNS, SYNC_MARKER_KEY, PATH, to_ddl
from storetally.sources.inputs import Inputs, conform_to_schema

TODAY = date(2025, 11, 11)
YESTERDAY = TODAY - timedelta(days=1)
RING, BOLT = "/products/ring", "/products/bolt"

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
}
THROTTLED = json.dumps(
    {"errors": [{"message": "Slow down", "extensions": {"code": "THROTTLED"}}]}
)

_id_counter = count(1)


def at(day: date = TODAY, hour: float = 12) -> datetime:
    """The UTC timestamp of an hour on the wall clock in Asia/Kolkata."""
    return datetime.combine(day, time()) + timedelta(hours=hour - 5.5)


def brand(tag: str = "a", index: int = 0, **fields) -> dict:
    settings = {"shop_name": "shop", "api_version": "1", "db_database": "db"}
    return {"brand": tag, "brand_index": index} | settings | fields


def marker(value: str | None, **fields) -> dict:
    return {"brand": "a", "key_name": SYNC_MARKER_KEY, "key_value": value} | fields


def visit(
    path: str | None = RING,
    started: datetime = at(),
    cart: bool | None = False,
    **fields,
) -> dict:
    base_fields = {
        "brand": "a",
        "session_id": next(_id_counter),
        "started_at": started,
        "received_at": started,
    }
    return (
        base_fields
        | {PATH: path, "human_or_bot_session": "human", "added_to_cart": cart}
        | fields
    )


def line(
    order: str | None = "A",
    product: str | None = "1",
    quantity=1,
    price=10,
    discount=None,
    **fields,
) -> dict:
    return {
        "brand": "a",
        "order_id": order,
        "product_id": product,
        "created_dt": TODAY,
        "created_hr": 12,
        "line_item_quantity": quantity,
        "line_item_price": None if price is None else Decimal(str(price)),
        "line_item_total_discount": (
            None if discount is None else Decimal(str(discount))
        ),
        "loaded_at": at(),
    } | fields


def mapping_row(
    product: int = 1, path: str = RING, title: str | None = "Ring", **fields
) -> dict:
    base_fields = {
        "brand": "a",
        "mapping_id": next(_id_counter),
        "last_synced_at": at(YESTERDAY),
    }
    return (
        base_fields
        | {"product_id": product, PATH: path, "title": title, "status": "active"}
        | fields
    )


def fact(
    path: str = RING,
    sessions: int | None = 1,
    carts: int | None = 0,
    day: date = TODAY,
    **fields,
) -> dict:
    base_fields = {
        "brand": "a",
        "snapshot_id": next(_id_counter),
        "report_date": day,
        "created_at": at(day),
    }
    return (
        base_fields
        | {
            "landing_page_type": "Product",
            PATH: path,
            "sessions": sessions,
            CARTS: carts,
        }
        | fields
    )


def report_row(path: str | None = RING, sessions=1, carts=0, **fields) -> dict:
    """Build an analytics report row."""
    return {PATH: path, "sessions": sessions, CARTS: carts} | fields


def report_page(
    rows: Iterable = (), columns: Iterable[str] = (), day: date = TODAY, **fields
) -> dict:
    table_data = {"columns": [{"name": name} for name in columns], "rows": list(rows)}
    body = json.dumps(
        {"data": {"reportQuery": {"tableData": table_data, "parseErrors": []}}}
    )
    fetch_key = {
        "brand": "a",
        "report_date": day,
        "report": "daily_dims",
        "run_at": at(day),
    }
    return (
        fetch_key
        | {"page_offset": 0, "attempt": 1, "status": 200, "body": body}
        | fields
    )


def listed(product: int | None = 1, handle: str | None = "ring", **fields) -> dict:
    """Build a product entry for a catalog page."""
    return {"id": product, "handle": handle} | fields


def page_url(page: int) -> str:
    return f"https://shop.example/products?page={page}"


def catalog_page(
    products: Iterable[dict] = (), page: int = 1, more: bool = False, **fields
) -> dict:
    links = [f'<{page_url(page - 1)}>; rel="previous"'] * (page > 1) + [
        f'<{page_url(page + 1)}>; rel="next"'
    ] * more
    request = {
        "brand": "a",
        "run_at": at(),
        "page": page,
        "attempt": 1,
        "request_url": page_url(page),
    }
    response = {
        "status": 200,
        "link": ", ".join(links) or None,
        "body": json.dumps({"products": list(products)}),
    }
    return request | response | fields


def to_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    schema = pa.schema(
        {
            column: ARROW_TYPES[dtype]
            for column, dtype in INPUT_COLUMNS[table_name].items()
        }
    )
    return pa.Table.from_pylist(list(rows), schema)


def write_tables(directory: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to a directory as Parquet. Omitted tables are written empty."""
    for table_name in INPUT_COLUMNS:
        pq.write_table(
            to_arrow_table(table_name, tables.get(table_name, ())),
            directory / f"{table_name}.parquet",
        )
    return str(directory)


def _create_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(
        to_arrow_table(table_name, rows), to_ddl(INPUT_COLUMNS[table_name])
    )


def table(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame for one input table, conformed to its schema."""
    return conform_to_schema(_create_input_df(spark, table_name, rows), table_name)


def inputs(spark: SparkSession, **tables: Iterable[dict]) -> Inputs:
    """Create all input tables. By default, brand ``a`` is configured and the other tables are empty."""
    tables.setdefault("brands", [brand()])
    return Inputs(
        spark,
        **{
            name: _create_input_df(spark, name, tables.get(name, ()))
            for name in INPUT_COLUMNS
        },
    )


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as plain tuples."""
    return [tuple(row) for row in df.select(*(columns or df.columns)).collect()]


def assert_rows(df: DataFrame, columns: str, expected: Iterable[tuple]) -> None:
    """Assert that the space-separated columns contain exactly the expected rows, ignoring order."""
    actual = Counter(collect_rows(df, *columns.split()))
    expected = Counter(expected)
    assert (
        actual == expected
    ), f"unexpected {actual - expected}, missing {expected - actual}"
