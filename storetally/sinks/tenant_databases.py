"""Executor-side access to the per-tenant serving databases.

Spark's JDBC writer accepts one URL per job, which would require several jobs per tenant. Instead, rows are
partitioned by target database, and each task opens its own connections through any Python DB-API driver.
"""

import hashlib
import sqlite3
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass
from itertools import batched, chain, groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle

TableSchemas = Mapping[str, Mapping[str, str]]

OUTCOME_SCHEMA = pa.schema({"db_database": pa.string(), "error": pa.string()})
STORED_DAY_SCHEMA = pa.schema(
    {
        "db_database": pa.string(),
        "date": pa.string(),
        "rows": pa.int64(),
        "rows_before": pa.int64(),
    }
)

# Maximum rows per Arrow batch returned to Spark. A batch can span multiple databases and dates.
ROWS_PER_BATCH = 10_000


@dataclass(frozen=True)
class TenantDatabases:
    """DB-API client for tenant databases. ``connect`` opens a PEP 249 connection by database name, with autocommit off.

    ``placeholder`` is the driver's parameter marker and ``quote`` is the database's identifier quote character.
    ``collation`` is a clause that forces exact string comparison where that is not the default.
    At most ``connections`` tasks write to one database concurrently.
    """

    connect: Callable[[str], Any]
    placeholder: str = "?"
    quote: str = '"'
    collation: str = ""
    connections: int = 4
    batch_size: int = 500
    rows_per_commit: int = 50_000

    def prepare(
        self, batches: Iterable[pa.RecordBatch], layouts: TableSchemas
    ) -> Iterator[pa.RecordBatch]:
        """Create any missing tables and columns in each ``db_database``."""

        def migrate_schema(
            cursor: Any, commit: Callable[[], None], rows: Iterable[tuple]
        ) -> None:
            for table, columns in layouts.items():
                column_defs = {
                    name: f"{self._name(name)} {_sql_type(name, data_type)}"
                    for name, data_type in columns.items()
                }
                # Create new tables with a single column, then add the rest the same way as for existing tables.
                cursor.execute(
                    f"CREATE TABLE IF NOT EXISTS {table} ({column_defs['date']})"
                )
                cursor.execute(f"SELECT * FROM {table} WHERE 1 = 0")
                missing_columns = column_defs.keys() - {
                    name.lower() for name, *_ in cursor.description
                }
                for name in filter(missing_columns.__contains__, column_defs):
                    cursor.execute(f"ALTER TABLE {table} ADD {column_defs[name]}")
                if "brand" in missing_columns:
                    cursor.execute(
                        f"CREATE INDEX {table}_by_day ON {table} ({self._name('date')}, brand)"
                    )

        return self._with_each_database(
            _iter_records(batches, "db_database"), migrate_schema
        )

    def replace_days(
        self, batches: Iterable[pa.RecordBatch], layouts: TableSchemas
    ) -> Iterator[pa.RecordBatch]:
        """Overwrite brand-days from rows sorted by database, date, brand and ``report`` (the target table name).

        A row with a null ``report`` only marks its brand-day for overwrite. Commits happen on brand-day boundaries,
        so each brand-day is replaced atomically across all tables, and task retries are idempotent.
        """
        placeholder = self.placeholder
        brand_day_predicate = f"{self._name('date')} = {placeholder} AND (brand = {placeholder} {self.collation} OR brand IS NULL)"
        insert_statements = {
            table: self._insert(table, list(columns))
            for table, columns in layouts.items()
        }
        key_columns = ("db_database", "date", "brand", "report")
        value_getters = {
            table: itemgetter(index)
            for index, table in enumerate(layouts, len(key_columns))
        }

        def overwrite_brand_days(
            cursor: Any, commit: Callable[[], None], rows: Iterable[tuple]
        ) -> None:
            delete_keys = []
            insert_buffers = {table: [] for table in layouts}
            uncommitted_count = 0

            def flush() -> None:
                for table, buffer in insert_buffers.items():
                    if delete_keys:
                        cursor.executemany(
                            f"DELETE FROM {table} WHERE {brand_day_predicate}",
                            delete_keys,
                        )
                    for chunk in batched(buffer, self.batch_size):
                        cursor.executemany(insert_statements[table], chunk)
                    buffer.clear()
                delete_keys.clear()

            for brand_day, brand_day_rows in groupby(rows, key=itemgetter(1, 2)):
                delete_keys.append(brand_day)
                for table, table_rows in groupby(
                    filter(itemgetter(3), brand_day_rows), key=itemgetter(3)
                ):
                    for chunk in batched(
                        map(value_getters[table], table_rows), self.batch_size
                    ):
                        insert_buffers[table] += chunk
                        uncommitted_count += len(chunk)
                        if len(insert_buffers[table]) >= self.batch_size:
                            flush()
                if uncommitted_count >= self.rows_per_commit:
                    flush()
                    commit()
                    uncommitted_count = 0
                elif len(delete_keys) >= self.batch_size:
                    flush()
            flush()

        return self._with_each_database(
            _iter_records(batches, *key_columns, *map(list, layouts.values())),
            overwrite_brand_days,
        )

    def list_days(
        self, batches: Iterable[pa.RecordBatch], table: str
    ) -> Iterator[pa.RecordBatch]:
        """List a table's distinct ``date`` values in each ``db_database`` as strings, including null.

        ``rows`` is the date's row count, and ``rows_before`` is the running total of that database's preceding dates.
        """
        date_column = self._name("date")

        def iter_date_counts() -> Iterator[tuple]:
            for (db_name,) in _iter_records(batches, "db_database"):
                with closing(self.connect(db_name)) as connection, closing(
                    connection.cursor()
                ) as cursor:
                    cursor.execute(
                        f"SELECT {date_column}, COUNT(*) FROM {table} GROUP BY {date_column}"
                    )
                    rows_before = 0
                    for day, row_count in cursor.fetchall():
                        yield db_name, day, row_count, rows_before
                        rows_before += row_count

        return _to_record_batches(iter_date_counts(), STORED_DAY_SCHEMA)

    def scan(
        self, batches: Iterable[pa.RecordBatch], table: str, columns: list[str]
    ) -> Iterator[pa.RecordBatch]:
        """Read a table's rows for each ``db_database`` and ``date``, casting all values to strings."""
        query_prefix = f"SELECT {', '.join(map(self._name, columns))} FROM {table} WHERE {self._name('date')}"

        def fetch_rows() -> Iterator[tuple]:
            for db_name, date_records in groupby(
                _iter_records(batches, "db_database", "date"), key=itemgetter(0)
            ):
                with closing(self.connect(db_name)) as connection, closing(
                    connection.cursor()
                ) as cursor:
                    for _, day in date_records:
                        if day is None:
                            cursor.execute(f"{query_prefix} IS NULL")
                        else:
                            cursor.execute(
                                f"{query_prefix} = {self.placeholder}", (day,)
                            )
                        while rows := cursor.fetchmany(ROWS_PER_BATCH):
                            yield from [(db_name, *row) for row in rows]

        return _to_record_batches(
            fetch_rows(),
            pa.schema(dict.fromkeys(["db_database", *columns], pa.string())),
        )

    def _with_each_database(
        self, records: Iterable[tuple], operation: Callable
    ) -> Iterator[pa.RecordBatch]:
        """Run ``operation`` on each database's rows and yield the outcome. Failures are isolated per database."""
        for db_name, rows in groupby(records, key=itemgetter(0)):
            error = None
            try:
                with closing(self.connect(db_name)) as connection, closing(
                    connection.cursor()
                ) as cursor:
                    operation(cursor, connection.commit, _wrap_input_errors(rows))
                    connection.commit()
            except _TaskInputError as input_error:
                raise input_error.__cause__ from None
            except Exception as exc:
                error = f"{type(exc).__name__}: {exc}"
            yield pa.record_batch([[db_name], [error]], schema=OUTCOME_SCHEMA)

    def _insert(self, table: str, columns: Sequence[str]) -> str:
        column_list = ", ".join(map(self._name, columns))
        placeholders = ", ".join([self.placeholder] * len(columns))
        return f"INSERT INTO {table} ({column_list}) VALUES ({placeholders})"

    def _name(self, column: str) -> str:
        return f"{self.quote}{column}{self.quote}"


def sqlite_databases(folder: str) -> TenantDatabases:
    """Return a client that stores each database as a SQLite file. ``folder`` must be mounted on every executor."""

    def connect(db_name: str) -> sqlite3.Connection:
        db_path = f"{folder}/{hashlib.sha256(db_name.encode()).hexdigest()}.sqlite"
        return sqlite3.connect(db_path, timeout=600, autocommit=False)

    return TenantDatabases(connect, connections=1)


class _TaskInputError(Exception):
    """Raised when reading the task's input fails. This is not a database error, so Spark must retry the task."""


def _wrap_input_errors(rows: Iterator[tuple]) -> Iterator[tuple]:
    try:
        yield from rows
    except Exception as exc:
        raise _TaskInputError from exc


def _sql_type(column_name: str, data_type: str) -> str:
    return (
        "VARCHAR(255)"
        if column_name == "brand"
        else "TEXT" if data_type == "string" else data_type.upper()
    )


def _iter_records(
    batches: Iterable[pa.RecordBatch], *fields: str | list[str]
) -> Iterator[tuple]:
    """Iterate over rows as tuples of the given fields. A list of column names produces a nested tuple."""

    def batch_to_tuples(batch: pa.RecordBatch) -> Iterator[tuple]:
        column_values = {
            name: _to_sql_parameters(batch[name]) for name in batch.schema.names
        }
        return zip(
            *(
                (
                    column_values[field]
                    if isinstance(field, str)
                    else zip(*map(column_values.get, field))
                )
                for field in fields
            )
        )

    return chain.from_iterable(map(batch_to_tuples, batches))


def _to_sql_parameters(column: pa.Array) -> list:
    """Convert an Arrow column to values that any DB-API driver accepts, with dates and decimals as strings."""
    if pa.types.is_date(column.type) or pa.types.is_decimal(column.type):
        column = column.cast(pa.string())
    # Converting via NumPy is much faster than to_pylist.
    if pa.types.is_integer(column.type):
        return column.to_pandas(integer_object_nulls=True).tolist()
    return (
        column.to_numpy(zero_copy_only=False).tolist()
        if pa.types.is_string(column.type)
        else column.to_pylist()
    )


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow batches of ``ROWS_PER_BATCH``, casting non-null values in string columns to ``str``."""
    for chunk in batched(rows, ROWS_PER_BATCH):
        columns = [
            (
                [None if value is None else str(value) for value in values]
                if data_type == pa.string()
                else list(values)
            )
            for data_type, values in zip(schema.types, zip(*chunk))
        ]
        yield pa.record_batch(columns, schema=schema)


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
