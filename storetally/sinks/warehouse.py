"""Warehouse sink: a Spark database of partitioned Parquet tables, written with ``INSERT``.

Most tables are partitioned by date and by *shard*, a hash bucket of brands. Partitioning by brand would create
too many small files when there are many small tenants; partitioning by date alone would make one tenant's reload
rewrite every tenant's data. Rows are sorted by brand within files, so scans for one brand can skip the rest.

An overwrite stages its files and commits them only after every task has succeeded, so a failed job or a
lost executor leaves the table unchanged. Each table must have only one writer at a time.
"""

import copy
import hashlib
import uuid
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storetally.functions.clock import DayRange
from storetally.operators.scope import Scope
from storetally.runtime import qualify_path, create_folder, materialize
from storetally.sinks.tables import COPY, GENERATION, SHARD, WRITE_ID, Table

SHARDS_SETTING = "spark.storetally.shards"


class Warehouse:
    """Read and write the tables under ``location``, registered in the session catalog as ``database``.

    ``shards`` is the shard count for new tables and defaults to ``spark.storetally.shards``, or 1 if that is unset.
    Each table records its shard count in a table property and in its partition names.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        database: str | None = None,
        shards: int | None = None,
    ) -> None:
        self.spark = spark
        self.location = qualify_path(spark, str(location))
        self.database = (
            database
            or f"storetally_{hashlib.sha256(self.location.encode()).hexdigest()[:12]}"
        )
        self.shards = shards or int(spark.conf.get(SHARDS_SETTING, "1"))
        self._brands: Sequence[str] = ()
        self._shard_counts: dict[Table, int] = {}
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {_quote_literal(self.location)}"
        )

    def of_brands(self, brands: Sequence[str]) -> "Warehouse":
        """Return a view of this warehouse whose reads are filtered to ``brands`` and scan only their shards."""
        filtered_warehouse = copy.copy(self)
        filtered_warehouse._brands = tuple(brands)
        return filtered_warehouse

    def name_of(self, table: Table) -> str:
        """Return the table's fully qualified SQL name."""
        return f"`{self.database}`.`{table.name}`"

    def ensure(self, table: Table) -> list[str]:
        """Create the table if needed, then add and return any missing columns. Existing data is not rewritten."""
        if table in self._shard_counts:
            return []
        table_name, missing_columns = self.name_of(table), []
        if self.spark.catalog.tableExists(table_name):
            existing_columns = self.spark.table(table_name).columns
            missing_columns = [
                column
                for column in table.stored_columns
                if column not in existing_columns
            ]
            if missing_columns:
                self.spark.sql(
                    f"ALTER TABLE {table_name} ADD COLUMNS ({_column_definitions(table, missing_columns)})"
                )
            properties = dict(
                self.spark.sql(f"SHOW TBLPROPERTIES {table_name}").collect()
            )
            self._shard_counts[table] = int(
                properties.get("shards") or self._adopt_shards(table)
            )
        else:
            self._shard_counts[table] = self._create(table)
        return [column for column in missing_columns if column in table.columns]

    def read(self, table: Table, date_range: DayRange | None = None) -> DataFrame:
        """Return the table's current rows, optionally pruned to a date range. Call again after writing to the table."""
        df = self._stored(table)
        if self._brands and SHARD in table.partitioned_by:
            shard_exprs = (
                _brand_shard_expr(self._shards_of(table), _quote_literal(brand))
                for brand in self._brands
            )
            df = df.where(f"{SHARD} IN ({', '.join(shard_exprs)})")
        if table.key:
            df = df.where(_current_generation_filter(self._generations(table, df)))
        if self._brands and "brand" in table.columns:
            df = df.where(F.col("brand").isin(*self._brands))
        if date_range is not None:
            df = df.where(date_range.covers("date"))
        return df.select(*table.columns)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to the table."""
        self._insert(
            table,
            _to_storage_schema(df, table, self._shards_of(table)),
            overwrite=False,
        )

    def overwrite_partitions(
        self, table: Table, df: DataFrame, *, rebalance: bool = True
    ) -> None:
        """Overwrite every partition that ``df`` has rows for (dynamic partition overwrite).

        With ``rebalance=False`` there is no shuffle, and each task writes one file per partition it has rows for.
        """
        self._insert(
            table,
            _to_storage_schema(df, table, self._shards_of(table)),
            rebalance=rebalance,
        )

    def upsert(self, table: Table, df: DataFrame) -> None:
        """Upsert rows by the table's key. ``df`` must be unique on that key.

        Keyed tables accumulate rows over years and cannot be reloaded, so each shard is stored in two copies.
        The merged shard is written to the inactive copy, whose higher generation then makes it current. The active
        copy is not modified, so it survives a failure at any point and concurrent readers can finish.
        """
        df = materialize(_to_storage_schema(df, table, self._shards_of(table)))
        affected_shards = Scope(df.select(SHARD)).partitions(SHARD)
        if not affected_shards:
            return
        stored_generations = self._generations(
            table, self._stored(table).where(F.col(SHARD).isin(affected_shards))
        )
        generations = {
            shard: stored_generations.get(shard, -1) for shard in affected_shards
        }
        unchanged_df = (
            self._stored(table)
            .where(_current_generation_filter(generations))
            .join(df, list(table.key), "left_anti")
        )
        map_entries = ", ".join(
            f"{_quote_literal(shard)}, {generation + 1}"
            for shard, generation in generations.items()
        )
        next_generation = F.expr(f"map({map_entries})[{SHARD}]")
        self._insert(
            table,
            unchanged_df.unionByName(df).withColumns(
                {GENERATION: next_generation, COPY: next_generation % 2}
            ),
        )

    def replace(self, table: Table, df: DataFrame, scope: Scope | None = None) -> None:
        """Replace the stored rows within ``scope`` with ``df``, or the whole table if no scope is given.

        A scope lists keys such as dates or brand-days, and ``df`` must fall within it. Stored rows in scope are
        deleted even if ``df`` has no replacement for them. Only the affected partitions are read and rewritten.
        """
        if table.key and scope is not None:
            raise ValueError(
                f"{table.name} has a key, so it is upserted or replaced as a whole."
            )
        shards = self._shards_of(table)
        partition_filter = (
            F.lit(True)
            if scope is None
            else _scope_partition_filter(scope, table, shards)
        )
        if partition_filter is None:
            return
        df = _to_storage_schema(df, table, shards)
        existing_df = self._stored(table).where(partition_filter)
        has_existing_rows = not existing_df.isEmpty()
        if scope is not None:
            df = _guard_target_partitions(df, table, partition_filter)
            if has_existing_rows:
                df = df.unionByName(scope.exclude(existing_df))

        write_id = self._insert(table, df)
        if has_existing_rows:
            # Dynamic overwrite skips partitions with no new rows, so those still hold stale rows from an earlier write.
            stale_df = self._stored(table).where(
                partition_filter & ~F.col(WRITE_ID).eqNullSafe(write_id)
            )
            for partition in (
                stale_df.select(*table.partitioned_by).distinct().collect()
            ):
                self._empty_partition(table, partition.asDict())

    def _create(self, table: Table) -> int:
        """Register the table in the catalog and return its shard count."""
        table_path = f"{self.location}/{table.name}"
        is_new = create_folder(self.spark, table_path)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name_of(table)} ({_column_definitions(table, table.stored_columns)}) "
            f"USING parquet PARTITIONED BY ({', '.join(table.partitioned_by)}) LOCATION {_quote_literal(table_path)}"
            + (f" TBLPROPERTIES (shards = {self.shards})" if is_new else "")
        )
        if is_new:
            return self.shards
        # Without a persistent metastore, each session must rediscover the partitions written by earlier ones.
        self.spark.catalog.recoverPartitions(self.name_of(table))
        return self._adopt_shards(table)

    def _adopt_shards(self, table: Table) -> int:
        """Infer the shard count from the table's partition names and save it as a table property."""
        first_partition = self._partition_names(table).first()
        shards = self.shards
        if first_partition and SHARD in table.partitioned_by:
            shards = int(
                _parse_partition_values(first_partition[0])[SHARD].rpartition("-of-")[2]
            )
        self.spark.sql(
            f"ALTER TABLE {self.name_of(table)} SET TBLPROPERTIES (shards = {shards})"
        )
        return shards

    def _stored(self, table: Table) -> DataFrame:
        self.ensure(table)
        self.spark.catalog.refreshTable(self.name_of(table))
        return self.spark.table(self.name_of(table))

    def _partition_names(self, table: Table) -> DataFrame:
        return self.spark.sql(f"SHOW PARTITIONS {self.name_of(table)}")

    def _shards_of(self, table: Table) -> int:
        self.ensure(table)
        return self._shard_counts[table]

    def _generations(self, table: Table, df: DataFrame) -> dict[str, int]:
        """Return the latest generation of each shard in ``df``. Keyed tables have up to two partitions per shard."""
        partitions = [
            _parse_partition_values(name)
            for (name,) in self._partition_names(table).collect()
        ]
        if all(partition[COPY] == "0" for partition in partitions):
            return {partition[SHARD]: 0 for partition in partitions}
        return dict(df.groupBy(SHARD).max(GENERATION).collect())

    def _insert(
        self,
        table: Table,
        df: DataFrame,
        *,
        overwrite: bool = True,
        rebalance: bool = True,
    ) -> str:
        """Write the rows tagged with a new write ID, and return that ID."""
        # Rebalancing writes one file per small partition and splits skewed partitions across tasks.
        sort_columns = [
            *table.partitioned_by,
            *(["brand"] if "brand" in table.columns else []),
        ]
        sorted_df = (
            df.hint("rebalance", *table.partitioned_by) if rebalance else df
        ).sortWithinPartitions(*sort_columns)
        write_id = uuid.uuid4().hex
        df.sparkSession.sql(
            f"INSERT {'OVERWRITE' if overwrite else 'INTO'} {self.name_of(table)} "
            "WITH (partitionOverwriteMode = 'dynamic') BY NAME SELECT * FROM {rows}",
            rows=sorted_df.withColumn(WRITE_ID, F.lit(write_id)),
        )
        return write_id

    def _empty_partition(
        self, table: Table, partition_values: Mapping[str, object]
    ) -> None:
        partition_spec = ", ".join(
            f"{name} = {_quote_literal(value)}"
            for name, value in partition_values.items()
        )
        null_columns = ", ".join(
            "NULL" for name in table.stored_columns if name not in table.partitioned_by
        )
        self.spark.sql(
            f"INSERT OVERWRITE {self.name_of(table)} PARTITION ({partition_spec}) SELECT {null_columns} WHERE false"
        )


def _quote_literal(value: object) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _parse_partition_values(path: str) -> dict[str, str]:
    return dict(segment.split("=", 1) for segment in path.split("/") if "=" in segment)


def _column_definitions(table: Table, column_names: Iterable[str]) -> str:
    defaults = {
        name: f" DEFAULT {_quote_literal(value)}"
        for name, value in table.defaults.items()
    }
    return ", ".join(
        f"`{name}` {table.stored_columns[name]}{defaults.get(name, '')}"
        for name in column_names
    )


def _brand_shard_expr(shards: int, brand_expr: str = "brand") -> str:
    return f"concat(pmod(xxhash64({brand_expr}), {shards}), '-of-{shards}')"


def _to_storage_schema(df: DataFrame, table: Table, shards: int) -> DataFrame:
    fill_exprs = {name: "NULL" for name in table.optional if name not in df.columns}
    fill_exprs |= {
        SHARD: _brand_shard_expr(shards),
        COPY: "0",
        GENERATION: "0",
        WRITE_ID: "NULL",
    }
    columns = table.stored_columns.items()
    return df.selectExpr(
        *(
            f"CAST({fill_exprs.get(name, name)} AS {dtype}) AS {name}"
            for name, dtype in columns
        )
    )


def _current_generation_filter(generations: Mapping[str, int]) -> Column:
    """Build a filter for the partitions that hold the given generation of each shard."""
    return F.expr(_partition_label_expr([SHARD, COPY])).isin(
        [f"{shard}/{generation % 2}" for shard, generation in generations.items()]
    )


def _guard_target_partitions(
    df: DataFrame, table: Table, partition_filter: Column
) -> DataFrame:
    """Fail the write on any row outside the target partitions, as it would overwrite that partition's data."""
    out_of_scope_error = F.raise_error(
        F.lit(f"A row for {table.name} lies outside the scope that it is to replace.")
    )
    column = table.partitioned_by[0]
    return df.withColumn(
        column, F.when(partition_filter, F.col(column)).otherwise(out_of_scope_error)
    )


def _scope_partition_filter(scope: Scope, table: Table, shards: int) -> Column | None:
    """Build a filter for the partitions in a scope (at most days times shards), or return None if it is empty."""
    column_exprs = {name: name for name in scope.keys.columns}
    if "brand" in column_exprs:
        column_exprs[SHARD] = _brand_shard_expr(shards)
    partition_columns = [name for name in table.partitioned_by if name in column_exprs]
    labels = scope.partitions(
        _partition_label_expr([column_exprs[name] for name in partition_columns])
    )
    if not labels:
        return None
    # The metastore can prune only on per-column IN lists. The label predicate then drops out-of-scope combinations.
    in_lists = dict(
        zip(partition_columns, zip(*(label.split("/") for label in labels)))
    ) | {_partition_label_expr(partition_columns): labels}
    predicates = (
        f"{name} IN ({', '.join(map(_quote_literal, sorted(set(values))))})"
        for name, values in in_lists.items()
    )
    return F.expr(" AND ".join(predicates))


def _partition_label_expr(exprs: Sequence[str]) -> str:
    return f"concat_ws('/', array({', '.join(f'string({expr})' for expr in exprs)}))"
