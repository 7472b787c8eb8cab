"""Read the input tables with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from storetally.schemas import INPUT_COLUMNS, CLASSIFICATION_COLUMNS, to_ddl


class Inputs:
    """The input tables of a run, exposed as attributes named after the keys of ``INPUT_COLUMNS``.

    Each table is read lazily from ``<folder>/<name>.parquet`` unless it is passed as a DataFrame,
    which allows JDBC or any other Spark source. ``report_date`` is renamed to ``date``.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, **tables: DataFrame
    ) -> None:
        self.spark = spark
        self.folder = folder
        for name, df in tables.items():
            setattr(self, name, conform_to_schema(df, name))

    def __getattr__(self, name: str) -> DataFrame:
        if name not in INPUT_COLUMNS:
            raise AttributeError(f"There is no input table named {name!r}.")
        df = read_table(self.spark, self.path_of(name), name)
        setattr(self, name, df)
        return df

    def path_of(self, name: str) -> str:
        """Return the path of an input table's Parquet file or directory."""
        if self.folder is None:
            raise LookupError(
                f"The input table {name!r} was not given, nor a folder to read it from."
            )
        return f"{str(self.folder).rstrip('/')}/{name}.parquet"


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Select an input table's declared columns and cast them to their declared types. Raise if any is missing."""
    _require_columns(df, name)
    source_types, target_types = dict(df.dtypes), INPUT_COLUMNS[name]
    if (
        name == "report_pages"
        and CLASSIFICATION_COLUMNS.items() <= source_types.items()
    ):
        target_types = target_types | CLASSIFICATION_COLUMNS
    cast_exprs = (
        f"{_cast_expr(column, source_types[column], dtype)} AS {column}"
        for column, dtype in target_types.items()
    )
    return df.selectExpr(*cast_exprs).withColumnRenamed("report_date", "date")


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read an input table from Parquet."""
    df = spark.read.parquet(path)
    if not INPUT_COLUMNS[name].items() <= dict(df.dtypes).items():
        # Converting types in the reader preserves predicate pushdown, but a missing column would be read as null.
        _require_columns(df, name)
        df = spark.read.schema(to_ddl(INPUT_COLUMNS[name])).parquet(path)
    return conform_to_schema(df, name)


def stream_table(
    spark: SparkSession, path: str, name: str, max_bytes_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream from a directory of incoming Parquet files."""
    reader = spark.readStream.schema(to_ddl(INPUT_COLUMNS[name]))
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return conform_to_schema(reader.parquet(path), name)


def _cast_expr(column: str, source_type: str, target_type: str) -> str:
    if (source_type, target_type) == ("timestamp", "timestamp_ntz"):
        # A plain cast would return local time in the session time zone instead of UTC.
        return f"TIMESTAMP_NTZ '1970-01-01' + unix_micros({column}) * INTERVAL 1 MICROSECOND"
    return f"CAST({column} AS {target_type})"


def _require_columns(df: DataFrame, name: str) -> None:
    missing_columns = [
        column for column in INPUT_COLUMNS[name] if column not in df.columns
    ]
    if missing_columns:
        raise ValueError(
            f"The source of {name} lacks the columns {', '.join(missing_columns)}."
        )
