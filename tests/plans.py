"""Helpers for inspecting Spark physical plans."""

import re
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from unittest.mock import patch

from pyspark.sql import DataFrame, SparkSession

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_plan_operators(df: DataFrame) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


@contextmanager
def shuffles_of(spark: SparkSession, column: str) -> Iterator[list[str]]:
    """Capture shuffles that include `column` in the block's checkpoints and table writes, with auto-broadcast disabled."""
    df_class = type(spark.range(0))
    captured_dfs = []
    shuffles = []
    original_checkpoint = df_class.checkpoint
    original_sql = SparkSession.sql

    def capture(df):
        captured_dfs.append(df)
        return df

    def sql_spy(session, statement, **kwargs):
        return original_sql(
            session, statement, **{name: capture(df) for name, df in kwargs.items()}
        )

    with (
        configured(spark, NO_BROADCASTS),
        patch.object(
            df_class, "checkpoint", lambda df: original_checkpoint(capture(df))
        ),
        patch.object(SparkSession, "sql", sql_spy),
    ):
        yield shuffles
        # Explain after the block, since jobs write from multiple threads and their output would interleave.
        # An executed DataFrame prints its plan twice, so use select("*") to get an unexecuted one.
        plans = "".join(get_physical_plan(df.select("*")) for df in captured_dfs)
        shuffles += re.findall(rf"\) Exchange\nInput .*\b{column}#.*", plans)
