"""Fault injection helpers: tasks that fail on their first attempt, and write failures on selected tables."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from storetally.sinks.tables import Table
from storetally.sinks.warehouse import Warehouse


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, but make each task fail on its first attempt after emitting all of its output."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return df.mapInArrow(yield_then_fail, df.schema)


@contextmanager
def stopped_at(warehouse: Warehouse, *stops: Table) -> Iterator[None]:
    """Make writes to the given tables raise, and assert that the enclosed job fails with that error."""

    def inject_failure(write):
        def write_or_fail(table, *args):
            if table in stops:
                raise OSError(f"stopped at {table.name}")
            write(table, *args)

        return write_or_fail

    patched_methods = {
        name: inject_failure(getattr(warehouse, name))
        for name in ("replace", "upsert", "append")
    }
    with patch.multiple(warehouse, **patched_methods), pytest.raises(
        Exception, match="stopped at"
    ):
        yield
