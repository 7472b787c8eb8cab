"""Default date range and scratch warehouse setup for the built-in queries."""

from datetime import date

from storetally.functions.clock import DayRange
from storetally.plans.maintenance import import_tables
from storetally.runtime import new_scratch_path
from storetally.sinks.tables import Table
from storetally.sinks.warehouse import Warehouse
from storetally.sources.inputs import Inputs

TODAY = date(2025, 11, 11)
DEFAULT_DATE_RANGE = DayRange(date(2025, 10, 1), TODAY)
# Models are trained on dates before the cutoff and evaluated on the remaining dates.
TRAINING_CUTOFF = date(2025, 11, 1)


def create_warehouse(
    inputs: Inputs, *seed_tables: Table, shards: int | None = None
) -> Warehouse:
    """Create a new warehouse in the shared directory and seed the given tables from the inputs."""
    warehouse = Warehouse(
        inputs.spark, new_scratch_path(inputs.spark, "warehouse"), shards=shards
    )
    import_tables(inputs, warehouse, *seed_tables)
    return warehouse
