"""Helper for starting ``foreachBatch`` streaming queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from storetally.sinks.warehouse import Warehouse


def start_job(
    warehouse: Warehouse,
    job_name: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Start a query with trigger interval ``every``, such as ``"1 hour"``; if None, process available data and stop.

    The checkpoint is stored alongside the tables, so the two stay together. Batches run sequentially, and
    if the job is already running, its active query is returned instead of starting a second one.
    """
    query_name = f"{warehouse.database}.{job_name}"
    for query in stream.sparkSession.streams.active:
        if query.name == query_name:
            return query
    writer = stream.writeStream.queryName(query_name).option(
        "checkpointLocation", f"{warehouse.location}/_progress/{job_name}"
    )
    triggered_writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.foreachBatch(process_batch).start()
