"""Helpers for idempotent micro-batch processing, so that a batch replayed after a restart is counted once.

Plays can arrive weeks late and must not be dropped, so a watermark could never evict them from a state
store. Deduplication and aggregation state is kept in date-partitioned tables instead. Each batch reads
only the affected partitions and appends only its changes.
"""

from collections.abc import Callable
from concurrent.futures import Future

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from playtally.operators.sets import find_missing_rows
from playtally.operators.skew import prefilter_by_keys
from playtally.sources.running_table import MicroBatch
from playtally.sources.table import Table


def start(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, MicroBatch], None],
    checkpoint_location: str,
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `process_batch` with the rows and identifier of each micro-batch.

    The query processes the available data and stops, or keeps running if given a `trigger_interval` like '5 minutes'.
    """
    query_id_future = Future()
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_location
    )
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    query = writer.foreachBatch(
        lambda batch_df, batch_id: process_batch(
            batch_df, MicroBatch(query_id_future.result(), batch_id)
        )
    ).start()
    query_id_future.set_result(query.id)
    return query


def deduplicate_across_batches(
    df: DataFrame, seen_table: Table, batch: MicroBatch
) -> DataFrame:
    """Record the rows of `df` in `seen_table` and return the distinct rows not seen in any other batch."""
    if seen_table.prepare().is_blank():
        # The table will contain only this batch's partitions, so skip the scan that collects its dates.
        dates, seen_df = None, seen_table.read()
    else:
        dates = seen_table.dates_of(df)
        seen_df = prefilter_by_keys(seen_table.read(dates), df.select("user_id"))
    new_df = find_missing_rows(seen_df, df, df.columns, along=seen_table.dated_by)
    seen_table.append(
        new_df.withColumn("batch", lit(batch.name)),
        arranged=seen_table.dated_by is not None,
    )
    return seen_table.read(dates).filter(col("batch") == batch.name).select(*df.columns)
