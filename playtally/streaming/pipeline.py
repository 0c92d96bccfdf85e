"""Streaming jobs for ingestion, email queueing and per-user fetch state."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, col, lit, transform, when
from pyspark.sql.streaming import StreamingQuery

from playtally.functions.items import first_missing_field, is_successful
from playtally.functions.times import parse_played_at
from playtally.operators.merges import LAST_REQUEST_COLUMNS, merge_fetch_states
from playtally.operators.pages import parse_pages
from playtally.operators.reports import Mailing
from playtally.plans.ingest import load_pages
from playtally.plans.reporting import queue_messages
from playtally.session import checkpoint_dataframe
from playtally.sources.running_table import MicroBatch
from playtally.sources.warehouse import Warehouse
from playtally.streaming.micro_batches import deduplicate_across_batches, start

# Reloads the users for each batch, so that a running stream picks up newly registered users.
UsersProvider = Callable[[], DataFrame]


def stream_ingest(
    pages: DataFrame,
    users: UsersProvider,
    warehouse: Warehouse,
    every: str | None = None,
    on_added: Callable[[DataFrame], None] = lambda plays: None,
) -> StreamingQuery:
    """Load incoming pages into the play history and call `on_added` with the plays that each batch added.

    Loading is idempotent, so a replayed batch adds no duplicates.
    """

    def process_batch(batch_df: DataFrame, _: MicroBatch) -> None:
        on_added(
            load_pages(batch_df, users(), warehouse.history, warehouse.rejected_items)
        )

    return start(pages, process_batch, warehouse.checkpoint("ingest"), every)


def stream_outbox(
    reports: DataFrame,
    users: UsersProvider,
    warehouse: Warehouse,
    mailing: Mailing,
    every: str | None = None,
) -> StreamingQuery:
    """Queue a message for the first valid report per user and date."""

    def process_batch(batch_df: DataFrame, _: MicroBatch) -> None:
        queue_messages(batch_df, users(), warehouse, mailing)

    return start(reports, process_batch, warehouse.checkpoint("outbox"), every)


def stream_fetch_state(
    pages: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain one row per user with request and failure counts, the last request and the latest play time."""

    def process_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        new_requests = deduplicate_across_batches(
            checkpoint_dataframe(_summarise_pages(batch_df)),
            warehouse.seen_requests,
            batch,
        )
        state_updates = new_requests.select(
            "user_id",
            lit(1).alias("requests"),
            (~is_successful(col("status"))).cast("int").alias("failed_requests"),
            *(
                col(name.removeprefix("last_")).alias(name)
                for name in LAST_REQUEST_COLUMNS
            ),
            "newest_played_at",
        )
        warehouse.fetch_state.add(merge_fetch_states(state_updates), batch)

    return start(pages, process_batch, warehouse.checkpoint("fetch_state"), every)


def _summarise_pages(pages: DataFrame) -> DataFrame:
    valid_play_times = transform(
        "items",
        lambda item: when(
            first_missing_field(item).isNull(), parse_played_at(item["played_at"])
        ),
    )
    return parse_pages(pages).select(
        "request_id",
        "user_id",
        "run_at",
        "slot",
        "status",
        array_max(valid_play_times).alias("newest_played_at"),
    )
