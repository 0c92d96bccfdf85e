"""Definitions of the warehouse tables, all stored under one root directory."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playtally.operators.charts import ARTIST_KEY
from playtally.operators.merges import add_counts, merge_charts, merge_fetch_states
from playtally.schemas import (
    PLAYS,
    RECEIPTS,
    REPORTS,
    SIGNUPS,
    SONG_KEY,
    TEMPLATES,
    USERS,
    columns,
    extend_schema,
)
from playtally.sources.running_table import MergeOnReadTable
from playtally.sources.table import Table

_RANKED_ARTISTS = columns(
    user_id="long", rank="integer", artist_name="string", count="long"
)
_WEEK_COUNTS = columns(
    user_id="long", week_end="date", artist_name="string", count="long"
)
_SONG_COUNTS = columns(
    name="string", artist_name="string", album_name="string", count="long"
)


def _table_property(
    name: str,
    schema: StructType,
    partition: str | None = None,
    dated_by: str | None = None,
):
    return property(
        lambda self: Table(
            self.spark, f"{self.root}/{name}", schema, partition, dated_by
        )
    )


def _merge_on_read_property(
    name: str,
    merge: Callable[[DataFrame], DataFrame],
    schema: StructType,
    partition: str | None = None,
):
    log_schema = extend_schema(schema, batch="string")
    return property(
        lambda self: MergeOnReadTable(
            Table(self.spark, f"{self.root}/{name}", log_schema, partition), merge
        )
    )


@dataclass(frozen=True)
class Warehouse:
    """Names, schemas and partitioning of all stored tables. Each table is created on first write."""

    spark: SparkSession
    root: str

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for the named stream."""
        return f"{self.root}/checkpoints/{stream_name}"

    def new_output(self, kind: str) -> str:
        """Return a unique path for the output of one run, such as a directory of records."""
        return f"{self.root}/{kind}/{uuid.uuid4().hex}"

    # Core tables.
    history = _table_property("play_history", PLAYS, "play_date", dated_by="played_at")
    users = _table_property("users", USERS)
    reports = _table_property("stored_reports", REPORTS, "time_added")
    templates = _table_property("templates", TEMPLATES)

    # Email. A user gets at most one message per date, plus one with the `pooled` chart across all users.
    outbox = _table_property(
        "outbox",
        extend_schema(
            REPORTS,
            from_email="string",
            to_email="string",
            subject="string",
            html="string",
            pooled="boolean",
        ),
        "time_added",
    )
    receipts = _table_property("receipts", RECEIPTS, "time_added")

    # Job state, which prevents later runs from repeating or reverting completed work.
    registrations = _table_property(
        "registrations", columns(id="long", signup_id="long")
    )
    latest_changes = _table_property(
        "latest_changes",
        columns(user_id="long", received_at="timestamp", signup_id="long"),
    )
    loaded_batches = _table_property(
        "loaded_batches", columns(batch_id="long", load="string")
    )
    exported_dates = _table_property(
        "exported_dates",
        columns(target="string", row_date="date", n_rows="long", files="long"),
    )

    # Quarantine tables: rejected rows with their rejection reason.
    rejected_items = _table_property(
        "quarantine/items",
        columns(
            request_id="long",
            pos="integer",
            user_id="long",
            run_at="timestamp",
            status="integer",
            reason="string",
            content="string",
        ),
        "run_date",
        dated_by="run_at",
    )
    rejected_records = _table_property(
        "quarantine/records",
        columns(
            batch_id="long",
            pos="integer",
            user_id="long",
            reason="string",
            content="string",
        ),
    )
    rejected_reports = _table_property(
        "quarantine/reports", extend_schema(REPORTS, reason="string"), "time_added"
    )
    refused_reports = _table_property(
        "quarantine/offered_reports", extend_schema(REPORTS, reason="string")
    )
    rejected_signups = _table_property(
        "quarantine/signups", extend_schema(SIGNUPS, reason="string")
    )
    rejected_users = _table_property(
        "quarantine/users", extend_schema(USERS, reason="string")
    )
    rejected_templates = _table_property(
        "quarantine/templates", extend_schema(TEMPLATES, reason="string")
    )

    # Precomputed results for serving.
    week_charts = _table_property(
        "week_charts", extend_schema(_RANKED_ARTISTS, week_end="date"), "week_end"
    )
    listener_sketches = _table_property(
        "listener_sketches",
        columns(
            artist_name="string", n_rows="long", listeners="binary", play_date="date"
        ),
        "play_date",
    )
    segment_centres = _table_property(
        "segment_centres", columns(segment="integer", hour="integer", share="double")
    )
    model_scores = _table_property(
        "model_scores",
        columns(model="string", cut="date", metric="string", value="double"),
    )

    # Streaming deduplication state; `batch` identifies the micro-batch that wrote the row.
    seen_plays = _table_property(
        "seen_plays",
        extend_schema(PLAYS, batch="string"),
        "play_date",
        dated_by="played_at",
    )
    seen_requests = _table_property(
        "seen_requests",
        columns(
            request_id="long",
            user_id="long",
            run_at="timestamp",
            slot="integer",
            status="integer",
            newest_played_at="timestamp",
            batch="string",
        ),
        "run_date",
        dated_by="run_at",
    )

    # Streaming aggregates. `week_counts` counts distinct plays; `week_rows` counts all rows, as reports do.
    week_counts = _merge_on_read_property(
        "week_counts", add_counts, _WEEK_COUNTS, "week_end"
    )
    week_rows = _merge_on_read_property(
        "week_rows", add_counts, _WEEK_COUNTS, "week_end"
    )
    song_days = _merge_on_read_property(
        "song_days", add_counts, extend_schema(_SONG_COUNTS, day_end="date"), "day_end"
    )
    closed_charts = _merge_on_read_property(
        "closed_charts",
        partial(merge_charts, by=["user_id", "week_end"], what=ARTIST_KEY),
        extend_schema(_RANKED_ARTISTS, week_end="date"),
        "week_end",
    )
    current_charts = _merge_on_read_property(
        "current_charts",
        partial(merge_charts, by=["user_id", "as_of"], what=ARTIST_KEY),
        extend_schema(_RANKED_ARTISTS, as_of="date"),
        "as_of",
    )
    song_charts = _merge_on_read_property(
        "song_charts",
        partial(merge_charts, by=["as_of"], what=SONG_KEY),
        extend_schema(_SONG_COUNTS, as_of="date", rank="integer"),
    )
    fetch_state = _merge_on_read_property(
        "fetch_state",
        merge_fetch_states,
        columns(
            user_id="long",
            requests="long",
            failed_requests="long",
            last_run_at="timestamp",
            last_slot="integer",
            last_request_id="long",
            last_status="integer",
            newest_played_at="timestamp",
        ),
    )
