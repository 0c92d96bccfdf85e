"""Queries that ingest plays from API response pages and staged batches."""

from pyspark.sql import DataFrame, SparkSession

from playtally.operators.plays import filter_not_null
from playtally.plans import ingest
from playtally.queries import sql_parts as sql
from playtally.queries.defaults import (
    ensure_landing_folder,
    prepare_load,
    open_workspace,
)
from playtally.schemas import PLAY_FIELDS
from playtally.sources.landing import read_records


def daily_ingest(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load pages from the landing folder into the history table, and return the newly inserted plays."""
    export, warehouse = open_workspace(spark, data_dir, root)
    return ingest.daily_ingest(prepare_load(export, warehouse), export.users, warehouse)


DAILY_INGEST_SQL = f"WITH {sql.ITEMS_CTES}, {sql.ADDED_PLAYS_CTE} SELECT * FROM added"


def daily_ingest_append(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Append each run's distinct plays without deduplicating against stored rows, and return the history."""
    export, warehouse = open_workspace(spark, data_dir, root)
    ingest.daily_ingest_append(
        ensure_landing_folder(export, warehouse), export.users, warehouse
    )
    return warehouse.history.read().select(*PLAY_FIELDS)


DAILY_INGEST_APPEND_SQL = f"""
WITH {sql.ITEMS_CTES}
SELECT {sql.PLAY_COLUMNS} FROM (SELECT DISTINCT {sql.PLAY_COLUMNS}, run_at, played_text FROM sound_items)
WHERE user_id IN (SELECT id FROM users)"""


def transform_pages(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write each run's flattened, deduplicated records to JSON files, then read them back and return them."""
    export, warehouse = open_workspace(spark, data_dir, root)
    output_dir = warehouse.new_output("records")
    ingest.transform_pages(export.pages, output_dir, warehouse)
    return read_records(spark, output_dir)


TRANSFORM_PAGES_SQL = f"""
WITH {sql.ITEMS_CTES}
SELECT DISTINCT user_id, run_at, name, played_text AS played_at, album_name, artist_name
FROM items WHERE reason IS NULL OR reason = 'bad_time'"""


def load_records(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Append unprocessed staged batches to the history table, and return the history."""
    export, warehouse = open_workspace(spark, data_dir, root)
    ingest.load_records(export.read("staged_batches"), export.users, warehouse)
    return warehouse.history.read().select(*PLAY_FIELDS)


LOAD_RECORDS_SQL = f"""
WITH {sql.RECORDS_CTE}
SELECT {sql.PLAY_COLUMNS} FROM sound_records WHERE user_id IN (SELECT id FROM users)"""


def ingest_rejects(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Quarantine page data that fails ingest validation, and return each rejected item's position and reason."""
    export, warehouse = open_workspace(spark, data_dir, root)
    ingest.quarantine_rejects(export.pages, export.users, warehouse)
    return filter_not_null(warehouse.rejected_items.read(), "pos").select(
        "request_id", "pos", "user_id", "reason"
    )


INGEST_REJECTS_SQL = f"""
WITH {sql.ITEMS_CTES}
SELECT request_id, pos, user_id, coalesce(reason, 'unknown_user') AS reason
FROM items WHERE reason IS NOT NULL OR user_id NOT IN (SELECT id FROM users)"""
