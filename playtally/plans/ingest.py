"""The transform and load steps of the daily job. Rejected rows are quarantined with a reason."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    lit,
    nullif,
    posexplode_outer,
    struct,
    to_json,
    transform,
    unix_date,
    when,
    zeroifnull,
)

from playtally.functions.strict_json import to_json_with_nulls
from playtally.functions.times import utc_date
from playtally.operators.constraints import check_user_fk
from playtally.operators.pages import (
    flatten_plays,
    parse_pages,
    explode_pages_and_items,
)
from playtally.operators.plays import epoch_days_to_dates, filter_not_null
from playtally.operators.records import flatten_batches, flatten_records
from playtally.operators.sets import find_missing_rows
from playtally.operators.skew import MAX_BROADCAST_KEYS
from playtally.schemas import PLAY_FIELDS
from playtally.session import checkpoint_dataframe, run_concurrently
from playtally.sources.landing import read_pages, read_records, write_records
from playtally.sources.table import Table
from playtally.sources.warehouse import Warehouse


def daily_ingest(
    landing: str, users: DataFrame, warehouse: Warehouse, target: Table | None = None
) -> DataFrame:
    """Load a landing folder into `target`, by default the warehouse's history, and return the added plays."""
    pages = read_pages(warehouse.spark, landing)
    return load_pages(
        pages, users, target or warehouse.history, warehouse.rejected_items
    )


def load_pages(
    pages: DataFrame, users: DataFrame, history: Table, quarantine: Table
) -> DataFrame:
    """Append the plays in `pages` that are missing from `history`, creating it if needed, and return them as stored.

    The pages are read and parsed once. A single aggregation over their items yields the users to validate and
    the dates to compare, and no other history partition is listed. New plays are identified against the history
    itself, so the load is idempotent and can be restarted after an interruption at any point.
    """
    items = checkpoint_dataframe(_validate_pages(pages))
    # The struct preserves null dates, which `collect_set` would drop. Each user's set is bounded by the date range.
    day = when(col("reason").isNull(), struct(unix_date(utc_date("played_at"))))
    known_users = users.select(col("id").alias("user_id"), lit(False).alias("orphan"))
    user_days = checkpoint_dataframe(
        items.groupBy("user_id")
        .agg(collect_set(day).alias("days"))
        .join(known_users, "user_id")
    )
    num_users, days = (
        user_days.select(posexplode_outer("days").alias("place", "day"))
        .agg(count_if(zeroifnull("place") == 0), collect_set("day"))
        .first()
    )
    dates = epoch_days_to_dates(epoch_day for (epoch_day,) in days)

    candidate_matches = stored_plays = history.prepare().read(dates)
    if num_users <= MAX_BROADCAST_KEYS:
        matched_users = broadcast(user_days.drop("days"))
        items = items.join(matched_users, "user_id", "left")
        items = items.withColumn(
            "orphan", coalesce("orphan", col("user_id").isNotNull())
        )
        candidate_matches = stored_plays.join(matched_users, "user_id", "left").filter(
            ~col("orphan") | col("user_id").isNull()
        )
    else:
        items = check_user_fk(items, users)
    validated = _reject_orphans(items)
    run_concurrently(
        history.spark,
        lambda: _write_quarantine(validated, quarantine),
        lambda: history.append(
            find_missing_rows(candidate_matches, _filter_valid(validated), PLAY_FIELDS)
        ),
    )
    return history.read_added(stored_plays, dates).select(*PLAY_FIELDS)


def daily_ingest_append(landing: str, users: DataFrame, warehouse: Warehouse) -> None:
    """Append each run's distinct items without checking the history; a play fetched by two runs is stored twice."""
    validated = quarantine_rejects(
        read_pages(warehouse.spark, landing), users, warehouse
    )
    warehouse.history.append(_deduplicate_per_run(_filter_valid(validated)))


def quarantine_rejects(
    pages: DataFrame, users: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Quarantine invalid pages and items without loading any plays, and return all rows with their `reason`."""
    validated = _reject_orphans(
        check_user_fk(checkpoint_dataframe(_validate_pages(pages)), users)
    )
    _write_quarantine(validated, warehouse.rejected_items)
    return validated


def transform_pages(pages: DataFrame, folder: str, warehouse: Warehouse) -> None:
    """Write each run's distinct flat records to a new folder. Timestamps and users are validated at load time."""
    items = checkpoint_dataframe(_validate_pages(pages)).withColumn(
        "reason", nullif("reason", lit("bad_time"))
    )
    _write_quarantine(items, warehouse.rejected_items)
    write_records(
        _deduplicate_per_run(_filter_valid(items)).withColumn(
            "played_at", col("played_text")
        ),
        folder,
    )


def load_records(batches: DataFrame, users: DataFrame, warehouse: Warehouse) -> None:
    """Append each staged batch to the history exactly once, keeping any duplicate records it contains.

    The batches are recorded in the ledger under a load ID before their plays are appended atomically under the
    same ID. They count as loaded only once the history has that ID, so an interruption at any point neither
    loses nor duplicates data.
    """
    history = warehouse.history
    ledger = warehouse.loaded_batches.prepare()
    load_id = uuid.uuid4().hex
    loaded_ids = (
        ledger.read()
        .filter(col("load").isin(history.named_appends()))
        .select("batch_id")
    )
    pending = batches.dropDuplicates(["batch_id"]).join(
        loaded_ids, "batch_id", "left_anti"
    )
    plays = _validate_flat_records(flatten_batches(pending), users, warehouse)
    ledger.append(pending.withColumn("load", lit(load_id)))
    history.append_as(load_id, plays)


def load_record_files(
    folder: str, users: DataFrame, warehouse: Warehouse, multiline: bool = False
) -> None:
    """Append the flat records in a folder, such as the output of `transform_pages`, to the history."""
    records = flatten_records(read_records(warehouse.spark, folder, multiline))
    warehouse.history.append(_validate_flat_records(records, users, warehouse))


def _validate_flat_records(
    records: DataFrame, users: DataFrame, warehouse: Warehouse
) -> DataFrame:
    record = struct(
        "name", col("played_text").alias("played_at"), "album_name", "artist_name"
    )
    validated = _reject_orphans(check_user_fk(checkpoint_dataframe(records), users))
    rejected = filter_not_null(validated, "reason").withColumn(
        "content", coalesce("records", to_json(record))
    )
    warehouse.rejected_records.append_distinct(rejected)
    return _filter_valid(validated)


def _validate_pages(pages: DataFrame) -> DataFrame:
    """Return a row per item, with its play and position, and per bad page. Invalid rows have `reason` and `content`."""
    is_page = col("pos").isNull()
    rows = explode_pages_and_items(parse_pages(pages)).filter(
        ~is_page | col("state").isin("failed", "malformed")
    )
    reason = when(is_page, concat("state", lit("_page"))).otherwise(col("reason"))
    content = when(is_page, col("body")).when(
        col("reason").isNotNull(), to_json_with_nulls(col("item"))
    )
    extra_cols = ("played_text", "artists", "run_at", "request_id", "pos", "status")
    return flatten_plays(rows).select(
        *PLAY_FIELDS, *extra_cols, reason.alias("reason"), content.alias("content")
    )


def _reject_orphans(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "reason", coalesce("reason", when(col("orphan"), "unknown_user"))
    )


def _filter_valid(rows: DataFrame) -> DataFrame:
    return rows.filter(col("reason").isNull())


def _deduplicate_per_run(items: DataFrame) -> DataFrame:
    return items.select(*PLAY_FIELDS, "played_text", "run_at").distinct()


def _write_quarantine(items: DataFrame, quarantine: Table) -> None:
    """Quarantine the rows with a `reason`. The JSON of an unknown user's valid item is rebuilt from its columns."""

    def to_name_struct(name: Column) -> Column:
        return struct(name.alias("name"))

    track = struct(
        "name",
        to_name_struct(col("album_name")).alias("album"),
        transform("artists", to_name_struct).alias("artists"),
    )
    item_json = to_json_with_nulls(
        struct(col("played_text").alias("played_at"), track.alias("track"))
    )
    content = when(col("reason") == "unknown_user", item_json).otherwise(col("content"))
    quarantine.append_distinct(
        filter_not_null(items, "reason").withColumn("content", content)
    )
