"""Parse response pages into flat plays. Nothing here shuffles, so bodies are decoded in the task that reads them."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    posexplode,
    struct,
    when,
)

from playtally.functions.items import (
    artist_credit,
    first_missing_field,
    parse_page_items,
    classify_page,
)
from playtally.functions.times import parse_played_at
from playtally.operators.decoding import with_decoded


def collapse_repeated_pages(pages: DataFrame) -> DataFrame:
    """Collapse consecutive pages with the same `status` and `body`, collecting their other columns in `requests`.

    Moving the cursor over a period without plays returns the same page again, and it only needs decoding
    once. `inline("requests")` restores every page, regardless of input order.
    """
    request = struct(*pages.drop("status", "body").columns)
    schema = pages.select("status", "body", array(request).alias("requests")).schema

    def collapse_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            status, body, requests = batch.columns
            is_repeat = pc.and_(
                pc.equal(status[1:], status[:-1]), pc.equal(body[1:], body[:-1])
            ).fill_null(False)
            offsets = np.flatnonzero(
                np.concatenate(
                    [[True], ~is_repeat.to_numpy(zero_copy_only=False), [True]]
                )
            )
            runs = pa.ListArray.from_arrays(offsets.astype("int32"), requests)
            yield pa.record_batch(
                [status.take(offsets[:-1]), body.take(offsets[:-1]), runs],
                schema.fieldNames(),
            )

    return pages.select("status", "body", request.alias("requests")).mapInArrow(
        collapse_runs, schema
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add each page's `items` and its `state`: 'failed', 'malformed', 'empty' or 'usable'."""
    parsed_pages = with_decoded(
        pages, "items", parse_page_items(col("status"), col("body"))
    )
    return parsed_pages.withColumn("state", classify_page(col("status"), col("items")))


def valid_pages(pages: DataFrame) -> DataFrame:
    """Return the pages with status 200 and at least one item, with their parsed `items`."""
    return parse_pages(pages).filter(col("state") == "usable")


def explode_items(parsed_pages: DataFrame) -> DataFrame:
    """Explode parsed pages into one row per `item`, with its zero-based position `pos`."""
    return parsed_pages.select("*", posexplode("items").alias("pos", "item")).drop(
        "items", "body"
    )


def explode_pages_and_items(parsed_pages: DataFrame) -> DataFrame:
    """Like `explode_items`, but also emit a row for the page itself, with its `body` and a null `pos`.

    This lets a job process both pages and items in a single pass over the bodies.
    """
    padded_items = coalesce(concat(array(lit(None)), "items"), array(lit(None)))
    exploded = parsed_pages.select(
        "*", posexplode(padded_items).alias("pos", "item")
    ).drop("items")
    is_page = col("pos") == 0
    return exploded.withColumns(
        {"pos": when(~is_page, col("pos") - 1), "body": when(is_page, col("body"))}
    )


def flatten_plays(items: DataFrame) -> DataFrame:
    """Flatten each `item` into play columns, adding a rejection `reason` if the item is invalid.

    `played_text` is the raw timestamp string and `artists` holds the names in the artist credit. A missing
    title, album name or timestamp is valid and stays null.
    """
    item = col("item")
    flattened = items.withColumns(
        {
            "name": item["track"]["name"],
            "played_text": item["played_at"],
            "album_name": item["track"]["album"]["name"],
            "artists": item["track"]["artists"]["name"],
            "artist_name": artist_credit(item["track"]["artists"]),
            "reason": first_missing_field(item),
        }
    )
    return with_instant(flattened)


def with_instant(plays: DataFrame) -> DataFrame:
    """Parse `played_text` into `played_at`; on failure, set `reason` to 'bad_time' unless it is already set."""
    parsed = with_decoded(plays, "played_at", parse_played_at(col("played_text")))
    is_unparseable = col("played_text").isNotNull() & col("played_at").isNull()
    return parsed.withColumn(
        "reason", coalesce("reason", when(is_unparseable, "bad_time"))
    )


def sound_items(pages: DataFrame) -> DataFrame:
    """Return the flattened valid items of all usable pages, including duplicates."""
    return flatten_plays(explode_items(valid_pages(pages))).filter(
        col("reason").isNull()
    )
