"""Column expressions for parsing and validating music service responses and their play items."""

from pyspark.sql import Column
from pyspark.sql.functions import array_join, get, size, sort_array, when

from playtally.functions.strict_json import from_strict_json

HTTP_OK = 200

# Only these response fields are parsed; all others are ignored.
_BODY_SCHEMA = """STRUCT<items: ARRAY<STRUCT<
    played_at: STRING,
    track: STRUCT<name: STRING, album: STRUCT<name: STRING>, artists: ARRAY<STRUCT<name: STRING>>>
>>>"""


def is_successful(status: Column) -> Column:
    """Return whether the HTTP status is 200. A null status (no response) returns false."""
    return status.eqNullSafe(HTTP_OK)


def parse_page_items(status: Column, body: Column) -> Column:
    """Parse a response's `items` array; null if the request failed or the body is not a valid object with one."""
    return when(is_successful(status), from_strict_json(body, _BODY_SCHEMA)["items"])


def classify_page(status: Column, items: Column) -> Column:
    """Classify a response as 'failed', 'malformed', 'empty' or 'usable'."""
    return (
        when(~is_successful(status), "failed")
        .when(items.isNull(), "malformed")
        .when(size(items) == 0, "empty")
        .otherwise("usable")
    )


def artist_credit(artists: Column) -> Column:
    """Concatenate a track's artist names in order, separated by spaces; '' if there are none."""
    return array_join(artists["name"], " ")


def first_missing_field(item: Column) -> Column:
    """Return a reason code for the first required field missing from `item`, or null if it is complete."""
    track = item["track"]
    names = track["artists"]["name"]
    names_nulls_first = sort_array(names)
    return (
        when(track.isNull(), "no_track")
        .when(track["album"].isNull(), "no_album")
        .when(names.isNull(), "no_artists")
        .when((size(names) > 0) & get(names_nulls_first, 0).isNull(), "no_artist_name")
    )
