"""Report serialisation. A report is stored as a JSON array of artists and their counts, in rank order."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    forall,
    get,
    lit,
    schema_of_variant,
    struct,
    transform,
)

from playtally.functions.strict_json import from_strict_json, to_json_with_nulls


def report_to_json(entries: Column) -> Column:
    """Serialise an array of (artist_name, count) entries to JSON. A null array becomes an empty report."""
    return coalesce(to_json_with_nulls(entries), lit("[]"))


def report_from_json(text: Column) -> Column:
    """Parse a report into (artist_name, count) entries in their stored order; null if it is invalid.

    A valid report is a well-formed array of objects, each with an integer count and a name that is a
    string, null or missing. Names are parsed as variants because a string column would also accept numbers.
    """
    parsed = from_strict_json(
        text, "ARRAY<STRUCT<artist_name: VARIANT, count: BIGINT>>"
    )
    validated = get(
        F.filter(array(parsed), lambda entries: forall(entries, _is_valid_entry)), 0
    )
    return transform(
        validated,
        lambda entry: report_entry(entry["artist_name"].cast("string"), entry["count"]),
    )


def report_entry(artist_name: Column, count: Column) -> Column:
    """Build the struct for one report entry."""
    return struct(artist_name.alias("artist_name"), count.alias("count"))


def _is_valid_entry(entry: Column) -> Column:
    name = entry["artist_name"]
    return entry["count"].isNotNull() & (
        name.isNull() | schema_of_variant(name).isin("STRING", "VOID")
    )
