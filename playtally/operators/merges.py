"""Commutative and associative merges of partial results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from playtally.operators.charts import chart

# Ordered so that the maximum of a struct of these columns is the latest request.
LAST_REQUEST_COLUMNS = ("last_run_at", "last_slot", "last_request_id", "last_status")


def add_counts(counts: DataFrame) -> DataFrame:
    """Sum `count`, grouping by all other columns."""
    return counts.groupBy(*counts.drop("count").columns).agg(
        F.sum("count").alias("count")
    )


def merge_charts(
    entries: DataFrame, by: Sequence[str], what: Sequence[str]
) -> DataFrame:
    """Rebuild charts from entries of several snapshots. Counts never decrease, so the maximum is the latest."""
    return chart(
        entries.groupBy(*by, *what).agg(F.max("count").alias("count")), by, what
    )


def merge_fetch_states(states: DataFrame) -> DataFrame:
    """Return each user's total requests and failures, last request and latest play time."""
    last_request = F.max(struct(*LAST_REQUEST_COLUMNS))
    return states.groupBy("user_id").agg(
        F.sum("requests").alias("requests"),
        F.sum("failed_requests").alias("failed_requests"),
        *(last_request[name].alias(name) for name in LAST_REQUEST_COLUMNS),
        F.max("newest_played_at").alias("newest_played_at"),
    )
