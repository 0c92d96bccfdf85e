"""Pairwise comparison within buckets, using tiles of bounded size regardless of bucket size.

Each bucket is split into parts. A tile contains either one part, compared with itself, or two parts, compared
with each other. Pairs exist only as matrices within a task and are never materialized as rows.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    shiftleft,
    signum,
    struct,
)

from playtally.llm.arrays import find_run_starts
from playtally.llm.tasks import Columns, map_partitions, stored
from playtally.operators.skew import split_join

BOTH_SIDES = 0


def with_representatives(df: DataFrame) -> DataFrame:
    """Group rows (id, fingerprint, ...) by fingerprint, adding `leader` (smallest id) and `copies` (group size).

    Only the leader of each duplicate group needs to be compared. Rows with a null fingerprint get nulls in both
    columns. Rows with a null id are dropped, and duplicate ids are resolved by keeping the largest fingerprint.
    """
    value_cols = [
        "fingerprint",
        *(name for name in df.columns if name not in ("id", "fingerprint")),
    ]
    deduped = (
        df.filter(col("id").isNotNull())
        .groupBy("id")
        .agg(F.max(struct(*value_cols)).alias("row"))
    )
    deduped = stored(deduped.select("id", "row.*"))
    groups = deduped.groupBy("fingerprint").agg(
        F.min("id").alias("leader"), count("*").alias("copies")
    )
    joined = split_join(
        deduped.filter(col("fingerprint").isNotNull()), groups, ["fingerprint"], "id"
    )
    return stored(
        joined.unionByName(
            deduped.filter(col("fingerprint").isNull()), allowMissingColumns=True
        )
    )


def replicate_to_tiles(df: DataFrame, part: Column, num_partners: Column) -> DataFrame:
    """Replicate each row to every `tile` that pairs its `part` with a part from 0 to `num_partners` - 1.

    `side` is -1 or 1 in a two-part tile, and `BOTH_SIDES` in a single-part tile.
    """
    other_part = explode(sequence(lit(0), num_partners - 1))
    replicated = df.withColumn("part", part.cast("long")).withColumn(
        "other", other_part
    )
    tile = shiftleft(least("part", "other"), 32) + greatest("part", "other")
    side = signum(col("part") - col("other")).cast("int")
    return replicated.withColumns({"tile": tile, "side": side}).drop("part", "other")


class Sides(NamedTuple):
    """Row indices for the two sides of a tile, and a `due` mask that selects each pair exactly once."""

    left: np.ndarray
    right: np.ndarray
    due: np.ndarray

    @classmethod
    def of(cls, tile: pa.RecordBatch) -> "Sides":
        ids = tile["id"].to_numpy()
        side = tile["side"].to_numpy()
        _, unique_idx = np.unique(ids, return_index=True)
        left = unique_idx[side[unique_idx] <= BOTH_SIDES]
        right = unique_idx[side[unique_idx] >= BOTH_SIDES]
        return cls(
            left, right, (ids[left, None] < ids[right]) | (side[0] != BOTH_SIDES)
        )


def map_tiles(
    df: DataFrame,
    bucket_cols: Sequence[str],
    compare: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Apply `compare` to each tile of each bucket. It must return the columns of `schema`, keyed by name.

    Most tiles have only two or three rows, so they are sent to Python in batches rather than one group at a time.
    """
    keys = [*bucket_cols, "tile"]

    def compare_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            starts = find_run_starts(*(batch[key].to_numpy() for key in keys))
            if results := [
                compare(batch[start:end]) for start, end in pairwise(starts)
            ]:
                yield {
                    name: np.concatenate([result[name] for result in results])
                    for name in results[0]
                }
            pending = [batch[starts[-1] :]]
        yield from map(compare, pending)

    return map_partitions(
        df.repartition(*keys).sortWithinPartitions(*keys), compare_partition, schema
    )
