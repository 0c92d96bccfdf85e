"""Skew-tolerant per-user transforms, group aggregates and joins that stay parallel when one key dominates."""

import math
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    grouping,
    least,
    lit,
    pmod,
    rand,
    sequence,
    struct,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)

from playtally.functions.keys import row_hash
from playtally.functions.times import utc_date
from playtally.session import checkpoint_dataframe

# An aggregate function that can be reapplied to its partial results (sum, min or max), and its input column.
AggSpec = tuple[Callable[[Column | str], Column], Column | str]
Transform = Callable[[DataFrame], DataFrame]

MAX_SALTS = 1024
MAX_BROADCAST_KEYS = 2_000_000
MAX_BROADCAST_ROWS = 500_000
HOT_KEYS = 10_000
ROWS_PER_SALT = 256

# Row count bounds: a user below the lower bound is never treated as skewed, and one above the upper always is.
HEAVY_ROWS = (2_000, 2_000_000)

# Target number of rows per task for full-row comparisons, and the sample fraction used to plan those tasks.
ROWS_PER_TASK = 500_000
PLANNING_SHARE = 0.001

# The task ID column that `apply_per_duplicate_group` adds when it partitions from precomputed row counts.
TASK_COL = "task"


def find_skewed_users(rows: DataFrame) -> list[int]:
    """Return the users with more than a quarter of one core's share of rows, limited to the `HOT_KEYS` largest."""
    min_rows, max_rows = HEAVY_ROWS
    # Small users share one null group, as only the total needs them. The struct keeps a null ID out of that group.
    candidate = when(col("count") > min_rows, struct("user_id"))
    counts = rows.groupBy("user_id").count().withColumn("candidate", candidate)
    sizes = (
        counts.rollup("candidate")
        .agg(F.sum("count").alias("size"))
        .orderBy(desc("size"))
        .take(HOT_KEYS + 2)
    )
    total = max((size for _, size in sizes), default=0)
    threshold = min(
        max_rows, total / rows.sparkSession.sparkContext.defaultParallelism / 4
    )
    return [
        user.user_id for user, size in sizes if user is not None and size > threshold
    ][:HOT_KEYS]


def apply_per_user(
    rows: DataFrame, transform: Transform, skewed_transform: Transform | None = None
) -> DataFrame:
    """Apply `transform`, which must process each user independently, to the rows with a non-null `user_id`.

    Non-skewed users are repartitioned once by user, and every aggregation and window in `transform` reuses
    that partitioning. Skewed users bypass this shuffle: their rows are partially aggregated before each
    grouping and partitioned by all its keys. If `transform` sorts all of a user's rows, pass a
    `skewed_transform` that does not.
    """
    rows = rows.filter(col("user_id").isNotNull())
    skewed_users = find_skewed_users(rows)
    if not skewed_users:
        return transform(rows.repartition("user_id"))
    is_skewed = col("user_id").isin(skewed_users)
    non_skewed = transform(rows.filter(~is_skewed).repartition("user_id"))
    return non_skewed.unionByName(
        (skewed_transform or transform)(rows.filter(is_skewed))
    )


def planning_sample(rows: DataFrame, flag: str | None = None) -> DataFrame:
    """Sample `rows` for `apply_per_duplicate_group`. With `flag`, return all rows and flag the sampled ones."""
    return (
        rows.withColumn(flag, rand(seed=0) < PLANNING_SHARE)
        if flag
        else rows.sample(PLANNING_SHARE, seed=0)
    )


def count_rows_by_day(
    rows: DataFrame, columns: Sequence[str], day: Column, *by: Column | str
) -> DataFrame:
    """Count `rows` by the date `day` and the `by` columns, for partition planning in `apply_per_duplicate_group`.

    Rows in the `planning_sample` are counted separately, grouped by the `hash` of their `columns`.
    """
    sample_hash = when(col("sampled"), row_hash(*columns))
    return (
        planning_sample(rows, "sampled")
        .groupBy(day.alias("day"), *by, sample_hash.alias("hash"))
        .count()
    )


def apply_per_duplicate_group(
    rows: DataFrame,
    columns: Sequence[str],
    transform: Transform,
    along: str | None = None,
    sample: DataFrame | None = None,
    tally: DataFrame | None = None,
) -> DataFrame:
    """Apply `transform`, which groups by `columns`, to all of `rows` in partitions of bounded size.

    A plain `groupBy` holds every distinct row of a file split in memory before the shuffle, which is wasteful
    when duplicates are rare. This function shuffles first, and pre-aggregates only the rows with enough
    duplicates to overload a task. With `along`, one of `columns`, the rows are range-partitioned on that
    column, so the result can be written by date without another shuffle.

    A `planning_sample` affects only the partitioning, never the result. Sampling and range partitioning each
    take an extra pass over `rows`, so pass a cheaper `sample` if `rows` is expensive to compute. Passing `tally`,
    the output of `count_rows_by_day` for the dates of `along`, avoids both passes. The rows then get a
    `TASK_COL` column, which `transform` must also group by.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    samples_per_task = ROWS_PER_TASK * PLANNING_SHARE
    if tally is None:
        sample = planning_sample(rows) if sample is None else sample
        hash_counts = (
            sample.select(row_hash(*columns).alias("hash")).rollup("hash").count()
        )
        hot_hashes = dict(
            hash_counts.filter(col("count") > samples_per_task / 10)
            .orderBy(desc("count"))
            .take(HOT_KEYS)
        )
        num_tasks = math.ceil(hot_hashes.pop(None, 0) / samples_per_task)
    else:
        day_sizes, hot_hashes = _summarise_counts(tally, samples_per_task / 10)
        min_tasks = day_sizes.pop(None, 1) / ROWS_PER_TASK
        # Partitions assigned by ID are never coalesced, so small inputs get two per core only if they won't be tiny.
        num_tasks = math.ceil(max(min_tasks, min(10 * min_tasks, 2 * cores)))
        rows = _with_task_id(
            rows,
            num_tasks,
            _to_epoch_day(utc_date(along)),
            day_sizes,
            row_hash(*columns),
        )
    # Spark coalesces small partitions unless the partition count is explicit.
    partition_args = [num_tasks] if num_tasks > cores else []

    def repartition_rows(df: DataFrame) -> DataFrame:
        if tally is not None:
            return df.repartitionById(num_tasks, TASK_COL)
        if along is None:
            return df.repartition(*partition_args, *columns)
        return df.repartitionByRange(
            *partition_args, along, *(name for name in columns if name != along)
        )

    if not hot_hashes:
        return transform(repartition_rows(rows))
    is_hot = row_hash(*columns).isin(list(hot_hashes))
    return transform(repartition_rows(rows.filter(~is_hot))).unionByName(
        transform(rows.filter(is_hot))
    )


def _to_epoch_day(day: Column | str) -> Column:
    """Convert a date to an epoch day for use as a join key. Null dates map to day 0."""
    return zeroifnull(unix_date(day))


def _summarise_counts(
    tally: DataFrame, threshold: float
) -> tuple[dict[int | None, int], dict[int, int]]:
    """Return row counts for the largest days (total under None) and for hashes sampled over `threshold` times."""
    rollup = tally.withColumn("day", _to_epoch_day("day")).rollup("day", "hash")
    sums = rollup.agg(
        F.sum("count").alias("size"), (grouping("hash") == 1).alias("is_total")
    )
    is_hot = col("hash").isNotNull() & (col("size") > threshold)
    top_rows = (
        sums.filter(col("is_total") | is_hot).orderBy(desc("size")).take(HOT_KEYS)
    )
    day_sizes = {row.day: row.size for row in top_rows if row.is_total}
    return day_sizes, {row.hash: row.size for row in top_rows if not row.is_total}


def _with_task_id(
    rows: DataFrame,
    num_tasks: int,
    day: Column,
    day_sizes: Mapping[int, int],
    spread: Column,
) -> DataFrame:
    """Add `TASK_COL` by splitting the cumulative row count, in date order, into `num_tasks` equal ranges.

    The hash `spread` determines a row's offset within its day, so a large day is split regardless of the values
    its rows share. A day too small to appear in `day_sizes` is hashed to a single task.
    """
    fallback_task_id = pmod(F.hash(day), num_tasks)
    if not day_sizes:
        return rows.withColumn(TASK_COL, fallback_task_id)
    days, sizes = zip(*sorted(day_sizes.items()))
    *starts, total_rows = accumulate(sizes, initial=0)
    day_offsets = rows.sparkSession.createDataFrame(
        pa.table({"day_number": days, "day_start": starts, "day_size": sizes})
    )
    row_offset = col("day_start") + pmod(spread, "day_size")
    task_id = coalesce(
        (row_offset / total_rows * num_tasks).cast("int"), fallback_task_id
    )
    return rows.join(broadcast(day_offsets), day == col("day_number"), "left").select(
        task_id.alias(TASK_COL), *rows.columns
    )


def with_group_totals(
    rows: DataFrame, by: Sequence[str], spread: str, **aggs: AggSpec
) -> DataFrame:
    """Add group aggregates to each row, like a window function, without moving a whole group into one partition.

    Groups are salted on `spread`, a column that varies within each group. Only a group's partial aggregates,
    at most `MAX_SALTS` rows, are combined in one task. Rows with a null in `by` are dropped.
    """
    salted = rows.withColumn("salt", pmod(xxhash64(spread), MAX_SALTS))
    partials = salted.groupBy(*by, "salt").agg(
        *(agg_fn(column).alias(name) for name, (agg_fn, column) in aggs.items())
    )
    group_window = Window.partitionBy(*by)
    totals = partials.withColumns(
        {name: agg_fn(name).over(group_window) for name, (agg_fn, _) in aggs.items()}
    )
    return salted.join(totals, [*by, "salt"]).drop("salt")


def salt_for_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    spread: str,
    rows_per_salt: int = ROWS_PER_SALT,
) -> tuple[DataFrame, DataFrame]:
    """Add a `salt` column to both sides, so that joining on `keys` and `salt` equals joining on `keys` alone.

    A key with more than `rows_per_salt` rows in `rows` is distributed over up to `MAX_SALTS` salts by `spread`,
    a column that varies within the key, and its rows in `other` are replicated for each salt. Only the
    `HOT_KEYS` largest keys are broadcast and salted; any other key holds less than 1/`HOT_KEYS` of the rows.
    `rows` is scanned a second time to count its keys, so materialise it first if it is expensive to compute.
    """
    key_counts = (
        rows.groupBy(*keys)
        .agg(count("*").alias("key_rows"))
        .filter(col("key_rows") > rows_per_salt)
    )
    key_salts = least(ceil(col("key_rows") / rows_per_salt), lit(MAX_SALTS)).alias(
        "key_salts"
    )
    hot_keys = broadcast(
        key_counts.orderBy(desc("key_rows"), *keys)
        .limit(HOT_KEYS)
        .select(*keys, key_salts)
    )
    num_salts = coalesce("key_salts", lit(1))
    salted = rows.join(hot_keys, list(keys), "left").withColumn(
        "salt", pmod(xxhash64(spread), num_salts)
    )
    replicated = other.join(hot_keys, list(keys), "left").withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted.drop("key_salts"), replicated.drop("key_salts")


def split_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    spread: str,
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Perform a salted inner or left join that spreads the hot keys of `rows` across multiple tasks."""
    salted, replicated = salt_for_join(rows, other, keys, spread, rows_per_salt)
    return salted.join(replicated, [*keys, "salt"], how).drop("salt")


def join_lookup_table(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread: str,
    how: str = "inner",
) -> DataFrame:
    """Join a narrow, materialised `table`: by broadcast if its row count is small enough, else by `split_join`."""
    if table.count() <= MAX_BROADCAST_ROWS:
        return rows.join(broadcast(table), list(keys), how)
    return split_join(rows, table, keys, spread, how)


def prefilter_by_keys(
    rows: DataFrame, keys: DataFrame, max_broadcast: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Drop the rows whose key is not in the single-column DataFrame `keys`, to reduce a later shuffle.

    If there are too many keys to broadcast, `rows` is returned unfiltered.
    """
    (key,) = keys.columns
    distinct_keys = keys.distinct().toDF("wanted")
    if distinct_keys.count() > max_broadcast:
        return rows
    return rows.join(
        broadcast(distinct_keys), col(key).eqNullSafe(col("wanted")), "left_semi"
    )


def flag_unmatched_keys(
    rows: DataFrame,
    known_keys: DataFrame,
    flag: str,
    max_broadcast: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Add `flag`, true where a row's key is non-null and missing from the single-column DataFrame `known_keys`.

    Each distinct key is checked once. Unmatched keys are usually rare: up to `max_broadcast` of them are
    broadcast, and `rows` is not shuffled at all. Above that limit, the flags for the `HOT_KEYS` most frequent
    keys are broadcast, and only the remaining, evenly distributed rows go through a shuffle join.
    """
    (key,) = known_keys.columns
    key_counts = rows.filter(col(key).isNotNull()).groupBy(key).count()
    unmatched = checkpoint_dataframe(
        key_counts.join(known_keys, key, "left_anti").select(key, lit(True).alias(flag))
    )
    if unmatched.count() <= max_broadcast:
        return rows.join(broadcast(unmatched), key, "left").fillna({flag: False})

    hot_keys = key_counts.orderBy(desc("count"), key).limit(HOT_KEYS).select(key)
    hot_flags = broadcast(checkpoint_dataframe(hot_keys.join(unmatched, key, "left")))
    null_key_rows = rows.filter(col(key).isNull()).withColumn(flag, lit(False))
    cold_rows = (
        rows.filter(col(key).isNotNull())
        .join(hot_flags, key, "left_anti")
        .join(unmatched, key, "left")
    )
    return (
        rows.join(hot_flags, key)
        .unionByName(cold_rows)
        .unionByName(null_key_rows)
        .fillna({flag: False})
    )
