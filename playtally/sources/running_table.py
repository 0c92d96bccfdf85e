"""Merge-on-read tables for streaming totals and charts, where each micro-batch writes only its changes."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, lit

from playtally.operators.sets import find_missing_rows
from playtally.session import checkpoint_dataframe
from playtally.sources.table import Dates, Table

# Every COMPACT_EVERY batches, the partitions affected by the current batch are checked. A partition is compacted if
# its change rows outnumber its merged rows, which bounds write amplification, or if they span too many files.
COMPACT_EVERY = 16
MAX_LOG_BATCHES = 512


@dataclass(frozen=True)
class MicroBatch:
    """Identifies a micro-batch of a stream. `name` is unique, except that a replay after a restart reuses it."""

    query_id: str
    number: int

    @property
    def name(self) -> str:
        return f"{self.query_id}/{self.number}"


@dataclass(frozen=True)
class MergeOnReadTable:
    """A change `log`, tagged by `batch`, that `merge` reduces to the current rows at read time.

    Pre-merging any subset of the changes must not affect the result, as is the case for sum and max.
    """

    log: Table
    merge: Callable[[DataFrame], DataFrame]

    def read(
        self,
        dates: Dates | None = None,
        key_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Return the current rows for `dates`. `key_filter` filters the change log by key before merging."""
        return self.merge(key_filter(self.log.read(dates).select(*self._names))).select(
            *self._names
        )

    def add(
        self, changes: DataFrame, batch: MicroBatch
    ) -> tuple[DataFrame, Dates | None]:
        """Append a batch's changes (at most one per key) and return them as stored, with their partition dates.

        Idempotent: a replay appends only the rows that the previous attempt did not write.
        """
        changes = checkpoint_dataframe(changes.select(*self._names))
        dates = self.log.prepare().dates_of(changes)
        if batch.number % COMPACT_EVERY == COMPACT_EVERY - 1:
            self._compact(dates, batch)
        logged_df = self.log.read(dates).filter(col("batch") == batch.name)
        missing_df = (
            changes
            if self.log.is_blank()
            else find_missing_rows(logged_df, changes, self._names)
        )
        self.log.append(missing_df.withColumn("batch", lit(batch.name)))
        return changes, dates

    def start_from(self, df: DataFrame) -> None:
        """Atomically overwrite the partitions present in `df` with its rows."""
        self.log.replace(df.withColumn("batch", lit(None)))

    def _compact(self, dates: Dates | None, batch: MicroBatch) -> None:
        """Compact the changes of earlier batches. Rows from `batch` stay unmerged because it may be replayed."""
        partition_stats = (
            self.log.read(dates)
            .groupBy(*filter(None, [self.log.partition]))
            .agg(
                (2 * count("batch") > count("*")).alias("outgrown"),
                count_distinct("batch").alias("batches"),
            )
        )
        to_compact = partition_stats.filter(
            (col("outgrown") & (col("batches") > 1))
            | (col("batches") > MAX_LOG_BATCHES)
        )
        if not to_compact.isEmpty():
            log_df = self.log.read(self.log.dates_of(to_compact))
            is_current_batch = col("batch").eqNullSafe(batch.name)
            merged_df = self.merge(
                log_df.filter(~is_current_batch).select(*self._names)
            )
            self.log.replace(
                merged_df.unionByName(
                    log_df.filter(is_current_batch), allowMissingColumns=True
                )
            )

    @property
    def _names(self) -> list[str]:
        return [name for name in self.log.schema.fieldNames() if name != "batch"]
