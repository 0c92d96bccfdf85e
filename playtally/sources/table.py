"""A Parquet table with a declared schema and write operations that jobs can safely retry."""

import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import cached_property
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playtally.functions.times import utc_date
from playtally.operators.plays import get_distinct_dates
from playtally.operators.sets import find_missing_rows
from playtally.schemas import extend_schema
from playtally.session import checkpoint_dataframe
from playtally.sources.commits import isolated_staging_options
from playtally.sources.folders import Folder

Dates = Collection[date | None]


class IncompleteRewriteError(RuntimeError):
    """Raised when a table is read during an in-progress or interrupted rewrite."""


@dataclass(frozen=True)
class Table:
    """A plain Parquet table at `path`, optionally partitioned by the date column `partition`.

    If `dated_by` is set, the partition column is not part of `schema` and is derived as the UTC date of
    that timestamp column. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition: str | None = None
    dated_by: str | None = None

    def prepare(self) -> "Table":
        """Prepare the table for writing: complete any interrupted rewrite and create the directory if missing."""
        if self._pending.exists():
            self._swap_in()
        self._folder.create()
        return self

    def is_blank(self) -> bool:
        """Return True if nothing has been written yet."""
        return not self._folder.names()

    def read(self, dates: Dates | None = None) -> DataFrame:
        """Read the current rows. If `dates` is given, only those partitions are listed and scanned."""
        if self._pending.exists():
            raise IncompleteRewriteError(
                f"{self.path} is being rewritten; if that job stopped, run it again"
            )
        if dates is None:
            return self._scan([self.path] if self._folder.exists() else [])
        partition_names = {self._partition_name(day) for day in dates}
        return self._scan(
            [
                f"{self.path}/{name}"
                for name in self._folder.names()
                if name in partition_names
            ]
        )

    def read_added(self, snapshot_df: DataFrame, dates: Dates | None) -> DataFrame:
        """Read the rows appended to `dates` since `snapshot_df` was read from them. No other partition is listed."""
        new_files = set(self.read(dates).inputFiles()) - set(snapshot_df.inputFiles())
        return self._scan(sorted(unquote(file) for file in new_files))

    def stored_dates(self) -> list[date]:
        """Return the sorted partition dates. Years outside Python's range are clamped to `date.min` or `date.max`."""
        values = (
            name.partition("=")[2]
            for name in self._folder.names()
            if name != self._partition_name(None)
        )
        clamped_dates = {"+": date.max, "-": date.min, "0000": date.min}
        return sorted(
            clamped_dates.get(value[0])
            or clamped_dates.get(value[:4])
            or date.fromisoformat(value)
            for value in values
        )

    def stream(self) -> DataFrame:
        """Read the table as a file stream. A rewritten partition is emitted again in full."""
        self._folder.create()
        reader = self.spark.readStream.schema(self._stored_schema).option(
            "ignoreMissingFiles", "true"
        )
        return reader.parquet(self.path).select(*self._stored_schema.fieldNames())

    def rows(self, values: Sequence[tuple]) -> DataFrame:
        """Create a small DataFrame with this table's schema from literal tuples, for writing to the table."""
        records = [
            dict(zip(self.schema.fieldNames(), row, strict=True)) for row in values
        ]
        return self.spark.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(self.schema))
        )

    def dates_of(self, df: DataFrame) -> list[date | None] | None:
        """Return the partition dates present in `df`, or None for the whole table; see `get_distinct_dates`."""
        if self.partition is None:
            return None
        return get_distinct_dates(
            df,
            (
                col(self.partition)
                if self.partition in df.columns
                else utc_date(self.dated_by)
            ),
        )

    def append(self, df: DataFrame, arranged: bool = False) -> None:
        """Append `df`, matching columns by name. See `replace` for `arranged`."""
        self.prepare()
        self._write(self._balanced(df, arranged), self.path)

    def append_as(self, name: str, df: DataFrame) -> None:
        """Append `df` atomically, even if interrupted. Once committed, `name` is listed by `named_appends`."""
        staging_dir = self._stage(df, f"added/{name}")
        staging_dir.rename(self._pending)
        self._swap_in()

    def named_appends(self) -> list[str]:
        """Return the names of the appends committed by `append_as`."""
        return (self.prepare()._rewrites / "appends").names()

    def append_new(self, df: DataFrame, key: Sequence[str]) -> None:
        """Append the rows whose `key` is not stored yet. The key must be non-null and determine the partition."""
        if not self.prepare().is_blank():
            df = checkpoint_dataframe(self._conformed(df))
            df = _anti_join(df, self.read(self.dates_of(df)), key)
        self.append(df)

    def append_distinct(self, df: DataFrame) -> None:
        """Append the distinct rows not stored yet, using null-safe equality. `df` may be evaluated more than once."""
        column_names = self.schema.fieldNames()
        if self.prepare().is_blank():
            self.append(df.select(*column_names).distinct())
        else:
            self.append(
                find_missing_rows(self.read(self.dates_of(df)), df, column_names)
            )

    def upsert(self, df: DataFrame, key: Sequence[str]) -> None:
        """Insert `df`, replacing all stored rows with a matching `key`. See `append_new` for key requirements."""
        if not self.prepare().is_blank():
            df = checkpoint_dataframe(self._conformed(df))
            df = _anti_join(self.read(self.dates_of(df)), df, key).unionByName(df)
        self.replace(df)

    def fill(self, df: DataFrame) -> "Table":
        """Atomically initialise the table with `df` if nothing has been written yet; otherwise do nothing."""
        if self.prepare().is_blank():
            self.replace(df)
        return self

    def replace(self, df: DataFrame, dates: Dates = (), arranged: bool = False) -> None:
        """Overwrite the partitions present in `df`, plus those in `dates`, with the rows of `df`.

        An unpartitioned table is overwritten in full. New files are staged outside the table, so `df` may be
        derived from it, and are committed by a single rename. A failure before that rename leaves the table
        unchanged; after it, `prepare` completes the rewrite. The previous files are retained for rollback
        under `<path>.rewrites`. Set `arranged` to skip the shuffle if `df` is already range-partitioned by time.
        """
        staging_dir = self._stage(df, "new", arranged)
        for day in dates:
            (staging_dir / "new" / self._partition_name(day)).create()
        staging_dir.rename(self._pending)
        self._swap_in()

    def _stage(self, df: DataFrame, subfolder: str, arranged: bool = False) -> Folder:
        staging_dir = self.prepare()._rewrites / f"staged-{uuid.uuid4().hex}"
        self._write(self._balanced(df, arranged), f"{staging_dir.path}/{subfolder}")
        return staging_dir

    def _swap_in(self) -> None:
        pending_dir = self._pending
        table_dir = self._folder
        for name in (pending_dir / "added").names():
            append_dir = pending_dir / "added" / name
            moves = (
                [(append_dir / day, table_dir / day) for day in append_dir.names()]
                if self.partition
                else [(append_dir, table_dir)]
            )
            for source, target in moves:
                target.create()
                for file in source.names():
                    (source / file).rename(target / file)
            (self._rewrites / "appends" / name).create()
        new_dir = pending_dir / "new"
        old_dir = pending_dir / "old"
        old_dir.create()
        if self.partition and not self.is_blank():
            swaps = [
                (new_dir / name, table_dir / name, old_dir / name)
                for name in new_dir.names()
            ]
        else:
            swaps = [(new_dir, table_dir, old_dir / "all")] if new_dir.exists() else []
        for source, target, backup in swaps:
            if target.exists():
                target.rename(backup)
            source.rename(target)
        pending_dir.rename(self._rewrites / f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}")

    @cached_property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)

    @cached_property
    def _rewrites(self) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}.rewrites")

    @cached_property
    def _pending(self) -> Folder:
        return self._rewrites / "pending"

    @property
    def _stored_schema(self) -> StructType:
        return (
            extend_schema(self.schema, **{self.partition: "date"})
            if self.dated_by
            else self.schema
        )

    def _partition_name(self, day: date | None) -> str:
        return f"{self.partition}={day or '__HIVE_DEFAULT_PARTITION__'}"

    def _scan(self, paths: list[str]) -> DataFrame:
        schema = self._stored_schema
        reader = self.spark.read.schema(schema)
        if paths:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*paths).select(*schema.fieldNames())

    def _conformed(self, df: DataFrame) -> DataFrame:
        df = df.select(*(col(field.name).cast(field.dataType) for field in self.schema))
        return (
            df.withColumn(self.partition, utc_date(self.dated_by))
            if self.dated_by
            else df
        )

    def _balanced(self, df: DataFrame, arranged: bool = False) -> DataFrame:
        """Conform `df` to the schema and, unless `arranged`, rebalance it to avoid small files and skewed tasks."""
        df = self._conformed(df)
        return df if arranged else df.hint("rebalance", *filter(None, [self.partition]))

    def _write(self, df: DataFrame, path: str) -> None:
        df.write.options(**isolated_staging_options()).parquet(
            path, mode="append", partitionBy=self.partition
        )


def _anti_join(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    return left.join(right.select(*key).distinct(), list(key), "left_anti")
