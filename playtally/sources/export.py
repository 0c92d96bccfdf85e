"""Reader for an export of the service's data, with one NAME.parquet file or directory per table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from playtally import schemas
from playtally.sources.catalog import get_core_tables
from playtally.sources.folders import Folder
from playtally.sources.table import Table
from playtally.sources.warehouse import Warehouse

SCHEMAS = {
    "play_history": schemas.PLAYS,
    "api_pages": schemas.PAGES,
    "staged_batches": schemas.BATCHES,
    "users": schemas.USERS,
    "signups": schemas.SIGNUPS,
    "stored_reports": schemas.REPORTS,
    "templates": schemas.TEMPLATES,
}

_BYTES_PER_CORE = 2 * 1024 * 1024


@dataclass(frozen=True)
class Export:
    """Read-only access to the tables in `folder`. If `folder` is a warehouse root, its core tables are exposed."""

    spark: SparkSession
    folder: str

    def read(self, table_name: str) -> DataFrame:
        if table := self._in_warehouse(table_name):
            return table.read()
        return self.spark.read.schema(SCHEMAS[table_name]).parquet(
            f"{self.folder}/{table_name}.parquet"
        )

    def stream(self, table_name: str) -> DataFrame:
        if table := self._in_warehouse(table_name):
            return table.stream()
        # The file stream source rejects a single-file path but accepts a glob that matches only that file.
        return self.spark.readStream.schema(SCHEMAS[table_name]).parquet(
            f"{self.folder}/{{{table_name}.parquet}}"
        )

    def _in_warehouse(self, table_name: str) -> Table | None:
        table = get_core_tables(Warehouse(self.spark, self.folder)).get(table_name)
        is_exported = Folder(self.spark, f"{self.folder}/{table_name}.parquet").exists()
        return (
            table
            if table and not is_exported and Folder(self.spark, table.path).exists()
            else None
        )

    def for_decoding(self, table_name: str, streaming: bool = False) -> DataFrame:
        """Read a table of JSON strings, repartitioning it if it has too few input splits to use all cores.

        Splits are based on file size, and JSON compresses so well that a single split can be expensive to parse.
        """
        df = self.stream(table_name) if streaming else self.read(table_name)
        num_cores = self.spark.sparkContext.defaultParallelism
        location = Folder(self.spark, f"{self.folder}/{table_name}.parquet")
        return (
            df.repartition(num_cores)
            if location.exists() and location.size() < num_cores * _BYTES_PER_CORE
            else df
        )

    @property
    def history(self) -> DataFrame:
        return self.read("play_history")

    @property
    def pages(self) -> DataFrame:
        return self.for_decoding("api_pages")

    @property
    def batches(self) -> DataFrame:
        return self.for_decoding("staged_batches")

    @property
    def users(self) -> DataFrame:
        return self.read("users")

    @property
    def signups(self) -> DataFrame:
        return self.read("signups")

    @property
    def reports(self) -> DataFrame:
        return self.for_decoding("stored_reports")

    @property
    def templates(self) -> DataFrame:
        return self.read("templates")
