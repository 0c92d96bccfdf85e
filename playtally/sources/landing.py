"""JSON Lines landing directories used to pass API pages and flat records between jobs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from playtally.functions.strict_json import MAX_TEXT_LENGTH
from playtally.schemas import PAGES, RECORDS, extend_schema
from playtally.sources.commits import isolated_staging_options

_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# Pages are repetitive and compress well. Gzip files are not splittable, so keep them small.
_PAGE_WRITE_OPTIONS = {
    **_WRITE_OPTIONS,
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": 20_000,
}
_READ_OPTIONS = {"timeZone": "UTC", "maxStringLen": MAX_TEXT_LENGTH}
_PAGE_READ_OPTIONS = {
    **_READ_OPTIONS,
    "recursiveFileLookup": "true",
    "columnNameOfCorruptRecord": "damaged_line",
}
_RAW_PAGE_SCHEMA = extend_schema(PAGES, damaged_line="string")


def write_pages(
    pages_df: DataFrame, path: str, options: Mapping[str, str] | None = None
) -> None:
    """Append API response pages to a landing directory."""
    writer = pages_df.select(*PAGES.fieldNames()).write.options(
        **_PAGE_WRITE_OPTIONS, **isolated_staging_options(), **(options or {})
    )
    writer.json(path, mode="append")


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read pages recursively from plain or compressed files under `path`."""
    return _normalise_corrupt_records(
        spark.read.schema(_RAW_PAGE_SCHEMA).options(**_PAGE_READ_OPTIONS).json(path)
    )


def stream_pages(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream pages from `path` and its subdirectories as new files arrive."""
    reader = spark.readStream.schema(_RAW_PAGE_SCHEMA).options(**_PAGE_READ_OPTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _normalise_corrupt_records(reader.json(path))


def write_records(records_df: DataFrame, path: str) -> None:
    """Write flat records, including null fields, to `path`, which must not already exist."""
    records_df.select(*RECORDS.fieldNames()).write.options(**_WRITE_OPTIONS).json(path)


def read_records(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Read flat records from JSON Lines files or, with `multiline`, from one JSON array per file."""
    return (
        spark.read.schema(RECORDS)
        .options(**_READ_OPTIONS)
        .json(path, multiLine=multiline, mode="FAILFAST")
    )


def _normalise_corrupt_records(raw_df: DataFrame) -> DataFrame:
    """Convert each corrupt record to a page with a null status so that it is quarantined downstream."""
    corrupt_record = col("damaged_line")
    return raw_df.withColumns(
        {
            "status": when(corrupt_record.isNull(), col("status")),
            "body": coalesce(corrupt_record, "body"),
        }
    ).drop("damaged_line")
