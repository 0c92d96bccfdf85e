"""Default run date, email settings and warehouse setup for queries."""

from datetime import UTC, date, datetime, time

from pyspark.sql import SparkSession

from playtally.operators.reports import Mailing
from playtally.session import new_work_folder, run_concurrently
from playtally.sources.export import Export
from playtally.sources.folders import Folder
from playtally.sources.landing import write_pages
from playtally.sources.warehouse import Warehouse

RUN_DATE = date(2024, 1, 28)
RUN_TIME = datetime.combine(RUN_DATE, time(), UTC)
SENDER = "reports@sender.example"
SUBJECT = "Your week in music"


def open_workspace(
    spark: SparkSession, data_dir: str, root: str | None
) -> tuple[Export, Warehouse]:
    """Return the source export and the target warehouse, located at `root` if given or in a new folder."""
    return Export(spark, data_dir), Warehouse(spark, root or new_work_folder(spark))


def build_default_mailing(export: Export) -> Mailing:
    """Build a `Mailing` from the default sender and subject and the export's report template."""
    return Mailing.load(export.templates, SENDER, SUBJECT)


def ensure_landing_folder(export: Export, warehouse: Warehouse) -> str:
    """Return the warehouse's landing folder path, writing the export's pages there on first use."""
    folder = Folder(export.spark, warehouse.root) / "landing"
    if not (folder / "_SUCCESS").exists():
        write_pages(export.pages, folder.path)
    return folder.path


def prepare_load(export: Export, warehouse: Warehouse) -> str:
    """Seed the history table from the export if the table is empty, and return the landing folder path."""
    _, landing_path = run_concurrently(
        export.spark,
        lambda: warehouse.history.fill(export.history),
        lambda: ensure_landing_folder(export, warehouse),
    )
    return landing_path
