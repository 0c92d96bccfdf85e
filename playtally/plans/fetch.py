"""The extract step of the daily job."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, size, struct

from playtally.operators.pages import parse_pages
from playtally.sources.calls import task_count
from playtally.sources.commits import COMMITTER_V2_OPTIONS
from playtally.sources.folders import Folder
from playtally.sources.landing import read_pages, write_pages
from playtally.sources.music_service import MusicService, Paging, request_pages


def fetch_pages(
    users: DataFrame,
    service: MusicService,
    landing: str,
    run_at: datetime,
    paging: Paging = Paging(),
    users_per_task: int = 500,
) -> DataFrame:
    """Fetch every user's pages for the run at `run_at`, write them to a subfolder of `landing` and return them.

    Every response is stored. A request that raises is recorded as a page with a null status, so one user's
    failure does not affect the others. A rerun with the same `run_at` requests only the missing pages.
    """
    if run_at.tzinfo is None:
        raise ValueError("run_at needs a time zone")
    spark = users.sparkSession
    folder = Folder(spark, landing) / f"{run_at.astimezone(UTC):%Y%m%dT%H%M%S.%f}"
    folder.create()

    page_summary = struct(
        "slot", "before_ms", (col("state") == "usable").alias("usable")
    )
    pages_by_user = parse_pages(read_pages(spark, folder.path)).groupBy(
        col("user_id").alias("id")
    )
    progress = users.join(
        pages_by_user.agg(collect_set(page_summary).alias("landed")), "id", "left"
    )
    pending_users = progress.filter(
        col("landed").isNull() | (size("landed") < paging.slots)
    )

    partitioned = pending_users.repartition(task_count(users, users_per_task), "id")
    write_pages(
        request_pages(partitioned, "landed", service, run_at, paging),
        folder.path,
        COMMITTER_V2_OPTIONS,
    )
    return read_pages(spark, folder.path)
