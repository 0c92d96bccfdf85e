"""Jobs that repair stored data or quarantine its invalid rows."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, unix_date, when

from playtally.functions.keys import row_hash
from playtally.operators.constraints import check_report_json, check_user_fk
from playtally.operators.plays import epoch_days_to_dates, dedup_plays, filter_by_dates
from playtally.operators.skew import (
    TASK_COL,
    apply_per_duplicate_group,
    count_rows_by_day,
)
from playtally.schemas import PLAY_FIELDS
from playtally.session import checkpoint_dataframe
from playtally.sources.table import Dates, Table
from playtally.sources.warehouse import Warehouse

# The initial duplicate check samples one in this many plays by hash, so all copies of a sampled play are included.
_FIRST_LOOK = 64


def compact_history(warehouse: Warehouse) -> DataFrame:
    """Deduplicate the date partitions that contain duplicate plays, and return before and after counts for every day.

    Partitions without duplicates are not rewritten, so a second run writes nothing.
    """
    history = warehouse.history.prepare()
    profile = _profile_history(history)
    duplicate_dates = _find_days_with_duplicates(history, profile)
    if duplicate_dates != []:
        dedup = partial(dedup_plays, by=[TASK_COL])
        row_counts = filter_by_dates(profile, duplicate_dates)
        deduplicated = apply_per_duplicate_group(
            history.read(duplicate_dates),
            PLAY_FIELDS,
            dedup,
            along="played_at",
            tally=row_counts,
        )
        history.replace(deduplicated, arranged=True)

    before = profile.select("play_date", "user_id", col("count").alias("before"))
    after = history.read().select("play_date", "user_id", lit(1).alias("after"))
    counts = before.unionByName(after, allowMissingColumns=True)
    user_counts = counts.groupBy("play_date", "user_id").agg(
        F.sum("before").alias("before"), count("after").alias("after")
    )
    return user_counts.groupBy("play_date").agg(
        F.sum("before").alias("rows_before"),
        F.sum("after").alias("rows_after"),
        count(when(col("after") < col("before"), col("user_id"))).alias(
            "users_affected"
        ),
    )


def _profile_history(history: Table) -> DataFrame:
    """Count rows by day and user, in one pass shared by the summary, duplicate detection and partition planning.

    Plays sampled for the initial duplicate check are counted separately, grouped by their hash in `play`.
    """
    play_hash = row_hash(*PLAY_FIELDS)
    sample_hash = when(play_hash % _FIRST_LOOK == 0, play_hash).alias("play")
    row_counts = checkpoint_dataframe(
        count_rows_by_day(
            history.read(), PLAY_FIELDS, col("play_date"), "user_id", sample_hash
        )
    )
    return row_counts.withColumn("play_date", col("day"))


def _find_days_with_duplicates(history: Table, profile: DataFrame) -> Dates | None:
    """Return the dates to rewrite. Hashes are compared to reduce the shuffle; the rewrite compares full rows.

    One duplicate is enough to select a date, so only dates with none in the `profile` sample are fully scanned.
    """
    play_hash = row_hash(*PLAY_FIELDS)

    def find_duplicate_dates(plays: DataFrame) -> Dates | None:
        return history.dates_of(
            plays.groupBy("play_date", "user_id", play_hash)
            .count()
            .filter(col("count") > 1)
        )

    is_duplicate = col("play").isNotNull() & (col("count") > 1)
    has_duplicates_by_day = dict(
        profile.groupBy(unix_date("play_date")).agg(bool_or(is_duplicate)).collect()
    )
    all_dates = epoch_days_to_dates(has_duplicates_by_day)
    if all_dates is None:
        return find_duplicate_dates(history.read())
    confirmed_dates = epoch_days_to_dates(
        day for day, has_duplicates in has_duplicates_by_day.items() if has_duplicates
    )
    return [
        *confirmed_dates,
        *find_duplicate_dates(history.read(set(all_dates) - set(confirmed_dates))),
    ]


def quarantine_orphans(rows: DataFrame, users: DataFrame, folder: str) -> DataFrame:
    """Write valid rows and orphans (rows of unknown users) separately under a new folder; return the orphans."""
    return _write_split_by_flag(check_user_fk(rows, users), "orphan", folder)


def quarantine_malformed_reports(reports: DataFrame, folder: str) -> DataFrame:
    """Write valid reports and those with malformed JSON separately under a new folder; return the malformed ones."""
    return _write_split_by_flag(check_report_json(reports), "malformed", folder)


def _write_split_by_flag(rows: DataFrame, flag_col: str, folder: str) -> DataFrame:
    """Write the subfolders `verdict=valid` and `verdict=<flag_col>`, each in one pass with no shuffle or sort.

    A single write partitioned by verdict would make each task sort all of its input rows.
    """
    is_flagged = col(flag_col).eqNullSafe(True)
    for verdict, condition in (("valid", ~is_flagged), (flag_col, is_flagged)):
        rows.filter(condition).drop(flag_col).write.parquet(
            f"{folder}/verdict={verdict}"
        )
    return rows.sparkSession.read.schema(rows.drop(flag_col).schema).parquet(
        f"{folder}/verdict={flag_col}"
    )
