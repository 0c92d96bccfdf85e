"""Fetch health metrics: failures, pagination cursors, coverage gaps and late-arriving plays."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lit,
    max_by,
    struct,
    transform,
    unix_micros,
    unix_millis,
    when,
    zeroifnull,
)

from playtally.functions.items import is_successful
from playtally.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    floor_div,
    parse_played_at,
    time_bucket,
    utc_date,
)
from playtally.operators.decoding import with_decoded
from playtally.operators.pages import (
    flatten_plays,
    parse_pages,
    explode_pages_and_items,
    valid_pages,
)
from playtally.operators.skew import with_group_totals
from playtally.operators.timelines import with_earlier_max, with_earlier_sum
from playtally.schemas import PLAY_FIELDS, SONG_KEY
from playtally.session import checkpoint_dataframe
from playtally.sources.music_service import Paging

_PAGE_STATES = ("failed", "malformed", "empty", "usable")
_HOUR_MS = 3_600_000


def ingest_funnel(pages: DataFrame) -> DataFrame:
    """Count runs, pages by state, items, invalid items and distinct plays for each run date."""
    flattened = flatten_plays(
        explode_pages_and_items(
            parse_pages(pages).withColumn("n_items", array_size("items"))
        )
    )
    is_page = col("pos").isNull()
    is_valid = col("reason").isNull()
    # Project each row to the key of its page, rejected item or play so that distinct() removes duplicates.
    deduped = flattened.select(
        utc_date("run_at").alias("run_date"),
        "user_id",
        when(is_page, struct("request_id", "run_at", "state", "n_items")).alias("page"),
        when(~is_page & ~is_valid, struct("request_id", "pos")).alias("refused"),
        when(is_valid, struct("played_at", *SONG_KEY)).alias("play"),
    ).distinct()
    return deduped.groupBy("run_date").agg(
        count_distinct("user_id", "page.run_at").alias("runs"),
        *(
            count_if(col("page.state") == state).alias(f"{state}_pages")
            for state in _PAGE_STATES
        ),
        zeroifnull(F.sum("page.n_items")).alias("items"),
        count("refused").alias("unsound_items"),
        count("play").alias("distinct_plays"),
    )


def cursor_audit(pages: DataFrame, paging: Paging = Paging()) -> DataFrame:
    """Report each run's missing requests, cursors inconsistent with `paging`, and cursor time span.

    Only the latest request for each slot is used. Each cursor is validated against the previous slot, so
    a single error does not cascade to later slots.
    """
    requests = parse_pages(pages.filter(col("slot").between(0, paging.slots - 1)))
    latest_per_slot = requests.groupBy("user_id", "run_at", "slot").agg(
        max_by("before_ms", "request_id").alias("before_ms"),
        max_by(col("state") == "usable", "request_id").alias("usable"),
    )
    run_window = Window.partitionBy("user_id", "run_at").orderBy("slot")
    next_cursor = col("before_ms") - when(col("usable"), paging.step_ms).otherwise(0)
    expected_cursor = when(col("slot") == 0, unix_millis("run_at")).when(
        lag("slot").over(run_window) == col("slot") - 1,
        lag(next_cursor).over(run_window),
    )
    flagged = latest_per_slot.withColumn("wrong", col("before_ms") != expected_cursor)
    return flagged.groupBy("user_id", "run_at").agg(
        (paging.slots - count("*")).cast("int").alias("missing_slots"),
        count_if("wrong").cast("int").alias("wrong_cursors"),
        (F.max("before_ms") - F.min("before_ms")).alias("span_ms"),
    )


def page_coverage_gaps(pages: DataFrame) -> DataFrame:
    """Find uncovered intervals between each user's pages. A page covers the time from its oldest play to its cursor."""
    oldest_play_ms = unix_millis(
        array_min(transform("items.played_at", parse_played_at))
    )
    page_intervals = with_decoded(valid_pages(pages), "start", oldest_play_ms).filter(
        col("start") < col("before_ms")
    )
    intervals = checkpoint_dataframe(
        page_intervals.groupBy("user_id", "start").agg(F.max("before_ms").alias("end"))
    )
    with_prior_end = with_earlier_max(
        intervals, floor_div(col("start"), _HOUR_MS), ["start"], "end", "gap_start_ms"
    )
    gaps = with_prior_end.filter(col("start") > col("gap_start_ms"))
    return gaps.select("user_id", "gap_start_ms", col("start").alias("gap_end_ms"))


def failing_accounts(pages: DataFrame, users: DataFrame) -> DataFrame:
    """Return users whose latest run had no successful response, with the length and start of the failure streak."""
    runs = pages.groupBy("user_id", "run_at").agg(
        F.max(is_successful(col("status"))).alias("good")
    )
    last_success_agg = (F.max, when(col("good"), col("run_at")))
    with_last_success = with_group_totals(
        runs, ["user_id"], "run_at", last_good_run_at=last_success_agg
    )
    failed_runs = with_last_success.filter(
        coalesce(col("run_at") > col("last_good_run_at"), lit(True))
    )
    failing_users = failed_runs.groupBy("user_id").agg(
        count("*").alias("failed_runs"),
        F.min("run_at").alias("failing_since"),
        F.max("last_good_run_at").alias("last_good_run_at"),
    )
    with_email = failing_users.join(
        users.select(col("id").alias("user_id"), "email"), "user_id", "left"
    )
    return with_email.select(
        "user_id", "email", "failed_runs", "failing_since", "last_good_run_at"
    )


def late_plays(pages: DataFrame) -> DataFrame:
    """Find late-arriving plays: those missed by at least one run with usable pages before first being fetched.

    Runs and plays are merged into one timeline with a running count of runs. The number of missed runs is
    the difference between two running counts, which avoids joining each play to all of its user's runs.
    """
    flattened = flatten_plays(explode_pages_and_items(valid_pages(pages)))
    is_run = col("pos").isNull()
    events = (
        flattened.filter(
            is_run | (col("reason").isNull() & col("played_at").isNotNull())
        )
        .groupBy(
            "user_id",
            coalesce("played_at", "run_at").alias("at"),
            (~is_run).alias("is_play"),
            *SONG_KEY,
        )
        .agg(F.min("run_at").alias("first_run_at"))
        .withColumn("runs", (~col("is_play")).cast("long"))
    )
    timeline = with_earlier_sum(
        checkpoint_dataframe(events),
        time_bucket("at", HOUR),
        ["at", "is_play"],
        "runs",
        "so_far",
    )
    runs = timeline.filter(~col("is_play")).select(
        "user_id", "first_run_at", col("so_far").alias("before_run")
    )
    plays = (
        timeline.filter("is_play")
        .withColumnRenamed("at", "played_at")
        .join(runs, ["user_id", "first_run_at"])
    )
    delay_seconds = floor_div(
        unix_micros("first_run_at") - unix_micros("played_at"), MICROS_PER_SECOND
    )
    missed_runs = col("before_run") - col("so_far")
    return plays.filter(missed_runs > 0).select(
        *PLAY_FIELDS,
        "first_run_at",
        missed_runs.alias("missed_runs"),
        delay_seconds.alias("delay_seconds"),
    )
