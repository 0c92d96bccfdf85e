"""Audit queries on the raw API response pages."""

from pyspark.sql import DataFrame, SparkSession

from playtally.analytics import fetch_health
from playtally.queries import sql_parts as sql
from playtally.sources.export import Export


def ingest_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of requests by outcome, fetched items and valid distinct plays."""
    return fetch_health.ingest_funnel(Export(spark, data_dir).pages)


INGEST_FUNNEL_SQL = f"""
WITH {sql.ITEMS_CTES},
by_page AS (
    SELECT make_timestamp(epoch_us(run_at))::DATE AS run_date, count(DISTINCT (user_id, run_at)) AS runs,
        count(*) FILTER (status IS DISTINCT FROM 200) AS failed_pages,
        count(*) FILTER (status = 200 AND elements IS NULL) AS malformed_pages,
        count(*) FILTER (len(elements) = 0) AS empty_pages,
        count(*) FILTER (len(elements) > 0) AS usable_pages
    FROM requests GROUP BY ALL
),
by_item AS (
    SELECT make_timestamp(epoch_us(run_at))::DATE AS run_date, count(*) AS seen, count(reason) AS unsound,
        count(DISTINCT ({sql.PLAY_COLUMNS})) FILTER (reason IS NULL) AS plays
    FROM items GROUP BY ALL
)
SELECT by_page.*, coalesce(seen, 0) AS items, coalesce(unsound, 0) AS unsound_items,
    coalesce(plays, 0) AS distinct_plays
FROM by_page LEFT JOIN by_item USING (run_date)"""


def cursor_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each run made all 12 requests and advanced its pagination cursor correctly."""
    return fetch_health.cursor_audit(Export(spark, data_dir).pages)


CURSOR_AUDIT_SQL = f"""
WITH {sql.ITEMS_CTES},
slots AS (
    SELECT user_id, run_at, slot, before_ms, CASE WHEN len(elements) > 0 THEN 7200000 ELSE 0 END AS step
    FROM requests WHERE slot BETWEEN 0 AND 11
    QUALIFY row_number() OVER (PARTITION BY user_id, run_at, slot ORDER BY request_id DESC) = 1
)
SELECT this.user_id, this.run_at, (12 - count(*))::INTEGER AS missing_slots,
    count(*) FILTER (this.before_ms <> CASE WHEN this.slot = 0 THEN epoch_us(this.run_at) // 1000
                                            ELSE past.before_ms - past.step END)::INTEGER AS wrong_cursors,
    max(this.before_ms) - min(this.before_ms) AS span_ms
FROM slots this LEFT JOIN slots past
    ON past.user_id = this.user_id AND past.run_at = this.run_at AND past.slot = this.slot - 1
GROUP BY ALL"""


def page_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time intervals per user that no page covers, where plays may be missing."""
    return fetch_health.page_coverage_gaps(Export(spark, data_dir).pages)


PAGE_COVERAGE_GAPS_SQL = f"""
WITH {sql.ITEMS_CTES},
spans AS (
    SELECT user_id, min(epoch_us(played_at)) // 1000 AS start_ms, before_ms FROM items
    GROUP BY request_id, user_id, before_ms HAVING start_ms < before_ms
)
SELECT user_id,
    max(before_ms) OVER (PARTITION BY user_id ORDER BY start_ms
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gap_start_ms,
    start_ms AS gap_end_ms
FROM spans QUALIFY gap_start_ms < gap_end_ms"""


def failing_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users with ongoing fetch failures, who should be asked to reauthorise."""
    export = Export(spark, data_dir)
    return fetch_health.failing_accounts(export.read("api_pages"), export.users)


FAILING_ACCOUNTS_SQL = """
SELECT user_id, email, count(DISTINCT run_at) AS failed_runs, min(run_at) AS failing_since, last_good_run_at
FROM (SELECT user_id, run_at, max(run_at) FILTER (status = 200) OVER (PARTITION BY user_id) AS last_good_run_at
      FROM api_pages)
LEFT JOIN users ON id = user_id
WHERE last_good_run_at IS NULL OR run_at > last_good_run_at GROUP BY ALL"""


def late_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late-arriving plays that earlier fetch runs missed."""
    return fetch_health.late_plays(Export(spark, data_dir).pages)


LATE_PLAYS_SQL = f"""
WITH {sql.ITEMS_CTES},
shown AS (SELECT {sql.PLAY_COLUMNS}, min(run_at) AS first_run_at FROM sound_items GROUP BY ALL)
SELECT shown.*, count(*) AS missed_runs, (epoch_us(first_run_at) - epoch_us(played_at)) // 1000000 AS delay_seconds
FROM shown JOIN (SELECT DISTINCT user_id, run_at FROM items) USING (user_id)
WHERE played_at < run_at AND run_at < first_run_at GROUP BY ALL"""
