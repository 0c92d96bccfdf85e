"""Data quality checks on the stored tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from playtally.analytics import data_quality
from playtally.operators import constraints
from playtally.operators.plays import trailing_window
from playtally.operators.sets import union_batches
from playtally.plans import maintenance
from playtally.queries import sql_parts as sql
from playtally.queries.defaults import RUN_DATE, open_workspace
from playtally.schemas import MAX_LABEL_LENGTH
from playtally.sources.export import Export


def check_user_fk(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Quarantine plays and reports that violate the `user_id` foreign key, and count them by table and user."""
    export, warehouse = open_workspace(spark, data_dir, root)
    orphan_dfs = (
        maintenance.quarantine_orphans(
            export.read(table_name),
            export.users,
            warehouse.new_output(f"checked/{table_name}"),
        ).select(lit(table_name).alias("source"), "user_id")
        for table_name in ("play_history", "stored_reports")
    )
    return (
        union_batches(*orphan_dfs)
        .groupBy("source", "user_id")
        .agg(count("*").alias("n_rows"))
    )


CHECK_USER_FK_SQL = """
SELECT source, user_id, count(*) AS n_rows
FROM (SELECT 'play_history' AS source, user_id FROM play_history
      UNION ALL SELECT 'stored_reports', user_id FROM stored_reports)
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users) GROUP BY ALL"""


def check_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sign-ups and templates that violate a key, not-null or length constraint."""
    export = Export(spark, data_dir)
    return constraints.check_columns(export.signups, export.templates)


CHECK_COLUMNS_SQL = f"""
WITH verdicts AS (
    SELECT signup_id, unnest([
        CASE WHEN user_id IS NULL THEN 'id_null' WHEN claims > 1 THEN 'id_repeated' END,
        CASE WHEN refresh_token IS NULL THEN 'token_null' END,
        CASE WHEN length(email) > {MAX_LABEL_LENGTH} THEN 'email_too_long' END]) AS rule
    FROM (SELECT *, count(*) OVER (PARTITION BY user_id) AS claims FROM (SELECT DISTINCT * FROM signups))
)
SELECT 'signups' AS source, signup_id::VARCHAR AS row_key, rule FROM verdicts WHERE rule IS NOT NULL
UNION SELECT 'templates', name, 'name_too_long' FROM templates WHERE length(name) > {MAX_LABEL_LENGTH}"""


def check_report_json(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Quarantine and return the stored reports that contain malformed JSON."""
    export, warehouse = open_workspace(spark, data_dir, root)
    return maintenance.quarantine_malformed_reports(
        export.reports, warehouse.new_output("checked/report_json")
    )


CHECK_REPORT_JSON_SQL = "SELECT user_id, wrapped, time_added FROM stored_reports WHERE NOT json_valid(wrapped)"


def reconcile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct plays per day by their presence in the fetched pages, staged batches and history."""
    export = Export(spark, data_dir)
    return data_quality.reconcile_sources(export.pages, export.batches, export.history)


RECONCILE_SOURCES_SQL = f"""
WITH {sql.ITEMS_CTES}, {sql.RECORDS_CTE},
located AS (
    SELECT played_at, bool_or(source = 1) AS in_pages, bool_or(source = 2) AS in_staged,
        bool_or(source = 3) AS in_history
    FROM (SELECT {sql.PLAY_COLUMNS}, 1 AS source FROM sound_items
          UNION ALL SELECT {sql.PLAY_COLUMNS}, 2 FROM sound_records
          UNION ALL SELECT {sql.PLAY_COLUMNS}, 3 FROM play_history)
    GROUP BY {sql.PLAY_COLUMNS}
)
SELECT {sql.PLAY_DATE} AS play_date, in_pages, in_staged, in_history, count(*) AS plays
FROM located GROUP BY ALL"""


def duplicate_inflation(
    spark: SparkSession, data_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Measure how duplicate rows distort each user's artist chart for the last seven days."""
    return data_quality.duplicate_inflation(
        trailing_window(Export(spark, data_dir).history, as_of)
    )


DUPLICATE_INFLATION_SQL = f"""
WITH artists AS (
    SELECT user_id, artist_name, count(*) AS n_rows, count(DISTINCT (name, played_at, album_name)) AS n_plays
    FROM play_history WHERE user_id IS NOT NULL AND artist_name IS NOT NULL AND {sql.IN_WINDOW} GROUP BY ALL
),
charts AS (
    SELECT user_id, sum(n_rows)::BIGINT AS all_rows, sum(n_plays)::BIGINT AS all_plays,
        list(artist_name ORDER BY n_rows DESC, artist_name)[1:3] AS by_rows,
        list(artist_name ORDER BY n_plays DESC, artist_name)[1:3] AS by_plays
    FROM artists GROUP BY ALL
)
SELECT user_id, all_rows AS n_rows, all_plays AS n_plays, by_rows[1] AS top_by_rows,
    by_plays[1] AS top_by_plays, by_rows <> by_plays AS chart_differs
FROM charts"""


def artist_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return artist names that normalise to the same value, each with the most frequent spelling."""
    return data_quality.artist_name_variants(Export(spark, data_dir).history)


ARTIST_NAME_VARIANTS_SQL = r"""
WITH names AS (
    SELECT artist_name, count(*) AS n_rows,
        trim(regexp_replace(lower(nfc_normalize(artist_name)), '[ \t\r\n]+', ' ', 'g'), ' ') AS spelling
    FROM play_history GROUP BY artist_name
)
SELECT artist_name, first(artist_name) OVER (PARTITION BY spelling ORDER BY n_rows DESC, artist_name) AS usual_name,
    n_rows, sum(n_rows) OVER (PARTITION BY spelling)::BIGINT AS group_rows
FROM names WHERE spelling <> '' QUALIFY count(*) OVER (PARTITION BY spelling) > 1"""
