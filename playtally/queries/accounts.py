"""Queries that register, update and link accounts."""

from pyspark.sql import DataFrame, SparkSession

from playtally.operators import accounts
from playtally.plans import signups
from playtally.queries.defaults import open_workspace
from playtally.schemas import MAX_LABEL_LENGTH
from playtally.sources.export import Export

_VALID_SIGNUP_FILTER = f"refresh_token IS NOT NULL AND (email IS NULL OR length(email) <= {MAX_LABEL_LENGTH})"


def register_users(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Insert new sign-ups into the users table, and return them with their assigned ids."""
    export, warehouse = open_workspace(spark, data_dir, root)
    warehouse.users.fill(export.users)
    return signups.register_users(export.signups, warehouse)


REGISTER_USERS_SQL = f"""
SELECT (SELECT coalesce(max(id), 0) FROM users) + row_number() OVER (ORDER BY received_at, signup_id) AS id,
    signup_id, email, refresh_token
FROM (SELECT DISTINCT * FROM signups WHERE user_id IS NULL AND {_VALID_SIGNUP_FILTER})"""


def upsert_users(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert reauthorisations into the users table, and return every user with the action taken."""
    export, warehouse = open_workspace(spark, data_dir, root)
    warehouse.users.fill(export.users)
    return signups.upsert_users(export.signups, warehouse)


UPSERT_USERS_SQL = f"""
WITH latest AS (
    SELECT * FROM signups WHERE user_id IS NOT NULL AND {_VALID_SIGNUP_FILTER}
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY received_at DESC, signup_id DESC) = 1
)
SELECT coalesce(users.id, user_id) AS id, coalesce(latest.email, users.email) AS email,
    coalesce(latest.refresh_token, users.refresh_token) AS refresh_token,
    CASE WHEN user_id IS NULL THEN 'kept' WHEN users.id IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM users FULL JOIN latest ON user_id = users.id"""


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts into connected components linked by a shared email or refresh token."""
    return accounts.find_linked_accounts(Export(spark, data_dir).users)


LINKED_ACCOUNTS_SQL = """
WITH RECURSIVE held AS (
    SELECT id, 'email' AS kind, lower(trim(email, ' ')) AS value FROM users
    UNION ALL SELECT id, 'token', refresh_token FROM users
),
links AS (SELECT a.id AS a, b.id AS b FROM held a JOIN held b USING (kind, value) WHERE value <> ''),
reached AS (
    SELECT id AS user_id, id AS other FROM users
    UNION SELECT user_id, b FROM reached JOIN links ON a = other
)
SELECT user_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL"""
