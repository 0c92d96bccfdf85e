"""ID assignment, upserts and linking for user accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    lit,
    posexplode,
    struct,
    when,
)

from playtally.functions.keys import address_key
from playtally.operators.constraints import exceeds_max_length
from playtally.operators.graphs import connected_components
from playtally.operators.ranking import add_row_numbers, top_k
from playtally.operators.skew import with_group_totals


def validate_signups(signups: DataFrame) -> DataFrame:
    """Add a rejection `reason` for sign-ups that violate the users table's constraints; null for valid rows."""
    reason = when(col("refresh_token").isNull(), "token_null").when(
        exceeds_max_length("email"), "email_too_long"
    )
    return signups.withColumn("reason", reason)


def assign_user_ids(signups: DataFrame, last_id: int) -> DataFrame:
    """Assign each `signup_id` a sequential `id` in arrival order, starting after `last_id`."""
    distinct_signups = signups.select("received_at", "signup_id").distinct()
    numbered = add_row_numbers(
        distinct_signups, [], ["received_at", "signup_id"], "place_in_line"
    )
    return numbered.select((col("place_in_line") + last_id).alias("id"), "signup_id")


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return each user's latest change by `received_at`, breaking ties by highest `signup_id` (submitted last)."""
    return top_k(
        changes, ["user_id"], [desc("received_at"), desc("signup_id")], 1
    ).drop("rank")


def merge_users(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert each user's latest change and record the `action` taken: 'updated', 'inserted' or 'kept'.

    A change overwrites the token and the email, except where its value is null.
    """
    latest = latest_changes(changes)
    incoming = latest.select(
        col("user_id").alias("id"), struct("email", "refresh_token").alias("change")
    )
    merged = users.withColumn("known", lit(True)).join(incoming, "id", "full")
    action = (
        when(col("change").isNull(), "kept")
        .when(col("known"), "updated")
        .otherwise("inserted")
    )
    return merged.select(
        "id",
        coalesce("change.email", "email").alias("email"),
        coalesce("change.refresh_token", "refresh_token").alias("refresh_token"),
        action.alias("action"),
    )


def find_linked_accounts(users: DataFrame) -> DataFrame:
    """Group users connected, directly or transitively, by a shared email or token.

    Each user is linked only to the smallest user id with the same value, so the edge count stays linear even
    when a million accounts share a placeholder email.
    """
    identifiers = posexplode(array(address_key(col("email")), "refresh_token")).alias(
        "kind", "value"
    )
    user_identifiers = users.select(col("id").alias("a"), identifiers).filter(
        col("value") != ""
    )
    edges = with_group_totals(user_identifiers, ["kind", "value"], "a", b=(F.min, "a"))
    components = connected_components(users.select(col("id").alias("node")), edges)
    return components.select("node", "component", "component_size").toDF(
        "user_id", "group_id", "group_size"
    )
