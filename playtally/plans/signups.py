"""Jobs that load sign-ups into the users table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from playtally.operators.accounts import (
    assign_user_ids,
    latest_changes,
    merge_users,
    validate_signups,
)
from playtally.operators.plays import filter_not_null
from playtally.session import checkpoint_dataframe
from playtally.sources.warehouse import Warehouse


def register_users(signups: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Insert valid sign-ups with a null `user_id` as new users, and return them with their assigned ids.

    Ids continue from the highest id ever assigned, in arrival order. They are persisted in a single write
    before any user is inserted, so a rerun or restart reuses the same ids.
    """
    users = warehouse.users.prepare()
    registrations = warehouse.registrations.prepare()
    valid_signups = _validate_signups(
        signups.filter(col("user_id").isNull()), warehouse
    ).distinct()
    existing = registrations.read()
    (max_id,) = (
        users.read().select("id").union(existing.select("id")).agg(F.max("id")).first()
    )
    registrations.upsert(
        assign_user_ids(
            valid_signups.join(existing, "signup_id", "left_anti"), max_id or 0
        ),
        ["signup_id"],
    )

    registered = valid_signups.join(registrations.read(), "signup_id").select(
        "id", "signup_id", "email", "refresh_token"
    )
    users.append_new(registered, ["id"])
    return registered


def upsert_users(signups: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert reauthorisations into the users table, and return every user with the `action` taken.

    The latest change per user is recorded first and persists across runs. An out-of-order change
    therefore never overwrites a newer one, and that user's action is 'kept'.
    """
    users = warehouse.users.prepare()
    latest_table = warehouse.latest_changes.prepare()
    changes = _validate_signups(filter_not_null(signups, "user_id"), warehouse)
    latest_table.replace(
        latest_changes(
            latest_table.read().unionByName(
                changes.select(*latest_table.schema.fieldNames())
            )
        )
    )
    current_changes = changes.join(
        latest_table.read(), ["user_id", "signup_id"], "left_semi"
    )
    merged = checkpoint_dataframe(merge_users(users.read(), current_changes))
    users.replace(merged)
    return merged


def _validate_signups(signups: DataFrame, warehouse: Warehouse) -> DataFrame:
    validated = validate_signups(signups)
    warehouse.rejected_signups.append_distinct(filter_not_null(validated, "reason"))
    return validated.filter(col("reason").isNull())
