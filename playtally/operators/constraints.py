"""Checks for key, not-null, length and format constraints, which Parquet does not enforce."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    length,
    lit,
    when,
)

from playtally.functions.strict_json import is_strict_json
from playtally.operators.skew import flag_unmatched_keys, with_group_totals
from playtally.schemas import MAX_LABEL_LENGTH


def exceeds_max_length(col_name: str) -> Column:
    """Return whether an email or template name column exceeds `MAX_LABEL_LENGTH` characters; false for null."""
    return coalesce(length(col_name) > MAX_LABEL_LENGTH, lit(False))


def check_user_fk(df: DataFrame, users: DataFrame) -> DataFrame:
    """Add an `orphan` flag, true for rows with a `user_id` that matches no id in `users`."""
    return flag_unmatched_keys(df, users.select(col("id").alias("user_id")), "orphan")


def check_report_json(reports: DataFrame) -> DataFrame:
    """Add a `malformed` flag, true if the report text is non-null and not valid JSON. Any JSON type is accepted."""
    text = col("wrapped")
    return reports.withColumn("malformed", text.isNotNull() & ~is_strict_json(text))


def check_columns(signups: DataFrame, templates: DataFrame) -> DataFrame:
    """Return the `source`, `row_key` and `rule` of each violation, checking sign-ups as if inserted into users as is."""
    violated_rules = array(
        when(col("user_id").isNull(), "id_null"),
        when(col("refresh_token").isNull(), "token_null"),
        when(exceeds_max_length("email"), "email_too_long"),
    )
    row_violations = signups.select(
        "signup_id", explode(array_compact(violated_rules)).alias("rule")
    ).distinct()

    id_pairs = signups.select("signup_id", "user_id").distinct()
    with_counts = with_group_totals(
        id_pairs, ["user_id"], "signup_id", claims=(F.sum, lit(1))
    )
    duplicate_ids = with_counts.filter(col("claims") > 1).select(
        "signup_id", lit("id_repeated").alias("rule")
    )

    signup_violations = row_violations.unionByName(duplicate_ids).select(
        lit("signups").alias("source"),
        col("signup_id").cast("string").alias("row_key"),
        "rule",
    )
    template_violations = templates.filter(exceeds_max_length("name")).select(
        lit("templates"), "name", lit("name_too_long")
    )
    return signup_violations.union(template_violations.distinct())
