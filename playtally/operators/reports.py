"""Build reports from charts, and email messages from stored reports."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    nullif,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from playtally.functions.html import Layout, TemplateError, render_html
from playtally.functions.reports import report_entry, report_from_json, report_to_json
from playtally.operators.decoding import with_decoded
from playtally.operators.ranking import ranking_sort_key
from playtally.schemas import REPORT_KEY

REPORT_TEMPLATE = "wrapped_template"


@dataclass(frozen=True)
class Mailing:
    """Settings shared by all messages in a mailing."""

    from_email: str
    subject: str
    layout: Layout

    @classmethod
    def load(
        cls,
        templates: DataFrame,
        from_email: str,
        subject: str,
        name: str = REPORT_TEMPLATE,
    ) -> "Mailing":
        """Load and validate the template, so that an invalid one fails the job before it writes anything."""
        return cls(
            from_email,
            subject,
            Layout.from_template(get_template_by_name(templates, name)),
        )


def get_template_by_name(templates: DataFrame, name: str = REPORT_TEMPLATE) -> str:
    """Return the template text with exactly this name, taking the first by code point if several match."""
    (text,) = templates.filter(col("name") == name).agg(F.min("template")).first()
    if text is None:
        raise TemplateError(f"there is no template named {name!r}")
    return text


def collect_report(ranked: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate each artist chart, which has only a few rows, into an `entries` array in rank order."""
    sorted_rows = sort_array(collect_list(ranking_sort_key("count", "artist_name")))
    entries = transform(
        sorted_rows, lambda row: report_entry(row["artist_name"], row["count"])
    )
    return ranked.groupBy(*by).agg(entries.alias("entries"))


def build_reports(due_reports: DataFrame, ranked: DataFrame) -> DataFrame:
    """Add the chart from `ranked` to each user and date in `due_reports` as `wrapped` JSON, or `[]` if missing."""
    charts = due_reports.join(
        collect_report(ranked, REPORT_KEY), list(REPORT_KEY), "left"
    )
    return charts.withColumn("wrapped", report_to_json(col("entries"))).drop("entries")


def with_parsed_entries(reports: DataFrame) -> DataFrame:
    """Add each report's parsed `entries`, or null if the report is invalid."""
    return with_decoded(reports, "entries", report_from_json(col("wrapped")))


def report_entries(reports: DataFrame) -> DataFrame:
    """Explode valid reports into one row per entry, with its one-based position as `rank`."""
    entries = with_parsed_entries(reports).select(
        *REPORT_KEY, posexplode("entries").alias("pos", "entry")
    )
    return entries.select(*REPORT_KEY, (col("pos") + 1).alias("rank"), "entry.*")


def validate_reports(reports: DataFrame) -> DataFrame:
    """Deduplicate valid reports to one per user and date, and keep each distinct invalid one with a `reason`.

    Reruns store several reports for the same date; the lexicographically smallest is kept, with its `entries`.
    """
    reason = when(col("entries").isNull(), "unsound_report").when(
        col("time_added").isNull(), "no_date"
    )
    validated = with_parsed_entries(reports).withColumn("reason", reason)
    invalid_text = when(col("reason").isNotNull(), col("wrapped"))
    deduplicated = validated.groupBy(*REPORT_KEY, "reason", invalid_text).agg(
        F.min(struct("wrapped", "entries")).alias("report")
    )
    return deduplicated.select(*REPORT_KEY, "report.*", "reason")


def get_user_email(users: DataFrame, user_id: int) -> DataFrame:
    """Return the `id` and `email` of the given user."""
    return users.filter(col("id") == user_id).select("id", "email")


def attach_email(reports: DataFrame, users: DataFrame) -> DataFrame:
    """Add the user's address, unmodified, as `to_email`; it is null if the address is empty or the user unknown."""
    addresses = users.select(
        col("id").alias("user_id"), nullif("email", lit("")).alias("to_email")
    )
    return reports.join(addresses, "user_id", "left")


def build_outbox(
    reports: DataFrame, mailing: Mailing, pooled: bool = False
) -> DataFrame:
    """Add the sender, subject, rendered `html` and `pooled` flag to reports with parsed `entries`."""
    return reports.withColumns(
        {
            "from_email": lit(mailing.from_email),
            "subject": lit(mailing.subject),
            "html": render_html(mailing.layout, col("entries")),
            "pooled": lit(pooled),
        }
    )
