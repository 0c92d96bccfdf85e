"""Explicit schemas for all input data. Schema inference is never used."""

from pyspark.sql.types import StructType


def columns(**column_types: str) -> StructType:
    """Build a flat schema of nullable columns, e.g. `columns(id="long", email="string")`."""
    schema = StructType()
    for name, data_type in column_types.items():
        schema.add(name, data_type)
    return schema


def extend_schema(schema: StructType, **column_types: str) -> StructType:
    """Return a copy of `schema` with the given columns appended."""
    return StructType(schema.fields + columns(**column_types).fields)


PLAYS = columns(
    user_id="long",
    name="string",
    played_at="timestamp",
    album_name="string",
    artist_name="string",
)
PAGES = columns(
    request_id="long",
    user_id="long",
    run_at="timestamp",
    slot="integer",
    before_ms="long",
    status="integer",
    body="string",
)
RECORDS = columns(
    user_id="long",
    run_at="timestamp",
    name="string",
    played_at="string",
    album_name="string",
    artist_name="string",
)
BATCHES = columns(batch_id="long", user_id="long", records="string")
USERS = columns(id="long", email="string", refresh_token="string")
SIGNUPS = columns(
    signup_id="long",
    user_id="long",
    email="string",
    refresh_token="string",
    received_at="timestamp",
)
REPORTS = columns(user_id="long", wrapped="string", time_added="date")
TEMPLATES = columns(name="string", template="string")
RECEIPTS = columns(
    user_id="long",
    time_added="date",
    pooled="boolean",
    attempt="integer",
    status="integer",
    answer="string",
    outcome="string",
)

# Key columns for plays, songs (in tie-breaking order), reports and messages.
PLAY_FIELDS = tuple(PLAYS.fieldNames())
SONG_KEY = ("name", "artist_name", "album_name")
REPORT_KEY = ("user_id", "time_added")
MESSAGE_KEY = (*REPORT_KEY, "pooled")

# User ID assigned to plays that are loaded without one.
DEFAULT_USER_ID = 1

# Maximum length, in characters, of an email address or template name.
MAX_LABEL_LENGTH = 256
