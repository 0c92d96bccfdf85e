"""Test data builders and assertion helpers. All names, addresses and tokens are synthetic."""

import json
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, date, datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from playtally import schemas
from playtally.functions.html import Layout
from playtally.operators.reports import Mailing
from playtally.sources.export import SCHEMAS

SUNDAY = date(2024, 1, 28)
TEMPLATE = "<ul>{% for item in wrapped %}<li>{{item}}</li>{% endfor %}</ul>"
MAILING = Mailing("charts@mail.example", "Your chart", Layout.from_template(TEMPLATE))


def at(iso_string):
    """Parse a timezone-naive ISO 8601 string as a UTC datetime."""
    return iso_string and datetime.fromisoformat(iso_string).replace(tzinfo=UTC)


def play(user=1, name="Song", time="2024-01-23 10:00", album="Album", artist="Ana"):
    return (user, name, at(time), album, artist)


def item(name="Song", time="2024-01-23T10:00:00Z", album="Album", artists=("Ana",)):
    track = {
        "name": name,
        "album": {"name": album},
        "artists": [{"name": artist} for artist in artists],
    }
    return {"played_at": time, "track": track}


def page(request_id, items, user=1, run="2024-01-28", slot=0, before_ms=0, status=200):
    """Build an API response row. A list of `items` is serialized to JSON; a string or None is used as the raw body."""
    body = json.dumps({"items": items}) if isinstance(items, list) else items
    return (request_id, user, at(run), slot, before_ms, status, body)


def report(**counts):
    """Serialize per-artist counts to the JSON format of a stored report."""
    entries = [{"artist_name": name, "count": count} for name, count in counts.items()]
    return json.dumps(entries, separators=(",", ":"))


def as_arrow(schema, data):
    records = [dict(zip(schema.fieldNames(), row, strict=True)) for row in data]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, schema, data):
    return spark.createDataFrame(as_arrow(schema, data))


def users(spark, *user_ids):
    return make_df(
        spark,
        schemas.USERS,
        [
            (user_id, f"user{user_id}@mail.example", f"fake-{user_id}")
            for user_id in user_ids
        ],
    )


def write_parquet(path, schema, data):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(as_arrow(schema, data), path)


def write_export(export_dir, **tables):
    """Write a Parquet export and return its path. Omitted tables are empty, except for the default report template."""
    tables.setdefault("templates", [("wrapped_template", TEMPLATE)])
    for name, schema in SCHEMAS.items():
        write_parquet(f"{export_dir}/{name}.parquet", schema, tables.get(name, []))
    return str(export_dir)


def connect_duckdb(export_dir):
    """Return a DuckDB connection with a view for each table in the export."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.sql(f"CREATE VIEW {name} AS FROM '{export_dir}/{name}.parquet'")
    return connection


def rows(result, *columns):
    """Collect a DataFrame or Arrow table into a multiset of tuples, with timezone-aware timestamps."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    table = table.select(list(columns)) if columns else table
    return Counter(zip(*(column.to_pylist() for column in table.columns)))


def multiset(*values):
    return Counter(values)


def assert_matches_sql(result_df, sql, export_dir):
    expected = connect_duckdb(export_dir).sql(sql).to_arrow_table()
    assert result_df.columns == expected.column_names
    assert rows(result_df) == rows(expected)


@contextmanager
def session_settings(spark, settings):
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in settings:
            spark.conf.unset(key)


class Stopped(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopped_at(owner, method, call):
    """Simulate a job failure in the `with` block just before call number `call` (zero-based) to `owner.method`."""
    original = getattr(owner, method)
    allowed_calls = iter(range(call))

    def fail_or_delegate(*args, **kwargs):
        if next(allowed_calls, None) is None:
            raise Stopped("Stopped")
        return original(*args, **kwargs)

    with mock.patch.object(owner, method, fail_or_delegate), pytest.raises(
        Exception, match="Stopped"
    ):
        yield
