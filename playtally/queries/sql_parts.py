"""Shared DuckDB SQL fragments used by the SQL equivalent of each query."""

from playtally.functions.times import window_start
from playtally.queries.defaults import RUN_DATE

PLAY_COLUMNS = "user_id, name, played_at, album_name, artist_name"
SONG_COLUMNS = "name, artist_name, album_name"
SONG_ORDER = "name NULLS LAST, artist_name NULLS LAST, album_name NULLS LAST"

IN_WINDOW = f"played_at > TIMESTAMPTZ '{window_start(RUN_DATE)} 00:00:00+00'"
PLAY_DATE = "make_timestamp(epoch_us(played_at))::DATE"
DAY_END = "(make_timestamp(epoch_us(played_at) - 1)::DATE + 1)"
WEEK_END = f"({DAY_END} + (7 - isodow({DAY_END}))::INTEGER)"

DISTINCT_PLAYS = "(SELECT DISTINCT * FROM play_history)"
TIMED_PLAYS = "(SELECT DISTINCT * FROM play_history WHERE user_id IS NOT NULL AND played_at IS NOT NULL)"

_PARSED_TIMESTAMP = r"""CASE WHEN regexp_full_match(played_text, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)')
        THEN TRY_CAST(played_text AS TIMESTAMPTZ) END"""

# Defines `requests` (deduplicated pages with parsed `elements`), `items` (with a rejection `reason`)
# and `sound_items` (the items that pass validation).
ITEMS_CTES = f"""
requests AS (
    SELECT * EXCLUDE (body), CASE WHEN status = 200 AND json_valid(body) THEN
        CASE WHEN json_type(body, '$.items') = 'ARRAY' THEN json_extract(body, '$.items[*]') END
    END AS elements
    FROM (SELECT DISTINCT * FROM api_pages)
),
items AS (
    SELECT request_id, user_id, run_at, before_ms, (place - 1)::INTEGER AS pos,
        item ->> '$.track.name' AS name,
        item ->> '$.played_at' AS played_text,
        {_PARSED_TIMESTAMP} AS played_at,
        item ->> '$.track.album.name' AS album_name,
        list_transform(json_extract(item, '$.track.artists[*]'), lambda artist: artist ->> '$.name') AS artists,
        coalesce(array_to_string(artists, ' '), '') AS artist_name,
        CASE WHEN (item ->> '$.track') IS NULL THEN 'no_track'
             WHEN (item ->> '$.track.album') IS NULL THEN 'no_album'
             WHEN (item ->> '$.track.artists') IS NULL THEN 'no_artists'
             WHEN list_count(artists) < len(artists) THEN 'no_artist_name'
             WHEN played_text IS NOT NULL AND played_at IS NULL THEN 'bad_time' END AS reason
    FROM (SELECT * EXCLUDE (elements), unnest(elements) AS item, generate_subscripts(elements, 1) AS place
          FROM requests)
),
sound_items AS (SELECT * FROM items WHERE reason IS NULL)"""

# Defines `added`: fetched plays of known users that are not yet in the history. Must follow `ITEMS_CTES`.
ADDED_PLAYS_CTE = f"""
added AS (
    SELECT {PLAY_COLUMNS} FROM sound_items WHERE user_id IN (SELECT id FROM users)
    EXCEPT SELECT {PLAY_COLUMNS} FROM play_history
)"""

# Defines `sound_records`: the valid plays in the staged batches.
RECORDS_CTE = f"""
sound_records AS (
    SELECT coalesce(owner, 1) AS user_id, record ->> '$.name' AS name, record ->> '$.played_at' AS played_text,
        {_PARSED_TIMESTAMP} AS played_at,
        record ->> '$.album_name' AS album_name, record ->> '$.artist_name' AS artist_name
    FROM (SELECT user_id AS owner,
              unnest(CASE WHEN json_valid(records) THEN json_extract(records, '$[*]') END) AS record
          FROM (SELECT DISTINCT * FROM staged_batches))
    WHERE json_type(record) = 'OBJECT' AND (played_text IS NULL OR played_at IS NOT NULL)
)"""

# Defines `sound_reports`: the valid stored reports with their parsed `entries`.
VALID_REPORTS_CTE = """
sound_reports AS (
    SELECT user_id, time_added, wrapped, list_transform(elements, lambda entry:
        {artist_name: entry ->> '$.artist_name', count: TRY_CAST(entry ->> '$.count' AS BIGINT)}) AS entries
    FROM (SELECT *, CASE WHEN json_valid(wrapped) THEN
              CASE WHEN json_type(wrapped) = 'ARRAY' THEN json_extract(wrapped, '$[*]') END END AS elements
          FROM stored_reports)
    WHERE len(elements) = len(list_filter(elements, lambda entry:
        json_type(entry, '$.count') IN ('BIGINT', 'UBIGINT')
        AND coalesce(json_type(entry, '$.artist_name'), 'NULL') IN ('VARCHAR', 'NULL')))
)"""

# Defines `layout`: a single row with the report template split into `head`, `body` and `tail`.
LAYOUT_CTE = """
layout AS (
    SELECT split_part(text, '{% for item in wrapped %}', 1) AS head,
        split_part(split_part(text, '{% for item in wrapped %}', 2), '{% endfor %}', 1) AS body,
        split_part(text, '{% endfor %}', 2) AS tail
    FROM (SELECT min(template) AS text FROM templates WHERE name = 'wrapped_template')
)"""

# Renders `entries` as the email HTML. Requires the columns of `layout`.
HTML_EXPR = """head || coalesce(array_to_string(list_transform(entries, lambda entry: replace(body, '{{item}}',
        '{''artist_name'': ' || coalesce('''' || replace(replace(replace(replace(replace(entry.artist_name,
            '&', '&amp;'), '<', '&lt;'), '>', '&gt;'), '"', '&quot;'), '''', '&#39;') || '''', 'None')
        || ', ''count'': ' || entry.count || '}')), ''), '') || tail"""

WRAPPED_EXPR = "coalesce(to_json(entries)::VARCHAR, '[]')"


def artist_chart(relation: str, by: str) -> str:
    """Return SQL for the top three artists by play count in `relation`, grouped by the `by` columns."""
    return f"""
    SELECT {by}, row_number() OVER (PARTITION BY {by} ORDER BY count DESC, artist_name)::INTEGER AS rank,
        artist_name, count
    FROM (SELECT {by}, artist_name, count(artist_name) AS count FROM {relation} GROUP BY ALL)
    QUALIFY rank <= 3"""


def song_chart(relation: str, by: str) -> str:
    """Return SQL for the top three songs by play count in `relation`, grouped by the `by` columns."""
    return f"""
    SELECT {by}, row_number() OVER (PARTITION BY {by} ORDER BY count DESC, {SONG_ORDER})::INTEGER AS rank,
        {SONG_COLUMNS}, count
    FROM (SELECT {by}, {SONG_COLUMNS}, count(name) AS count FROM {relation} GROUP BY ALL)
    QUALIFY rank <= 3"""


def chart_entries(relation: str, by: str) -> str:
    """Return SQL that aggregates each group's `artist_chart` into an `entries` list ordered by rank."""
    return f"""
    SELECT {by}, list({{artist_name: artist_name, count: count}} ORDER BY rank) AS entries
    FROM ({artist_chart(relation, by)}) GROUP BY ALL"""
