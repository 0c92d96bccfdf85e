"""Queries on relationships between artists and between songs."""

from pyspark.sql import DataFrame, SparkSession

from playtally.analytics import catalogue
from playtally.queries import sql_parts as sql
from playtally.sources.export import Export

# Requires a preceding `fans` CTE of (user_id, artist_name) pairs. Defines the `sizes` and `overlap` CTEs.
_OVERLAP_CTES = """
sizes AS (SELECT artist_name, count(*) AS fans FROM fans GROUP BY ALL),
overlap AS (
    SELECT a.artist_name, b.artist_name AS other, count(*) AS shared_fans,
        count(*) / (any_value(a.fans) + any_value(b.fans) - count(*)) AS similarity
    FROM (FROM fans JOIN sizes USING (artist_name)) a JOIN (FROM fans JOIN sizes USING (artist_name)) b
        ON a.user_id = b.user_id AND a.artist_name <> b.artist_name
    GROUP BY ALL
)"""


def artist_role_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each artist's solo, lead and guest plays, which concatenated artist credits do not distinguish."""
    return catalogue.artist_role_counts(Export(spark, data_dir).pages)


ARTIST_ROLE_COUNTS_SQL = f"""
WITH {sql.ITEMS_CTES}
SELECT artist, count(*) FILTER (len(artists) = 1) AS solo_plays,
    count(*) FILTER (len(artists) > 1 AND artist = artists[1]) AS lead_plays,
    count(*) FILTER (artist <> artists[1]) AS guest_plays, count(DISTINCT user_id) AS listeners
FROM (SELECT *, unnest(list_distinct(artists)) AS artist
      FROM (SELECT DISTINCT user_id, name, played_at, album_name, artists FROM sound_items))
GROUP BY ALL"""


def song_follow_ups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the song most often played directly after each song."""
    return catalogue.song_follow_ups(Export(spark, data_dir).history)


SONG_FOLLOW_UPS_SQL = f"""
WITH steps AS (
    SELECT {sql.SONG_COLUMNS}, lead(name) OVER listening AS next_name,
        lead(artist_name) OVER listening AS next_artist_name, lead(album_name) OVER listening AS next_album_name
    FROM {sql.TIMED_PLAYS} WHERE name IS NOT NULL
    WINDOW listening AS (PARTITION BY user_id ORDER BY played_at, {sql.SONG_ORDER})
    QUALIFY lead(epoch_us(played_at)) OVER listening - epoch_us(played_at) <= 1800000000
),
counted AS (
    SELECT *, count(*) AS moves FROM steps
    WHERE [{sql.SONG_COLUMNS}] IS DISTINCT FROM [next_name, next_artist_name, next_album_name] GROUP BY ALL
)
SELECT *, sum(moves) OVER (PARTITION BY {sql.SONG_COLUMNS})::BIGINT AS all_moves FROM counted
QUALIFY row_number() OVER (PARTITION BY {sql.SONG_COLUMNS}
    ORDER BY moves DESC, next_name, next_artist_name NULLS LAST, next_album_name NULLS LAST) = 1"""


def similar_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three similar artists per artist, by Jaccard similarity of the users whose charts they appear in."""
    return catalogue.similar_artists(Export(spark, data_dir).history)


SIMILAR_ARTISTS_SQL = f"""
WITH dated AS (SELECT *, {sql.WEEK_END} AS week_end FROM {sql.TIMED_PLAYS} WHERE artist_name <> ''),
fans AS (SELECT DISTINCT user_id, artist_name FROM ({sql.artist_chart("dated", "user_id, week_end")})),
{_OVERLAP_CTES}
SELECT artist_name, row_number() OVER (PARTITION BY artist_name ORDER BY similarity DESC, other)::INTEGER AS rank,
    other AS similar_artist, shared_fans, similarity
FROM overlap WHERE shared_fans >= 2 QUALIFY rank <= 3"""


def artist_scenes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster artists into scenes: connected components of the nearest-neighbour graph by fan overlap."""
    return catalogue.artist_scenes(Export(spark, data_dir).history)


ARTIST_SCENES_SQL = f"""
WITH RECURSIVE fans AS (
    SELECT user_id, artist_name FROM {sql.DISTINCT_PLAYS} WHERE user_id IS NOT NULL AND artist_name <> ''
    GROUP BY user_id, artist_name QUALIFY 20 * count(*) >= sum(count(*)) OVER (PARTITION BY user_id)
),
{_OVERLAP_CTES},
nearest AS (SELECT artist_name AS a, first(other ORDER BY similarity DESC, other) AS b FROM overlap GROUP BY ALL),
links AS (SELECT a, b FROM nearest UNION SELECT b, a FROM nearest),
reached AS (
    SELECT artist_name, fans, artist_name AS other FROM sizes
    UNION SELECT artist_name, fans, b FROM reached JOIN links ON a = other
)
SELECT artist_name, fans, min(other) AS scene, count(*) AS scene_size FROM reached GROUP BY ALL"""


def artist_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score artists by PageRank over artist-to-artist listening transitions."""
    return catalogue.artist_transition_pagerank(Export(spark, data_dir).history)
