"""Jaccard similarity between artists, by shared fans, and between users, by sets of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    log2,
    map_from_entries,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    stack,
    struct,
    transform,
    xxhash64,
)

from playtally.functions.keys import row_hash
from playtally.operators.ranking import add_row_numbers
from playtally.operators.skew import (
    join_lookup_table,
    prefilter_by_keys,
    apply_per_user,
    split_join,
    with_group_totals,
)
from playtally.session import checkpoint_dataframe

# Maximum number of users in an LSH bucket before it is split.
CROWD = 32
# Approximate number of a bucket's users per join key on each side of the join.
TILE = 250
# Approximate number of one user's set members joined to that user's candidates in a single task.
MEMBERS_PER_TASK = 10_000

_BANDS_PER_ROW = 8
# Bitmap sizing: set members per 64-bit word (word count rounded up to a power of two), and the maximum word count.
_MEMBERS_PER_WORD = 8
_MAX_BITMAP_WORDS = 2048


def jaccard(intersection_size: str, size_a: str, size_b: str) -> Column:
    """Return the Jaccard similarity: intersection size divided by union size."""
    return col(intersection_size) / (col(size_a) + col(size_b) - col(intersection_size))


def compute_fan_overlap(fans: DataFrame, min_shared: int = 1) -> DataFrame:
    """Return (artist_name, other_artist, shared_fans, similarity) for artists sharing at least `min_shared` fans.

    `fans` holds distinct (user_id, artist_name) rows. The definition of a fan must bound the number of
    artists per user, as a chart rank or a minimum share of plays does. The cost is then linear in the
    number of users; an artist's fans, who may be a third of all users, are only ever counted.
    """
    user_artists = fans.groupBy("user_id").agg(
        sort_array(collect_list("artist_name")).alias("artists")
    )
    exploded = user_artists.select("artists", posexplode("artists").alias("place", "a"))
    tail = F.slice("artists", col("place") + 2, size("artists"))
    overlaps = (
        exploded.select("a", explode(tail).alias("b"))
        .groupBy("a", "b")
        .agg(F.count("*").alias("shared_fans"))
    )
    fan_counts = fans.groupBy("artist_name").count()
    scored = (
        overlaps.filter(col("shared_fans") >= min_shared)
        .join(fan_counts.toDF("a", "fans_a"), "a")
        .join(fan_counts.toDF("b", "fans_b"), "b")
    )
    return scored.select(
        stack(lit(2), "a", "b", "b", "a").alias("artist_name", "other_artist"),
        "shared_fans",
        jaccard("shared_fans", "fans_a", "fans_b").alias("similarity"),
    )


def find_similar_sets(
    df: DataFrame,
    member_cols: Sequence[str],
    threshold: float,
    min_size: int,
    bands: int,
    band_size: int,
) -> DataFrame:
    """Find users `a` < `b` whose `member_cols` sets reach `threshold`, with exact `shared` and `similarity`.

    MinHash LSH generates the candidate pairs; a pair with similarity s becomes a candidate with probability
    1 - (1 - s ** band_size) ** bands. False positives grow quadratically with the number of users, so a
    bitmap filter prunes them during candidate generation. The rest are verified against the actual
    members. Sets are kept as rows throughout, and users with identical sets share one representative.
    """
    raw_members = df.select("user_id", struct(*member_cols).alias("member"))
    member_hash = row_hash(*(f"member.{name}" for name in member_cols))
    # Co-locate each user's members so that signatures are fully aggregated before they are shuffled.
    members = checkpoint_dataframe(
        apply_per_user(raw_members, lambda group: group.distinct()).withColumn(
            "hash", member_hash
        )
    )
    users = checkpoint_dataframe(_with_representatives(members, min_size))
    representatives = users.filter(col("user_id") == col("leader")).select(
        "user_id", "size"
    )

    lsh_buckets = checkpoint_dataframe(
        _build_lsh_buckets(members, representatives, bands, band_size)
    )
    buckets = _filter_candidate_buckets(lsh_buckets.withColumn("seeks", lit(True)))
    hot_buckets = buckets.filter(col("crowd") > CROWD)
    if not hot_buckets.isEmpty():
        split_buckets = _filter_candidate_buckets(
            _split_hot_buckets(hot_buckets, members, threshold)
        )
        buckets = buckets.filter(col("crowd") <= CROWD).unionByName(split_buckets)

    candidates = checkpoint_dataframe(
        _bucket_mates(_with_bitmaps(buckets, members), threshold)
    )
    members_a = prefilter_by_keys(
        members.select(col("user_id").alias("a"), "member", "hash"),
        candidates.select("a"),
    )
    members_b = prefilter_by_keys(
        members.select(col("user_id").alias("b"), "member"), candidates.select("b")
    )
    overlaps = (
        split_join(members_a, candidates, ["a"], "hash", rows_per_salt=MEMBERS_PER_TASK)
        .join(members_b, ["b", "member"])
        .groupBy("a", "b", "size_a", "size_b")
        .agg(F.count("*").alias("shared"))
    )
    scored = overlaps.select(
        "a", "b", "shared", jaccard("shared", "size_a", "size_b").alias("similarity")
    )
    self_pairs = representatives.select("user_id", "user_id", "size", lit(1.0))
    return _expand_representative_pairs(
        scored.filter(col("similarity") >= threshold).union(self_pairs), users
    )


def _with_representatives(members: DataFrame, min_size: int) -> DataFrame:
    """Group users by set `size` and 128-bit fingerprint, adding the representative (`leader`) and count (`equals`)."""
    fingerprints = members.groupBy("user_id").agg(
        F.count("*").alias("size"),
        bit_xor("hash").alias("print_1"),
        bit_xor(xxhash64("hash", "member")).alias("print_2"),
    )
    eligible = fingerprints.filter(col("size") >= min_size)
    aggs = {"leader": (F.min, "user_id"), "equals": (F.sum, lit(1))}
    with_representative = with_group_totals(
        eligible, ["size", "print_1", "print_2"], "user_id", **aggs
    )
    return with_representative.select("user_id", "size", *aggs)


def _build_lsh_buckets(
    members: DataFrame, representatives: DataFrame, bands: int, band_size: int
) -> DataFrame:
    """Return one `bucket` per representative and band. Each row computes a few bands to keep generated code small."""
    exploded = members.withColumn(
        "first_band", explode(lit(list(range(0, bands, _BANDS_PER_ROW))))
    )
    min_hashes = [
        F.min(xxhash64("seeded", lit(seed)))
        for seed in range(_BANDS_PER_ROW * band_size)
    ]
    buckets = (
        xxhash64(*min_hashes[band::_BANDS_PER_ROW]) for band in range(_BANDS_PER_ROW)
    )
    seeded = exploded.withColumn("seeded", xxhash64("hash", "first_band"))
    signatures = seeded.groupBy("user_id", "first_band").agg(
        array(*buckets).alias("buckets")
    )
    used_buckets = F.slice("buckets", 1, bands - col("first_band"))
    return signatures.join(representatives, "user_id").select(
        "user_id", "size", explode(used_buckets).alias("bucket")
    )


def _filter_candidate_buckets(entries: DataFrame) -> DataFrame:
    """Keep buckets with two or more users and at least one on the probe side (`seeks`), adding both counts."""
    aggs = {"crowd": (F.sum, lit(1)), "seekers": (F.sum, col("seeks").cast("int"))}
    with_counts = with_group_totals(entries, ["bucket"], "user_id", **aggs)
    return checkpoint_dataframe(
        with_counts.filter((col("crowd") > 1) & (col("seekers") > 0))
    )


def _split_hot_buckets(
    hot_buckets: DataFrame, members: DataFrame, threshold: float
) -> DataFrame:
    """Split hot buckets into one sub-bucket per rare member, without losing any pair that reaches `threshold`.

    Hot buckets are caused by very common members, such as a hit playlist. With members sorted rarest
    first, two similar sets must share one early enough that the rest of each can still supply their
    overlap: the prefix filter of Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection"
    (2008). The smaller set, which is the probe side (`seeks`), has the shorter prefix.
    """
    hot_members = members.select("user_id", "hash").join(
        hot_buckets.select("user_id"), "user_id", "left_semi"
    )
    with_frequency = with_group_totals(
        hot_members, ["hash"], "user_id", holders=(F.sum, lit(1))
    )
    ranked = add_row_numbers(
        with_frequency, ["user_id"], ["holders", "hash"], "rarity"
    ).join(hot_buckets, "user_id")
    suffix_fraction = (col("size") - col("rarity") + 1) / col("size") + 1e-9
    return ranked.filter(suffix_fraction >= threshold).select(
        xxhash64("bucket", "hash").alias("bucket"),
        "user_id",
        "size",
        (suffix_fraction >= 2 * threshold / (1 + threshold)).alias("seeks"),
    )


def _with_bitmaps(entries: DataFrame, members: DataFrame) -> DataFrame:
    """Add each user's `bitmap`, in which every set member toggles the one bit selected by its hash."""
    log2_width = greatest(ceil(log2(col("size") / _MEMBERS_PER_WORD)), lit(0))
    width = (
        least(F.pow(lit(2), log2_width), lit(_MAX_BITMAP_WORDS))
        .cast("long")
        .alias("width")
    )
    widths = checkpoint_dataframe(entries.select("user_id", width).distinct())
    member_hashes = join_lookup_table(
        members.select("user_id", "hash"), widths, ["user_id"], "hash"
    )
    word_index = pmod(shiftright("hash", 6), col("width")).alias("place")
    bit_mask = expr("shiftleft(1L, int(pmod(hash, 64)))")
    words = member_hashes.groupBy("user_id", "width", word_index).agg(
        bit_xor(bit_mask).alias("word")
    )
    words_by_index = map_from_entries(collect_list(struct("place", "word"))).alias(
        "words"
    )
    bitmap = transform(
        sequence(lit(0), col("width") - 1), lambda i: coalesce(col("words")[i], lit(0))
    )
    bitmaps = (
        words.groupBy("user_id", "width")
        .agg(words_by_index)
        .select("user_id", bitmap.alias("bitmap"))
    )
    return entries.join(checkpoint_dataframe(bitmaps), "user_id")


def _symmetric_diff_lower_bound(narrow_bitmap: Column, wide_bitmap: Column) -> Column:
    """Return a lower bound on the size of two sets' symmetric difference: the Hamming distance of their bitmaps.

    Once the bitmaps are XOR-folded to the same width, a shared member toggles the same bit in both, so each
    differing bit implies a separate unshared member.
    """

    def count_differing_bits(word: Column, word_index: Column) -> Column:
        wide_indices = sequence(word_index, size(wide_bitmap) - 1, size(narrow_bitmap))
        return bit_count(
            aggregate(wide_indices, word, lambda acc, i: acc.bitwiseXOR(wide_bitmap[i]))
        )

    return aggregate(
        transform(narrow_bitmap, count_differing_bits),
        lit(0),
        lambda acc, count: acc + count,
    )


def _bucket_mates(buckets: DataFrame, threshold: float) -> DataFrame:
    """Pair each probe user `a` with the users `b` in its bucket whose sets are larger and may reach `threshold`.

    Candidates are pruned by set size and bitmap. Both sides of a bucket are split into tiles, and each
    pair of tiles is a separate join key.
    """

    def assign_tiles(
        entries: DataFrame, own_count_col: str, other_count_col: str
    ) -> DataFrame:
        own_tile = pmod(xxhash64("user_id"), ceil(col(own_count_col) / TILE))
        other_tile = explode(sequence(lit(0), ceil(col(other_count_col) / TILE) - 1))
        return entries.select(
            "bucket", own_tile, other_tile, "user_id", "size", "bitmap"
        )

    left = assign_tiles(buckets.filter("seeks"), "seekers", "crowd").toDF(
        "bucket", "tile_a", "tile_b", "a", "size_a", "bits_a"
    )
    right = assign_tiles(buckets, "crowd", "seekers").toDF(
        "bucket", "tile_b", "tile_a", "b", "size_b", "bits_b"
    )
    size_filter = (array("size_a", "a") < array("size_b", "b")) & (
        col("size_a") / col("size_b") >= threshold
    )
    total_size = col("size_a") + col("size_b")
    min_diff = _symmetric_diff_lower_bound(col("bits_a"), col("bits_b"))
    bitmap_filter = min_diff / total_size <= (1 - threshold) / (1 + threshold) + 1e-9
    candidates = left.join(right, ["bucket", "tile_a", "tile_b"]).filter(
        size_filter & bitmap_filter
    )
    return candidates.select("a", "b", "size_a", "size_b").distinct()


def _expand_representative_pairs(pairs: DataFrame, users: DataFrame) -> DataFrame:
    """Expand pairs of representatives into all pairs of the users they represent.

    Each representative's users are split into tiles, and tile pairs are repartitioned before being exploded.
    The partition count is explicit because Spark would otherwise coalesce so few rows into one partition,
    however many rows they explode into.
    """
    tile = pmod(xxhash64("user_id"), ceil(col("equals") / TILE)).alias("tile")
    tiles = checkpoint_dataframe(
        users.groupBy("leader", tile).agg(collect_list("user_id").alias("followers"))
    )
    with_tiles_a = pairs.join(tiles.toDF("a", "tile_a", "ones"), "a")
    tile_pairs = with_tiles_a.join(tiles.toDF("b", "tile_b", "others"), "b")
    num_partitions = int(users.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = tile_pairs.repartition(num_partitions, "a", "b", "tile_a", "tile_b")
    user_pairs = repartitioned.withColumn("one", explode("ones")).withColumn(
        "other", explode("others")
    )
    return user_pairs.filter(
        (col("a") != col("b")) | (col("one") < col("other"))
    ).select(
        least("one", "other").alias("a"),
        greatest("one", "other").alias("b"),
        "shared",
        "similarity",
    )
