"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Similar sets share a prefix token under any global token ordering, so several prefix filters can be combined
(Rong et al., "Efficient and Scalable Processing of String Similarity Join", 2013). The steps:

1. Deduplicate identical sets, keeping one representative document (the leader) for each.
2. Shuffle only the prefixes of the first ordering. Representatives that share a token form a bucket, and
   buckets with the same minimum id, their *anchor*, are merged into one *neighbourhood*. Near-duplicates
   share hundreds of buckets but only a few neighbourhoods.
3. Filter the pairs in each neighbourhood using only bitmaps, about 1/40 the size of the sets. This prunes
   most documents that merely share a passage, with no false negatives.
4. Group the remaining sets into tiles, apply the prefix filters of all orderings and verify the candidates.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    inline,
    lag,
    lead,
    lit,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from playtally.llm.arrays import (
    mix64,
    to_list_array,
    to_binary_array,
    unpack_binary_array,
)
from playtally.llm.components import label_components, find_local_roots
from playtally.llm.shingles import (
    Sets,
    TokenOrders,
    counter_index,
    filter_candidate_pairs,
    shingle_sets,
)
from playtally.llm.tasks import (
    Columns,
    comparable_columns,
    map_partitions,
    map_rows,
    share,
    slice_batches,
    stored,
    sum_counters,
    sanitized_text,
)
from playtally.llm.tiles import (
    BOTH_SIDES,
    Sides,
    replicate_to_tiles,
    map_tiles,
    with_representatives,
)
from playtally.operators.skew import MAX_SALTS, prefilter_by_keys, split_join

# When sizing tiles, a document counts as one extra row for every this many shingles.
_SHINGLES_PER_TILE_ROW = 4096


class JaccardJoin:
    """Find the pairs in `docs` (doc_id, text) whose shingle sets have a Jaccard similarity of at least `percent`.

    Each set holds the distinct `width`-word shingles of the full text; see `shingles.shingle_sets`. Shingles
    are compared by 64-bit hash. A text that is null or has no words has an empty set and matches nothing.
    Rows with a null `doc_id` are dropped. Rows with the same `doc_id` are treated as one document, using
    one of their sets, chosen by hash. Other columns are ignored.

    The remaining arguments affect only performance: `orders` is the number of token orderings, `counter_bits`
    sizes the frequency table that separates common tokens from rare ones, and `seats` is the target size of a
    neighbourhood partition. The constructor generates candidates eagerly; `links` and `groups` verify them.
    """

    def __init__(
        self,
        docs: DataFrame,
        percent: int = 75,
        width: int = 5,
        orders: int = 3,
        counter_bits: int = 22,
        seats: int = 256,
    ):
        if not (0 < percent <= 100 and min(width, orders) >= 1 and seats >= 4):
            raise ValueError(
                "percent must be from 1 to 100, width and orders at least 1, and seats at least 4"
            )
        self._docs = docs.select(col("doc_id").cast("long").alias("id"), "text").filter(
            col("id").isNotNull()
        )
        self._width = width
        self._percent = percent
        self._seats = seats

        def count_tokens(texts: pa.Array, counters: np.ndarray) -> None:
            np.add.at(
                counters,
                counter_index(shingle_sets(texts, width).tokens, len(counters)),
                1,
            )

        counters = sum_counters(self._docs, count_tokens, 1 << counter_bits)
        self._orders = share(
            docs.sparkSession, TokenOrders.from_counters(counters, orders, percent)
        )
        self._members = with_representatives(
            self._with_sets(
                self._docs, "fingerprint binary, n_shingles long, bitmap binary"
            )
        )
        self._seated = stored(self._seat(stored(self._shared_postings())))

    def members(self) -> DataFrame:
        """Return each `doc_id` with its `n_shingles` and `leader_id`, the minimum id with an identical set."""
        leader_id = coalesce("leader", "id").alias("leader_id")
        return self._members.select(col("id").alias("doc_id"), "n_shingles", leader_id)

    def links(self) -> DataFrame:
        """Return all similar pairs of representatives, `doc_a` < `doc_b`, with `intersection` and `union` sizes.

        Together with `members`, this is the full join result. The output is quadratic in the size of a
        near-duplicate cluster; `groups` avoids enumerating the pairs.
        """
        token_orders = self._orders

        def find_similar_pairs(tile: pa.RecordBatch) -> Columns:
            sets = Sets(*unpack_binary_array(tile["shingles"], np.uint64))
            ids = tile["id"].to_numpy()
            a, b, overlap = token_orders.value.similar(sets, Sides.of(tile))
            pair_ids = {
                "doc_a": np.minimum(ids[a], ids[b]),
                "doc_b": np.maximum(ids[a], ids[b]),
            }
            return {
                **pair_ids,
                "intersection": overlap,
                "union": sets.sizes[a] + sets.sizes[b] - overlap,
            }

        num_parts = ceil(col("crowd") / self._seats)
        tiles = self._with_shingles(
            self._screened(
                replicate_to_tiles(
                    self._seated, _assign_random_part(num_parts), num_parts
                )
            )
        )
        return map_tiles(
            tiles,
            ["anchor"],
            find_similar_pairs,
            "doc_a long, doc_b long, intersection long, union long",
        ).distinct()

    def groups(self) -> DataFrame:
        """Return each `doc_id` with its `n_shingles` and `component_id`, the minimum id in its connected component.

        The first pass compares documents only within small partitions of each neighbourhood, with a quarter
        of them also assigned to a second partition. This connects a near-duplicate cluster of any size in
        linear time. The second pass makes the result exact: it compares all remaining pairs, except those
        within a neighbourhood's largest component, which are already connected.
        """
        part_size = self._seats // 4
        num_parts = ceil(col("crowd") / part_size)
        bridge_part = when(
            _assign_random_part(lit(4), "bridge") == 0,
            _assign_random_part(num_parts, "second"),
        )
        tile = explode(
            array_distinct(
                array_compact(array(_assign_random_part(num_parts), bridge_part))
            )
        )
        first_pass_tiles = self._seated.withColumn("tile", tile).withColumn(
            "side", lit(BOTH_SIDES)
        )
        labels = stored(
            label_components(self._spanning_edges(self._screened(first_pass_tiles)))
        )

        second_pass_tiles = self._screened(
            self._undecided_tiles(self._seated.filter(col("crowd") > part_size), labels)
        )
        if (
            not second_pass_tiles.isEmpty()
            and not (extra_edges := self._spanning_edges(second_pass_tiles)).isEmpty()
        ):
            labels = label_components(labels.toDF("a", "b").union(extra_edges))
        members = self.members().withColumnRenamed("leader_id", "id")
        labelled = split_join(members, labels, ["id"], "doc_id", "left")
        return labelled.select(
            "doc_id", "n_shingles", coalesce("component_id", "id").alias("component_id")
        )

    def _with_sets(self, docs: DataFrame, schema: str) -> DataFrame:
        """Replace the text column of `docs` with the shingle set columns listed in `schema`."""
        width = self._width

        def compute_set_columns(texts: pa.Array) -> Columns:
            sets = shingle_sets(texts, width)
            packed = {
                "shingles": to_binary_array(*sets),
                "bitmap": to_binary_array(*sets.bitmaps()),
            }
            return {
                "fingerprint": sets.fingerprints(),
                "n_shingles": sets.sizes,
                **packed,
            }

        return map_rows(
            docs,
            sanitized_text(),
            compute_set_columns,
            schema,
            docs.drop("text").columns,
        )

    def _shared_postings(self) -> DataFrame:
        """Return the postings of the first ordering's prefix tokens that may produce a candidate pair.

        All postings of a rare token go to one task, which computes their `anchor` and drops those that fail
        the length filter. The token's frequency counter bounds their number. Postings of a `common` token
        are salted to avoid skew and are all kept.
        """
        token_orders, width = self._orders, self._width

        def extract_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in slice_batches(batches):
                sets = shingle_sets(batch["text"], width)
                ranks, offsets = token_orders.value.prefixes(sets, 0)
                fields = [ranks.view(np.int64), TokenOrders.is_common(ranks)]
                tokens = pa.StructArray.from_arrays(fields, ["token", "common"])
                yield {
                    "id": batch["id"],
                    "size": sets.sizes,
                    "prefix": to_list_array(tokens, offsets),
                }

        schema = (
            "id long, size long, prefix array<struct<token: long, common: boolean>>"
        )
        postings = map_partitions(
            self._docs.select("id", sanitized_text()), extract_prefixes, schema
        )
        postings = postings.select("id", "size", inline("prefix"))
        salt = when(col("common"), pmod(xxhash64("id"), MAX_SALTS)).otherwise(-1)
        postings = postings.select("token", salt.alias("salt"), "size", "id")

        size_window = Window.partitionBy("token", "salt").orderBy("size")
        size = col("size")
        bucket_window = size_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        has_smaller_candidate = (
            100 * lag(size).over(size_window) >= self._percent * size
        )
        has_larger_candidate = 100 * size >= self._percent * lead(size).over(
            size_window
        )
        is_common = col("salt") >= 0
        flagged = postings.select(
            "id",
            when(is_common, col("token")).alias("common"),
            F.min("id").over(bucket_window).alias("anchor"),
            (is_common | has_smaller_candidate | has_larger_candidate).alias("wanted"),
        )
        return flagged.filter("wanted").drop("wanted")

    def _seat(self, postings: DataFrame) -> DataFrame:
        """Assign representatives to neighbourhoods, dropping singletons. `crowd` is the neighbourhood's weighted size."""
        common_postings = postings.filter(col("common").isNotNull()).drop("anchor")
        common_postings = split_join(
            common_postings,
            common_postings.groupBy("common").agg(F.min("id").alias("anchor")),
            ["common"],
            "id",
        )
        rare_postings = postings.filter(col("common").isNull())
        anchor_pairs = (
            rare_postings.select("anchor", "id")
            .union(common_postings.select("anchor", "id"))
            .distinct()
        )
        weight = (1 + floor(col("n_shingles") / _SHINGLES_PER_TILE_ROW)).alias("weight")
        representatives = self._members.filter(col("id") == col("leader")).select(
            "id", "n_shingles", "bitmap", weight
        )
        memberships = stored(anchor_pairs.join(representatives, "id"))
        neighbourhood_sizes = memberships.groupBy("anchor").agg(
            F.sum("weight").alias("crowd"), count("*").alias("heads")
        )
        return split_join(
            memberships,
            neighbourhood_sizes.filter(col("heads") > 1).drop("heads"),
            ["anchor"],
            "id",
        )

    def _screened(self, tiles: DataFrame) -> DataFrame:
        """Apply the bitmap filter to each tile and emit each connected component of candidate pairs as a new tile.

        Components are keyed by a hash of their members, so one that occurs in many neighbourhoods is verified once.
        """
        percent = self._percent

        def split_tile(tile: pa.RecordBatch) -> Columns:
            ids, sides, sizes = (
                tile[name].to_numpy() for name in ("id", "side", "n_shingles")
            )
            a, b = filter_candidate_pairs(
                Sets(*unpack_binary_array(tile["bitmap"], np.uint64)),
                sizes,
                Sides.of(tile),
                percent,
            )
            roots = find_local_roots(a, b, len(ids))
            component_hashes = np.zeros((len(ids), 2), np.uint64)
            member_hashes = mix64(mix64(ids.view(np.uint64)) + sides.astype(np.uint64))
            np.add.at(
                component_hashes,
                roots,
                np.column_stack([member_hashes, mix64(member_hashes)]),
            )
            has_candidate = np.bincount(roots)[roots] > 1
            anchors, tile_ids = component_hashes.view(np.int64)[roots[has_candidate]].T
            return {
                "anchor": anchors,
                "tile": tile_ids,
                "side": sides[has_candidate],
                "id": ids[has_candidate],
            }

        bitmap_tiles = tiles.select(
            "anchor", "tile", "side", "id", "n_shingles", "bitmap"
        )
        return stored(
            map_tiles(
                bitmap_tiles,
                ["anchor"],
                split_tile,
                "anchor long, tile long, side int, id long",
            ).distinct()
        )

    def _with_shingles(self, tiles: DataFrame) -> DataFrame:
        """Join each member's shingle set to `tiles`, computing it once regardless of how many tiles need it."""
        fingerprints = self._members.select(
            "id", col("fingerprint").alias("standing")
        ).join(tiles, "id", "left_semi")
        texts = prefilter_by_keys(self._docs, tiles.select("id")).join(
            fingerprints.hint("shuffle_hash"), "id"
        )
        sets = self._with_sets(texts, "fingerprint binary, shingles binary").filter(
            "fingerprint = standing"
        )
        return sets.select("id", "shingles").join(tiles.hint("shuffle_hash"), "id")

    def _undecided_tiles(self, memberships: DataFrame, labels: DataFrame) -> DataFrame:
        """Build tiles that pair each member outside its neighbourhood's largest component with all other members."""
        memberships = memberships.join(labels, "id", "left").withColumn(
            "component_id", coalesce("component_id", "id")
        )
        component_sizes = memberships.groupBy("anchor", "component_id").agg(
            F.sum("weight").alias("weight")
        )
        largest = F.max(struct("weight", "component_id"))
        part_counts = component_sizes.groupBy("anchor").agg(
            largest["component_id"].alias("largest"),
            ceil(largest["weight"] / self._seats).alias("inner_parts"),
            ceil((F.sum("weight") - largest["weight"]) / self._seats).alias(
                "outer_parts"
            ),
        )
        memberships = split_join(
            memberships, part_counts.filter(col("outer_parts") > 0), ["anchor"], "id"
        )
        in_largest = col("component_id") == col("largest")
        inner_parts = col("inner_parts")
        outer_parts = col("outer_parts")
        part = when(
            in_largest, outer_parts + _assign_random_part(inner_parts)
        ).otherwise(_assign_random_part(outer_parts))
        return replicate_to_tiles(
            memberships,
            part,
            when(in_largest, outer_parts).otherwise(outer_parts + inner_parts),
        )

    def _spanning_edges(self, tiles: DataFrame) -> DataFrame:
        """Return edges (a, b) that preserve the connected components of each tile, using fewer edges than it has members."""
        token_orders = self._orders

        def build_spanning_forest(tile: pa.RecordBatch) -> Columns:
            a, b, _ = token_orders.value.similar(
                Sets(*unpack_binary_array(tile["shingles"], np.uint64)), Sides.of(tile)
            )
            ids = tile["id"].to_numpy()
            roots = ids[find_local_roots(a, b, len(ids))]
            return {"a": roots[roots != ids], "b": ids[roots != ids]}

        return stored(
            map_tiles(
                self._with_shingles(tiles),
                ["anchor"],
                build_spanning_forest,
                "a long, b long",
            )
        )


def _assign_random_part(num_parts: Column, salt: str = "part") -> Column:
    """Assign each (anchor, id) row to one of `num_parts` partitions by a deterministic hash."""
    return pmod(xxhash64("anchor", "id", lit(salt)), num_parts)


def drop_near_duplicates(
    docs: DataFrame, percent: int = 75, width: int = 5
) -> DataFrame:
    """Keep the row with the minimum `doc_id` in each near-duplicate cluster, preserving all columns.

    Rows with the same `doc_id` are deduplicated to one, chosen by a hash of their columns, which may be of any type.
    Rows with a null `doc_id` belong to no cluster and are all kept.
    """
    clusters = JaccardJoin(docs, percent, width).groups()
    duplicate_ids = clusters.filter(col("doc_id") != col("component_id")).select(
        "doc_id"
    )
    row_hash = xxhash64(*comparable_columns(docs)).alias("draw")
    keyed_docs = docs.filter(col("doc_id").isNotNull()).select(
        "doc_id", row_hash, struct("*").alias("doc")
    )
    retained_docs = keyed_docs.join(
        duplicate_ids.hint("shuffle_hash"), "doc_id", "left_anti"
    )
    deduplicated = (
        retained_docs.groupBy("doc_id")
        .agg(min_by("doc", "draw").alias("doc"))
        .select("doc.*")
    )
    return deduplicated.union(docs.filter(col("doc_id").isNull()))
