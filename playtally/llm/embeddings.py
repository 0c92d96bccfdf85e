"""Near-duplicate vector detection using random-hyperplane LSH (Charikar, 2002) with exact verification.

Each vector gets a 256-bit signature, and each hash table buckets on a random subset of those bits. Candidate
generation uses only signatures. A full vector is shuffled only to the tiles where it has a candidate pair.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from playtally.llm.components import label_components, find_local_roots
from playtally.llm.tasks import Columns, map_partitions, stored
from playtally.llm.tiles import (
    Sides,
    replicate_to_tiles,
    map_tiles,
    with_representatives,
)
from playtally.operators.skew import HOT_KEYS, split_join

_SIGNATURE_COLUMNS = ["signs_0", "signs_1", "signs_2", "signs_3"]
_NUM_HYPERPLANES = 64 * len(_SIGNATURE_COLUMNS)
_BUCKET_KEY = ["table", "bucket"]
_TILE_ROW_SCHEMA = "table int, bucket long, tile long, side int, id long"
_TYPICAL_BUCKET_SIZE = 256
_MAX_HASH_TABLES = 4096


@dataclass(frozen=True)
class SignTables:
    """LSH parameters: a signature bit mask per hash table, and the maximum Hamming distance of a candidate pair."""

    masks: np.ndarray
    max_distance: int

    @classmethod
    def plan(
        cls, n_vectors: int, threshold: float, recall: float, seed: int
    ) -> "SignTables":
        """Choose a key length that keeps buckets small, and enough tables to reach `recall` at `threshold`."""
        key_bits = max(
            4, math.ceil(math.log2(max(n_vectors, 1) / _TYPICAL_BUCKET_SIZE))
        )
        flip_prob = math.acos(threshold) / math.pi
        distances = range(_NUM_HYPERPLANES + 1)
        distance_pmf = np.array(
            [
                math.comb(_NUM_HYPERPLANES, d)
                * flip_prob**d
                * (1 - flip_prob) ** (_NUM_HYPERPLANES - d)
                for d in distances
            ]
        )
        max_distance = int(
            np.searchsorted(distance_pmf.cumsum(), 1 - (1 - recall) / 100)
        )
        miss_prob = np.array(
            [
                1
                - math.comb(_NUM_HYPERPLANES - d, key_bits)
                / math.comb(_NUM_HYPERPLANES, key_bits)
                for d in distances
            ]
        )
        miss_prob[max_distance + 1 :] = 1
        n_tables = next(
            (
                count
                for count in range(2, _MAX_HASH_TABLES)
                if distance_pmf @ miss_prob**count <= 1 - recall
            ),
            None,
        )
        if n_tables is None:
            raise ValueError(
                f"a recall of {recall} at a cosine of {threshold} needs over {_MAX_HASH_TABLES} tables"
            )
        sampled_bits = (
            np.random.default_rng(seed)
            .random((n_tables, _NUM_HYPERPLANES))
            .argsort(axis=1)
            < key_bits
        )
        return cls(np.packbits(sampled_bits, axis=1).view(np.int64), max_distance)

    def candidates(self, tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices of a tile's pairs within `max_distance` that did not collide in an earlier table."""
        left, right, pair_mask = Sides.of(tile)
        signatures = np.stack([tile[name].to_numpy() for name in _SIGNATURE_COLUMNS])
        distances = np.zeros(pair_mask.shape, np.uint16)
        for word in signatures.view(np.uint64):
            distances += np.bitwise_count(word[left, None] ^ word[right])
        a, b = np.nonzero(pair_mask & (distances <= self.max_distance))
        a, b = left[a], right[b]
        for mask in self.masks[: tile["table"][0].as_py()]:
            if not len(a):
                break
            _, keys = np.unique(
                np.ascontiguousarray(signatures.T & mask).view(
                    f"V{_NUM_HYPERPLANES // 8}"
                ),
                return_inverse=True,
            )
            is_new = keys.ravel()[a] != keys.ravel()[b]
            a, b = a[is_new], b[is_new]
        return a, b


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, which is exact, to avoid overflow and underflow when squaring."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _compute_signatures(batch: pa.RecordBatch, seed: int) -> Columns:
    """Compute each vector's dimensions, signature and fingerprint. Zero or invalid vectors get a null fingerprint."""
    dimensions = pc.list_value_length(batch["vector"]).fill_null(0).to_numpy()
    signatures = np.zeros((batch.num_rows, len(_SIGNATURE_COLUMNS)), np.int64)
    fingerprints = [None] * batch.num_rows
    for dim in np.unique(dimensions[dimensions > 0]):
        indices = np.flatnonzero(dimensions == dim)
        vectors = (
            batch["vector"]
            .take(indices)
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(-1, dim)
        )
        is_valid = np.isfinite(vectors).all(axis=1) & vectors.any(axis=1)
        indices = indices[is_valid]
        vectors = _rescale_vectors(vectors[is_valid])
        hyperplanes = np.random.default_rng([seed, dim]).standard_normal(
            (dim, _NUM_HYPERPLANES)
        )
        signatures[indices] = np.packbits(vectors @ hyperplanes > 0, axis=1).view(
            np.int64
        )
        for index, vector in zip(indices, vectors):
            fingerprints[index] = xxhash.xxh3_128_digest(vector)
    return {
        "id": batch["id"],
        "fingerprint": fingerprints,
        "dimensions": dimensions,
        **dict(zip(_SIGNATURE_COLUMNS, signatures.T)),
    }


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.999,
    chunk_size: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Return `n_links`, `component_id` and `kept` for each `vec_id` in `embeddings` (vec_id, embedding).

    Two vectors are linked if they collide in a hash table and their double-precision cosine similarity is at
    least `threshold`. A pair exactly at the threshold is found with probability `recall`, and more similar
    pairs with higher probability. `n_links` counts direct links, including exact duplicates. `component_id`
    is the smallest id in the connected component, and that vector is marked `kept`. Oversized buckets are
    split into chunks of about `chunk_size` rows, and all pairs of chunks are compared.

    Vectors that are null, empty or zero, or have a null or non-finite element, are never linked, nor are
    vectors of different dimensions. Rows with a null id are dropped. Rows with the same id are deduplicated
    to one vector, chosen by hash. Other columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            "threshold must be above 0 and at most 1, and recall between 0 and 1"
        )
    vectors = embeddings.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    vectors = vectors.toDF("id", "vector")
    schema = "id long, fingerprint binary, dimensions int, " + ", ".join(
        f"{name} long" for name in _SIGNATURE_COLUMNS
    )
    members = with_representatives(
        map_partitions(
            vectors,
            lambda batches: (_compute_signatures(batch, seed) for batch in batches),
            schema,
        )
    )
    representatives = members.filter(col("id") == col("leader"))
    tables = SignTables.plan(representatives.count(), threshold, recall, seed)

    def select_candidates(tile: pa.RecordBatch) -> Columns:
        candidate_rows = tile.take(np.union1d(*tables.candidates(tile)))
        return dict(zip(candidate_rows.schema.names, candidate_rows.columns))

    def verify_candidates(tile: pa.RecordBatch) -> Columns:
        ids = tile["id"].to_numpy()
        copies = tile["copies"].to_numpy()
        matrix = _rescale_vectors(
            tile["vector"].flatten().to_numpy().reshape(len(ids), -1)
        )
        dot_products, (a, b) = matrix @ matrix.T, tables.candidates(tile)
        is_linked = (
            dot_products[a, b] / np.sqrt(dot_products[a, a] * dot_products[b, b])
            >= threshold
        )
        a, b = a[is_linked], b[is_linked]
        links = (
            np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        ).astype(np.int64)
        return {
            "a": ids[find_local_roots(a, b, len(ids))][links > 0],
            "b": ids[links > 0],
            "links": links[links > 0],
        }

    candidates = map_tiles(
        _build_tiles(representatives, tables, chunk_size),
        _BUCKET_KEY,
        select_candidates,
        _TILE_ROW_SCHEMA,
    ).join(representatives, "id")
    tiles = candidates.join(
        _with_fingerprints(vectors, seed), ["id", "fingerprint"]
    ).drop("fingerprint", "leader")
    edges = stored(
        map_tiles(tiles, _BUCKET_KEY, verify_candidates, "a long, b long, links long")
    )

    link_counts = edges.groupBy(col("b").alias("id")).agg(F.sum("links").alias("links"))
    components = label_components(edges.select("a", "b")).join(link_counts, "id")
    all_members = members.select(
        col("id").alias("vec_id"), coalesce("leader", "id").alias("id"), "copies"
    )
    component_id = coalesce("component_id", "id")
    return split_join(all_members, components, ["id"], "vec_id", "left").select(
        "vec_id",
        (coalesce("links", lit(0)) + coalesce("copies", lit(1)) - 1).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("vec_id")).alias("kept"),
    )


def _with_fingerprints(vectors: DataFrame, seed: int) -> DataFrame:
    """Add a fingerprint to each vector to distinguish rows with the same id."""
    return map_partitions(
        vectors,
        lambda batches: (
            {**_compute_signatures(batch, seed), "vector": batch["vector"]}
            for batch in batches
        ),
        "id long, fingerprint binary, vector array<double>",
    )


def _build_tiles(
    representatives: DataFrame, tables: SignTables, chunk_size: int
) -> DataFrame:
    """Bucket each signature in every hash table and replicate it to its tiles."""
    bucket_exprs = [
        f"xxhash64(dimensions, {', '.join(f'{name} & {bits}L' for name, bits in zip(_SIGNATURE_COLUMNS, mask))})"
        for mask in tables.masks.tolist()
    ]
    entries = representatives.select(
        "id",
        *_SIGNATURE_COLUMNS,
        posexplode(expr(f"array({', '.join(bucket_exprs)})")).alias(*_BUCKET_KEY),
    )
    chunk_counts = entries.groupBy(*_BUCKET_KEY).agg(
        ceil(F.count("*") / chunk_size).alias("parts")
    )
    oversized_buckets = stored(chunk_counts.filter(col("parts") > 1))
    if oversized_buckets.count() <= HOT_KEYS:
        entries = entries.join(broadcast(oversized_buckets), _BUCKET_KEY, "left")
    else:
        entries = split_join(entries, oversized_buckets, _BUCKET_KEY, "id", "left")
    n_chunks = coalesce("parts", lit(1))
    return replicate_to_tiles(
        entries, pmod(xxhash64("table", "id"), n_chunks), n_chunks
    ).drop("parts")
