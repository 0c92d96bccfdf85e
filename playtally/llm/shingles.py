"""Word shingle sets, prefix filtering under multiple token orders, and blockwise Jaccard comparison."""

import math
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playtally.llm.arrays import (
    offsets_from_sizes,
    mix64,
    row_indices_from_offsets,
    range_sums,
    concat_ranges,
)
from playtally.llm.texts import ASCII_WHITE_SPACE, token_hashes, rolling_hashes
from playtally.llm.tiles import Sides

_WORD_BYTES = np.ones(256, np.uint8)
_WORD_BYTES[ASCII_WHITE_SPACE] = 0
_TIER_BITS = 5
_TOKEN_BATCH_SIZE = 4096
_WORD_BATCH_SIZE = 1 << 18


class Sets(NamedTuple):
    """Sets of 64-bit tokens, stored as a flat `tokens` array with offsets in `bounds`."""

    tokens: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return self.bounds[1:] - self.bounds[:-1]

    def take(self, indices: np.ndarray) -> "Sets":
        sizes = self.sizes[indices]
        return Sets(
            self.tokens[concat_ranges(self.bounds[indices], sizes)],
            offsets_from_sizes(sizes),
        )

    def fingerprints(self) -> list[bytes | None]:
        """Return an order-independent 16-byte fingerprint of each set, or None for an empty set."""
        sums = [
            range_sums(tokens, self.bounds[:-1], self.bounds[1:])
            for tokens in (self.tokens, mix64(self.tokens))
        ]
        return [
            row.tobytes() if size else None
            for row, size in zip(np.column_stack(sums), self.sizes)
        ]

    def bitmaps(self) -> "Sets":
        """Return an XOR bitmap of each set, with one to two bits per token in a power-of-two number of 64-bit words."""
        num_bits = 64 << np.ceil(np.log2(np.maximum(self.sizes, 64) / 64)).astype(
            np.int64
        )
        bit_offsets = offsets_from_sizes(num_bits)
        bit_indices = (
            self.tokens.view(np.int64) & np.repeat(num_bits - 1, self.sizes)
        ) + np.repeat(bit_offsets[:-1], self.sizes)
        return Sets(
            np.packbits(np.bincount(bit_indices, minlength=bit_offsets[-1]) & 1).view(
                np.uint64
            ),
            bit_offsets // 64,
        )


def shingle_sets(texts: pa.Array, width: int) -> Sets:
    """Return the hashes of each text's distinct `width`-word shingles.

    A shorter text yields one shingle, or none if it has no words. Words are split on ASCII whitespace,
    and only A-Z are lowercased.
    """
    word_hashes, word_offsets = token_hashes(pc.ascii_lower(texts), _WORD_BYTES)
    word_counts = np.diff(word_offsets)
    starts = word_offsets[:-1] + np.arange(len(texts)) * (width - 1)
    padded = np.zeros(len(word_hashes) + len(texts) * (width - 1), np.uint64)
    padded[concat_ranges(starts, word_counts)] = word_hashes
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    tokens = mix64(rolling_hashes(padded, width)[concat_ranges(starts, shingle_counts)])
    offsets = offsets_from_sizes(shingle_counts)
    for start, end in pairwise(offsets.tolist()):
        tokens[start:end].sort()
    is_first = np.ones(len(tokens) + 1, bool)
    is_first[1:-1] = tokens[1:] != tokens[:-1]
    is_first[offsets] = True
    return Sets(tokens[is_first[:-1]], offsets_from_sizes(is_first[:-1])[offsets])


def filter_candidate_pairs(
    bitmaps: Sets, sizes: np.ndarray, sides: Sides, threshold_pct: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the candidate pairs that pass the length and bitmap filters.

    The symmetric difference of two sets is bounded below by their size difference, and by the Hamming distance of their
    bitmaps once the longer is XOR-folded to the shorter's length (Sandes, Teodoro and Melo, "Bitmap Filter", 2020).
    """

    def is_within_threshold(
        distances: np.ndarray, total_sizes: np.ndarray
    ) -> np.ndarray:
        return (100 + threshold_pct) * distances <= (100 - threshold_pct) * total_sizes

    left, right, candidates = sides
    a, b = np.nonzero(
        candidates
        & is_within_threshold(
            abs(sizes[left, None] - sizes[right]), sizes[left, None] + sizes[right]
        )
    )
    a, b = left[a], right[b]
    widths = np.minimum(bitmaps.sizes[a], bitmaps.sizes[b])
    distances = np.zeros(len(a), np.int64)
    for width in set(widths.tolist()):
        folded = np.zeros((len(sizes), width), np.uint64)
        np.bitwise_xor.at(
            folded,
            (
                row_indices_from_offsets(bitmaps.bounds),
                concat_ranges(0, bitmaps.sizes) % width,
            ),
            bitmaps.tokens,
        )
        pairs, batch_size = np.flatnonzero(widths == width), max(
            1, _WORD_BATCH_SIZE // width
        )
        for batch in (
            pairs[start : start + batch_size]
            for start in range(0, len(pairs), batch_size)
        ):
            distances[batch] = np.bitwise_count(
                folded[a[batch]] ^ folded[b[batch]]
            ).sum(axis=1)
    passes_filter = is_within_threshold(distances, sizes[a] + sizes[b])
    return a[passes_filter], b[passes_filter]


def counter_index(tokens: np.ndarray, num_counters: int) -> np.ndarray:
    """Return the counter index of each token. `num_counters` must be a power of two."""
    return (tokens & (num_counters - 1)).view(np.int64)


@dataclass(frozen=True)
class TokenOrders:
    """Global token orders for prefix filtering. Each sorts by frequency tier, rarest first, then by its own hash."""

    tiers: np.ndarray
    count: int
    percent: int

    @classmethod
    def from_counters(
        cls, counters: np.ndarray, num_orders: int, threshold_pct: int
    ) -> "TokenOrders":
        """Bucket counters into tiers: tier 0 is within noise of the median, and each higher tier doubles the excess."""
        median = np.median(counters)
        tiers = np.zeros(len(counters), np.uint8)
        for tier in range(1, 2**_TIER_BITS):
            tiers += counters >= math.ceil(
                median + (4 * math.sqrt(median) + 2) * (2**tier - 1)
            )
        return cls(tiers, num_orders, threshold_pct)

    def prefixes(self, sets: Sets, order: int) -> Sets:
        """Return each set's prefix as token ranks under `order`, long enough that similar sets must share a token."""
        tiers = self.tiers.take(counter_index(sets.tokens, len(self.tiers))).astype(
            np.uint64
        )
        ranks = (
            tiers << (64 - _TIER_BITS)
            | mix64(sets.tokens + np.uint64(order)) >> _TIER_BITS
        )
        sizes = sets.sizes
        prefix_lengths = np.minimum(sizes, sizes + 1 + sizes * self.percent // -100)
        for (start, end), length in zip(
            pairwise(sets.bounds.tolist()), prefix_lengths.tolist()
        ):
            ranks[start:end].partition(length - 1)
        return Sets(
            ranks[concat_ranges(sets.bounds[:-1], prefix_lengths)],
            offsets_from_sizes(prefix_lengths),
        )

    @staticmethod
    def is_common(ranks: np.ndarray) -> np.ndarray:
        return ranks >> (64 - _TIER_BITS) > 0

    def similar(
        self, sets: Sets, sides: Sides
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row indices and intersection size of each candidate pair with Jaccard similarity >= `percent`.

        A pair must share a prefix token under every order. Sets with no remaining candidates are pruned after
        each order, so full intersections are computed only for those left at the end.
        """
        left, right, candidates = sides
        sizes = sets.sizes
        for order in range(self.count):
            left, right, candidates = _prune_to_candidates(left, right, candidates)
            if candidates.size:
                candidates &= (
                    intersection_sizes(
                        *(
                            self.prefixes(sets.take(rows), order)
                            for rows in (left, right)
                        )
                    )
                    > 0
                )
        left, right, candidates = _prune_to_candidates(left, right, candidates)
        overlaps = intersection_sizes(sets.take(left), sets.take(right))
        a, b = np.nonzero(
            candidates
            & (
                100 * overlaps
                >= self.percent * (sizes[left, None] + sizes[right] - overlaps)
            )
        )
        return left[a], right[b], overlaps[a, b]


def _prune_to_candidates(
    left: np.ndarray, right: np.ndarray, candidates: np.ndarray
) -> Sides:
    row_mask = candidates.any(axis=1)
    column_mask = candidates.any(axis=0)
    return Sides(
        left[row_mask], right[column_mask], candidates[row_mask][:, column_mask]
    )


def intersection_sizes(left: Sets, right: Sets) -> np.ndarray:
    """Return the pairwise intersection sizes of `left` and `right`, computed as a product of incidence matrices."""
    encoded = pa.array(np.concatenate([left.tokens, right.tokens])).dictionary_encode()
    ids_by_side = np.split(encoded.indices.to_numpy(), [len(left.tokens)])
    is_present = np.zeros((2, len(encoded.dictionary)), bool)
    is_present[0, ids_by_side[0]] = is_present[1, ids_by_side[1]] = True
    is_shared = is_present.all(axis=0)
    id_to_column = np.where(is_shared, is_shared.cumsum() - 1, -1)
    num_columns = is_shared.sum()
    coords = [
        (row_indices_from_offsets(sets.bounds), id_to_column[ids], len(sets.sizes))
        for sets, ids in zip((left, right), ids_by_side)
    ]

    def build_incidence_matrix(
        rows: np.ndarray, columns: np.ndarray, num_rows: int, start: int
    ) -> np.ndarray:
        matrix = np.zeros(
            (num_rows, min(_TOKEN_BATCH_SIZE, num_columns - start)), np.float32
        )
        in_batch = (columns >= start) & (columns < start + _TOKEN_BATCH_SIZE)
        matrix[rows[in_batch], columns[in_batch] - start] = 1
        return matrix

    overlaps = np.zeros((len(left.sizes), len(right.sizes)), np.int64)
    for start in range(0, num_columns, _TOKEN_BATCH_SIZE):
        overlaps += (
            build_incidence_matrix(*coords[0], start)
            @ build_incidence_matrix(*coords[1], start).T
        ).astype(np.int64)
    return overlaps
