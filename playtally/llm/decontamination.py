"""Fuzzy matching of benchmark passages against a corpus, for decontamination.

A passage of m characters that matches with at most k edits shares at least m - q + 1 - k * q of its
q-grams with the match, all on k + 1 adjacent diagonals (the q-gram lemma). Shared q-grams are
therefore counted in overlapping diagonal bands, as in Rasmussen, Stoye and Myers, "Efficient q-Gram
Filters for Finding All Epsilon-Matches over a Given Length" (2006). The count uses a sliding window over each
item, and only passages that reach the threshold in a band are aligned there. The filter has no false negatives.

Texts are normalized before comparison: they are lowercased, and each run of characters other than letters,
marks and digits is collapsed to one space.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    explode,
    greatest,
    lit,
    md5,
    pmod,
    sequence,
    struct,
    substring,
    transform,
    xxhash64,
    zeroifnull,
)

from playtally.llm.arrays import (
    offsets_from_sizes,
    row_indices_from_offsets,
    concat_ranges,
    find_run_starts,
)
from playtally.llm.tasks import (
    Columns,
    map_partitions,
    map_rows,
    share,
    slice_batches,
    stored,
    sanitized_text,
)
from playtally.llm.texts import code_points, normalize_texts, rolling_hashes
from playtally.operators.skew import MAX_BROADCAST_KEYS, split_join

_KEPT_CATEGORIES = "LMN"
_SLOT_BITS = 23
_HITS_AT_ONCE = 500_000
_BANDS_AT_ONCE = 4096
_PASSAGES_PER_SEGMENT = 1024
_MATCHES_SCHEMA = "doc_id long, segment_id string, first long, last long, start long, end long, edits long"


@dataclass(frozen=True)
class MatchRule:
    """Leak criteria: a passage of an item must match with an edit distance of at most `edit_percent` of its length.

    A passage is any `window` consecutive characters of an item, so partially quoted items are also
    detected. A shorter item is a single passage. Items under `shortest` characters are ignored,
    because they could match by chance.
    """

    window: int = 80
    edit_percent: int = 5
    shortest: int = 24

    def __post_init__(self):
        if not (1 <= self.shortest <= self.window and 0 <= self.edit_percent < 50):
            raise ValueError(
                "shortest must be from 1 to window, and edit_percent from 0 to 49"
            )

    def budget(self, length: int | np.ndarray) -> int | np.ndarray:
        return length * self.edit_percent // 100

    @property
    def q(self) -> int:
        """The largest q-gram size, up to 12, for which every match is guaranteed to share a q-gram."""
        return min(
            12,
            *(
                length // (self.budget(length) + 1)
                for length in range(self.shortest, self.window + 1)
            ),
        )

    def segments(self, texts: pa.Array) -> list[list[str]]:
        """Split each text into overlapping segments of bounded length that contain each distinct passage once."""
        normalized = normalize_texts(texts, _KEPT_CATEGORIES)
        items = (
            str(normalized.codes[start:end], "utf-32-le").strip()
            for start, end in pairwise(normalized.bounds)
        )
        return [self._cut(item) if len(item) >= self.shortest else [] for item in items]

    def _cut(self, item: str) -> list[str]:
        reversed_offsets = range(max(len(item) - self.window, 0), -1, -1)
        offsets = np.sort(
            [
                *{
                    item[offset : offset + self.window]: offset
                    for offset in reversed_offsets
                }.values()
            ]
        )
        run_starts = find_run_starts(
            offsets - np.arange(len(offsets)), offsets // _PASSAGES_PER_SEGMENT
        )
        return [
            item[run[0] : run[-1] + self.window]
            for run in np.split(offsets, run_starts[1:])
        ]


class PassageIndex:
    """A q-gram index over a block of segments, sorted by hash. Passages are numbered by segment, then by offset."""

    def __init__(self, segments: pa.Array, rule: MatchRule):
        self.q = rule.q
        self.codes, self.bounds = code_points(segments)
        sizes = np.diff(self.bounds)
        # All passages of a segment have the same length, edit budget and minimum number of shared q-grams.
        self.lengths = np.minimum(sizes, rule.window)
        self.passage_bounds = offsets_from_sizes(sizes - self.lengths + 1)
        self.budgets = rule.budget(self.lengths)
        self.needed = self.lengths - self.q + 1 - self.budgets * self.q
        # Bands start every `step` diagonals and are two steps wide, so any k + 1 adjacent diagonals fit in one band.
        self.step = rule.budget(rule.window) + 1
        self.reach = rule.window + 2 * self.step

        counts = sizes - self.q + 1
        hashes = rolling_hashes(self.codes, self.q)[
            concat_ranges(self.bounds[:-1], counts)
        ]
        order = np.argsort(hashes)
        self.segment_of = row_indices_from_offsets(offsets_from_sizes(counts))[order]
        self.offset_of = concat_ranges(0, counts)[order]
        self.gram_bounds = np.append(find_run_starts(hashes[order]), len(hashes))
        self.grams = hashes[order][self.gram_bounds[:-1]]
        # Prefilter on the hash prefix, which rejects most q-grams of a text without a binary search.
        self.occupied = np.zeros(1 << _SLOT_BITS, bool)
        self.occupied[hashes >> (64 - _SLOT_BITS)] = True

    def search(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Return the best match of each passage in each text, as arrays of row, passage, start, end and edits."""
        normalized = normalize_texts(texts, _KEPT_CATEGORIES)
        best = np.zeros((5, 0), np.int64)
        pending = []
        n_pending = 0
        for hits in self._banded_hits(normalized.codes, normalized.bounds):
            for candidates in self._promising_passages(*hits):
                pending.append(
                    self._align(normalized.codes, normalized.bounds, *candidates)
                )
                n_pending += pending[-1].shape[1]
                if n_pending >= best.shape[1]:
                    best = _select_best_matches([best, *pending])
                    pending = []
                    n_pending = 0
        rows, passages, edits, ends, starts = _select_best_matches([best, *pending])
        # Trim the spaces added by normalization, so each span starts and ends on a character of the original text.
        starts = starts + (normalized.codes[starts] == ord(" "))
        ends = ends - (normalized.codes[ends - 1] == ord(" "))
        return (
            rows,
            passages,
            normalized.offsets(starts, rows),
            normalized.offsets(ends - 1, rows) + 1,
            edits,
        )

    def locate(self, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each passage's segment and its offset within that segment."""
        segments = np.searchsorted(self.passage_bounds, passages, "right") - 1
        return segments, passages - self.passage_bounds[segments]

    def _banded_hits(
        self, codes: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield q-gram hits sorted by band and offset, as arrays of band, offset, row, segment and first diagonal.

        Repetitive text produces many hits per q-gram, so hits are yielded in batches of bounded size.
        Batches overlap enough for every band to be complete in at least one of them.
        """
        hashes = rolling_hashes(codes, self.q)
        positions = np.flatnonzero(
            self.occupied.take((hashes >> (64 - _SLOT_BITS)).view(np.int64))
        )
        grams = np.minimum(
            np.searchsorted(self.grams, hashes[positions]), len(self.grams) - 1
        )
        is_hit = self.grams[grams] == hashes[positions]
        positions = positions[is_hit]
        hit_starts = self.gram_bounds[grams[is_hit]]
        sizes = self.gram_bounds[grams[is_hit] + 1] - hit_starts
        row_indices = np.searchsorted(bounds, positions, "right") - 1
        for begin, end in pairwise(
            [
                *find_run_starts(offsets_from_sizes(sizes)[:-1] // _HITS_AT_ONCE),
                len(positions),
            ]
        ):
            batch = slice(
                begin, np.searchsorted(positions, positions[end - 1] + self.reach)
            )
            hits = concat_ranges(hit_starts[batch], sizes[batch])
            rows = np.repeat(row_indices[batch], sizes[batch])
            diagonals = (
                np.repeat(positions[batch], sizes[batch])
                - bounds[rows]
                - self.offset_of[hits]
            )
            steps = diagonals // self.step
            min_step = steps.min() - 1
            span = np.ptp(steps) + 2
            keys = (
                (rows * len(self.lengths) + self.segment_of[hits]) * span
                + steps
                - min_step
            )
            keys, bands = np.unique_inverse(np.concatenate([keys - 1, keys]))
            sorted_hits = np.sort(
                bands * len(self.codes) + np.tile(self.offset_of[hits], 2)
            )
            bands, offsets = np.divmod(sorted_hits, len(self.codes))
            (rows, segments), steps = (
                np.divmod(keys // span, len(self.lengths)),
                keys % span + min_step,
            )
            yield bands, offsets, rows[bands], segments[bands], (
                bounds[rows] + steps * self.step
            )[bands]

    def _promising_passages(
        self,
        bands: np.ndarray,
        offsets: np.ndarray,
        rows: np.ndarray,
        segments: np.ndarray,
        origins: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the row, segment, offset and first diagonal of each passage that meets the q-gram threshold in a band.

        These candidates, at offsets in [`lows`, `highs`), each cover a run of the required number of consecutive hits.
        """
        last_hits = np.arange(len(bands)) + self.needed[segments] - 1
        lows = np.maximum(
            offsets.take(last_hits, mode="clip") + self.q - self.lengths[segments], 0
        )
        highs = np.minimum(offsets + 1, np.diff(self.passage_bounds)[segments])
        runs = np.flatnonzero(
            (last_hits < len(bands))
            & (bands.take(last_hits, mode="clip") == bands)
            & (lows < highs)
        )
        bands = bands[runs]
        lows = lows[runs]
        highs = highs[runs]
        # Deduplicate: a passage that covers several runs in a band is emitted only for the first run.
        lows[1:] = np.maximum(lows[1:], highs[:-1] * (bands[1:] == bands[:-1]))
        sizes = highs - lows
        for begin, end in pairwise(
            [
                *find_run_starts(offsets_from_sizes(sizes)[:-1] // _BANDS_AT_ONCE),
                len(runs),
            ]
        ):
            hits = np.repeat(runs[begin:end], sizes[begin:end])
            starts = concat_ranges(lows[begin:end], sizes[begin:end])
            if len(hits):
                yield rows[hits], segments[hits], starts, origins[hits] + starts

    def _align(
        self,
        codes: np.ndarray,
        bounds: np.ndarray,
        rows: np.ndarray,
        segments: np.ndarray,
        offsets: np.ndarray,
        origins: np.ndarray,
    ) -> np.ndarray:
        """Align each full passage within its band; return row, passage, edits, end and start for those within budget.

        Each DP cell stores edits * band width + the alignment's starting diagonal, counted from the last diagonal.
        Ties therefore favour the latest start, so a passage that extends beyond a quote excludes the preceding text.
        """
        width = 2 * self.step
        lengths = self.lengths[segments]
        positions = origins + np.arange(lengths.max() + width)[:, None]
        in_bounds = (positions >= bounds[rows]) & (positions < bounds[rows + 1])
        text = np.where(in_bounds, codes.take(positions, mode="clip"), 0)
        diagonals = np.arange(width)[:, None]
        cells = np.repeat(diagonals[::-1], len(rows), axis=1)
        passage_starts = self.bounds[segments] + offsets
        for i in range(lengths.max()):
            passage_chars = self.codes.take(passage_starts + i, mode="clip")
            next_cells = cells + width * (text[i : i + width] != passage_chars)
            np.minimum(next_cells[:-1], cells[1:] + width, out=next_cells[:-1])
            next_cells = (
                np.minimum.accumulate(next_cells - width * diagonals)
                + width * diagonals
            )
            cells = np.where(i < lengths, next_cells, cells)
        end_diagonals = (cells // width).argmin(axis=0)
        edits, start_shifts = np.divmod(
            cells[end_diagonals, np.arange(len(rows))], width
        )
        ends, starts = np.clip(
            [origins + lengths + end_diagonals, origins + width - 1 - start_shifts],
            bounds[rows],
            bounds[rows + 1],
        )
        passages = self.passage_bounds[segments] + offsets
        return np.stack([rows, passages, edits, ends, starts])[
            :, edits <= self.budgets[segments]
        ]


def _select_best_matches(found: list[np.ndarray]) -> np.ndarray:
    """Keep one match per row and passage, ranked by fewest edits, then earliest end, then latest start."""
    rows, passages, edits, ends, starts = matches = np.hstack(found)
    matches = matches[:, np.lexsort([-starts, ends, edits, passages, rows])]
    return matches[:, find_run_starts(matches[0], matches[1])]


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_passages: int = 20_000,
) -> DataFrame:
    """Return one row per document in `docs` (doc_id, text) and item in `benchmark` (item_id, text) that it leaks.

    `passages_found` of the item's `n_passages` distinct passages match, each with at most `max_edits` edits.
    The best matches (the earliest on ties) lie within the zero-based character range [`start`, `end`) of the
    original text. When an item is only partially quoted, passages that extend beyond the quote also match
    as far as their edit budget allows, so even a verbatim excerpt reports edits.

    Texts are searched whole in their input partitions, without a shuffle. The benchmark is broadcast in blocks
    of about `block_passages * rule.window` characters, with one pass over the corpus per block. Null and empty
    texts match nothing, rows with the same id (including null) count as one, and other columns are ignored.
    """
    segments = _build_segments(benchmark, rule)
    last_offset = greatest(F.length("segment") - rule.window, lit(0))
    passages = segments.select(
        col("item_id").alias("counted_id"), _explode_passages(lit(0), last_offset, rule)
    )
    passage_counts = passages.groupBy("counted_id").agg(
        count_distinct("passage_id").alias("n_passages")
    )
    items = stored(
        segments.join(
            passage_counts, col("item_id").eqNullSafe(col("counted_id"))
        ).drop("counted_id")
    )

    item_matches = split_join(
        _find_matches(docs, segments, rule, block_passages),
        items,
        ["segment_id"],
        "doc_id",
    )
    matched_passages = item_matches.select(
        "*", _explode_passages(col("first"), col("last"), rule)
    )
    return matched_passages.groupBy("doc_id", "item_id").agg(
        count_distinct("passage_id").alias("passages_found"),
        F.max("n_passages").cast("long").alias("n_passages"),
        F.max("edits").alias("max_edits"),
        F.min("start").alias("start"),
        F.max("end").alias("end"),
    )


def _build_segments(benchmark: DataFrame, rule: MatchRule) -> DataFrame:
    segmented_items = map_rows(
        benchmark,
        sanitized_text(),
        lambda texts: {"segments": rule.segments(texts)},
        "segments array<string>",
        ["item_id"],
    )
    segments = segmented_items.select("item_id", explode("segments").alias("segment"))
    return stored(segments.distinct().withColumn("segment_id", md5("segment")))


def _explode_passages(first: Column, last: Column, rule: MatchRule) -> Column:
    """Explode `segment` into one `passage_id` per offset from `first` to `last`, inclusive."""
    ids = transform(
        sequence(first, last),
        lambda offset: xxhash64(substring("segment", offset + 1, rule.window)),
    )
    return explode(ids).alias("passage_id")


def _find_matches(
    docs: DataFrame, segments: DataFrame, rule: MatchRule, block_passages: int
) -> DataFrame:
    """Return one row per run of a segment's passages, from offset `first` to `last`, that all match in one text."""
    distinct_segments = segments.select("segment_id", "segment").distinct()
    (total_chars,) = distinct_segments.agg(
        zeroifnull(F.sum(F.length("segment")))
    ).first()
    n_blocks = math.ceil(total_chars / (block_passages * rule.window))
    texts = docs.select(col("doc_id").cast("long"), sanitized_text())
    block_matches = [
        _search_block(
            texts,
            distinct_segments.filter(pmod(xxhash64("segment"), n_blocks) == i),
            rule,
        )
        for i in range(n_blocks)
    ]
    return reduce(
        DataFrame.unionByName,
        block_matches or [docs.sparkSession.createDataFrame([], _MATCHES_SCHEMA)],
    )


def _search_block(texts: DataFrame, block: DataFrame, rule: MatchRule) -> DataFrame:
    """Materialize the matches for one block of segments, then unpersist its broadcast index."""
    segment_ids, segments = (column.combine_chunks() for column in block.toArrow())
    broadcast_index = share(
        texts.sparkSession, (segment_ids, PassageIndex(segments, rule))
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches):
            segment_ids, index = broadcast_index.value
            rows, passages, starts, ends, edits = index.search(batch["text"])
            segment_indices, offsets = index.locate(passages)
            run_starts = find_run_starts(
                rows, segment_indices, offsets - np.arange(len(offsets))
            )
            yield {
                "doc_id": batch["doc_id"].take(rows[run_starts]),
                "segment_id": segment_ids.take(segment_indices[run_starts]),
                "first": offsets[run_starts],
                "last": np.maximum.reduceat(offsets, run_starts),
                "start": np.minimum.reduceat(starts, run_starts),
                "end": np.maximum.reduceat(ends, run_starts),
                "edits": np.maximum.reduceat(edits, run_starts),
            }

    matches = stored(map_partitions(texts, search_partition, _MATCHES_SCHEMA))
    broadcast_index.unpersist()
    return matches


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Return the rows of `docs` whose text leaks no item of `benchmark`, preserving all columns.

    Each row is checked on its own text, even if its id is duplicated. The anti join broadcasts the keys
    of contaminated rows if there are few enough, and otherwise uses a shuffle hash join.
    """
    key = xxhash64("doc_id", "text")
    leaks = find_leaks(docs.select(key.alias("doc_id"), "text"), benchmark, rule)
    leak_keys = stored(leaks.select(col("doc_id").alias("key")).distinct())
    leak_keys = (
        broadcast(leak_keys)
        if leak_keys.count() <= MAX_BROADCAST_KEYS
        else leak_keys.hint("shuffle_hash")
    )
    return (
        docs.select(key.alias("key"), struct("*").alias("doc"))
        .join(leak_keys, "key", "left_anti")
        .select("doc.*")
    )
