"""Character n-gram models with interpolated Kneser-Ney smoothing (Chen and Goodman, 1998), trained in Spark."""

import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    left,
    lit,
    reverse,
    substring,
)

from playtally.llm.arrays import lookup_sorted, mix64, concat_ranges
from playtally.llm.tasks import (
    Columns,
    map_partitions,
    slice_batches,
    stored,
    sanitized_text,
)
from playtally.llm.texts import code_points, normalize_texts, rolling_hashes

MAX_LANGUAGES = 2_000

# (language, history), where the history is the reversed context. Models are range-partitioned into blocks on this key.
BlockBoundary = tuple[str, str]


@dataclass(frozen=True)
class Grams:
    """Dictionary-encoded n-grams of a batch of texts: distinct rows of code points, and an index per position.

    Text `i` covers positions `starts[i]` to `ends[i]` (exclusive), one per letter, mark and word end.
    """

    distinct: np.ndarray
    at_place: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, order: int) -> "Grams":
        codes, offsets, *_ = normalize_texts(texts, "LM", lead=order - 1)
        encoded = pa.array(rolling_hashes(codes, order)).dictionary_encode()
        gram_indices = encoded.indices.to_numpy().astype(np.intp)
        example_positions = np.zeros(len(encoded.dictionary), np.intp)
        example_positions[gram_indices] = np.arange(len(gram_indices))
        return cls(
            codes[example_positions[:, None] + np.arange(order)],
            gram_indices,
            offsets[:-1],
            offsets[1:] - order + 1,
        )


def hash_ngrams(grams: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each row of code points."""
    hashes = np.zeros(len(grams), np.uint64)
    for characters in grams.T:
        hashes = mix64(hashes + characters)
    return hashes


@dataclass(frozen=True)
class Level:
    """One n-gram order: sorted n-gram hashes with discounted probabilities, and context hashes with backoff weights."""

    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    leftovers: np.ndarray

    @classmethod
    def of(cls, grams: np.ndarray, discounted_probs: np.ndarray) -> "Level":
        hashes = hash_ngrams(grams)
        sort_order = np.argsort(hashes)
        contexts, context_indices = np.unique(
            hash_ngrams(grams[sort_order, :-1]), return_inverse=True
        )
        backoff_weights = np.maximum(
            1 - np.bincount(context_indices, discounted_probs[sort_order]),
            np.finfo(float).eps,
        )
        return cls(
            hashes[sort_order], discounted_probs[sort_order], contexts, backoff_weights
        )


def probabilities(models: Sequence[Sequence[Level]], grams: np.ndarray) -> np.ndarray:
    """Return the probability of each n-gram's last character given its context, under each model."""
    probs = np.full((len(models), len(grams)), 1 / (sys.maxunicode + 1))
    for length in range(1, grams.shape[1] + 1):
        suffixes, suffix_indices = np.unique(
            hash_ngrams(grams[:, -length:]), return_inverse=True
        )
        contexts, context_indices = np.unique(
            hash_ngrams(grams[:, -length:-1]), return_inverse=True
        )
        for levels, row in zip(models, probs):
            level = levels[length - 1]
            row *= lookup_sorted(level.contexts, level.leftovers, contexts, 1.0)[
                context_indices
            ]
            row += lookup_sorted(level.grams, level.shares, suffixes, 0.0)[
                suffix_indices
            ]
    return probs


@dataclass(frozen=True)
class ModelBlock:
    """The shard of the models needed to score n-grams from `start` to `end` (exclusive, or unbounded if None)."""

    models: dict[str, list[Level]]
    start: BlockBoundary
    end: BlockBoundary | None

    def probabilities(self, grams: np.ndarray) -> np.ndarray:
        """Return each n-gram's probability under each model, or 1 if the n-gram belongs to another block."""
        probs = probabilities(list(self.models.values()), grams)
        histories = grams[:, -2::-1].copy().view(f"U{grams.shape[1] - 1}").ravel()
        for lang, row in zip(self.models, probs):
            if lang == self.start[0]:
                row[histories < self.start[1]] = 1
            if self.end and lang == self.end[0]:
                row[histories >= self.end[1]] = 1
        return probs


@dataclass(frozen=True)
class StoredModels:
    """The materialized n-grams of all models, the discount per (language, length), and each block's start boundary."""

    grams: DataFrame
    discounts: dict[tuple[str, int], float]
    starts: list[BlockBoundary]

    @property
    def languages(self) -> list[str]:
        return sorted({lang for lang, _ in self.discounts})

    def blocks(self) -> Iterator[ModelBlock]:
        """Collect the blocks to the driver one at a time."""
        return (
            self._block(start, end) for start, end in pairwise([*self.starts, None])
        )

    def _block(self, start: BlockBoundary, end: BlockBoundary | None) -> ModelBlock:
        # Each lower-order context the block needs is either in its range or has a history that is a prefix of its start.
        is_start_prefix = (col("lang") == start[0]) & lit(start[1]).startswith(
            col("history")
        )
        block_grams = self.grams.filter(
            is_start_prefix
            | (
                _is_at_or_after(start) & ~_is_at_or_after(end)
                if end
                else _is_at_or_after(start)
            )
        )
        table = block_grams.select("lang", "length", "gram", "count", "total").toArrow()
        models = defaultdict(list)
        for (lang, length), discount in sorted(self.discounts.items()):
            if lang >= start[0] and (not end or (lang, "") < end):
                rows = table.filter(
                    (pc.field("lang") == lang) & (pc.field("length") == length)
                )
                discounted_probs = (rows["count"].to_numpy() - discount) / rows[
                    "total"
                ].to_numpy()
                models[lang].append(
                    Level.of(
                        code_points(rows["gram"].combine_chunks())[0].reshape(
                            -1, length
                        ),
                        discounted_probs,
                    )
                )
        return ModelBlock(dict(models), start, end)


def _is_at_or_after(boundary: BlockBoundary) -> Column:
    return (col("lang") > boundary[0]) | (
        (col("lang") == boundary[0]) & (col("history") >= boundary[1])
    )


def count_ngrams(docs: DataFrame, by: Sequence[str], order: int) -> DataFrame:
    """Return the `count` of each `gram` of `order` characters per `by` group, pre-aggregating before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, size=2 << 20):
            groups = (
                pa.table(batch)
                .group_by(by, use_threads=False)
                .aggregate([("text", "list")])
            )
            for group_index, texts in enumerate(groups["text_list"]):
                grams = Grams.of(texts.values, order)
                counts = np.bincount(
                    grams.at_place[
                        concat_ranges(grams.starts, grams.ends - grams.starts)
                    ]
                )
                observed = np.flatnonzero(counts)
                keys = {
                    name: pa.repeat(groups[name][group_index], len(observed))
                    for name in by
                }
                yield {
                    **keys,
                    "gram": grams.distinct[observed].view(f"U{order}").ravel(),
                    "count": counts[observed],
                }

    schema = docs.select(
        *by, lit("").alias("gram"), lit(0).cast("long").alias("count")
    ).schema
    partial_counts = map_partitions(
        docs.select(*by, sanitized_text()), count_partition, schema
    )
    return partial_counts.groupBy(*by, "gram").agg(F.sum("count").alias("count"))


def fit_kneser_ney(counts: DataFrame, order: int, max_grams: int) -> StoredModels:
    """Fit an unpruned model per `lang` from `counts` (lang, gram, count), in blocks of at most `max_grams` n-grams.

    Lower orders use continuation counts: the number of distinct preceding characters. The n-grams of a context
    and its suffixes stay in one block, so the limit is only guaranteed if it is at least `2 * order` times the
    alphabet size.
    """
    grams = level = counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    for _ in range(order - 1):
        level = level.groupBy("lang", substring("gram", 2, order).alias("gram")).count()
        grams = grams.unionByName(level)
    # Window partitions are bounded by the alphabet size: a context has at most one n-gram per character.
    context_window = Window.partitionBy("lang", left("gram", F.length("gram") - 1))
    history = substring(reverse("gram"), 2, order)
    derived_columns = {
        "length": F.length("gram"),
        "history": history,
        "total": F.sum("count").over(context_window),
    }
    grams = stored(grams.withColumns(derived_columns))

    count_aggs = [
        count("*"),
        *(count_if(col("count") == frequency) for frequency in (1, 2)),
    ]
    level_stats = (
        grams.groupBy("lang", "length")
        .agg(*count_aggs)
        .take((MAX_LANGUAGES + 1) * order)
    )
    if len({row.lang for row in level_stats}) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} different languages")
    discounts = {
        (lang, length): np.clip(n1 / (n1 + 2 * n2), 0.1, 0.9) if n1 else 0.5
        for lang, length, _, n1, n2 in level_stats
    }
    fits_one_block = sum(size for _, _, size, _, _ in level_stats) <= max_grams
    return StoredModels(
        grams,
        discounts,
        [
            ("", ""),
            *(
                []
                if fits_one_block
                else _find_block_boundaries(grams, order, max_grams)
            ),
        ],
    )


def _find_block_boundaries(
    grams: DataFrame, order: int, max_grams: int
) -> Iterator[BlockBoundary]:
    """Yield the start of each block after the first. Only large languages are subdivided, by longer history prefixes."""
    sizes, max_part_size = {}, max_grams // 2
    for depth in range(order):
        grams = grams.withColumn("part", substring("history", 1, depth))
        prefix_counts = stored(grams.groupBy("lang", "part").count())
        # Once a prefix is subdivided, its size is overwritten with the number of n-grams with exactly that history.
        sizes |= {
            (lang, prefix): size for lang, prefix, size in prefix_counts.collect()
        }
        if max(sizes.values()) <= max_part_size:
            break
        grams = grams.join(
            broadcast(prefix_counts.filter(col("count") > max_part_size)),
            ["lang", "part"],
            "left_semi",
        )

    block_size = 0
    for (lang, prefix), size in sorted(sizes.items()):
        if block_size and block_size + size > max_grams:
            yield lang, prefix
            block_size = sum(
                sizes.get((lang, prefix[:depth]), 0) for depth in range(len(prefix))
            )
        block_size += size
