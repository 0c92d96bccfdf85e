"""Language identification by selecting the character n-gram model with the lowest cross-entropy."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    create_map,
    flatten,
    lit,
    pmod,
    sha2,
    sqrt,
    unhex,
    xxhash64,
)

from playtally.llm.arrays import to_list_array, range_sums
from playtally.llm.kneser_ney import (
    ModelBlock,
    Grams,
    StoredModels,
    count_ngrams,
    fit_kneser_ney,
)
from playtally.llm.tasks import (
    Columns,
    column,
    comparable_columns,
    map_partitions,
    map_rows,
    share,
    stored,
    sanitized_text,
)
from playtally.operators.skew import join_lookup_table

UNDETERMINED = "und"

# Costs (negative log probabilities) are summed in fixed point, so a text's result does not depend on its batch.
_UNITS_PER_BIT = 1 << 16
# Beyond roughly this many characters, variation within a language comes more from topic than from sampling noise.
_TOPIC_LENGTH = 1000
_CALIBRATION_INTERVAL = 8
_MIN_CALIBRATION_SAMPLES = 30
_SCORES_SCHEMA = "lang_pred string, score double, cross_entropy double, n_symbols long"
_COSTS_SCHEMA = "n_symbols long, costs array<struct<language: long, total: long>>"


@dataclass(frozen=True)
class LanguageModel:
    """Character n-gram models with a baseline cross-entropy per language and a rejection threshold on the excess.

    Models that fit in one block are broadcast. Larger models require one pass over the texts per block.
    """

    models: Broadcast | StoredModels
    order: int
    usual: dict[str, float] = field(default_factory=dict)
    max_excess: float = math.inf

    def predict(self, docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Predict the language of each row from its full `text`, preserving duplicate rows and the `keep` columns.

        `lang_pred` is the language with the lowest `cross_entropy`, in bits per symbol over the `n_symbols`
        letters and word ends; ties are broken alphabetically. `score` is its probability among the
        trained languages. `rejected` is true if the text fits even that language too poorly.

        A text that is null or has no letters is `und`, scores 0 and is rejected. If no language was
        trained, all other texts are also `und`, but are not rejected. These five output columns replace
        any `keep` columns with the same names.
        """
        if isinstance(self.models, Broadcast):
            scored = map_rows(
                docs,
                sanitized_text(),
                lambda texts: _score_texts(texts, self.models.value, self.order),
                _SCORES_SCHEMA,
                keep,
            )
        else:
            scored = _score_in_blocks(docs, self.models, self.order, keep)
        exceeds_threshold = coalesce(
            _excess_cross_entropy(self.usual) > self.max_excess, lit(False)
        )
        return scored.withColumn(
            "rejected", (col("n_symbols") == 0) | exceeds_threshold
        )


def _score_texts(texts: pa.Array, block: ModelBlock, order: int) -> Columns:
    return _predict_from_costs(
        *_compute_costs(texts, block, order), list(block.models), order
    )


def _score_in_blocks(
    docs: DataFrame, models: StoredModels, order: int, keep: Sequence[str]
) -> DataFrame:
    """Sum each distinct text's costs across all blocks and join the predictions back to the `keep` columns."""
    join_key = unhex(sha2(sanitized_text(), 256)).alias("key")
    languages = models.languages
    texts = docs.select(join_key, sanitized_text())
    costs = reduce(
        DataFrame.unionByName,
        (
            _materialize_block_costs(texts, block, languages, order)
            for block in models.blocks()
        ),
    )
    costs = costs.groupBy("key", "n_symbols").agg(
        flatten(collect_list("costs")).alias("costs")
    )

    def predict_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            lang_indices, block_totals = (
                values.to_numpy() for values in batch["costs"].flatten().flatten()
            )
            totals = np.zeros((len(languages), batch.num_rows), np.int64)
            np.add.at(
                totals,
                (lang_indices, pc.list_parent_indices(batch["costs"]).to_numpy()),
                block_totals,
            )
            yield {
                "key": batch["key"],
                **_predict_from_costs(
                    list(totals), batch["n_symbols"].to_numpy(), languages, order
                ),
            }

    scores = stored(
        map_partitions(costs, predict_partition, f"key binary, {_SCORES_SCHEMA}")
    )
    score_columns = scores.columns[1:]
    passthrough_columns = [name for name in keep if name.lower() not in score_columns]
    aliases = [f"kept_{i}" for i in range(len(passthrough_columns))]
    rows = docs.select(*map(column, passthrough_columns), join_key).toDF(
        *aliases, "key"
    )
    rows = rows.withColumn("spread", xxhash64(*comparable_columns(rows)))
    return (
        join_lookup_table(rows, scores, ["key"], "spread")
        .select(*aliases, *score_columns)
        .toDF(*passthrough_columns, *score_columns)
    )


def _materialize_block_costs(
    texts: DataFrame, block: ModelBlock, languages: list[str], order: int
) -> DataFrame:
    """Materialize each distinct text's costs for one block, then destroy the block's broadcast."""
    broadcast_block = share(texts.sparkSession, block)
    lang_indices = [languages.index(lang) for lang in block.models]

    def compute_batch_costs(batch: pa.Array) -> Columns:
        totals, lengths = _compute_costs(batch, broadcast_block.value, order)
        fields = [np.tile(lang_indices, len(batch)), np.transpose(totals).ravel()]
        costs = pa.StructArray.from_arrays(fields, ["language", "total"])
        return {
            "n_symbols": lengths,
            "costs": to_list_array(
                costs, np.arange(len(batch) + 1) * len(lang_indices)
            ),
        }

    result = stored(
        map_rows(
            texts, col("text"), compute_batch_costs, _COSTS_SCHEMA, ["key"]
        ).distinct()
    )
    broadcast_block.destroy()
    return result


def _compute_costs(
    texts: pa.Array, block: ModelBlock, order: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each text's total n-gram cost per language in the block, and each text's symbol count."""
    grams = Grams.of(texts, order)
    lengths = (grams.ends - grams.starts) * pc.match_substring_regex(
        texts, r"\pL"
    ).to_numpy(zero_copy_only=False)
    costs = np.rint(
        -np.log2(block.probabilities(grams.distinct)) * _UNITS_PER_BIT
    ).astype(np.int64)
    return [
        range_sums(cost.take(grams.at_place), grams.starts, grams.ends)
        for cost in costs
    ], lengths


def _predict_from_costs(
    totals: list[np.ndarray], lengths: np.ndarray, languages: list[str], order: int
) -> Columns:
    is_undetermined = (lengths == 0) | (not languages)
    entropies = np.array(totals or [lengths]) / _UNITS_PER_BIT / np.maximum(lengths, 1)
    # Adjacent n-grams overlap, so only one in `order` counts as independent evidence.
    odds = np.exp2(
        (entropies.min(axis=0) - entropies) * _effective_length(lengths) / order
    )
    predicted_indices = np.where(
        is_undetermined, len(languages), entropies.argmin(axis=0)
    )
    return {
        "lang_pred": pa.array([*languages, UNDETERMINED]).take(predicted_indices),
        "score": np.where(is_undetermined, 0.0, 1 / odds.sum(axis=0)),
        "cross_entropy": pa.array(entropies.min(axis=0), mask=is_undetermined),
        "n_symbols": lengths,
    }


def _effective_length(length: np.ndarray | Column) -> np.ndarray | Column:
    return length * _TOPIC_LENGTH / (length + _TOPIC_LENGTH)


def _excess_cross_entropy(baselines: dict[str, float]) -> Column:
    """Return the cross-entropy above the predicted language's baseline, scaled to be comparable across text lengths."""
    baseline_map = create_map(
        *(lit(item) for entry in baselines.items() for item in entry)
    ).cast("map<string,double>")
    return (col("cross_entropy") - baseline_map[col("lang_pred")]) * sqrt(
        _effective_length(col("n_symbols"))
    )


def fit_language_model(
    docs: DataFrame,
    order: int = 4,
    false_rejections: float = 0.001,
    max_grams: int = 2_000_000,
) -> LanguageModel:
    """Fit a character n-gram model of the given `order` for each `lang`, using all labelled texts.

    The rejection threshold is calibrated to a false rejection rate of about `false_rejections`. One text
    in eight is held out, along with its duplicates, and scored by models trained on the rest; the final
    models are then trained on all texts. With fewer than 30 scored holdout texts, no text with a letter is rejected.
    `max_grams` limits the size of each broadcast and does not affect results; see `kneser_ney.fit_kneser_ney`.
    """
    if order < 2 or not 0 < false_rejections < 1:
        raise ValueError(
            "order must be at least 2, and false_rejections between 0 and 1"
        )
    labelled = docs.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), "text"
    )
    labelled = labelled.withColumn(
        "held_back", pmod(xxhash64("text"), _CALIBRATION_INTERVAL) == 0
    )
    counts = stored(count_ngrams(labelled, ["lang", "held_back"], order))
    calibration_model = LanguageModel(
        _build_models(counts.filter(~col("held_back")), order, max_grams), order
    )
    holdout_scores = stored(
        calibration_model.predict(labelled.filter("held_back"), keep=()).dropna()
    )
    final_models = _build_models(counts, order, max_grams)
    return LanguageModel(
        final_models, order, *_calibrate(holdout_scores, false_rejections)
    )


def _build_models(
    counts: DataFrame, order: int, max_grams: int
) -> Broadcast | StoredModels:
    models = fit_kneser_ney(counts, order, max_grams)
    return (
        share(counts.sparkSession, next(models.blocks()))
        if len(models.starts) == 1
        else models
    )


def _calibrate(
    holdout_scores: DataFrame, false_rejection_rate: float
) -> tuple[dict[str, float], float]:
    """Return the mean cross-entropy per language and the excess threshold for the target `false_rejection_rate`."""
    mean = avg(col("cross_entropy").cast("decimal(12,6)")).cast("double")
    baselines = dict(sorted(holdout_scores.groupBy("lang_pred").agg(mean).collect()))
    # Safe to collect: per-symbol cost and effective length are both bounded, so the histogram has few bins.
    histogram = sorted(
        holdout_scores.groupBy(ceil(_excess_cross_entropy(baselines) * 4) / 4)
        .count()
        .collect()
    )
    excesses, counts = np.array(histogram, float).reshape(-1, 2).T
    if counts.sum() < _MIN_CALIBRATION_SAMPLES:
        return baselines, math.inf
    empirical_quantile = excesses[
        np.searchsorted(counts.cumsum(), (1 - false_rejection_rate) * counts.sum())
    ]
    # A small sample cannot estimate such an extreme quantile, so also fit an exponential tail to the positive excesses.
    is_positive = excesses > 0
    fitted_quantile = (
        excesses[is_positive]
        @ counts[is_positive]
        / max(counts[is_positive].sum(), 1)
        * -math.log(false_rejection_rate)
    )
    return baselines, float(max(empirical_quantile, fitted_quantile))
