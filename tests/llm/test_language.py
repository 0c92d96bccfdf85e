import random
import sys
from collections import Counter
from itertools import product

import numpy as np
import pytest

from playtally.llm import queries
from playtally.llm.kneser_ney import count_ngrams, probabilities, fit_kneser_ney
from playtally.llm.language import fit_language_model
from tests.llm.support import (
    index_by_key,
    documents,
    table,
    with_conflicting_columns,
    with_metadata,
)

DOCS_SCHEMA = "doc_id long, text string, lang string"
# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "nu", "ta"],
    "bb": ["st", "er", "ung", "ch", "ä"],
    "cc": ["жи", "ро", "ва"],
}


def random_sentence(lang, seed, num_words=60):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (n, random_sentence(lang, n), lang) for lang in ("aa", "bb") for n in range(400)
    ]
    return table(
        spark,
        DOCS_SCHEMA,
        rows
        + [(None, None, "aa"), (1, "", "bb"), (2, random_sentence("cc", 0), None)] * 2,
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(with_conflicting_columns(labelled))


def codes(*ngrams):
    return np.array([[ord(char) for char in ngram] for ngram in ngrams], np.uint32)


def test_held_out_documents_are_classified_correctly_and_accepted(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    predictions_df = queries.document_languages(spark, data_dir).where("held_out")
    pdf = predictions_df.join(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id"
    ).toPandas()
    assert (pdf.lang_pred == pdf.lang).mean() > 0.98
    assert pdf.rejected.mean() < 0.02 and pdf.score.between(0, 1).all()


def test_probabilities_match_kneser_ney_formula(spark):
    text = random_sentence("aa", 1, 40)
    padded = f"  {text} "
    counts_by_order = {3: Counter(padded[i : i + 3] for i in range(len(padded) - 2))}
    for order in (2, 1):
        counts_by_order[order] = Counter(
            ngram[1:] for ngram in counts_by_order[order + 1]
        )

    def expected_probability(ngram):
        if not ngram:
            return 1 / (sys.maxunicode + 1)
        counts = counts_by_order[len(ngram)]
        n1, n2 = (
            sum(count == frequency for count in counts.values()) for frequency in (1, 2)
        )
        discount = min(max(n1 / (n1 + 2 * n2), 0.1), 0.9)
        successor_counts = [
            count for other, count in counts.items() if other[:-1] == ngram[:-1]
        ]
        if not successor_counts:
            return expected_probability(ngram[1:])
        return (
            max(counts[ngram] - discount, 0)
            + discount * len(successor_counts) * expected_probability(ngram[1:])
        ) / sum(successor_counts)

    models = fit_kneser_ney(
        count_ngrams(
            table(spark, DOCS_SCHEMA, [(1, text.upper() + "!", "aa")]), ["lang"], 3
        ),
        3,
        10_000,
    )
    ngrams = [*counts_by_order[3], "kaz", "zka", "zza", "zzz"]
    (block,) = models.blocks()
    assert probabilities([block.models["aa"]], codes(*ngrams))[0] == pytest.approx(
        [expected_probability(ngram) for ngram in ngrams]
    )


def held_grams(block):
    return {
        (lang, ngram)
        for lang, levels in block.models.items()
        for level in levels
        for ngram in level.grams
    }


@pytest.mark.parametrize("max_grams", [120, 30])
def test_blocks_respect_size_limit_and_preserve_ngrams_and_probabilities(
    labelled, max_grams
):
    counts_df = count_ngrams(labelled.dropna(), ["lang"], 3).localCheckpoint()
    (full_block,), blocks = fit_kneser_ney(counts_df, 3, 10_000).blocks(), list(
        fit_kneser_ney(counts_df, 3, max_grams).blocks()
    )
    assert len(blocks) > 1 and all(
        0 < len(held_grams(block)) <= max_grams for block in blocks
    )
    assert set().union(*map(held_grams, blocks)) == held_grams(full_block)

    def combine_block_probabilities(ngrams):
        result = {lang: np.ones(len(ngrams)) for lang in full_block.models}
        for block in blocks:
            for lang, probs in zip(block.models, block.probabilities(ngrams)):
                result[lang] *= probs
        return np.array(list(result.values()))

    seen_and_unseen_ngrams = codes(*product(" kalomitnusergchäzж", repeat=3))
    assert np.array_equal(
        combine_block_probabilities(seen_and_unseen_ngrams),
        full_block.probabilities(seen_and_unseen_ngrams),
    )
    all_continuations = np.repeat(codes("ka "), sys.maxunicode + 1, axis=0)
    all_continuations[:, 2] = np.arange(len(all_continuations))
    assert combine_block_probabilities(all_continuations).sum(axis=1) == pytest.approx(
        [1, 1]
    )


def test_predictions_are_independent_of_broadcast_size(spark, labelled, model):
    texts = [
        None,
        "",
        "12 ?!",
        *(random_sentence(lang, 1000 + n) for lang in SYLLABLES for n in range(5)),
    ]
    docs_df = with_metadata(
        with_conflicting_columns(
            table(
                spark, "doc_id long, text string", [*enumerate(texts), (None, "ka")] * 2
            )
        )
    )
    multi_block_model = fit_language_model(labelled, max_grams=250)
    actual, expected = (
        m.predict(docs_df, keep=docs_df.columns).drop("raw").collect()
        for m in (multi_block_model, model)
    )
    assert sorted(map(repr, actual)) == sorted(map(repr, expected))
    assert (multi_block_model.usual, multi_block_model.max_excess) == (
        model.usual,
        model.max_excess,
    )
    assert any(history for _, history in multi_block_model.models.starts)


def test_rejects_only_unknown_languages(spark, model):
    known_texts = [
        random_sentence(lang, 1000 + n, num_words)
        for lang in ("aa", "bb")
        for n in range(20)
        for num_words in (3, 60, 3000)
    ]
    rows = index_by_key(
        model.predict(
            documents(
                spark,
                [*known_texts, random_sentence("cc", 1), "The quick brown fox jumps."],
            )
        )
    )
    assert [rows[n].lang_pred for n in range(120)] == ["aa"] * 60 + ["bb"] * 60
    assert [n for n in sorted(rows) if rows[n].rejected] == [120, 121]
    assert rows[120].lang_pred in ("aa", "bb")


def test_predict_handles_edge_cases_and_does_not_truncate_long_text(spark, model):
    texts = [
        None,
        "",
        "12 ?!",
        "́",
        random_sentence("aa", 1, 500) + " " + random_sentence("bb", 1, 200_000),
    ]
    rows = index_by_key(
        model.predict(
            with_conflicting_columns(documents(spark, texts)),
            keep=["doc_id", "score", "rejected"],
        )
    )
    assert [(rows[n].lang_pred, rows[n].score, rows[n].rejected) for n in range(4)] == [
        ("und", 0.0, True)
    ] * 4
    assert rows[4].lang_pred == "bb"
    assert model.predict(documents(spark, [])).collect() == []


def test_breaks_ties_alphabetically(spark):
    model = fit_language_model(
        table(spark, DOCS_SCHEMA, [(1, "kalo mi", "zz"), (2, "kalo mi", "yy")])
    )
    (row,) = model.predict(documents(spark, ["kalo"])).collect()
    assert (row.lang_pred, row.score, row.rejected) == ("yy", 0.5, False)


def test_model_without_training_data_rejects_only_texts_without_letters(spark):
    rows = index_by_key(
        fit_language_model(table(spark, DOCS_SCHEMA, [])).predict(
            documents(spark, ["kalo", "1"])
        )
    )
    assert [(rows[n].lang_pred, rows[n].rejected) for n in range(2)] == [
        ("und", False),
        ("und", True),
    ]
