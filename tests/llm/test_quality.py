import numpy as np
import pyarrow as pa
import pytest

from playtally.llm import queries
from playtally.llm.network import fit_temperature, fit_network, sigmoid
from playtally.llm.quality import (
    fit_quality_model,
    learn_word_vectors,
    pool_word_vectors,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_key,
    documents,
    random_words,
    table,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


def test_held_out_predictions_are_accurate_and_calibrated(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    scored_df = queries.quality_scores(spark, data_dir).where("held_out")
    pdf = scored_df.join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    ).toPandas()
    assert (pdf.predicted == pdf.quality).groupby(pdf.quality).mean().min() > 0.9
    assert abs(pdf.score.mean() - pdf.quality.mean()) < 0.02


def test_words_with_same_context_get_same_vector_regardless_of_partitioning(spark):
    docs_df = documents(
        spark,
        [
            "my small cat sleeps here",
            "my small dog sleeps here",
            "pay the invoice by june",
        ],
    )
    vectors = learn_word_vectors(docs_df, slots=4096)
    cat, dog, invoice = pool_word_vectors(pa.array(["cat", "dog", "invoice"]), vectors)[
        :, :64
    ]
    assert cat @ dog == pytest.approx(1) and abs(cat @ invoice) < 0.5
    assert np.array_equal(vectors, learn_word_vectors(docs_df.coalesce(1), slots=4096))


def test_network_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(0).normal(size=(2000, 2))
    labels = (features[:, 0] * features[:, 1] > 0).astype(float)
    network = fit_network(features[:1500], labels[:1500], hidden=16)
    assert (
        (network.probabilities(features[1500:]) > 0.5) == labels[1500:]
    ).mean() > 0.9


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = rng.random(len(logits)) < sigmoid(logits)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_score_handles_edge_cases_and_does_not_truncate_long_text(spark):
    good_texts = [
        " ".join(random_words(seed, 30 + 40 * seed, 200)) for seed in range(30)
    ]
    junk_texts = [text.replace(" ", " $$$ ") for text in good_texts]
    labels = [(n, int(n < 30)) for n in range(60)] + [
        (0, 1),
        (1, 0),
        (2, None),
        (None, 1),
        (999, 0),
        (3, 7),
    ]
    train_df = documents(spark, good_texts + junk_texts)
    model = fit_quality_model(
        with_conflicting_columns(train_df.union(train_df)),
        with_conflicting_columns(table(spark, LABELS_SCHEMA, labels)),
        50,
    )

    texts = [good_texts[5], good_texts[5] + " " + junk_texts[5] * 200, *EDGE_CASE_TEXTS]
    scored = index_by_key(
        model.score(
            with_conflicting_columns(documents(spark, texts)),
            keep=["doc_id", "score", "a.b"],
        )
    )
    assert scored[0].score > 0.7 > 0.3 > scored[1].score
    assert scored[2].score == scored[3].score
    assert len(scored) == len(texts) and all(
        0 <= row.score <= 1 and row["a.b"] == "extra" for row in scored.values()
    )


def test_model_without_training_data_returns_neutral_score(spark):
    model = fit_quality_model(documents(spark, []), table(spark, LABELS_SCHEMA, []))
    duplicates_df = table(spark, "doc_id long, text string", [(None, "some text")] * 2)
    assert model.score(duplicates_df).collect() == [(None, 0.5)] * 2
    assert model.score(documents(spark, [])).collect() == []
