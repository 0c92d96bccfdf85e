import numpy as np
import pytest
from pyspark.sql.functions import struct, to_json

import corpus_pipeline
from playtally.llm.chunks import load_tokenizer, get_tokenizer_path
from playtally.llm.queries import WORD_VOCABULARY
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_key,
    table,
    with_conflicting_columns,
    with_metadata,
)

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_pipeline_applies_every_stage_and_retains_clean_documents(
    spark, data_root, tmp_path
):
    source_df = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    benchmark_df = spark.read.parquet(f"{data_root}/sf0.01/benchmark.parquet")
    english_text = " ".join(
        row.text for row in source_df.filter("lang = 'en'").orderBy("doc_id").take(100)
    )
    words = [word for word in english_text.split() if word.isalpha() and word.islower()]
    rng = np.random.default_rng(0)
    clean_text, leak_prefix, pii_prefix = (
        " ".join(rng.choice(words, 2000)) for _ in range(3)
    )
    # The email address is synthetic.
    injected_docs = {
        5000: clean_text,
        5001: clean_text,
        5002: clean_text + " the end",
        5003: f"{leak_prefix} {benchmark_df.first().text}",
        5004: f"{pii_prefix} zzqqzz@mail.example.com",
        5005: "Это предложение написано на языке, которого модель не знает. " * 5,
    }
    injected_df = table(
        spark,
        DOCS_SCHEMA,
        [
            (doc_id, text, None, None, len(text))
            for doc_id, text in injected_docs.items()
        ],
    )
    source_df.union(injected_df).write.parquet(f"{tmp_path}/documents.parquet")
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")

    rows = index_by_key(corpus_pipeline.run(spark, str(tmp_path)))
    assert (
        injected_docs.keys() & rows.keys() == {5000, 5004}
        and len(rows) > 0.8 * source_df.count()
    )
    tokenizer = load_tokenizer(get_tokenizer_path(WORD_VOCABULARY))
    clean_ids, anonymized_ids = (
        np.frombuffer(rows[doc_id].ids, "<u4").tolist() for doc_id in (5000, 5004)
    )
    assert clean_ids == tokenizer.encode(clean_text).ids and rows[5000].n_tokens == len(
        clean_ids
    )
    prefix_ids = tokenizer.encode(pii_prefix).ids
    assert (
        anonymized_ids[: len(prefix_ids)] == prefix_ids
        and anonymized_ids != tokenizer.encode(injected_docs[5004]).ids
    )


@pytest.mark.parametrize(
    "name, rows_out",
    [
        ("language_id", 9),
        ("jaccard_join", 10),
        ("decontamination", 19),
        ("pii_surrogates", 19),
        ("bpe_encoding", 19),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, data_root, name, rows_out):
    stage = dict(corpus_pipeline.STAGES)[name]
    edge_case_rows = [
        (doc_id, text, None, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs_df = with_conflicting_columns(
        table(
            spark,
            DOCS_SCHEMA,
            [*edge_case_rows, *edge_case_rows, (None, "word " * 300_000, "en", "", 0)],
        )
    )
    result_df = stage(spark, docs_df, f"{data_root}/sf0.001")
    assert result_df.count() == rows_out
    if name != "bpe_encoding":
        assert result_df.dtypes == docs_df.dtypes and set(result_df.collect()) <= set(
            docs_df.collect()
        )
    assert (
        stage(spark, table(spark, DOCS_SCHEMA, []), f"{data_root}/sf0.001").collect()
        == []
    )


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_stage_passes_through_columns_of_any_type(spark, data_root, name):
    docs_df = with_metadata(
        table(spark, DOCS_SCHEMA, [(1, "a plain text", "en", "web", 12)], partitions=1)
    )
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, docs_df, f"{data_root}/sf0.001"
    )
    before, after = (
        df.select(to_json(struct("*"))).collect() for df in (docs_df, result_df)
    )
    assert result_df.dtypes == docs_df.dtypes and after == before
