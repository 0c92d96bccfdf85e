"""Corpus preprocessing: language filtering, near-deduplication, decontamination, PII replacement, tokenisation.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage reads the full output of the previous one. Every stage except the last preserves its input columns,
regardless of their names. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from playtally.llm.bpe import bpe_encode
from playtally.llm.chunks import get_tokenizer_path
from playtally.llm.corpus import read_table, get_surrogate_key
from playtally.llm.decontamination import decontaminate
from playtally.llm.jaccard import drop_near_duplicates
from playtally.llm.language import fit_language_model
from playtally.llm.queries import WORD_VOCABULARY
from playtally.llm.surrogates import replace_personal_data
from playtally.session import build_session, new_work_folder


def _alias_passthrough_columns(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Alias every column except `required_cols` to avoid name collisions with columns that operators add."""
    return docs.toDF(
        *(
            name if name in required_cols else f"carried_{i}"
            for i, name in enumerate(docs.columns)
        )
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on the labels in `docs` and drop texts in an unknown language or with no letters."""
    aliased_df = _alias_passthrough_columns(docs, "text")
    predictions = fit_language_model(docs).predict(aliased_df, keep=aliased_df.columns)
    return (
        predictions.filter(~col("rejected"))
        .select(*aliased_df.columns)
        .toDF(*docs.columns)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with each group's lowest `doc_id`. Texts with no words are kept."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the `benchmark` table in `sf_dir`. Null texts are kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def use_surrogates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values and recompute `n_chars` for the texts that changed."""
    aliased_df = _alias_passthrough_columns(docs, "doc_id", "text", "n_chars")
    replaced_df = replace_personal_data(aliased_df, get_surrogate_key(spark))
    if "n_chars" in aliased_df.columns:
        n_chars = when(size("surrogates") > 0, length("text")).otherwise(col("n_chars"))
        replaced_df = replaced_df.withColumn("n_chars", n_chars)
    return replaced_df.select(*aliased_df.columns).toDF(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise documents into `doc_id`, `ids` (little-endian 32-bit integers) and `n_tokens`. Null texts have no tokens."""
    encoded_df = bpe_encode(docs, get_tokenizer_path(WORD_VOCABULARY))
    return encoded_df.withColumn("n_tokens", (length("ids") / 4).cast("long"))


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("pii_surrogates", use_surrogates),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, writing each result as Parquet to the shared work directory."""
    work_dir = new_work_folder(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}.parquet")
        docs = read_table(spark, work_dir, name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus).write.parquet(arguments.output)
