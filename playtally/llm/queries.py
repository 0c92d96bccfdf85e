"""Entry points that run each corpus operator over a full table, called as `query(spark, data_dir)`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_sort,
    col,
    crc32,
    length,
    sha2,
    size,
)

from playtally.llm.bpe import bpe_encode_and_decode
from playtally.llm.chunks import narrowest_id_type, tokenize, get_tokenizer_path
from playtally.llm.corpus import read_table, get_surrogate_key
from playtally.llm.decontamination import find_leaks
from playtally.llm.embeddings import find_near_duplicate_vectors
from playtally.llm.jaccard import JaccardJoin
from playtally.llm.language import fit_language_model
from playtally.llm.quality import fit_quality_model
from playtally.llm.surrogates import replace_personal_data
from playtally.llm.token_files import read_token_files, write_token_files
from playtally.session import new_work_folder

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"


def _in_fold(fold: int, num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds == fold


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Return each document's probability of being high quality, and whether it is at least `threshold`.

    A quarter of the documents are marked `held_out`; their labels are excluded from training for use in evaluation.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= threshold).cast("int")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and rejection flag. The `held_out` third is excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(1, 3)
    predictions = fit_language_model(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (document, benchmark item) pairs that share a passage, with the size and location of the overlap."""
    return find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and its connected component at Jaccard similarity >= 0.75."""
    return JaccardJoin(read_table(spark, data_dir, "documents")).groups()


NEAR_DUPLICATE_DOCUMENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM worded WHERE len(words) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 75 * (x.n + y.n - shared.n)),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, n AS n_shingles, min(other) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.9, its duplicate group, and whether to keep it."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    tokenizer_path = get_tokenizer_path(WORD_VOCABULARY, tokenizer_dir)
    decoded = bpe_encode_and_decode(
        read_table(spark, data_dir, "documents"), tokenizer_path
    )
    return decoded.select(
        "doc_id",
        (length("ids") / 4).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    tokenizer_dir: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write all documents to token files, then read back each document's start offset, token count and checksum."""
    path = path or new_work_folder(spark)
    tokenizer_path = get_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    id_type = narrowest_id_type(tokenizer_path)
    write_token_files(
        docs,
        path,
        lambda df: tokenize(df, tokenizer_path, id_type=id_type),
        end_id,
        id_type=id_type,
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def personal_data_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, plus the surrogate count and entity kinds."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pseudonymized = replace_personal_data(docs, get_surrogate_key(spark))
    kinds = array_join(array_sort(array_distinct("surrogates.kind")), ",")
    return pseudonymized.select(
        "doc_id", "text", size("surrogates").alias("n_surrogates"), kinds.alias("kinds")
    )
