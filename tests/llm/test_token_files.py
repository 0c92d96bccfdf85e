import zlib
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playtally.llm import queries
from playtally.llm.chunks import load_tokenizer, tokenize, get_tokenizer_path
from playtally.llm.huffman import HuffmanCode, compute_code_lengths
from playtally.llm.token_files import read_token_files, write_token_files
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    table,
    with_conflicting_columns,
    with_metadata,
)
from tests.support import session_settings

IDS_SCHEMA = "doc_id long, ids binary"


def pack_ids(ids):
    return np.array(ids, "<u4").tobytes()


def expected_token_rows(docs, end_id=2):
    """Return the rows expected from token files written with these (doc_id, ids) pairs, in order."""
    rows, start = [], 0
    for doc_id, ids in docs:
        rows.append((doc_id, start, len(ids) + 1, pack_ids([*ids, end_id])))
        start += len(ids) + 1
    return rows


def read_token_rows(spark, path, **options):
    return [
        tuple(row)
        for row in read_token_files(spark, str(path), **options)
        .orderBy("start")
        .collect()
    ]


@settings(deadline=None)
@given(
    counts=st.lists(st.integers(1, 200), min_size=1, max_size=6),
    max_bits=st.integers(3, 4),
)
def test_length_limited_code_is_optimal(counts, max_bits):
    lengths = compute_code_lengths(np.array(counts), max_bits)
    valid_lengths = (
        candidate
        for candidate in product(range(1, max_bits + 1), repeat=len(counts))
        if sum(2.0**-n for n in candidate) <= 1
    )
    assert lengths.max() <= max_bits and (2.0**-lengths).sum() <= 1
    assert lengths @ counts == min(
        np.dot(candidate, counts) for candidate in valid_lengths
    )


def test_codes_are_canonical_and_written_msb_first():
    code = HuffmanCode(compute_code_lengths(np.array([1, 8, 0, 4, 1]), 20))
    assert [f"{code.codes[n]:0{code.lengths[n]}b}" for n in (1, 3, 0, 4)] == [
        "0",
        "10",
        "110",
        "111",
    ]
    encoded, checkpoints = code.encode(np.array([4, 1, 3, 0]), block=2)
    assert (encoded, checkpoints.tolist()) == (bytes([0b11101011, 0]), [0, 4])


@settings(deadline=None, max_examples=30)
@given(
    st.lists(st.integers(0, 39), min_size=1, max_size=300),
    st.integers(1, 50),
    st.sampled_from([6, 24]),
)
def test_blocks_decode_independently(symbols, block_size, max_bits):
    code = HuffmanCode(compute_code_lengths(2 ** np.arange(40), max_bits))
    encoded, checkpoints = code.encode(np.array(symbols), block_size)
    assert (
        code.decode(encoded, checkpoints, block_size, len(symbols)).tolist() == symbols
    )
    last_block = symbols[(len(checkpoints) - 1) * block_size :]
    assert (
        code.decode(encoded, checkpoints[-1:], block_size, len(last_block)).tolist()
        == last_block
    )


def test_multi_file_stream_round_trips_and_supports_range_reads(spark, tmp_path):
    rng = np.random.default_rng(0)
    docs = [
        (n, rng.zipf(1.5, rng.integers(60)).clip(max=900).tolist())
        for n in range(-50, 250)
    ]
    docs = [(None, [7]), *docs, docs[-1], (2**62, [5] * 100_000)]
    docs_df = with_conflicting_columns(
        table(
            spark,
            "doc_id long, given binary",
            [(n, pack_ids(ids) or None) for n, ids in docs],
        )
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            docs_df,
            str(tmp_path),
            lambda df: df.withColumn("ids", df.given),
            2,
            max_bits=10,
            block=16,
            segment=200,
        )
    expected = expected_token_rows(docs)
    assert spark.read.parquet(f"{tmp_path}/parts").count() > 1
    assert read_token_rows(spark, tmp_path) == expected
    assert read_token_rows(spark, tmp_path, starts=range(1000, 2500)) == [
        row for row in expected if 1000 <= row[1] < 2500
    ]


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS, [None], []])
def test_handles_edge_case_texts_single_symbol_and_empty_input(spark, tmp_path, texts):
    path = get_tokenizer_path(queries.BYTE_VOCABULARY)
    write_token_files(
        documents(spark, texts), str(tmp_path), lambda df: tokenize(df, path), end_id=2
    )
    tokenizer = load_tokenizer(path)
    assert read_token_rows(spark, tmp_path) == expected_token_rows(
        enumerate(tokenizer.encode(text or "").ids for text in texts)
    )


def test_supports_unhashable_column_types(spark, tmp_path):
    write_token_files(
        with_metadata(table(spark, IDS_SCHEMA, [(1, pack_ids([5]))] * 2)),
        str(tmp_path),
        lambda df: df,
        2,
    )
    assert read_token_rows(spark, tmp_path) == expected_token_rows([(1, [5])] * 2)


def test_rejects_token_id_outside_code_table(spark, tmp_path):
    with pytest.raises(Exception, match="raise max_bits"):
        write_token_files(
            table(spark, IDS_SCHEMA, [(1, pack_ids([300]))]),
            str(tmp_path),
            lambda df: df,
            2,
            max_bits=8,
        )


def test_corpus_round_trip_matches_reference_and_uses_under_12_bits_per_token(
    spark, data_root, tmp_path
):
    data_dir = f"{data_root}/sf0.01"
    tokenizer = load_tokenizer(get_tokenizer_path(queries.BYTE_VOCABULARY))
    docs = (
        spark.read.parquet(f"{data_dir}/documents.parquet").orderBy("doc_id").collect()
    )
    expected = expected_token_rows(
        (doc.doc_id, tokenizer.encode(doc.text or "").ids) for doc in docs
    )
    rows = (
        queries.token_file_round_trip(spark, data_dir, str(tmp_path))
        .orderBy("doc_id")
        .collect()
    )
    assert rows == [(*row[:3], zlib.crc32(row[3])) for row in expected]
    assert (
        8 * sum(file.stat().st_size for file in tmp_path.glob("segments/*.parquet"))
        < 12 * rows[-1].start
    )
