import struct
from hashlib import sha256
from unittest import mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import pre_tokenizers

from playtally.llm import chunks, queries
from playtally.llm.bpe import BpeDecoder, BpeEncoder, bpe_decode, bpe_encode
from playtally.llm.chunks import (
    ChunkEncoder,
    LibraryEncoder,
    ids_to_array,
    load_tokenizer,
    get_tokenizer_path,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_key,
    documents,
    table,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *" \n\t\r.,!'aeéA1|<>  　\u0085́\x1cΣİ",
    "'s",
    "the",
    "  ",
    "<|endoftext|>",
    "<|startoftext|>",
]
TEXTS = st.one_of(
    st.text(max_size=40),
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
)
WORDS = st.text(st.characters(categories=["L"]), min_size=1, max_size=8)


def pack_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.fixture(
    scope="module", params=[queries.WORD_VOCABULARY, queries.BYTE_VOCABULARY]
)
def path(request):
    return get_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def codecs(path):
    return load_tokenizer(path), ChunkEncoder(BpeEncoder(path)), BpeDecoder(path)


@settings(max_examples=400, deadline=None)
@given(texts=st.lists(TEXTS, min_size=1, max_size=4))
def test_encoding_matches_reference_tokenizer(codecs, texts):
    tokenizer, encode, _ = codecs
    assert encode(pa.array(texts)).to_pylist() == [
        pack_ids(tokenizer.encode(text).ids) for text in texts
    ]


@pytest.fixture(scope="module")
def narrow_encoder(path):
    return ChunkEncoder(LibraryEncoder(path, chunks.narrowest_id_type(path)))


@settings(max_examples=400, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.one_of(TEXTS, WORDS), max_size=8).map(" ".join),
        min_size=1,
        max_size=4,
    )
)
def test_batched_uint16_encoding_matches_full_text_encoding(
    codecs, narrow_encoder, texts
):
    tokenizer, *_ = codecs
    actual = [
        list(struct.unpack(f"<{len(ids) // 2}H", ids))
        for ids in narrow_encoder(pa.array(texts)).to_pylist()
    ]
    assert actual == [tokenizer.encode(text).ids for text in texts]


def test_library_encoder_handles_added_tokens_and_rejects_narrow_dtype(tmp_path):
    tokenizer = load_tokenizer(get_tokenizer_path(queries.BYTE_VOCABULARY))
    path = str(tmp_path / "added.json")
    tokenizer.add_tokens(["zzqé"])
    tokenizer.save(path)
    words = [" one", " azzqéa", " two"]
    assert LibraryEncoder(path)(words) == [
        pack_ids(tokenizer.encode(word).ids) for word in words
    ]
    with pytest.raises(ValueError, match="does not fit"):
        LibraryEncoder(path, "u1")


@settings(max_examples=200, deadline=None)
@given(
    ids=st.lists(
        st.one_of(
            st.integers(0, 300), st.integers(49_000, 51_000), st.integers(0, 2**32 - 1)
        )
    )
)
def test_decoding_matches_reference_tokenizer(codecs, ids):
    tokenizer, _, decode = codecs
    assert decode(pa.array([pack_ids(ids), b""])) == [
        tokenizer.decode(ids, skip_special_tokens=False),
        "",
    ]


def test_spark_round_trip_handles_edge_case_and_long_texts(spark, path):
    tokenizer = load_tokenizer(path)
    texts = [
        *EDGE_CASE_TEXTS,
        "ab" * 50_000,
        "a" * 1001,
        "It's a word, and more.\n" * 20_000,
    ]
    encoded_df = bpe_encode(
        with_conflicting_columns(documents(spark, texts)), path, keep=["doc_id", "ids"]
    )
    rows = index_by_key(
        bpe_decode(encoded_df, path, keep=encoded_df.columns).withColumn(
            "ids", ids_to_array(col("ids"))
        )
    )
    for doc_id, text in enumerate(texts):
        ids = tokenizer.encode(text or "").ids
        assert rows[doc_id].ids == ids
        assert rows[doc_id].decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    path = get_tokenizer_path(queries.BYTE_VOCABULARY)
    df = table(
        spark,
        "doc_id long, ids binary",
        [(None, None), (None, None), (1, pack_ids([64]) + b"\x01")],
    )
    assert sorted(bpe_decode(df, path).collect(), key=str) == [
        (1, "a"),
        (None, ""),
        (None, ""),
    ]
    assert bpe_decode(bpe_encode(documents(spark, []), path), path).collect() == []


def test_chunk_cache_size_is_bounded(path):
    encode = ChunkEncoder(BpeEncoder(path))
    tokenizer = load_tokenizer(path)
    with mock.patch.object(chunks, "_CACHED_CHUNKS", 100):
        for start in range(0, 1000, 40):
            text = " ".join(f"w{i}" for i in range(start, start + 50))
            assert encode(pa.array([text])).to_pylist() == [
                pack_ids(tokenizer.encode(text).ids)
            ]
            assert len(encode.known) <= 100


def test_rejects_tokenizer_incompatible_with_chunking(tmp_path):
    tokenizer = load_tokenizer(get_tokenizer_path(queries.BYTE_VOCABULARY))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "prefixed.json"))
    with pytest.raises(ValueError, match="span words"):
        ChunkEncoder(BpeEncoder(str(tmp_path / "prefixed.json")))


def test_corpus_digests_match_reference_tokenizer(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    tokenizer = load_tokenizer(get_tokenizer_path(queries.WORD_VOCABULARY))
    rows = index_by_key(queries.bpe_round_trip(spark, data_dir))
    for doc in spark.read.parquet(f"{data_dir}/documents.parquet").collect():
        ids = tokenizer.encode(doc.text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False).encode()
        assert rows.pop(doc.doc_id)[1:] == (
            len(ids),
            sha256(pack_ids(ids)).hexdigest(),
            sha256(decoded).hexdigest(),
        )
    assert not rows
