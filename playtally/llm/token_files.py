"""On-disk token storage: a single ordered stream of all documents, compressed with a corpus-wide Huffman code.

A token directory contains three Parquet tables, so Spark handles commits and any supported storage works.

- `code`: the code length in `bits` for each `token_id`. The code is canonical, so the lengths fully define it.
- `segments`: whole documents, about a million ids per row: their `doc_ids` and `lengths`, the encoded `bits`,
  and the bit offset of every `block` of ids (`checkpoints`), so blocks can be decoded independently. A segment
  starts `offset` ids into its `part`, the partition written by one task.
- `parts`: the `start` of each part in the stream. It is written last, so incomplete output cannot be read.
"""

from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, col, concat, lit, xxhash64

from playtally.llm.arrays import (
    offsets_from_sizes,
    to_list_array,
    to_binary_array,
    unpack_binary_array,
)
from playtally.llm.chunks import ID_TYPE
from playtally.llm.huffman import HuffmanCode, compute_code_lengths
from playtally.llm.tasks import (
    SLICE_BYTES,
    Columns,
    comparable_columns,
    map_partitions,
    share,
    slice_batches,
    stored,
)

_CODE_SCHEMA = "token_id long, bits long"
_SEGMENTS_SCHEMA = (
    "part long, offset long, n_tokens long, doc_ids array<long>, lengths array<long>,"
    " block long, checkpoints array<long>, bits binary"
)
_PARTS_SCHEMA = "part long, start long"
# Segments are large and already compressed, and readers load a whole row group into memory at a time.
_SEGMENT_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenize: Callable[[DataFrame], DataFrame],
    end_id: int,
    max_bits: int = 20,
    block: int = 512,
    segment: int = 1 << 20,
    id_type: str = ID_TYPE,
) -> None:
    """Write the token ids of `docs` to a new directory `path`, sorted by `doc_id`, ending each document with `end_id`.

    `tokenize` must map rows one-to-one and in order to `doc_id` and packed `ids`; pass `lambda df: df` for
    pre-tokenized input. It runs once, after the sort, and its result is materialized for the counting and
    writing passes. It must pack ids as `id_type`; a narrower type shrinks that intermediate result without
    affecting readers. Ids must be below 2 ** `max_bits`, which bounds the size of the code table.

    Every row is written, including duplicates. A null `doc_id` sorts first, ties are broken by a hash of the
    row's columns, and null `ids` are treated as empty. Empty input produces a valid, empty token directory.
    """
    spark = docs.sparkSession
    sorted_docs = docs.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", xxhash64(*comparable_columns(docs))
    )
    terminated_ids = concat(
        coalesce("ids", lit(b"")), lit(np.array([end_id], id_type).tobytes())
    )
    tokens = stored(
        tokenize(sorted_docs).select(
            col("doc_id").cast("long"), terminated_ids.alias("ids")
        )
    )

    code_lengths = compute_code_lengths(
        _count_ids(tokens, id_type, 1 << max_bits), max_bits
    )
    _write_small_table(
        spark,
        f"{path}/code",
        token_id=np.flatnonzero(code_lengths),
        bits=code_lengths[code_lengths > 0],
    )
    code = share(spark, HuffmanCode(code_lengths))

    def encode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        offset = 0
        for batch in _coalesce_batches(batches, np.dtype(id_type).itemsize * segment):
            ids, doc_offsets = unpack_binary_array(batch["ids"], id_type)
            bits, checkpoints = code.value.encode(ids, block)
            yield {
                "part": [TaskContext.get().partitionId()],
                "offset": [offset],
                "n_tokens": [len(ids)],
                "doc_ids": to_list_array(
                    batch["doc_id"], offsets_from_sizes([batch.num_rows])
                ),
                "lengths": [np.diff(doc_offsets)],
                "block": [block],
                "checkpoints": [checkpoints.copy()],
                "bits": [bits],
            }
            offset += len(ids)

    map_partitions(tokens, encode_segments, _SEGMENTS_SCHEMA).write.options(
        **_SEGMENT_OPTIONS
    ).parquet(f"{path}/segments")

    sizes = sorted(
        spark.read.schema(_SEGMENTS_SCHEMA)
        .parquet(f"{path}/segments")
        .groupBy("part")
        .sum("n_tokens")
        .collect()
    )
    starts = [0, *accumulate(size for _, size in sizes)]
    _write_small_table(
        spark, f"{path}/parts", part=[part for part, _ in sizes], start=starts[:-1]
    )


def _count_ids(df: DataFrame, id_type: str, id_limit: int) -> np.ndarray:
    """Count the occurrences of each token id across all rows."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(id_limit, np.int64)
        for batch in batches:
            ids, _ = unpack_binary_array(batch["ids"], id_type)
            if ids.max() >= id_limit:
                raise ValueError(
                    f"the id {ids.max()} is not below {id_limit}; raise max_bits"
                )
            counts[: ids.max() + 1] += np.bincount(ids)
        yield {"token_id": np.flatnonzero(counts), "count": counts[counts > 0]}

    ids, totals = (
        map_partitions(df, count_partition, "token_id long, count long")
        .groupBy("token_id")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros(ids.to_numpy().max(initial=0) + 1, np.int64)
    counts[ids.to_numpy()] = totals.to_numpy()
    return counts


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about `target_bytes` bytes."""
    pending = []
    for chunk in slice_batches(batches, "ids", min(target_bytes, SLICE_BYTES)):
        pending.append(chunk)
        if sum(chunk.nbytes for chunk in pending) >= target_bytes:
            yield pa.concat_batches(pending)
            pending = []
    if pending:
        yield pa.concat_batches(pending)


def _write_small_table(
    spark: SparkSession, path: str, **columns: np.ndarray | list[int]
) -> None:
    table = pa.table(
        {name: pa.array(values, pa.int64()) for name, values in columns.items()}
    )
    spark.createDataFrame(table).coalesce(1).write.parquet(path)


def read_token_files(
    spark: SparkSession, path: str, starts: range = range(2**63 - 1)
) -> DataFrame:
    """Read a token directory as `doc_id`, `start` (stream offset), `n_tokens` and packed `ids`, including the end id.

    If `starts` is given, only documents that start within that range of stream offsets are returned,
    and only the blocks containing them are decoded.
    """
    ids, bits = (
        values.to_numpy()
        for values in spark.read.schema(_CODE_SCHEMA).parquet(f"{path}/code").toArrow()
    )
    code_lengths = np.zeros(ids.max(initial=0) + 1, np.int64)
    code_lengths[ids] = bits
    code = share(spark, HuffmanCode(code_lengths))

    def decode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            start = row["start"].as_py()
            block = row["block"].as_py()
            doc_offsets = offsets_from_sizes(row["lengths"].values)
            first_doc, end_doc = np.searchsorted(
                start + doc_offsets[:-1], [starts.start, starts.stop]
            )
            selected_offsets = doc_offsets[first_doc : end_doc + 1]
            first_block = selected_offsets[0] // block
            end_block = -(-selected_offsets[-1] // block)
            checkpoints = row["checkpoints"].values.to_numpy()[first_block:end_block]
            decoded = code.value.decode(
                row["bits"].as_py(),
                checkpoints,
                block,
                selected_offsets[-1] - first_block * block,
            )
            yield {
                "doc_id": row["doc_ids"].values[first_doc:end_doc],
                "start": start + selected_offsets[:-1],
                "n_tokens": np.diff(selected_offsets),
                "ids": to_binary_array(
                    decoded.astype(ID_TYPE, copy=False),
                    selected_offsets - first_block * block,
                ),
            }

    # `parts` has only one row per file, so it is small enough to broadcast.
    parts = broadcast(spark.read.schema(_PARTS_SCHEMA).parquet(f"{path}/parts"))
    segments = (
        spark.read.schema(_SEGMENTS_SCHEMA)
        .parquet(f"{path}/segments")
        .join(parts, "part")
    )
    with_start = segments.withColumn("start", col("start") + col("offset"))
    overlapping = with_start.filter(
        (col("start") < starts.stop) & (col("start") + col("n_tokens") > starts.start)
    )
    return map_partitions(
        overlapping,
        decode_segments,
        "doc_id long, start long, n_tokens long, ids binary",
    )
