"""Helpers for running NumPy and Arrow code inside Spark tasks on size-bounded batches."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from playtally.llm.arrays import offsets_from_sizes, find_run_starts
from playtally.session import checkpoint_dataframe

Columns = Mapping[str, pa.Array | np.ndarray | list]

SLICE_BYTES = 1 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20
_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_COUNTERS_PER_BLOCK = 4096


def sanitized_text(name: str = "text") -> Column:
    """Return the text column with nulls converted to empty strings and invalid UTF-8 replaced."""
    return coalesce(make_valid_utf8(F.col(name).cast("string")), lit("")).alias(name)


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def comparable_columns(rows: DataFrame) -> list[Column]:
    """Return all columns in a sortable, hashable form, casting those that contain a map or variant to string."""

    def is_comparable(data_type: DataType) -> bool:
        if isinstance(data_type, StructType):
            return all(is_comparable(field.dataType) for field in data_type)
        if isinstance(data_type, ArrayType):
            return is_comparable(data_type.elementType)
        return not isinstance(data_type, MapType | VariantType)

    typed_columns = ((column(field.name), field.dataType) for field in rows.schema)
    return [
        col if is_comparable(data_type) else col.cast("string")
        for col, data_type in typed_columns
    ]


class _PickleByValue:
    """Serializes the wrapped object with cloudpickle to include its class definition, which a plain broadcast omits."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a model or lookup table. The caller is responsible for bounding its size."""
    broadcast = spark.sparkContext.broadcast(_PickleByValue(value))
    _release_unused_memory()
    return broadcast


def _release_unused_memory() -> None:
    """Return unused memory to the OS. Python workers are reused and would otherwise hold on to their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def stored(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared directory and let Spark clean up the upstream shuffle files."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_CLEANUP_SETTING)
    conf.set(_CLEANUP_SETTING, "true")
    try:
        return checkpoint_dataframe(rows.select("*"))
    finally:
        conf.set(_CLEANUP_SETTING, previous_value)


def map_partitions(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches; it must yield name-to-column mappings that match `schema`.

    Sets a small Arrow batch size limit if the session has none, since a single row can be very large.
    Chaining two calls in one stage uses two long-lived Python workers per core, so checkpoint between them.
    """
    conf = rows.sparkSession.conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, _BATCH_BYTES)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        _release_unused_memory()

    return rows.mapInArrow(process_partition, schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], by: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with under `size` bytes in column `by`, not counting each slice's last row."""
    for batch in batches:
        byte_offsets = offsets_from_sizes(
            pc.binary_length(batch[by]).fill_null(0).to_numpy()
        )[:-1]
        for start, end in pairwise(
            [*find_run_starts(byte_offsets // size), batch.num_rows]
        ):
            yield batch.slice(start, end - start)


def map_rows(
    rows: DataFrame,
    source: Column,
    func: Callable[[pa.Array], Columns],
    schema: str,
    keep: Sequence[str],
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `func` to slices of `source`, returning each row's `keep` columns plus the computed `schema` columns.

    A computed column overwrites a `keep` column of the same name.
    """
    computed_schema = StructType.fromDDL(schema)
    passthrough_names = [
        name for name in keep if name.lower() not in computed_schema.names
    ]
    aliases = [f"kept_{i}" for i in range(len(passthrough_names))]
    inputs = rows.select(*map(column, passthrough_names), source).toDF(
        *aliases, "source"
    )

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches, "source", size):
            yield {**{name: batch[name] for name in aliases}, **func(batch["source"])}

    return map_partitions(
        inputs,
        process_partition,
        StructType([*inputs.schema.fields[:-1], *computed_schema]),
    ).toDF(*passthrough_names, *computed_schema.names)


def sum_counters(
    docs: DataFrame, accumulate: Callable[[pa.Array, np.ndarray], None], size: int
) -> np.ndarray:
    """Sum `size` counters over all texts; `accumulate(texts, counters)` updates them in place for one slice.

    Each task computes partial counts. These are merged block by block on the executors, so only the
    totals are collected to the driver.
    """

    def compress_blocks(blocks: dict[int, np.ndarray]) -> Columns:
        compressed = [
            pa.compress(block.tobytes(), "zstd", asbytes=True)
            for block in blocks.values()
        ]
        return {"start": list(blocks), "counters": compressed}

    def decompress_blocks(
        rows: pa.RecordBatch | pa.Table,
    ) -> Iterator[tuple[int, np.ndarray]]:
        for start, compressed in zip(
            rows["start"].to_pylist(), rows["counters"].to_pylist()
        ):
            length = min(_COUNTERS_PER_BLOCK, size - start)
            yield start, np.frombuffer(
                pa.decompress(compressed, 8 * length, "zstd"), np.int64
            )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counters = np.zeros(size, np.int64)
        for batch in slice_batches(batches):
            accumulate(batch["text"], counters)
        blocks = {
            start: counters[start : start + _COUNTERS_PER_BLOCK]
            for start in range(0, size, _COUNTERS_PER_BLOCK)
        }
        yield compress_blocks(
            {start: block for start, block in blocks.items() if block.any()}
        )

    def merge_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sums = {}
        for batch in batches:
            for start, block in decompress_blocks(batch):
                sums[start] = sums.get(start, 0) + block
        yield compress_blocks(sums)

    schema = "start long, counters binary"
    partial_counts = map_partitions(
        docs.select(sanitized_text()), count_partition, schema
    )
    totals = np.zeros(size, np.int64)
    for start, block in decompress_blocks(
        map_partitions(
            partial_counts.repartition("start"), merge_blocks, schema
        ).toArrow()
    ):
        totals[start : start + len(block)] = block
    return totals
