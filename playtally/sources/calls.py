"""What the connectors that call an outside service from inside tasks have in common."""

import math
import sys
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def register_pickle_by_value(module: str) -> None:
    """Send the code of the named module along with each task, so that executors need not have it."""
    cloudpickle.register_pickle_by_value(sys.modules[module])


def task_count(rows: DataFrame, rows_per_task: int) -> int:
    """Enough tasks for `rows` to use all cores, and for the loss of one task to repeat few calls."""
    return max(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(rows.count() / rows_per_task),
    )


def map_in_chunks(
    rows: DataFrame,
    call: Callable[[list[dict]], Iterable[dict]],
    schema: StructType,
    chunk: int,
) -> DataFrame:
    """Hand `rows` to `call`, at most `chunk` at a time, and return the rows of `schema` that it yields."""
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, chunk):
                answers = call(batch.slice(start, chunk).to_pylist())
                yield pa.RecordBatch.from_pylist(list(answers), arrow_schema)

    return rows.mapInArrow(run, schema)
