"""Append-only journal of responses on shared storage, so that retried tasks do not repeat external calls.

Spark commits a task's output only when the task completes. The journal is written through PyArrow instead and
flushed after every record, so its file system must be supported by PyArrow and must persist flushed data.
"""

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import quote, urlsplit

from pyarrow.fs import FileSelector, FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playtally.sources.calls import register_pickle_by_value

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class Journal:
    """A single job's journal at `uri`, with one subdirectory per task and one JSON Lines file per task attempt."""

    uri: str

    @contextmanager
    def in_task(self) -> Iterator[tuple[list[dict], Callable[[dict], None]]]:
        """Yield the records written by previous attempts of this task, and a function that appends a record."""
        parsed_uri = urlsplit(self.uri)
        fs, root = FileSystem.from_uri(
            f"{parsed_uri.scheme}://{parsed_uri.netloc}{quote(parsed_uri.path)}"
        )
        task_dir = f"{root}/task-{TaskContext.get().partitionId()}"
        fs.create_dir(task_dir)
        previous_records = []
        for file_info in fs.get_file_info(FileSelector(task_dir)):
            with fs.open_input_stream(file_info.path) as stream:
                # Anything after the last newline is a partially written record, so drop it.
                previous_records += map(json.loads, stream.readall().split(b"\n")[:-1])
        with fs.open_output_stream(f"{task_dir}/{uuid.uuid4().hex}.json") as stream:

            def write_record(record: dict) -> None:
                stream.write(json.dumps(record, default=str).encode() + b"\n")
                stream.flush()

            yield previous_records, write_record

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read the records of all tasks, dropping partially written lines."""
        return spark.read.schema(schema).json(
            self.uri, mode="DROPMALFORMED", recursiveFileLookup=True
        )
