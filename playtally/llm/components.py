"""Connected components by iterative graph contraction, where each task contracts its own partition of the edges."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    coalesce,
    col,
    collect_set,
    explode,
    size,
    struct,
)

from playtally.llm.arrays import mix64
from playtally.llm.tasks import Columns, map_partitions, stored
from playtally.operators.skew import split_join, with_group_totals

EDGES_PER_TASK = 1_000_000

_ROOTS_SCHEMA = "id long, root long, rank long"


def find_local_roots(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node connected to each node 0 to `num_nodes` - 1 by the undirected edges (`src`, `dst`)."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def label_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each node `id` in `edges` (a, b) with its `component_id`, the smallest id in its connected component.

    In each iteration, tasks contract each of their local components to a single root. A node assigned
    several roots links them, and those links are the next iteration's edges. Roots are chosen by hash,
    so a path shrinks by a constant fraction per iteration regardless of the order of its ids. A task
    holds at most about `edges_per_task` edges at a time, and a node has at most one root per such
    batch.
    """
    levels = []
    while True:
        local_roots_df = map_partitions(
            edges,
            lambda batches: _contract_edges(batches, edges_per_task),
            _ROOTS_SCHEMA,
        )
        roots = array_sort(collect_set(struct("rank", "root"))).getField("root")
        level_df = stored(local_roots_df.groupBy("id").agg(roots.alias("roots")))
        first_root = col("roots")[0]
        other_roots = F.slice("roots", 2, size("roots"))
        levels.append(level_df.select("id", first_root.alias("root")))
        remaining_edge_count = level_df.agg(F.sum(size(other_roots))).first()[0]
        if not remaining_edge_count:
            break
        root_edges_df = level_df.select(
            first_root.alias("a"), explode(other_roots).alias("b")
        ).distinct()
        edges = root_edges_df.coalesce(math.ceil(remaining_edge_count / edges_per_task))

    labels_df = levels.pop()
    for level_df in reversed(levels):
        joined_df = split_join(
            level_df, labels_df.toDF("root", "top"), ["root"], "id", "left"
        )
        labels_df = stored(
            joined_df.select("id", coalesce("top", "root").alias("root"))
        )
    return with_group_totals(
        labels_df, ["root"], "id", component_id=(F.min, "id")
    ).select("id", "component_id")


def _contract_edges(
    batches: Iterator[pa.RecordBatch], edge_limit: int
) -> Iterator[Columns]:
    buffer, num_edges = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, edge_limit):
            buffer.append(
                np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()])[
                    :, start : start + edge_limit
                ]
            )
            num_edges += buffer[-1].shape[1]
            if num_edges >= edge_limit:
                yield _compute_root_columns(np.hstack(buffer))
                buffer, num_edges = [], 0
    if buffer:
        yield _compute_root_columns(np.hstack(buffer))


def _compute_root_columns(endpoints: np.ndarray) -> Columns:
    ranks, first_indices, node_indices = np.unique(
        mix64(endpoints.ravel().view(np.uint64)).view(np.int64),
        return_index=True,
        return_inverse=True,
    )
    ids = endpoints.ravel()[first_indices]
    roots = find_local_roots(*node_indices.reshape(2, -1), len(ranks))
    return {"id": ids, "root": ids[roots], "rank": ranks[roots]}
