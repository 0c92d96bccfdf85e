"""Graph algorithms over edge tables. Iterations are checkpointed to shared storage to keep query plans short."""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    stack,
    struct,
    when,
    xxhash64,
)

from playtally.operators.skew import MAX_SALTS, join_lookup_table, with_group_totals
from playtally.session import checkpoint_dataframe

# Columns holding a node's scores from the most recent PageRank iterations, newest first.
_SCORE_HISTORY_COLUMNS = [f"score_{lag}" for lag in range(11)]
_MAX_CHECKPOINTS = 100

# Out-degree above which a node counts as a hub and its edges are salted across several tasks.
HUB_EDGES = 20_000


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each `node` with its `component` (the smallest node it is connected to) and `component_size`.

    `edges` is undirected, with columns `a` and `b`. Alternates the large-star and small-star steps of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): the edge count never grows,
    and a path graph converges in a logarithmic number of iterations.
    """
    oriented_edges = edges.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("parent")
    )
    links = checkpoint_dataframe(
        oriented_edges.filter(col("node") != col("parent")).distinct()
    )
    while not _is_star_forest(links):
        links = checkpoint_dataframe(_small_star(_large_star(links)))
    labelled = nodes.join(links, "node", "left").withColumn(
        "component", coalesce("parent", "node")
    )
    return with_group_totals(
        labelled.drop("parent"), ["component"], "node", component_size=(F.sum, lit(1))
    )


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    return links.select(
        stack(lit(2), "node", "parent", "parent", "node").alias("centre", "other")
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the minimum of the node and its neighbours."""
    min_node_agg = (F.min, least("centre", "other"))
    neighbours = with_group_totals(
        _symmetrize_edges(links), ["centre"], "other", parent=min_node_agg
    )
    return neighbours.filter(col("other") > col("centre")).select(
        col("other").alias("node"), "parent"
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and all its parents to the smallest of those parents."""
    with_min_parent = with_group_totals(
        links, ["node"], "parent", smallest=(F.min, "parent")
    )
    child = when(col("parent") == col("smallest"), col("node")).otherwise(col("parent"))
    return with_min_parent.select(
        child.alias("node"), col("smallest").alias("parent")
    ).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node that has a parent has no other neighbour."""
    stats = (
        _symmetrize_edges(links)
        .groupBy("centre")
        .agg(count("*").alias("n"), F.min("other").alias("least"))
    )
    return stats.filter((col("least") < col("centre")) & (col("n") > 1)).isEmpty()


def sender(edges: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that joins nodes (id, ...) to their outgoing edges in checkpointed `edges` (id, to, ...).

    Hub edges are salted once up front, and each hub's node row is replicated per salt. A shuffle hash
    join avoids sorting all the edges on every iteration.
    """
    num_salts = least(ceil(count("*") / HUB_EDGES), lit(MAX_SALTS)).alias("salts")
    hubs = checkpoint_dataframe(
        edges.groupBy("id").agg(num_salts).filter(col("salts") > 1)
    )
    if hubs.isEmpty():
        return lambda nodes: edges.join(nodes.hint("shuffle_hash"), "id")
    modulus = coalesce("salts", lit(1))
    salted = join_lookup_table(edges, hubs, ["id"], "to", "left").withColumn(
        "salt", pmod(xxhash64("to"), modulus)
    )
    salted = checkpoint_dataframe(salted.drop("salts"))

    def join_salted_edges(nodes: DataFrame) -> DataFrame:
        replicated = nodes.join(hubs, "id", "left").withColumn(
            "salt", explode(sequence(lit(0), modulus - 1))
        )
        return salted.join(replicated.hint("shuffle_hash"), ["id", "salt"]).drop(
            "salt", "salts"
        )

    return join_salted_edges


def detect_communities(edges: DataFrame, num_iterations: int = 4) -> DataFrame:
    """Assign a `community` to each endpoint `id` of `edges` (a, b, weight) using label propagation.

    In each iteration a node moves to the neighbouring community with the highest modularity gain
    (Barber and Clark, 2009), or stays if there is no gain. In the first iteration it may only adopt a
    smaller id, so that two nodes do not just swap labels. Weights must be integers and ids non-null.
    """
    symmetric_edges = edges.select(
        stack(lit(2), "a", "b", "b", "a").alias("id", "to"), "weight"
    )
    nodes = checkpoint_dataframe(
        symmetric_edges.groupBy("id").agg(F.sum("weight").alias("degree"))
    )
    (total_degree,) = nodes.agg(F.sum("degree")).first()
    # Zero-weight self-loops pass each node its own degree and community.
    join_edges = sender(
        checkpoint_dataframe(symmetric_edges.union(nodes.select("id", "id", lit(0))))
    )

    labels = nodes.withColumns({"community": col("id"), "volume": col("degree")})
    is_own = col("is_own")
    for iteration in range(num_iterations):
        if iteration:
            labels = with_group_totals(
                labels, ["community"], "id", volume=(F.sum, "degree")
            )
        candidates = (
            join_edges(labels)
            .groupBy("to", "community", "volume")
            .agg(
                F.sum("weight").alias("weight"),
                bool_or(col("id") == col("to")).alias("is_own"),
            )
        )
        candidates = join_lookup_table(
            candidates.withColumnRenamed("to", "id"), nodes, ["id"], "community"
        )
        volume_without_node = col("volume") - when(is_own, col("degree")).otherwise(0)
        gain = greatest(
            col("weight") - col("degree") / total_degree * volume_without_node, lit(0.0)
        )
        eligible = (
            candidates
            if iteration
            else candidates.filter(col("community") <= col("id"))
        )
        best_community = min_by("community", struct(-gain, ~is_own, "community"))
        labels = checkpoint_dataframe(
            eligible.groupBy("id", "degree").agg(best_community.alias("community"))
        )
    return labels.select("id", "community")


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Add each `node`'s PageRank `score`, with a total (L1) error below `tolerance`.

    `edges` has `source`, `target` and `share`, the edge's fraction of the source's outflow. Dangling
    nodes distribute their score uniformly. That only scales the solution of
    x = 1 + damping * inflow(x), so the iterations solve this equation, with one shuffle each and no
    global sum, and the scores are normalized at the end.
    """
    indexed_nodes = checkpoint_dataframe(
        nodes.withColumn("id", monotonically_increasing_id())
    )
    if indexed_nodes.isEmpty():
        return nodes.withColumn("score", lit(0.0))
    ids = indexed_nodes.select("node", "id")
    links = join_lookup_table(edges, ids.toDF("source", "id"), ["source"], "target")
    links = join_lookup_table(links, ids.toDF("target", "to"), ["target"], "source")
    # Zero-weight self-loops keep every node in the aggregation and carry its previous scores forward.
    join_edges = sender(
        checkpoint_dataframe(
            links.select("id", "to", "share").union(ids.select("id", "id", lit(0.0)))
        )
    )

    is_self_loop = col("id") == col("to")
    aggs = [
        (1 + damping * F.sum(col("share") * col(_SCORE_HISTORY_COLUMNS[0]))).alias(
            _SCORE_HISTORY_COLUMNS[0]
        )
    ]
    aggs += [
        F.max(when(is_self_loop, col(newer))).alias(older)
        for newer, older in pairwise(_SCORE_HISTORY_COLUMNS)
    ]
    score_history, estimate = ids, lit(1.0)
    for _ in range(_MAX_CHECKPOINTS):
        score_history = score_history.select(
            "id", estimate.alias(_SCORE_HISTORY_COLUMNS[0])
        )
        for history_length in range(2, len(_SCORE_HISTORY_COLUMNS) + 1):
            score_history = (
                join_edges(score_history)
                .groupBy(col("to").alias("id"))
                .agg(*aggs[:history_length])
            )
        score_history = checkpoint_dataframe(score_history)
        estimate, total, residual = _extrapolate(score_history)
        if 2 * residual * damping / (1 - damping) <= tolerance * total:
            return indexed_nodes.join(
                score_history.select("id", (estimate / total).alias("score")), "id"
            ).drop("id")
    raise ArithmeticError(f"the scores did not settle to within {tolerance}")


def _extrapolate(score_history: DataFrame) -> tuple[Column, float, float]:
    """Return the best-converged linear combination of recent iterations, with its sum and L1 residual.

    Plain iteration needs about a hundred steps once two nodes link only to each other; this reduced-rank
    extrapolation needs about thirty. Falls back to the latest iteration when its residual is smaller.
    """
    deltas = [
        f"({newer} - {older})" for newer, older in pairwise(_SCORE_HISTORY_COLUMNS)
    ]
    size = len(deltas)
    upper_indices = np.triu_indices(size)
    gram_matrix = np.zeros((size, size))
    gram_matrix[upper_indices] = gram_matrix.T[upper_indices] = (
        score_history.selectExpr(
            *(
                f"sum({deltas[row]} * {deltas[column]})"
                for row, column in zip(*upper_indices)
            )
        ).first()
    )
    norms = np.sqrt(gram_matrix.diagonal()) + 1e-100
    weights = (
        np.linalg.solve(
            gram_matrix / np.outer(norms, norms) + 1e-13 * np.eye(size), 1 / norms
        )
        / norms
    )

    def combine(terms: list[str]) -> Column:
        return expr(
            " + ".join(
                f"{weight:.17e} * {term}"
                for weight, term in zip(weights / weights.sum(), terms)
            )
        )

    candidates = [
        (combine(_SCORE_HISTORY_COLUMNS), combine(deltas)),
        (col(_SCORE_HISTORY_COLUMNS[0]), expr(deltas[0])),
    ]
    stats = score_history.agg(
        *(array(F.sum(score), F.sum(F.abs(delta))) for score, delta in candidates)
    ).first()
    return min(
        ((score, *sums) for (score, _), sums in zip(candidates, stats)),
        key=lambda candidate: candidate[2],
    )
