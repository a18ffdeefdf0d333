"""Connected components and PageRank implemented with joins. ``keys`` identify independent graphs."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    posexplode,
    when,
)

from timepoint.workspace import materialize, materialize_and_release

_LOCAL_NODE_LIMIT = 1_000_000
_ITERATIONS_PER_STAGE = 5


def connected_components(input_edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Label nodes with ``component``, the minimum reachable node, given undirected edges ``node`` - ``other``.

    A component's minimum node has no output row. Edges are first contracted within each partition.
    Large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce and
    Beyond", 2014) then converge in a number of iterations logarithmic in the path length.
    """
    keys = list(keys)
    edges = _orient_edges(input_edges, keys, "node", "other")
    edges = materialize(
        edges.mapInArrow(_contract_partition, edges.schema.toNullable())
    )
    while not _is_star_forest(edges, keys):
        for step in (_large_star, _small_star):
            edges = materialize_and_release(edges, step(edges, keys))
    return edges.withColumnRenamed("other", "component")


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    keys: Sequence[str],
    iterations: int,
    damping: float,
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of each ``node``, starting from a uniform distribution.

    Edges are directed from ``node`` to ``other`` and have a ``weight``. Dangling nodes (those with no
    outgoing edges) distribute their score across all nodes. Scans both inputs several times.
    """
    keys = list(keys)
    transitions = materialize(_build_transition_weights(nodes, edges, keys)).alias(
        "flow"
    )
    scores = transitions.filter("sender IS NULL").selectExpr(
        *keys, "receiver AS node", "share AS score"
    )
    join_condition = expr(
        " AND ".join([*(f"flow.{key} = held.{key}" for key in keys), "sender <=> node"])
    )
    receiver_key = [
        *(col(f"flow.{key}") for key in keys),
        col("receiver").alias("node"),
    ]
    teleport_prob = when(col("sender").isNull(), 1 - damping).otherwise(0.0)
    updated_score = F.sum(
        col("share") * (damping * col("score") + teleport_prob)
    ).alias("score")
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_STAGE == 0:
            scores = materialize(scores)
        scores = (
            transitions.join(scores.alias("held"), join_condition)
            .groupBy(*receiver_key)
            .agg(updated_score)
        )
    return scores.filter("node IS NOT NULL")


def _build_transition_weights(
    nodes: DataFrame, edges: DataFrame, keys: list[str]
) -> DataFrame:
    """Compute the transition weight ``share`` from each ``sender`` to each ``receiver``.

    A virtual null node per graph mirrors the dangling nodes' incoming edges, so its score is the sum of
    theirs. It redistributes that score uniformly, along with the teleport probability. Each iteration then
    needs one join and one aggregation, with no separate pass to total the dangling scores.
    """
    out_weights = edges.groupBy(*keys, "node").agg(F.sum("weight").alias("total"))
    nodes = materialize(
        nodes.join(out_weights, [*keys, "node"], "left")
        .join(nodes.groupBy(keys).count(), keys)
        .selectExpr(*keys, "node", "total", "1 / count AS even_share")
    )
    receivers = nodes.selectExpr(
        *keys,
        "node AS other",
        "even_share",
        "explode(if(total IS NULL, array(node, NULL), array(node))) AS receiver",
    )
    edge_transitions = (
        edges.join(nodes, [*keys, "node"])
        .join(receivers, [*keys, "other"])
        .selectExpr(*keys, "node AS sender", "receiver", "weight / total AS share")
    )
    uniform_transitions = receivers.selectExpr(*keys, "NULL", "receiver", "even_share")
    # A zero-weight self-loop keeps the null node in the join when a graph has no dangling nodes.
    self_loops = nodes.select(keys).distinct().selectExpr(*keys, "NULL", "NULL", "0D")
    transitions = edge_transitions.union(uniform_transitions).union(self_loops)
    return transitions.groupBy(*keys, "sender", "receiver").agg(
        F.sum("share").alias("share")
    )


def _orient_edges(
    edges: DataFrame, keys: list[str], src_col: str, dst_col: str
) -> DataFrame:
    """Orient edges from the larger ``node`` to the smaller ``other``, dropping duplicates and self-loops."""
    endpoints = [
        greatest(src_col, dst_col).alias("node"),
        least(src_col, dst_col).alias("other"),
    ]
    return (
        edges.filter(col(src_col) != col(dst_col)).select(*keys, *endpoints).distinct()
    )


def _large_star(edges: DataFrame, keys: list[str]) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = edges.groupBy(*keys, col("node").alias("other")).agg(
        F.min("other").alias("least")
    )
    # High-degree nodes skew this join, and Spark only splits skewed keys if the aggregate is reshuffled.
    relinked_edges = edges.join(
        min_neighbours.hint("rebalance"), [*keys, "other"], "left"
    )
    return relinked_edges.select(
        *keys, "node", coalesce("least", "other").alias("other")
    ).distinct()


def _small_star(edges: DataFrame, keys: list[str]) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy(*keys, "node").agg(F.min("other").alias("least"))
    relinked_edges = edges.join(min_neighbours, [*keys, "node"]).withColumn(
        "moved", expr("if(other = least, node, other)")
    )
    return _orient_edges(relinked_edges, keys, "moved", "least")


def _is_star_forest(edges: DataFrame, keys: list[str]) -> bool:
    """Check whether every node that points to a smaller node has degree one."""
    endpoints = edges.select(
        *keys, posexplode(array("node", "other")).alias("end", "member")
    )
    degrees = endpoints.groupBy(*keys, "member").agg(
        F.min("end").alias("end"), count("*").alias("edges")
    )
    return degrees.filter("end = 0 AND edges > 1").isEmpty()


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges into stars with the same connectivity, using bounded-memory union-find."""
    parents: dict[tuple, tuple] = {}

    def find_root(node: tuple) -> tuple:
        while node in parents:
            parents[node] = parents.get(parents[node], parents[node])
            node = parents[node]
        return node

    def flush(schema: pa.Schema) -> pa.RecordBatch:
        star_edges = [(*node, find_root(node)[-1]) for node in parents]
        parents.clear()
        return pa.RecordBatch.from_struct_array(pa.array(star_edges, pa.struct(schema)))

    for batch in batches:
        for *graph_key, node, other in zip(*batch.to_pydict().values(), strict=True):
            min_root, max_root = sorted(
                [find_root((*graph_key, node)), find_root((*graph_key, other))]
            )
            if min_root != max_root:
                parents[max_root] = min_root
        if len(parents) >= _LOCAL_NODE_LIMIT:
            yield flush(batch.schema)
    if parents:
        yield flush(batch.schema)
