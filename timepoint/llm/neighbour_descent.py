"""Approximate k-nearest-neighbour graph by cosine similarity, refined by comparing neighbours of neighbours.

Implements NN-descent (Dong, Charikar and Li, "Efficient K-Nearest Neighbor Graph Construction for Generic
Similarity Measures", 2011), initialised from the leaves of random-projection trees.

*Points* have a ``node`` and a ``vector``. *Neighbour lists* have one row per ``node`` and neighbour
(``other``), with their similarity (``closeness``) and a flag for new entries (``fresh``). Similarity is the
cosine capped at the threshold, and a pair that reaches the threshold is a *link*. Ties between links are
broken by lowest node id, so the nodes of a dense cluster converge on the same few neighbours.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    count_if,
    desc,
    floor,
    lit,
    log2,
    posexplode,
    row_number,
    size,
    when,
    xxhash64,
)

from timepoint.llm.batches import flatten_lists, concat_ranges, run_starts
from timepoint.operators.partitioning import get_shuffle_partitions
from timepoint.workspace import materialize, materialize_and_count, release

_CANDIDATES_SCHEMA = "node bigint, other bigint, closeness double"
_CODE_BITS = 64


@dataclass(frozen=True)
class NNDescentConfig:
    """Cosine similarity threshold for linking vectors, and limits on the search for such pairs.

    A neighbour list's capacity starts at ``neighbours`` and doubles whenever it fills with links, up to
    ``max_neighbours``. Iteration stops when a round finds no new link, or after ``max_rounds``.
    """

    threshold: float = 0.9
    neighbours: int = 8
    max_neighbours: int = 64
    trees: int = 12
    leaf_size: int = 256
    max_rounds: int = 6

    def is_link(self) -> Column:
        """Return whether a neighbour list entry meets the similarity threshold."""
        return col("closeness") >= self.threshold


def run_nn_descent(
    points: DataFrame,
    config: NNDescentConfig,
    tree_ids: range,
    neighbour_lists: DataFrame | None = None,
) -> DataFrame:
    """Merge leaf neighbours from the given trees into any existing neighbour lists, then refine the result."""
    neighbour_lists, _ = _merge(
        neighbour_lists, _leaf_neighbours(points, config, tree_ids), config
    )
    for _ in range(config.max_rounds):
        states = materialize(
            _neighbour_list_states(neighbour_lists, config).join(
                points.select("node", "vector"), "node"
            )
        )
        neighbour_lists, num_new_links = _merge(
            neighbour_lists,
            _neighbours_of_neighbours(states, neighbour_lists, config),
            config,
        )
        release(states)
        if not num_new_links:
            break
    return neighbour_lists


def pairwise_cosine_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the cosine similarity between each row of ``left`` and each row of ``right``."""
    return (
        left
        @ right.T
        / np.sqrt(np.outer((left * left).sum(axis=1), (right * right).sum(axis=1)))
    )


def scale_vectors(vectors: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return flattened doubles and offsets, scaling each vector by a power of two to keep its squares in range."""
    values, offsets = flatten_lists(vectors)
    exponents = np.frexp(np.maximum.reduceat(np.abs(values), offsets[:-1]))[1]
    return (
        np.ldexp(values.astype(np.float64), -np.repeat(exponents, np.diff(offsets))),
        offsets,
    )


def group_by_dimension(
    vectors: pa.Array | pa.ChunkedArray,
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each vector dimension to its row indices and the matrix of their scaled vectors."""
    values, offsets = scale_vectors(vectors)
    dims = np.diff(offsets)
    rows_by_dim = {dim: np.flatnonzero(dims == dim) for dim in np.unique(dims).tolist()}
    return {
        dim: (rows, values[concat_ranges(offsets[rows], dims[rows])].reshape(-1, dim))
        for dim, rows in rows_by_dim.items()
    }


def _leaf_neighbours(
    points: DataFrame, config: NNDescentConfig, tree_ids: range
) -> DataFrame:
    """Sort points by each tree's random-hyperplane hash, then find neighbours within equal-sized leaves."""

    @arrow_udf("array<bigint>")
    def compute_tree_codes(vectors: pa.Array) -> pa.Array:
        codes = np.zeros((len(vectors), len(tree_ids)), np.int64)
        for dim, (rows, matrix) in group_by_dimension(vectors).items():
            for column, tree_id in enumerate(tree_ids):
                hyperplanes = np.random.default_rng(tree_id).standard_normal(
                    (dim, _CODE_BITS)
                )
                codes[rows, column] = (
                    np.packbits(matrix @ hyperplanes > 0, axis=1).view(">i8").ravel()
                )
        return pa.FixedSizeListArray.from_arrays(codes.ravel(), len(tree_ids)).cast(
            pa.list_(pa.int64())
        )

    def search_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in _rebatch_by_key(batches, "tree", config.leaf_size):
            leaf_similarities = _compare_within_groups(table, bounds, config)
            yield _build_candidates_batch(
                [
                    _select_nearest_neighbours(nodes, similarity, config)
                    for _, nodes, similarity in leaf_similarities
                ]
            )

    # Vectors of different dimensions go in separate trees, and each tree breaks ties differently.
    tree_key = xxhash64(col("pos") + tree_ids.start, size("vector"))
    sort_keys = ["tree", "code", xxhash64("tree", "node")]
    return (
        points.select(
            "node",
            "vector",
            posexplode(compute_tree_codes("vector")).alias("pos", "code"),
        )
        .select(tree_key.alias("tree"), "code", "node", "vector")
        .repartitionByRange(get_shuffle_partitions(points.sparkSession), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(search_leaves, _CANDIDATES_SCHEMA)
    )


def _neighbour_list_states(
    neighbour_lists: DataFrame, config: NNDescentConfig
) -> DataFrame:
    """Return each node's neighbours, the minimum similarity for a new one, and whether more links fit."""
    return neighbour_lists.groupBy("node").agg(
        collect_list("other").alias("listed"),
        when(count("*") >= config.neighbours, F.min("closeness"))
        .otherwise(-1.0)
        .alias("floor"),
        (count_if(config.is_link()) < config.max_neighbours).alias("has_room"),
    )


def _neighbours_of_neighbours(
    states: DataFrame, neighbour_lists: DataFrame, config: NNDescentConfig
) -> DataFrame:
    """Run the local join: compare each centre's neighbours pairwise, skipping pairs where neither is new."""

    def run_local_join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in _rebatch_by_key(batches, "centre"):
            min_similarity = table["floor"].to_numpy()
            is_old = ~table["fresh"].to_numpy()
            neighbour_ids, offsets = flatten_lists(table["listed"])
            lengths, candidates = np.diff(offsets), []
            for rows, nodes, similarity in _compare_within_groups(
                table, bounds, config
            ):
                similarity[
                    (similarity < min_similarity[rows, None])
                    | np.outer(is_old[rows], is_old[rows])
                ] = -np.inf
                existing_neighbours = neighbour_ids[
                    offsets[rows.start] : offsets[rows.stop]
                ]
                indices = nodes.searchsorted(existing_neighbours) % len(nodes)
                in_group = nodes[indices] == existing_neighbours
                similarity[
                    np.repeat(np.arange(len(nodes)), lengths[rows])[in_group],
                    indices[in_group],
                ] = -np.inf
                candidates.append(_select_nearest_neighbours(nodes, similarity, config))
            yield _build_candidates_batch(candidates)

    forward_neighbours = neighbour_lists.selectExpr(
        "node AS centre", "other AS node", "fresh"
    )
    # A node's in-degree is unbounded, so keep only its most similar reverse neighbours.
    reverse_rank_window = Window.partitionBy("other").orderBy(desc("closeness"), "node")
    reverse_neighbours = (
        neighbour_lists.withColumn("rank", row_number().over(reverse_rank_window))
        .filter(col("rank") <= config.max_neighbours)
        .filter((col("rank") <= config.neighbours) | config.is_link())
        .selectExpr("other AS centre", "node", "fresh")
    )
    centres = states.filter("has_room").selectExpr("node AS centre")
    return (
        forward_neighbours.union(reverse_neighbours)
        .union(centres.selectExpr("centre", "centre AS node", "false AS fresh"))
        .join(centres, "centre")
        .groupBy("centre", "node")
        .agg(F.max("fresh").alias("fresh"))
        .join(states.drop("has_room"), "node")
        .repartition(get_shuffle_partitions(neighbour_lists.sparkSession), "centre")
        .sortWithinPartitions("centre", "node")
        .mapInArrow(run_local_join, _CANDIDATES_SCHEMA)
    )


def _merge(
    neighbour_lists: DataFrame | None, candidates: DataFrame, config: NNDescentConfig
) -> tuple[DataFrame, int]:
    """Merge candidates into the neighbour lists, growing saturated ones. Return the lists and new link count."""
    entries = candidates.withColumn("fresh", lit(True))
    if neighbour_lists is not None:
        entries = entries.union(neighbour_lists.withColumn("fresh", lit(False)))
    node_window = Window.partitionBy("node")
    num_links = count_if(config.is_link()).over(node_window)
    num_doublings = when(
        num_links >= config.neighbours, floor(log2(num_links / config.neighbours)) + 1
    ).otherwise(0)
    merged = materialize_and_count(
        entries.groupBy("node", "other")
        .agg(F.max("closeness").alias("closeness"), F.min("fresh").alias("fresh"))
        .withColumn(
            "rank", row_number().over(node_window.orderBy(desc("closeness"), "other"))
        )
        .filter(col("rank") <= config.max_neighbours)
        .withColumn("room", config.neighbours * F.pow(2, num_doublings))
        .filter("rank <= room")
        .drop("rank", "room"),
        col("fresh") & config.is_link(),
    )
    if neighbour_lists is not None:
        release(neighbour_lists)
    return merged


def _rebatch_by_key(
    batches: Iterator[pa.RecordBatch], key: str, max_rows: int = 1 << 30
) -> Iterator[tuple[pa.Table, list[int]]]:
    """Rebatch key-sorted input into tables and the offsets of their complete groups, split at ``max_rows``."""
    pending_batches = []
    for batch in batches:
        table = pa.Table.from_batches([*pending_batches, batch])
        runs = pairwise([*run_starts(table[key].to_numpy()).tolist(), len(table)])
        bounds = [
            bound for start, end in runs for bound in range(start, end, max_rows)
        ] or [0]
        if len(bounds) > 1:
            yield table, bounds
        pending_batches = table.slice(bounds[-1]).to_batches()
    if pending_batches:
        yield (table := pa.Table.from_batches(pending_batches)), [0, len(table)]


def _compare_within_groups(
    table: pa.Table, bounds: list[int], config: NNDescentConfig
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each group's row slice, sorted node ids and capped similarity matrix, with self-pairs masked."""
    all_nodes = table["node"].to_numpy()
    values, offsets = scale_vectors(table["vector"])
    for start, end in pairwise(bounds):
        order = all_nodes[start:end].argsort()
        matrix = values[offsets[start] : offsets[end]].reshape(end - start, -1)[order]
        similarity = np.minimum(
            pairwise_cosine_similarity(matrix, matrix), config.threshold
        )
        np.fill_diagonal(similarity, -np.inf)
        yield slice(start, end), all_nodes[start:end][order], similarity


def _select_nearest_neighbours(
    nodes: np.ndarray, similarity: np.ndarray, config: NNDescentConfig
) -> tuple[np.ndarray, ...]:
    """Select each node's top-k neighbours plus ties, such as further links, up to ``max_neighbours``."""
    kth = max(len(nodes) - config.neighbours, 0)
    top_k_mask = (
        similarity >= np.partition(similarity, kth, axis=1)[:, kth, None]
    ) & np.isfinite(similarity)
    rows, columns = np.nonzero(top_k_mask)
    columns = columns[np.lexsort((-similarity[top_k_mask], rows))]
    within_limit = (
        np.arange(len(rows)) - rows.searchsorted(rows) < config.max_neighbours
    )
    return (
        nodes[rows[within_limit]],
        nodes[columns[within_limit]],
        similarity[rows[within_limit], columns[within_limit]],
    )


def _build_candidates_batch(candidates: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    columns = [np.concatenate(column) for column in zip(*candidates, strict=True)]
    return pa.record_batch(columns, ["node", "other", "closeness"])
