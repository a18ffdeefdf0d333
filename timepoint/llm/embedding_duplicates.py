"""Cluster near-duplicate embeddings using an approximate nearest-neighbour graph with a recall audit."""

import math
import warnings
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    exists,
    expr,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import FloatType

from timepoint.llm.batches import flatten_lists
from timepoint.llm.neighbour_descent import (
    NNDescentConfig,
    group_by_dimension,
    pairwise_cosine_similarity,
    run_nn_descent,
    scale_vectors,
)
from timepoint.llm.rows import unique_column_names
from timepoint.operators.graph import connected_components
from timepoint.operators.partitioning import get_shuffle_partitions
from timepoint.workspace import (
    materialize,
    materialize_and_count,
    release,
    materialize_and_release,
)

_BLOCK_ROWS = 1_024
_CENTRES_PER_PASS = 4_096
_AUDITED_VALUES_PER_PASS = 1 << 22
# Tolerance in radians, so rounding error cannot put a vector in a dense component's core or out of its range.
_MARGIN = 1e-6


@dataclass(frozen=True)
class RecallAudit:
    """Sample size, target recall and attempt limit for the brute-force recall check.

    The sample starts with ``queries`` vectors and grows until ``min_linked`` of them have a true link, or
    until it covers every vector.
    """

    queries: int = 2_000
    min_recall: float = 0.95
    max_attempts: int = 4
    min_linked: int = 100


@dataclass(frozen=True)
class EmbeddingGroups:
    """The input rows with their group assignments, and the link recall measured on the audit sample.

    ``recall`` is None if there are no true links between distinct vectors.
    """

    rows: DataFrame
    recall: float | None


def group_similar_embeddings(
    embeddings: DataFrame,
    config: NNDescentConfig = NNDescentConfig(),
    audit: RecallAudit = RecallAudit(),
) -> EmbeddingGroups:
    """Add ``n_links`` (number of other linked rows) and ``component_id`` (the component's minimum ``vec_id``).

    Every link has a double-precision cosine similarity at or above the threshold. Some links may be missed,
    depending on the partitioning. While the audited recall is too low, the search continues with twice as
    many trees, and it warns if it runs out of attempts. If links saturate a vector's neighbour list, all
    links of every vector in its connected component are found by exact comparison.

    An ``embedding`` that is null, empty or zero, or contains a null or non-finite value, is never linked,
    nor are vectors of different dimensions. Duplicate rows are linked to each other. Null ids are ignored
    when taking the minimum.
    """
    is_float32 = (
        embeddings.select("embedding").schema[0].dataType.elementType == FloatType()
    )
    vector = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    points = materialize(
        embeddings.filter(_is_finite_nonzero(vector))
        .groupBy(vector.alias("vector"))
        .agg(F.count("*").alias("copies"), F.min("vec_id").alias("least_id"))
        .withColumn("node", monotonically_increasing_id())
    )
    neighbours, trees = None, range(config.trees)
    for _ in range(audit.max_attempts):
        neighbours = run_nn_descent(points, config, trees, neighbours)
        nodes = _compute_link_counts(
            points, neighbours.filter(config.is_link()).select("node", "other"), config
        )
        recall = _estimate_recall(nodes, config.threshold, audit)
        if recall is None or recall >= audit.min_recall:
            break
        trees = range(trees.stop, 2 * trees.stop)
    else:
        warnings.warn(f"the audited recall is only {recall:.3f}", stacklevel=2)

    (join_key,) = unique_column_names(embeddings, "vector")
    component_ids = materialize(
        nodes.groupBy("component").agg(F.min("least_id").alias("component_id"))
    )
    assignments = nodes.join(component_ids, "component").selectExpr(
        f"vector AS {join_key}", "links + copies - 1 AS n_links", "component_id"
    )
    rows = (
        embeddings.withColumn(join_key, vector)
        .drop("n_links", "component_id")
        .join(assignments, join_key, "left")
        .withColumn("n_links", zeroifnull("n_links"))
        .withColumn("component_id", coalesce("component_id", "vec_id"))
    )
    return EmbeddingGroups(rows.drop(join_key), recall)


def _compute_link_counts(
    points: DataFrame, links: DataFrame, config: NNDescentConfig
) -> DataFrame:
    """Add each point's ``component`` and ``links``, the number of linked rows with a different vector."""
    symmetric_links = links.withColumn("own", lit(True)).union(
        links.select("other", "node", lit(False))
    )
    degrees = (
        symmetric_links.groupBy("node", "other")
        .agg(F.max("own").alias("own"))
        .join(points.selectExpr("node AS other", "copies"), "other")
        .groupBy("node")
        .agg(
            F.sum("copies").alias("links"),
            (count_if("own") >= config.max_neighbours).alias("crowded"),
        )
    )
    nodes, n_saturated = materialize_and_count(
        points.join(degrees, "node", "left")
        .fillna({"links": 0, "crowded": False})
        .join(connected_components(links, []), "node", "left")
        .withColumn("component", coalesce("component", "node")),
        col("crowded"),
    )
    if not n_saturated:
        return nodes
    partial_counts = _count_dense_component_links(nodes, config.threshold)
    merged_components = connected_components(
        partial_counts.selectExpr("component AS node", "crowd AS other"), []
    )
    component_mapping = merged_components.selectExpr(
        "node AS component", "component AS merged"
    )
    # Exact counts replace approximate ones for dense component members. Non-members have no
    # neighbour-list links to that component, so their counts are added.
    exact_counts = partial_counts.groupBy("node").agg(
        expr("sum(near) FILTER (WHERE component = crowd) AS as_member"),
        F.sum("near").alias("as_guest"),
    )
    updated_nodes = materialize(
        nodes.join(exact_counts, "node", "left")
        .join(component_mapping, "component", "left")
        .withColumn(
            "links", expr("coalesce(as_member - copies, links + as_guest, links)")
        )
        .withColumn("component", coalesce("merged", "component"))
        .select(nodes.columns)
    )
    release(nodes, partial_counts)
    return updated_nodes


def _count_dense_component_links(nodes: DataFrame, threshold: float) -> DataFrame:
    """Return partial link counts (``near``) per point, over all pairs involving a dense component member.

    A dense component (``crowd``) has at least one neighbour list saturated with links. Its *core* is the
    members within half the threshold angle of its centroid, which are all linked to each other. Other pairs
    are compared block by block, unless their angles from the centroid differ too much for a link. The pairs
    themselves are never materialized.
    """

    def count_tile_links(tile: pa.Table) -> pa.Table:
        matrix = scale_vectors(tile["vector"])[0].reshape(len(tile), -1)
        left_mask = tile["side"].to_numpy() == 0
        copies = tile["copies"].to_numpy()
        right_mask = left_mask if left_mask.all() else ~left_mask
        links = (
            pairwise_cosine_similarity(matrix[left_mask], matrix[right_mask])
            >= threshold
        )
        n_links = np.zeros(len(tile), np.int64)
        n_links[right_mask], n_links[left_mask] = (
            copies[left_mask] @ links,
            links @ copies[right_mask],
        )
        return (
            tile.select(["crowd", "component", "node"])
            .append_column("near", [n_links])
            .filter(n_links > 0)
        )

    candidates = _dense_component_candidates(nodes, threshold)
    blocks = materialize(
        candidates.groupBy("crowd", "block").agg(
            F.min("angle").alias("low"), F.max("angle").alias("high")
        )
    )
    tiles = (
        blocks.alias("a")
        .join(blocks.alias("b"), "crowd")
        .filter("a.block <= b.block AND (a.block.member OR b.block.member)")
        .filter("NOT (a.block.core AND b.block.core)")
        .filter(
            expr("greatest(a.low - b.high, b.low - a.high)")
            <= math.acos(threshold) + _MARGIN
        )
        .selectExpr("array_distinct(array(a.block, b.block)) AS tile")
    )
    tile_counts = (
        tiles.select("tile", posexplode("tile").alias("side", "block"))
        .join(candidates.drop("angle"), "block")
        .repartition(get_shuffle_partitions(nodes.sparkSession), "tile")
        .groupBy("tile")
        .applyInArrow(
            count_tile_links, "crowd bigint, component bigint, node bigint, near bigint"
        )
    )
    cores = candidates.filter("block.core")
    core_sizes = materialize(cores.groupBy("crowd").agg(F.sum("copies").alias("near")))
    counts = materialize(
        tile_counts.union(cores.join(core_sizes, "crowd").select(tile_counts.columns))
    )
    release(candidates, blocks, core_sizes)
    return counts


def _dense_component_candidates(nodes: DataFrame, threshold: float) -> DataFrame:
    """Return each dense component's members, plus all non-members close enough to possibly link to one.

    Candidates are bucketed into rings by ``angle`` from the centroid, then hashed into a ``block``.
    """
    link_angle = math.acos(threshold)
    bounds, n_components = _dense_component_bounds(nodes)
    n_passes = math.ceil(n_components / _CENTRES_PER_PASS)
    pass_id = pmod(xxhash64("component"), lit(n_passes))
    matches = [
        materialize(
            _find_points_in_range(nodes, bounds.filter(pass_id == n), link_angle)
        )
        for n in range(n_passes)
    ]
    points = (
        reduce(DataFrame.union, matches)
        .withColumn("member", expr("component = crowd"))
        .withColumn(
            "ring", floor((col("angle") + _MARGIN) / max(link_angle / 2, _MARGIN))
        )
        .withColumn("core", expr("member AND ring = 0"))
    )
    group_cols = ["crowd", "member", "ring", "core"]
    block_counts = materialize(
        points.groupBy(group_cols).agg(ceil(F.count("*") / _BLOCK_ROWS).alias("parts"))
    )
    block = struct(*group_cols, pmod(xxhash64("node"), "parts").alias("part"))
    candidates = materialize(
        points.join(block_counts, group_cols).select(
            *matches[0].columns, block.alias("block")
        )
    )
    release(bounds, block_counts, *matches)
    return candidates


def _dense_component_bounds(nodes: DataFrame) -> tuple[DataFrame, int]:
    """Return each dense component's ``centre`` and angular ``radius``, and the number of such components."""
    centroids = materialize(
        nodes.filter("crowded")
        .select("component", posexplode("vector"))
        .groupBy("component", "pos")
        .agg(avg("col").alias("mean"))
        .groupBy("component")
        .agg(sort_array(collect_list(struct("pos", "mean")))["mean"].alias("centre"))
        # Fall back to an arbitrary direction if the mean is zero or non-finite.
        .withColumn(
            "centre",
            when(_is_finite_nonzero(col("centre")), col("centre")).otherwise(
                array_repeat(lit(1.0), F.size("centre"))
            ),
        )
    )

    @arrow_udf("double")
    def compute_angle(vectors: pa.Array, row_centroids: pa.Array) -> pa.Array:
        (x, offsets), (y, _) = scale_vectors(vectors), scale_vectors(row_centroids)
        dot_product, *squared_norms = np.add.reduceat(
            [x * y, x**2, y**2], offsets[:-1], axis=1
        )
        return pa.array(
            np.arccos(
                (dot_product / np.sqrt(squared_norms[0] * squared_norms[1])).clip(-1, 1)
            )
        )

    angles = nodes.join(centroids, "component").select(
        "component", compute_angle("vector", "centre").alias("angle")
    )
    radii = angles.groupBy("component").agg(F.max("angle").alias("radius"))
    bounds_and_count = materialize_and_count(
        centroids.join(radii, "component"), lit(True)
    )
    release(centroids)
    return bounds_and_count


def _find_points_in_range(
    nodes: DataFrame, bounds: DataFrame, link_angle: float
) -> DataFrame:
    """Pair each dense component with the points within ``radius + link_angle`` of its centroid."""
    bounds = bounds.toArrow()
    component_ids = bounds["component"].to_numpy()
    centroids_by_dim = group_by_dimension(bounds["centre"])
    max_angles = bounds["radius"].to_numpy() + link_angle + _MARGIN
    min_cosines = np.where(max_angles < math.pi, np.cos(max_angles), -np.inf)

    def match_centroids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _split_batches(batches):
            for dim, (rows, matrix) in group_by_dimension(block["vector"]).items():
                if dim in centroids_by_dim:
                    centroid_rows, centroids = centroids_by_dim[dim]
                    similarities = pairwise_cosine_similarity(matrix, centroids)
                    i, j = np.nonzero(similarities >= min_cosines[centroid_rows])
                    pairs = block.take(rows[i]).append_column(
                        "crowd", pa.array(component_ids[centroid_rows[j]])
                    )
                    yield pairs.append_column(
                        "angle", pa.array(np.arccos(similarities[i, j].clip(-1, 1)))
                    )

    points = nodes.select("component", "node", "vector", "copies")
    return points.mapInArrow(
        match_centroids, points.selectExpr("*", "0L AS crowd", "0D AS angle").schema
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    return is_finite & exists(vector, lambda value: value != 0)


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return chain.from_iterable(
        pa.table(batch).to_batches(_BLOCK_ROWS) for batch in batches
    )


def _estimate_recall(
    nodes: DataFrame, threshold: float, audit: RecallAudit
) -> float | None:
    """Estimate recall by brute force, sampling distinct vectors until enough of them have true links.

    Returns the lower of micro-averaged (per-link) and macro-averaged (per-vector) recall, so that dense
    components cannot mask missed pairs. Returns None if no vector has a true link.
    """
    found_counts = true_counts = np.zeros(0, np.int64)
    for sample in _iter_samples(nodes, audit.queries):
        exact_counts = _count_exact_links(sample, nodes, threshold)
        found_counts = np.append(
            found_counts, sample["links"].to_numpy()[exact_counts > 0]
        )
        true_counts = np.append(true_counts, exact_counts[exact_counts > 0])
        if len(true_counts) >= max(audit.min_linked, 1):
            break
    return (
        float(
            min(
                found_counts.sum() / true_counts.sum(),
                np.mean(found_counts / true_counts),
            )
        )
        if len(true_counts)
        else None
    )


def _iter_samples(nodes: DataFrame, size: int) -> Iterator[pa.Table]:
    """Yield all points in hash order, in samples that double in size up to the memory limit."""
    remaining = points = nodes.select(
        xxhash64("vector").alias("hash"), "node", "vector", "copies", "links"
    )
    while len(sample := remaining.orderBy("hash", "node").limit(size).toArrow()):
        yield sample
        if len(sample) < size:
            break
        last_hash = sample["hash"][-1].as_py()
        last_node = sample["node"][-1].as_py()
        remaining = points.filter(
            f"hash > {last_hash} OR hash = {last_hash} AND node > {last_node}"
        )
        n_values = len(flatten_lists(sample["vector"])[0])
        size = max(min(2 * size, size * _AUDITED_VALUES_PER_PASS // n_values), 1)


def _count_exact_links(
    sample: pa.Table, nodes: DataFrame, threshold: float
) -> np.ndarray:
    """For each sampled point, count the rows with a different vector that meet the similarity threshold."""
    queries_by_dim = group_by_dimension(sample["vector"])
    n_queries = len(sample)

    def count_partition_links(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        n_links = np.zeros(n_queries, np.int64)
        for block in _split_batches(batches):
            copies = block["copies"].to_numpy()
            for dim, (rows, matrix) in group_by_dimension(block["vector"]).items():
                if dim in queries_by_dim:
                    query_ids, queries = queries_by_dim[dim]
                    for start in range(0, len(query_ids), _BLOCK_ROWS):
                        chunk = slice(start, start + _BLOCK_ROWS)
                        n_links[query_ids[chunk]] += (
                            pairwise_cosine_similarity(queries[chunk], matrix)
                            >= threshold
                        ) @ copies[rows]
        yield pa.record_batch(
            {"query": np.flatnonzero(n_links), "near": n_links[n_links > 0]}
        )

    partial_counts = nodes.select("vector", "copies").mapInArrow(
        count_partition_links, "query bigint, near bigint"
    )
    exact_counts = -sample["copies"].to_numpy()
    for query_id, count in partial_counts.groupBy("query").sum("near").collect():
        exact_counts[query_id] += count
    return exact_counts
