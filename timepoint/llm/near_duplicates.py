"""Near-duplicate document grouping with tensored MinHash LSH, verified on the full shingle sets.

The result is the same as verifying every pair in every bucket, without enumerating those pairs:

1. Documents with identical shingle sets are deduplicated into one *node*.
2. Each node is verified against the two *pivots* it shares the most buckets with, where a bucket's pivot
   is its smallest set. This connects even a very large cluster of near-duplicates in linear time.
3. A bucket that still spans several components is *unresolved*. Its nodes are pruned if too few of their
   shingles occur in other components, which removes the many nodes that only share a passage.
4. The remaining nodes are partitioned into cells of bounded size, and cells that share an unresolved
   bucket are compared.
"""

from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    first,
    isnull,
    monotonically_increasing_id,
    pmod,
    row_number,
    size,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from timepoint.llm.batches import flatten_lists, to_list_array, text_udf
from timepoint.llm.minhash import MinHashConfig, lsh_bucket_keys
from timepoint.llm.rows import (
    ROW_KEY,
    join_on_row_key,
    row_key,
    unique_column_names,
    text_or_empty,
)
from timepoint.operators.graph import connected_components
from timepoint.operators.partitioning import get_shuffle_partitions
from timepoint.workspace import materialize, release, materialize_and_release

_PIVOTS_PER_NODE = 2
_EDGES_SCHEMA = "node bigint, other bigint"


def group_near_duplicates(
    docs: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    cell_shingles: int = 200_000,
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the minimum ``doc_id`` in each document's connected component.

    A text without words has no shingles and no edges. Rows are matched on text only, even if they share
    an id. Null ids sort last, so ``component_id`` is null only if every id in the group is null.
    """
    return join_on_row_key(
        docs, _assign_groups(docs, config, cell_shingles).drop("leads")
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: MinHashConfig = MinHashConfig(),
    cell_shingles: int = 200_000,
) -> DataFrame:
    """Keep exactly one row per group, with the minimum id. Texts without words are kept once per id."""
    id_hash_col, text_hash_col, row_number_col = temp_cols = unique_column_names(
        docs, *ROW_KEY, "number"
    )
    representatives = (
        _assign_groups(docs, config, cell_shingles)
        .filter("leads")
        .select(ROW_KEY)
        .toDF(id_hash_col, text_hash_col)
    )
    non_text_cols = [
        docs[f"`{name.replace('`', '``')}`"] for name in docs.drop("text").columns
    ]
    dedup_window = Window.partitionBy(id_hash_col, text_hash_col).orderBy(
        to_json(struct(*non_text_cols))
    )
    return (
        docs.withColumns(
            dict(zip((id_hash_col, text_hash_col), row_key(), strict=True))
        )
        .withColumn(row_number_col, row_number().over(dedup_window))
        .filter(col(row_number_col) == 1)
        .join(representatives, [id_hash_col, text_hash_col])
        .drop(*temp_cols)
    )


def _assign_groups(
    docs: DataFrame, config: MinHashConfig, cell_shingles: int
) -> DataFrame:
    """Return each distinct row's shingle count, component id and group representative flag (``leads``)."""
    sketches = materialize(
        docs.select(
            *row_key(), "doc_id", config.sketch(text_or_empty()).alias("sketch")
        ).select(*ROW_KEY, "doc_id", "sketch.*")
    )
    nodes = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(
            F.min(struct("n_shingles", *ROW_KEY)).alias("rank"),
            first("halves").alias("halves"),
        )
        .select(
            monotonically_increasing_id().alias("node"), "digest", "rank.*", "halves"
        )
    )
    components = _find_components(docs, nodes, config, cell_shingles)
    digest_components = materialize_and_release(
        nodes, _with_component(nodes, components).select("digest", "component")
    )
    rows = materialize_and_release(
        sketches,
        sketches.drop("halves")
        .distinct()
        .join(digest_components, "digest", "left")
        .drop("digest"),
    )
    release(digest_components)

    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    representatives = materialize(
        rows.filter("component IS NOT NULL")
        .groupBy("component")
        .agg(F.min(sort_key).alias("leader"))
    )
    representative = coalesce("leader", sort_key)
    return rows.join(representatives, "component", "left").select(
        *ROW_KEY,
        "n_shingles",
        representative["doc_id"].alias("component_id"),
        (representative == sort_key).alias("leads"),
    )


def _find_components(
    docs: DataFrame, nodes: DataFrame, config: MinHashConfig, cell_shingles: int
) -> DataFrame:
    candidates = _find_candidates(docs, nodes)
    pivot_edges = materialize(_verify_pivot_pairs(candidates, config))
    components = connected_components(pivot_edges, [])
    unresolved_nodes = _find_unresolved_nodes(candidates, components, config)
    release(candidates)
    if unresolved_nodes.isEmpty():
        return components
    cell_edges = materialize_and_release(
        unresolved_nodes, _compare_cells(unresolved_nodes, config, cell_shingles)
    )
    if cell_edges.isEmpty():
        return components
    return connected_components(
        cell_edges.union(components.select("node", "component")), []
    )


def _find_candidates(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the nodes that may share a bucket, with their texts and ``halves`` filtered to shared half keys."""
    half_keys = nodes.select("node", explode("halves").alias("half"))
    shared_keys = materialize(
        half_keys.groupBy("half").count().filter("count > 1").select("half")
    )
    candidates = (
        half_keys.join(shared_keys, "half")
        .groupBy("node")
        .agg(collect_list("half").alias("halves"))
        .filter(size("halves") > 1)
        .join(nodes.withColumnRenamed("halves", "all_halves").drop("digest"), "node")
    )
    texts = docs.select(*row_key(), "text").dropDuplicates(ROW_KEY)
    return materialize_and_release(shared_keys, candidates.join(texts, ROW_KEY))


def _explode_buckets(nodes: DataFrame, *columns: str) -> DataFrame:
    return nodes.select(
        explode(lsh_bucket_keys("halves")).alias("bucket"), "node", *columns
    )


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    return nodes.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _verify_pivot_pairs(candidates: DataFrame, config: MinHashConfig) -> DataFrame:
    bucket_members = _explode_buckets(candidates, "n_shingles")
    pivots = materialize(
        bucket_members.groupBy("bucket")
        .agg(
            F.min(struct("n_shingles", "node"))["node"].alias("other"),
            count("*").alias("size"),
        )
        .filter("size > 1")
        .drop("size")
    )
    pivot_rank_window = Window.partitionBy("node").orderBy(desc("count"), "other")
    pairs = materialize_and_release(
        pivots,
        bucket_members.join(pivots, "bucket")
        .filter("node != other")
        .groupBy("node", "other")
        .count()
        .withColumn("choice", row_number().over(pivot_rank_window))
        .filter(col("choice") <= _PIVOTS_PER_NODE)
        .select("node", "other"),
    )

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_pivot_shingles = lru_cache(1)(config.shingles)
        for batch in batches:
            is_match = [
                config.links(
                    config.shingles(text.as_py()),
                    get_pivot_shingles(pivot_text.as_py()),
                )
                for text, pivot_text in zip(
                    batch["text"], batch["pivot_text"], strict=True
                )
            ]
            yield batch.select(["node", "other"]).filter(pa.array(is_match, pa.bool_()))

    texts = candidates.select("node", "text")
    text_pairs = pairs.join(texts, "node").join(
        texts.toDF("other", "pivot_text"), "other"
    )
    return text_pairs.mapInArrow(verify_pairs, _EDGES_SCHEMA)


def _find_unresolved_nodes(
    candidates: DataFrame, components: DataFrame, config: MinHashConfig
) -> DataFrame:
    """Return nodes in unresolved buckets that share enough shingles with other components to allow a match."""
    labelled_nodes = _with_component(
        candidates.select("node", "n_shingles", "halves"), components
    )
    bucket_members = _explode_buckets(labelled_nodes, "component", "n_shingles")
    spans_components = (F.min("component") < F.max("component")).alias("mixed")
    min_shingles = F.min("n_shingles").alias("smallest")
    unresolved_buckets = materialize(
        bucket_members.groupBy("bucket")
        .agg(min_shingles, spans_components)
        .filter("mixed")
    )
    nodes_to_check = materialize_and_release(
        unresolved_buckets,
        bucket_members.join(unresolved_buckets, "bucket")
        .groupBy("node")
        .agg(F.min("component").alias("component"), F.min("smallest").alias("smallest"))
        .join(candidates, "node"),
    )

    def shingle_hashes(texts: list[str]) -> pa.Array:
        return to_list_array(
            [config.shingle_hashes(text).view(np.int64) for text in texts]
        )

    shingle = explode(text_udf(shingle_hashes, "array<bigint>")("text")).alias(
        "shingle"
    )
    shingles = nodes_to_check.select("node", "component", shingle)
    shared_shingles = materialize(
        shingles.groupBy("shingle").agg(spans_components).filter("mixed")
    )
    # At Jaccard threshold t, matching sets overlap by at least t / (1 + t) of the sum of their sizes.
    numerator, denominator = config.threshold.as_integer_ratio()
    has_min_overlap = col("count") * (numerator + denominator) >= numerator * expr(
        "n_shingles + smallest"
    )
    unresolved_nodes = materialize(
        nodes_to_check.join(
            shingles.join(shared_shingles, "shingle").groupBy("node").count(), "node"
        )
        .filter(has_min_overlap)
        .select("node", "component", "n_shingles", "halves", "all_halves", "text")
    )
    release(nodes_to_check, shared_shingles)
    return unresolved_nodes


def _compare_cells(
    unresolved_nodes: DataFrame, config: MinHashConfig, cell_shingles: int
) -> DataFrame:
    """Return edges that connect any two components with a matching pair of nodes in the same bucket."""

    def compare_tile(tile: pa.Table) -> pa.Table:
        nodes, cells, components = (
            tile[name].to_numpy().copy() for name in ("node", "cell", "component")
        )
        half_keys = flatten_lists(tile["all_halves"])[0].reshape(len(nodes), -1)
        get_shingles = cache(lambda row: config.shingles(tile["text"][row].as_py()))
        is_single_cell = cells.min() == cells.max()
        edges = []
        for row in range(len(nodes)):
            candidate_rows = np.flatnonzero(
                (components[:row] != components[row])
                & (is_single_cell | (cells[:row] != cells[row]))
            )
            for other in candidate_rows[
                (half_keys[candidate_rows] == half_keys[row]).sum(axis=1) > 1
            ].tolist():
                if components[other] != components[row] and config.links(
                    get_shingles(row), get_shingles(other)
                ):
                    components[components == components[other]] = components[row]
                    edges.append((row, other))
        return pa.table(
            list(nodes[np.array(edges, int).reshape(-1, 2).T]), ["node", "other"]
        )

    cells, tiles = _build_tiles(unresolved_nodes, cell_shingles)
    return (
        unresolved_nodes.select("node", "component", "all_halves", "text")
        .join(cells, "node")
        .join(
            tiles.select("tile", explode(array_distinct("tile")).alias("cell")), "cell"
        )
        .repartition(get_shuffle_partitions(unresolved_nodes.sparkSession), "tile")
        .groupBy("tile")
        .applyInArrow(compare_tile, _EDGES_SCHEMA)
    )


def _build_tiles(
    unresolved_nodes: DataFrame, cell_shingles: int
) -> tuple[DataFrame, DataFrame]:
    """Return each node's ``cell`` and each ``tile``, a cell pair (or self-pair) sharing an unresolved bucket.

    Nodes are partitioned by the largest component in their buckets, with that component's members kept
    separate from the other nodes. This keeps tiles dense in candidate pairs and avoids comparing the cells
    of a very large component with each other.
    """
    component_sizes = materialize(unresolved_nodes.groupBy("component").count())
    nodes_with_size = unresolved_nodes.join(component_sizes, "component").withColumn(
        "group", struct("count", "component")
    )
    bucket_members = _explode_buckets(nodes_with_size, "group", "n_shingles")
    largest_components = materialize(
        bucket_members.groupBy("bucket")
        .agg(
            F.max("group").alias("main"),
            (F.min("group") < F.max("group")).alias("open"),
        )
        .filter("open")
    )
    node_partitions = materialize(
        bucket_members.join(largest_components, "bucket")
        .groupBy("node", "group", "n_shingles")
        .agg(F.max("main").alias("main"))
        .select(
            "node",
            "n_shingles",
            xxhash64("main", col("main") == col("group")).alias("pack"),
        )
    )
    num_cells = ceil(F.sum("n_shingles") / cell_shingles).alias("parts")
    cell_counts = materialize(node_partitions.groupBy("pack").agg(num_cells))
    cell_id = xxhash64("pack", pmod(xxhash64("node"), "parts")).alias("cell")
    cells = materialize(
        node_partitions.join(cell_counts, "pack").select("node", cell_id)
    )
    # Assign cells before exploding nodes into buckets, so a duplicate cluster is shuffled once per cell.
    bucket_cell_members = _explode_buckets(
        nodes_with_size.join(cells, "node"), "group", "cell"
    )
    smallest_components = materialize(
        bucket_cell_members.groupBy("bucket", "cell").agg(F.min("group").alias("group"))
    )
    has_minority_component = (col("group") < col("main")).alias("stray")
    bucket_cells = materialize(
        smallest_components.join(largest_components, "bucket").select(
            "bucket", "cell", has_minority_component
        )
    )
    release(
        component_sizes,
        largest_components,
        node_partitions,
        cell_counts,
        smallest_components,
    )
    minority_cells = bucket_cells.filter("stray").select(
        "bucket", col("cell").alias("stray_cell")
    )
    tiles = minority_cells.join(bucket_cells, "bucket").select(
        sort_array(array("stray_cell", "cell")).alias("tile")
    )
    return cells, tiles.distinct()
