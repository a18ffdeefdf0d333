"""Exact substring deduplication across a corpus, using sharded suffix arrays.

A *window* is a substring of the minimum match length. Per-shard suffix arrays only give a corpus-wide
result if identical windows land in the same shard, so windows are partitioned by content:

1. A window's *anchor* (minimizer) is the minimum hash of its fixed-length substrings. Identical windows
   have the same anchor, and adjacent ones usually do. A window whose anchor occurs once cannot repeat.
2. The remaining windows are grouped by the anchor's ``home``, one of the blocks that contain it. All
   anchors of a duplicated passage select the same home, so the passage is shuffled as one segment.
3. These groups are packed into shards, where duplicates are adjacent in the suffix array.
4. Oversized groups are split into parts by salting. Each part also emits one digest per distinct window,
   which is used to detect duplicates across parts.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    floor,
    inline,
    inline_outer,
    lag,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)
from xxhash import xxh3_128_digest

from timepoint.llm.batches import concat_ranges, run_starts, mix_bits, text_udf
from timepoint.llm.rows import (
    ROW_KEY,
    join_on_row_key,
    between,
    apply_to_text_bytes,
    row_key,
    text_or_empty,
)
from timepoint.llm.suffix_array import permuted_lcp_array, suffix_array
from timepoint.operators.partitioning import get_shuffle_partitions
from timepoint.workspace import materialize, release, materialize_and_release

_BLOCK_WINDOWS = 1 << 16
_HASH_BASE = 0xD1342543DE82EF95
_RUN_FIELDS = ("anchor", "first", "last", "sites")
_FINDINGS_SCHEMA = (
    "id_hash bigint, text_hash bigint, first bigint, last bigint, digest binary"
)

Occurrences = set[tuple[int, int, int]]


def remove_repeated_spans(
    docs: DataFrame, min_bytes: int = 400, shard_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` UTF-8 bytes that occurs more than once.

    Adds ``removed_spans``, the sorted, merged byte ranges (``start`` and exclusive ``end``), and
    ``kept_bytes``, the remaining bytes. A span may split a character, so these may not be valid UTF-8.

    All occurrences are removed, including the first. Matches do not cross document boundaries, but may
    repeat and overlap within a document. Duplicate rows count as separate occurrences. Texts that are
    null, empty or shorter than ``min_bytes`` have no spans.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    segments = plan_candidate_segments(
        docs, min_bytes, part_bytes=max(shard_bytes // 4, 1)
    )
    findings = materialize_and_release(
        segments,
        _extract_segments(docs, segments, min_bytes)
        .repartition(get_shuffle_partitions(docs.sparkSession), "part")
        .sortWithinPartitions("part")
        .mapInArrow(partial(_search_shards, min_bytes, shard_bytes), _FINDINGS_SCHEMA),
    )
    spans = materialize_and_release(findings, _merge_spans(findings, min_bytes))
    return (
        join_on_row_key(docs, spans)
        .withColumn("removed_spans", coalesce("removed_spans", array()))
        .withColumn("kept_bytes", apply_to_text_bytes(_remove_spans))
    )


class AnchorFinder:
    """Finds runs of consecutive windows that share an anchor."""

    def __init__(self, min_bytes: int):
        self._window = min_bytes
        # N-grams per window: the largest power of two that keeps each n-gram at least a third of the window.
        self._choices = 1 << max(2 * min_bytes // 3, 1).bit_length() - 1
        self._gram = min_bytes - self._choices + 1
        self._byte_hashes = mix_bits(np.arange(256, dtype=np.uint64))
        self._powers, self._inverse_powers = (
            np.cumprod(np.full(_BLOCK_WINDOWS + min_bytes, base, np.uint64))
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
        )

    def runs(self, data: bytes) -> np.ndarray:
        """Return one row per run: anchor, first and last window offsets, and anchor occurrence count."""
        text = np.frombuffer(data, np.uint8)
        offsets = range(0, len(text) - self._window + 1, _BLOCK_WINDOWS)
        return np.concatenate(
            [
                np.empty((0, 4), np.int64),
                *(self._block_runs(text, pos) for pos in offsets),
            ]
        )

    def _block_runs(self, text: np.ndarray, offset: int) -> np.ndarray:
        block = text[offset : offset + _BLOCK_WINDOWS + self._window - 1]
        prefix_sums = np.zeros(len(block) + 1, np.uint64)
        np.cumsum(
            self._byte_hashes.take(block) * self._powers[: len(block)],
            out=prefix_sums[1:],
        )
        hashes = prefix_sums[self._gram :] - prefix_sums[: -self._gram]
        hashes = (hashes * self._inverse_powers[: len(hashes)]).view(np.int64)
        anchors, width = hashes, 1
        while width < self._choices:
            anchors = np.minimum(anchors[:-width], anchors[width:])
            width = 2 * width

        first_indices = run_starts(anchors)
        is_new_occurrence = hashes[self._choices - 1 :] == anchors
        is_new_occurrence[first_indices] = True
        last_indices = np.append(first_indices[1:], len(anchors)) - 1
        counts = np.add.reduceat(is_new_occurrence, first_indices, dtype=np.int64)
        return np.column_stack(
            [
                anchors[first_indices],
                offset + first_indices,
                offset + last_indices,
                counts,
            ]
        )


def plan_candidate_segments(
    docs: DataFrame, min_bytes: int, part_bytes: int
) -> DataFrame:
    """Find segments that may contain duplicates and assign a ``part`` key that co-locates identical windows."""
    runs = materialize(_find_anchor_runs(docs, min_bytes))
    block = floor(col("first") / _BLOCK_WINDOWS)
    repeated_anchors = materialize(
        runs.groupBy("anchor")
        .agg(
            F.sum("sites").alias("sites"),
            F.min(xxhash64(*ROW_KEY, block)).alias("home"),
        )
        .filter("sites > 1")
        .drop("sites")
    )
    window_spec = Window.partitionBy(*ROW_KEY, "block", "home").orderBy("first")
    segments = materialize(
        runs.join(repeated_anchors, "anchor")
        .withColumn("block", block)
        .withColumn("opens", col("first") > lag("last").over(window_spec) + 1)
        .withColumn("number", count_if("opens").over(window_spec))
        .groupBy(*ROW_KEY, "block", "home", "number")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )
    release(runs, repeated_anchors)
    skewed_keys = materialize(
        segments.groupBy("home")
        .agg(
            ceil(F.sum(col("last") - col("first") + min_bytes) / part_bytes).alias(
                "parts"
            )
        )
        .filter("parts > 1")
    )
    salted_key = xxhash64("home", pmod(xxhash64(*ROW_KEY, "first"), "parts")).alias(
        "part"
    )
    segment = struct(
        "first", "last", salted_key, col("parts").isNotNull().alias("split")
    ).alias("piece")
    plan = materialize_and_release(
        segments, segments.join(skewed_keys, "home", "left").select(*ROW_KEY, segment)
    )
    release(skewed_keys)
    return plan


def _find_anchor_runs(docs: DataFrame, min_bytes: int) -> DataFrame:
    finder = AnchorFinder(min_bytes)

    def compute_anchor_runs(texts: list[str]) -> pa.Array:
        runs = [finder.runs(text.encode()) for text in texts]
        structs = pa.StructArray.from_arrays(list(np.concatenate(runs).T), _RUN_FIELDS)
        return pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, runs)], dtype=np.int32), structs
        )

    run_schema = ", ".join(f"{name} bigint" for name in _RUN_FIELDS)
    runs_col = text_udf(compute_anchor_runs, f"array<struct<{run_schema}>>")(
        text_or_empty()
    )
    return docs.select(*row_key(), runs_col.alias("runs")).select(
        *ROW_KEY, inline_outer("runs")
    )


def _extract_segments(
    docs: DataFrame, segments: DataFrame, min_bytes: int
) -> DataFrame:
    def add_segment_bytes(data: Column) -> Column:
        return transform(
            "pieces",
            lambda seg: seg.withField(
                "data", between(data, seg["first"], seg["last"] + min_bytes)
            ),
        )

    return (
        docs.select(*row_key(), "text")
        .join(
            segments.groupBy(ROW_KEY).agg(collect_list("piece").alias("pieces")),
            ROW_KEY,
        )
        .select(*ROW_KEY, inline(apply_to_text_bytes(add_segment_bytes)))
        .select("part", "split", *ROW_KEY, "first", "data")
    )


class _Shard:
    """Segments searched together. At most two copies of each are indexed, enough to detect a duplicate."""

    def __init__(self):
        self.size = 0
        self._pieces: list[tuple[bytes, bool]] = []
        self._copies: dict[tuple[bytes, bool], int] = defaultdict(int)
        self._places: dict[tuple[bytes, bool], Occurrences] = defaultdict(set)

    def add(self, data: bytes, is_split: bool, location: tuple[int, int, int]) -> None:
        segment = data, is_split
        self._places[segment].add(location)
        self._copies[segment] += 1
        self.size += 16
        if self._copies[segment] <= 2:
            self._pieces.append(segment)
            self.size += len(data)

    def findings(self, min_bytes: int) -> Iterator[pa.RecordBatch]:
        """Yield the runs of repeated windows, then a digest for each distinct window in the split groups."""
        data = b"".join(data for data, _ in self._pieces)
        lengths = np.array([len(data) for data, _ in self._pieces])
        starts = np.cumsum(lengths) - lengths
        window_starts = concat_ranges(starts, lengths - min_bytes + 1)
        segment_ids = np.repeat(np.arange(len(lengths)), lengths - min_bytes + 1)
        class_ids = _window_classes(data, min_bytes)[window_starts]
        offsets = window_starts - starts[segment_ids]

        is_repeated = np.bincount(class_ids)[class_ids] > 1
        first_idx = run_starts(2 * segment_ids + is_repeated)
        last_idx = np.append(first_idx[1:], len(window_starts)) - 1
        runs = np.column_stack(
            [segment_ids[first_idx], offsets[first_idx], offsets[last_idx]]
        )[is_repeated[first_idx]]
        spans = [
            (*key, base_offset + first, base_offset + last)
            for segment_id, first, last in runs.tolist()
            for *key, base_offset in self._places[self._pieces[segment_id]]
        ]
        yield _findings_batch(
            np.unique(np.array(spans, np.int64).reshape(-1, 4), axis=0)
        )

        split_idx = np.flatnonzero(
            np.array([is_split for _, is_split in self._pieces])[segment_ids]
        )
        split_idx = split_idx[np.unique(class_ids[split_idx], return_index=True)[1]]
        locations = np.array([min(self._places[segment]) for segment in self._pieces])[
            segment_ids[split_idx]
        ]
        locations[:, 2] += offsets[split_idx]
        digests = [
            xxh3_128_digest(data[pos : pos + min_bytes])
            for pos in window_starts[split_idx].tolist()
        ]
        yield _findings_batch(locations[:, [0, 1, 2, 2]], digests)


def _window_classes(data: bytes, min_bytes: int) -> np.ndarray:
    """Assign an equivalence class ID to each position, shared by positions that start identical windows."""
    text = np.frombuffer(data, np.uint8)
    order = suffix_array(text)
    class_ids = np.empty(len(text), np.int32)
    class_ids[order] = np.cumsum(permuted_lcp_array(text, order)[order] < min_bytes)
    return class_ids


def _findings_batch(
    rows: np.ndarray, digests: list[bytes] | None = None
) -> pa.RecordBatch:
    digest_column = pa.array(digests or [None] * len(rows), pa.binary())
    return pa.record_batch(
        [*rows.T, digest_column], [*ROW_KEY, "first", "last", "digest"]
    )


def _search_shards(
    min_bytes: int, shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack rows sorted by ``part`` into shards, never splitting a part, and search each for duplicates."""
    shard, current_part = _Shard(), None
    for batch in batches:
        for part, is_split, *location, data in zip(
            *batch.to_pydict().values(), strict=True
        ):
            if part != current_part and shard.size >= shard_bytes:
                yield from shard.findings(min_bytes)
                shard = _Shard()
            current_part = part
            shard.add(data, is_split, tuple(location))
    if shard.size:
        yield from shard.findings(min_bytes)


def _merge_spans(findings: DataFrame, min_bytes: int) -> DataFrame:
    """Merge each row's repeated windows into maximal byte spans. A digest appears at most once per shard."""
    cross_shard_duplicates = (
        findings.filter("digest IS NOT NULL")
        .withColumn("shards", count("*").over(Window.partitionBy("digest")))
        .filter("shards > 1")
        .drop("shards")
    )
    window_spec = Window.partitionBy(ROW_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        findings.filter("digest IS NULL")
        .union(cross_shard_duplicates)
        .select(
            *ROW_KEY,
            col("first").alias("start"),
            (col("last") + min_bytes).alias("end"),
        )
        .withColumn("opens", col("start") > prev_max_end)
        .withColumn("number", count_if("opens").over(window_spec))
        .groupBy(*ROW_KEY, "number")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(ROW_KEY)
        .agg(sort_array(collect_list(struct("start", "end"))).alias("removed_spans"))
    )


def _remove_spans(data: Column) -> Column:
    starts = array_prepend("removed_spans.end", lit(0).cast("long"))
    ends = array_append("removed_spans.start", length(data).cast("long"))
    # Casting between binary and string preserves the bytes, and only strings can be joined in linear time.
    gaps = zip_with(
        starts, ends, lambda start, end: between(data, start, end).cast("string")
    )
    return array_join(gaps, "").cast("binary")
