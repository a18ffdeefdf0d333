"""Test suffix arrays against a naive sort and span removal against brute-force window counts."""

import random
from collections import Counter
from hashlib import sha256
from itertools import compress, groupby, pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    replace_random_words,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from timepoint.llm import queries
from timepoint.llm.repeated_spans import plan_candidate_segments, remove_repeated_spans
from timepoint.llm.suffix_array import permuted_lcp_array, suffix_array


def reference_span_removal(rows, min_bytes):
    texts = [(row[1] or "").encode() for row in rows]

    def hash_windows(data):
        return [
            hash(data[offset : offset + min_bytes])
            for offset in range(len(data) - min_bytes + 1)
        ]

    counts = Counter(
        window_hash for data in texts for window_hash in hash_windows(data)
    )
    for row, data in zip(rows, texts, strict=True):
        keep_mask = np.ones(len(data), bool)
        for offset, window_hash in enumerate(hash_windows(data)):
            if counts[window_hash] > 1:
                keep_mask[offset : offset + min_bytes] = False
        yield row[0], sum(
            not is_kept for is_kept, _ in groupby(keep_mask.tolist())
        ), bytes(compress(data, keep_mask.tolist()))


def assert_matches_reference(spark, rows, min_bytes, **options):
    result = remove_repeated_spans(
        with_conflicting_columns(documents(spark, rows)), min_bytes, **options
    ).collect()
    actual = Counter(
        (row.doc_id, len(row.removed_spans), bytes(row.kept_bytes)) for row in result
    )
    assert actual == Counter(reference_span_removal(rows, min_bytes))
    assert_columns_preserved(result)


@given(
    st.one_of(st.binary(max_size=300), st.text("ab", max_size=300).map(str.encode)),
    st.integers(1, 6),
)
@example(generate_text(1, 600).encode(), 2)
@example(b"\0", 900)
@example(bytes(range(256))[::-1], 3)
@settings(deadline=None, database=None)
def test_induced_sorting_matches_naive_suffix_sort(pattern, repeats):
    data = pattern * repeats
    text = np.frombuffer(data, np.uint8)
    suffix_order = suffix_array(text)
    assert suffix_order.tolist() == sorted(
        range(len(data)), key=lambda offset: data[offset:]
    )
    expected_lcp = [
        len(commonprefix([data[a:], data[b:]]))
        for a, b in pairwise([len(data), *suffix_order.tolist()])
    ]
    assert permuted_lcp_array(text, suffix_order)[suffix_order].tolist() == expected_lcp


def test_boundary_lengths_and_edge_case_rows(spark):
    passage = generate_text(1, 200)[:400]
    short_passage = generate_text(2, 200)[:399]
    rows = [
        (1, f"<{passage}>"),
        (2, f"[{passage}]"),
        (3, f"<{short_passage}>"),
        (4, f"[{short_passage}]"),
        (5, "ab" * 201),
        (6, "cd" * 200),
        (7, passage[:200]),
        (8, passage[200:]),
        (9, "ä" + generate_text(3, 100) + "é"),
        (10, "Ĥ" + generate_text(3, 100) + "è"),
        (11, generate_text(90_001, 60_000)[65_000:66_500]),
        *edge_case_rows(),
    ]
    assert_matches_reference(spark, rows, 400)


@pytest.mark.parametrize("min_bytes", [1, 13])
def test_dense_repeats_in_tiny_shards(spark, min_bytes):
    rng = random.Random(min_bytes)
    rows = [
        (n, "".join(rng.choices("ab", k=rng.randrange(80))) + chr(33 + n))
        for n in range(90)
    ]
    assert_matches_reference(spark, rows, min_bytes, shard_bytes=256)


def test_frequent_passage_is_split_across_partitions_with_exact_span_boundaries(spark):
    passage = generate_text(1, 120)
    rows = [
        (
            n,
            f"{generate_text(100 + n, 30)} {replace_random_words(passage, n, n % 2)} {generate_text(900 + n, 30)}",
        )
        for n in range(400)
    ]
    assert_matches_reference(spark, rows, 400, shard_bytes=40_000)
    partition_sizes = (
        plan_candidate_segments(documents(spark, rows), 400, part_bytes=10_000)
        .groupBy("piece.part")
        .count()
    )
    assert max(size for _, size in partition_sizes.collect()) < 60


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_spans(documents(spark, [])).collect() == []


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    rows = queries.read_table(spark, sample_dir, "documents").collect()
    actual = queries.repeated_span_removal(spark, sample_dir).collect()
    assert {
        (row.doc_id, row.n_spans, row.n_bytes - row.n_removed, row.kept_sha256)
        for row in actual
    } == {
        (doc_id, span_count, len(kept_bytes), sha256(kept_bytes).hexdigest())
        for doc_id, span_count, kept_bytes in reference_span_removal(rows, 400)
    }
