"""Test the backtracking BPE encoder against the ``tokenizers`` library and naive BPE merging."""

import os
import re
import sys
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    edge_case_rows,
    with_conflicting_columns,
)
from timepoint.llm import bpe, queries
from timepoint.llm.pretokenizer import split_words

FRAGMENTS = [
    *"aent=-.0 \n\t\x1c\x85\xa0é漢😀",
    "'s",
    "'LL",
    "the",
    "ing",
    "<|endoftext|>",
    "<|end",
    "=" * 30,
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map("".join)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.load_vocabulary(queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return bpe.BacktrackingEncoder(vocabulary)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))
    )


@given(text=TEXTS)
@settings(max_examples=500, deadline=None, database=None)
def test_encoding_matches_reference_tokenizer(encoder, library, text):
    assert (
        encoder.encode(text).tolist()
        == library.encode(text, add_special_tokens=False).ids
    )


@given(texts=st.lists(TEXTS | st.text("'srelvmdt \n1", max_size=8), max_size=6))
@settings(max_examples=500, deadline=None, database=None)
def test_batch_encoding_respects_text_boundaries(encoder, library, texts):
    assert encoder.encode_texts(texts).to_pylist() == [
        library.encode(text).ids for text in texts
    ]


def test_pretokenizer_matches_reference_for_all_code_points(library):
    surrogates = range(0xD800, 0xE000)
    text = "".join(
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if code_point not in surrogates
    )
    (words,) = split_words([text], re.compile("(?!)")).to_pylist()
    expected = library.pre_tokenizer.pre_tokenize_str(text)
    assert [len(word.decode()) for word in words] == [
        end - start for _, (start, end) in expected
    ]


@given(
    st.lists(st.tuples(st.integers(0, 99), st.integers(0, 99)), max_size=25),
    st.text("ab", max_size=60),
)
@settings(max_examples=500, deadline=None, database=None)
def test_backtracking_matches_naive_bpe_for_arbitrary_merges(index_pairs, word):
    tokens = [bytes([byte]) for byte in range(256)]
    mergeable_ids = [ord("a"), ord("b")]
    merges = []
    for pair in index_pairs:
        left, right = (mergeable_ids[index % len(mergeable_ids)] for index in pair)
        if tokens[left] + tokens[right] not in tokens:
            merges.append((left, right, len(tokens)))
            mergeable_ids.append(len(tokens))
            tokens.append(tokens[left] + tokens[right])
    merge_table = {(left, right): merged_id for left, right, merged_id in merges}
    expected = list(word.encode())
    while candidates := [
        (merge_table[pair], i)
        for i, pair in enumerate(pairwise(expected))
        if pair in merge_table
    ]:
        merged_id, i = min(candidates)
        expected[i : i + 2] = [merged_id]
    assert (
        bpe.BacktrackingEncoder(bpe.Vocabulary(tokens, merges, {}))
        .encode(word)
        .tolist()
        == expected
    )


def test_edge_case_rows_round_trip(spark, vocabulary, library):
    encoded_df = bpe.encode_documents(
        with_conflicting_columns(documents(spark, edge_case_rows())), vocabulary
    )
    rows = bpe.decode_documents(encoded_df, vocabulary).collect()
    assert [row.decoded for row in rows] == [row[1] or "" for row in edge_case_rows()]
    assert all(row.token_ids == library.encode(row.decoded).ids for row in rows)
    assert all(row.n_tokens == len(row.token_ids) for row in rows)
    assert_columns_preserved(rows)
    assert bpe.decode_documents(
        bpe.encode_documents(documents(spark, []), vocabulary), vocabulary
    ).isEmpty()


def test_decoding_tolerates_null_invalid_and_truncated_token_ids(
    spark, vocabulary, library
):
    truncated_ids = library.encode("a😀").ids[:-1]
    token_ids_df = spark.createDataFrame(
        [(None,), ([64, None, -1, 10**6, 65],), (truncated_ids,)],
        "token_ids array<int>",
    )
    decoded = [
        row.decoded for row in bpe.decode_documents(token_ids_df, vocabulary).collect()
    ]
    assert decoded == ["", "ab", library.decode(truncated_ids)]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_vocabulary("word_bpe_49k.json")


def test_round_trip_query_matches_reference_on_sample_data(spark, sample_dir, library):
    def build_expected_row(doc):
        ids = np.array(library.encode(doc.text).ids, "<u4")
        return (
            doc.doc_id,
            len(ids),
            sha256(ids).hexdigest(),
            sha256(doc.text.encode()).hexdigest(),
        )

    docs = queries.read_table(spark, sample_dir, "documents").collect()
    assert sorted(queries.token_round_trip(spark, sample_dir).collect()) == sorted(
        map(build_expected_row, docs)
    )
