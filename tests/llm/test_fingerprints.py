"""Test phrase fingerprints against the exact Jaccard similarity of the phrase sets."""

from pyspark.sql.functions import lit

from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from timepoint.llm.fingerprints import (
    SIGNATURE_SIZE,
    fingerprint_documents,
    estimate_jaccard,
    extract_phrases,
    compute_signature,
)


def test_extracts_shortest_unseen_phrases():
    assert extract_phrases(b"aababcabcdab") == {b"a", b"ab", b"abc", b"abcd"}
    assert extract_phrases(b"") == set()


def test_jaccard_estimate_approximates_exact_similarity(spark):
    text = generate_text(1, 800)
    other_texts = [
        text,
        text[:4_000] + generate_text(2, 200),
        generate_text(3, 800),
        generate_text(4, 800, "cc"),
        "",
    ]
    pairs = [(text, other) for other in other_texts] + [
        ("abcabc", "abcd"),
        ("", ""),
        (None, ""),
    ]
    pairs_df = spark.createDataFrame(pairs, "one string, another string")
    fingerprints_df = fingerprint_documents(
        pairs_df, {"first": "one", "second": "another"}
    )
    estimates = [
        value
        for (value,) in fingerprints_df.select(
            estimate_jaccard("first", "second")
        ).collect()
    ]
    assert (
        estimates[0]
        == 1
        > estimates[1]
        > estimates[2]
        > estimates[3]
        >= estimates[4]
        == 0
    )
    assert estimates[5:] == [3 / 5, 1, 1]
    for other, estimate in zip(other_texts, estimates, strict=False):
        left_phrases = extract_phrases(text.encode())
        right_phrases = extract_phrases(other.encode())
        assert (
            abs(
                estimate
                - len(left_phrases & right_phrases) / len(left_phrases | right_phrases)
            )
            < 0.12
        )
    assert fingerprints_df.select(
        estimate_jaccard("first", lit(None).cast("string"))
    ).first() == (None,)


def test_fingerprints_full_text_of_edge_case_rows(spark):
    rows = fingerprint_documents(
        with_conflicting_columns(documents(spark, edge_case_rows()))
    ).collect()
    expected = [
        compute_signature(extract_phrases((row[1] or "").encode()), SIGNATURE_SIZE)
        for row in edge_case_rows()
    ]
    assert [row.fingerprint for row in rows] == expected
    assert expected[:2] == ["", ""]
    assert_columns_preserved(rows)
    assert fingerprint_documents(documents(spark, [])).collect() == []
