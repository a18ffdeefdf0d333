"""End-to-end tests for the corpus pipeline. The credential used here is fake."""

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    LABELS_SCHEMA,
    documents,
    edge_case_rows,
    reference_near_duplicates,
    generate_text,
    with_conflicting_columns,
)
from timepoint.llm import bpe, queries
from timepoint.workspace import materialize


def test_stage_outputs_on_sample_data(spark, sample_dir):
    stage_dfs = [queries.read_table(spark, sample_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], sample_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    _, filtered, deduplicated, redacted, mixed, _ = (df.collect() for df in stage_dfs)

    labels = queries.read_table(spark, sample_dir, "labels").collect()
    retained_ids = {row.doc_id for row in filtered}
    assert (
        sum((row.doc_id in retained_ids) == row.quality for row in labels) / len(labels)
        > 0.98
    )
    assert sorted(row.doc_id for row in deduplicated) == sorted(
        {row[2] for row in reference_near_duplicates(filtered)}
    )
    assert len(redacted) == len(deduplicated) and any(
        "<SECRET>" in row.text for row in redacted
    )
    assert all(row.n_chars == len(row.text) for row in redacted)
    assert set(mixed) < set(redacted) and len(set(mixed)) < len(mixed)
    decoded_df = bpe.decode_documents(
        stage_dfs[-1], bpe.load_vocabulary(queries.TOKENIZER_FILE)
    )
    assert sorted(decoded_df.select("doc_id", "decoded").collect()) == sorted(
        row[:2] for row in mixed
    )


@pytest.mark.parametrize(
    ("rows", "ids"),
    [
        ([], set()),
        (
            [(1, generate_text(1, 50) + " token=Zq81-made-up"), *edge_case_rows()],
            {1, None, *range(9_003, 9_008)},
        ),
    ],
    ids=["empty", "odd"],
)
def test_runs_end_to_end_without_labels(spark, tmp_path, rows, ids):
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    spark.createDataFrame([], LABELS_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    assert {
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    } == ids
