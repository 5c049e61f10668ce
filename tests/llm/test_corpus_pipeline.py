"""Corpus pipeline tests. All documents, including the low-quality ones, are synthetic."""

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from skysift.operators.execution import create_local_table
from skysift.sources.workspace import Workspace
from tests.helpers import index_by_key, collect_rows
from tests.llm.helpers import (
    make_documents,
    apply_random_edits,
    make_random_text,
    with_conflicting_columns,
)


@pytest.fixture
def corpus_dir(spark, tmp_path) -> str:
    shared_passage = make_random_text(99, 60)
    rows = [(doc_id, make_random_text(doc_id, 200)) for doc_id in range(20)]
    rows += [
        (doc_id, make_random_text(doc_id, 200).replace(" ", "### "))
        for doc_id in range(20, 30)
    ]
    rows += [
        (30, None),
        (31, ""),
        (32, "short"),
        (33, "again and " * 90),
        (None, make_random_text(50, 99)),
    ]
    rows += [(40, rows[0][1]), (41, apply_random_edits(rows[1][1], 0, 2)), rows[2]]
    rows += [
        (doc_id, f"{make_random_text(doc_id, 140)}\n{shared_passage}")
        for doc_id in (42, 43)
    ]
    docs = make_documents(spark, rows).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    docs = with_conflicting_columns(
        docs, "kept score component_id n_removed removed others group a.b"
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(doc_id, int(doc_id < 20)) for doc_id in range(3, 28)]
    labels_df = create_local_table(spark, labels, "doc_id bigint, quality int")
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_each_stage_consumes_previous_stage_output(
    spark, corpus_dir, out_dir, monkeypatch
):
    pieces = collect_rows(corpus_pipeline.run(spark, corpus_dir, out_dir))
    source_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    stage_dfs = [
        Workspace(spark, out_dir).read(name) for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == source_df.dtypes for df in stage_dfs)
    assert {row.doc_id for row in stage_dfs[0].collect()} == {
        *range(30),
        *range(40, 44),
        None,
    }
    ranked, deduped, trimmed = (index_by_key(df, "doc_id") for df in stage_dfs[1:])
    assert set(ranked) == {*range(20), *range(40, 44)}
    assert (
        set(deduped)
        == set(trimmed)
        == {p["doc_id"] for p in pieces}
        == {*range(20), 42, 43}
    )
    assert trimmed == deduped | {43: trimmed[43]}
    assert trimmed[43] == deduped[43] | {
        "text": make_random_text(43, 140),
        "n_chars": len(make_random_text(43, 140)),
    }

    stub_stages = [(name, None) for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stub_stages)
    assert collect_rows(corpus_pipeline.run(spark, corpus_dir, out_dir)) == pieces


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input_and_nulls(spark, corpus_dir, name, stage):
    assert stage(spark, make_documents(spark, []), corpus_dir).isEmpty()
    docs = make_documents(spark, [(None, None), (100, None), (100, None), (101, "")])
    output_ids = sorted(row.doc_id for row in stage(spark, docs, corpus_dir).collect())
    assert output_ids == ([] if name == "quality_rules" else [100, 101])
