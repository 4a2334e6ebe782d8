"""Tests each pipeline stage on the previous stage's output. The low-quality text is synthetic."""

from collections import Counter
from hashlib import sha256

import corpus_pipeline
from enrichlake.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    collect_without_conflicting_columns,
    generate_text,
)


def test_each_stage_produces_expected_output(spark, out):
    clean = [(n, generate_text(n), "a" if n % 4 else "c") for n in range(100, 160)]
    low_quality = [
        (n, generate_text(n).replace(" ", "### "), "b") for n in range(200, 210)
    ]
    duplicates = [
        (300, generate_text(100), "b"),
        (301, generate_text(101).replace(" ", "  "), "b"),
    ]
    input_df = docs_df = create_documents_df(
        spark, [*EDGE_CASE_DOCUMENTS[:-2], *clean, *low_quality, *duplicates]
    )
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, out), name)
        stage_outputs.append(collect_without_conflicting_columns(docs_df, input_df))
    filtered, deduped, near_deduped, _ = (
        Counter(doc_id for doc_id, _, _ in rows) for rows in stage_outputs
    )

    assert filtered == Counter(
        [4, 5, 5, 6, 6, None, None, None, 7, 8, *range(100, 160), 300, 301]
    )
    assert deduped <= filtered and filtered - deduped == Counter(
        [5, 5, None, None, 100]
    )
    assert near_deduped <= deduped and deduped - near_deduped == Counter([8, 301])
    mixture_counts = Counter(stage_outputs[3])
    assert (
        mixture_counts.keys() <= set(stage_outputs[2])
        and max(mixture_counts.values()) == 3
    )

    tokenized_rows = corpus_pipeline.STAGES[-1][1](spark, docs_df, out).collect()
    assert all(row.n_tokens == len(row.ids) > 0 for row in tokenized_rows)
    assert Counter(
        (row.doc_id, row.decoded_sha256) for row in tokenized_rows
    ) == Counter(
        (doc_id, sha256(text.encode()).hexdigest())
        for doc_id, text, _ in stage_outputs[3]
    )


def test_pipeline_handles_empty_input(spark, out):
    create_documents_df(spark, []).write.parquet(f"{out}/documents.parquet")
    assert corpus_pipeline.run(spark, out).collect() == []
