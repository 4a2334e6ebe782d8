"""Tests the label model against known accuracies and the classifier against held-out labels."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from enrichlake.llm import queries
from enrichlake.llm.quality import classify_quality, drop_low_quality, fit_quality_model
from enrichlake.llm.quality_signals import word_shapes
from enrichlake.llm.weak_labels import fit_label_model
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    collect_without_conflicting_columns,
    generate_text,
)
from tests.support import assert_rows, run_sql


def generate_low_quality_text(seed: int) -> str:
    """Generate test text that is deliberately corrupted in one of four ways."""
    words = generate_text(seed).split()
    return [
        " ".join(f"{word}$$$" for word in words),
        " ".join(f"{word.upper()}!!" for word in words),
        " | ".join(words),
        " ".join(word for word in words[:6] for _ in range(20)),
    ][seed % 4]


def generate_corpus(seeds: range) -> list[tuple]:
    return [
        (
            seed,
            generate_low_quality_text(seed) if seed % 5 == 0 else generate_text(seed),
            "a",
        )
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_quality_model(
        create_documents_df(spark, generate_corpus(range(300))), max_training_texts=120
    )


def get_word_shapes(words: list[str]) -> list[str]:
    return word_shapes(pa.array(words, pa.string())).to_pylist()


def test_word_shapes_collapse_character_runs_in_any_script():
    expected = {
        "Hello,": "Aa,",
        "BUY!!!": "AA!!",
        "2024-07-14": "0-0-0",
        "e\u0301te\u0301": "a",
        "\u0301": "",
        "東京。": "x.",
        "😀😀😀": "##",
        "a1" * 20: "a0",
    }
    assert get_word_shapes(list(expected)) == list(expected.values())


@settings(deadline=None)
@given(st.lists(st.text("aB7!東\u0301\0", min_size=1)))
def test_word_shape_is_independent_of_adjacent_words(words):
    assert get_word_shapes(words) == [get_word_shapes([word])[0] for word in words]


def test_label_model_estimates_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.55, 0.3])
    true_labels = np.where(rng.random((40_000, 1)) < 0.75, 1, -1)
    shape = (len(true_labels), len(accuracies))
    votes = np.where(rng.random(shape) < accuracies, true_labels, -true_labels) * (
        rng.random(shape) < 0.6
    )
    label_model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert label_model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert label_model.good_share == pytest.approx(0.75, abs=0.02)
    is_good = true_labels[:, 0] > 0
    model_preds = label_model.posterior(votes) > 0.5
    majority_preds = votes.sum(axis=1) >= 0
    assert (model_preds == is_good).mean() > (majority_preds == is_good).mean() + 0.05


def test_model_classifies_unseen_documents(spark, model):
    unseen = generate_corpus(range(1000, 1100))
    docs_df = create_documents_df(spark, unseen)
    assert collect_without_conflicting_columns(
        drop_low_quality(docs_df, model), docs_df
    ) == [row for row in unseen if row[0] % 5]


def test_model_is_invariant_to_duplicates_and_partitioning(spark, model):
    duplicated_df = create_documents_df(
        spark,
        generate_corpus(range(300))[::-1]
        + [(0, generate_low_quality_text(0), "a")] * 150,
    ).repartition(3)
    retrained_model = fit_quality_model(duplicated_df, max_training_texts=120)
    assert np.array_equal(retrained_model.labels.accuracies, model.labels.accuracies)
    assert np.array_equal(retrained_model.weights, model.weights)


def test_keeps_clean_edge_case_rows_unless_blank(spark):
    rows = EDGE_CASE_DOCUMENTS[:-2]
    actual_df = classify_quality(create_documents_df(spark, rows))
    expected = [(doc_id, bool((text or "").split())) for doc_id, text, _ in rows]
    assert_rows(actual_df.select("doc_id", "keep"), expected)


def test_empty_input_returns_no_rows(spark):
    assert classify_quality(create_documents_df(spark, [])).collect() == []


def test_sample_predictions_agree_with_held_out_labels(spark, sample_dir):
    labels = dict(run_sql(sample_dir, "SELECT doc_id, quality FROM labels")[1])
    predictions = {
        row.doc_id: row.keep
        for row in queries.quality_scores(spark, sample_dir).collect()
    }
    retention_rates = [
        np.mean([predictions[doc_id] for doc_id in labels if labels[doc_id] == label])
        for label in (0, 1)
    ]
    assert retention_rates[0] < 0.1 and retention_rates[1] > 0.99
