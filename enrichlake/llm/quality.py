"""A weakly supervised quality classifier that needs no labelled data.

Heuristic labelling functions vote on every text in the corpus, and `fit_label_model` estimates
each function's reliability from those votes. Its posterior labels for a bounded sample then train
a logistic regression model on hashed features, which gives continuous scores where the labelling
functions use hard thresholds or abstain.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrichlake.llm.batches import map_batches, releasing_memory, slices
from enrichlake.llm.columns import doc_id, text_or_empty
from enrichlake.llm.quality_signals import LABELLING_FUNCTIONS, N_FEATURES, WordBatch
from enrichlake.llm.weak_labels import LabelModel, fit_label_model, sigmoid
from enrichlake.scratch import materialize

THRESHOLD = 0.5

_L2_PENALTY = 1e-4
_N_ITERATIONS = 300


@dataclass(frozen=True)
class QualityModel:
    """A fitted label model and the logistic regression scorer trained on its labels."""

    labels: LabelModel
    weights: np.ndarray
    bias: float

    def score(self, text: Column) -> Column:
        """Return the probability that a text is high quality; 0 if it is null or has no words."""
        nonzero_buckets = np.flatnonzero(self.weights)
        nonzero_weights = self.weights[nonzero_buckets]
        bias = self.bias

        @F.arrow_udf("double")
        @releasing_memory
        def quality_score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            weights = np.bincount(nonzero_buckets, nonzero_weights, N_FEATURES)

            def score_texts(texts: pa.Array) -> np.ndarray:
                words = WordBatch(texts)
                rows, buckets, values = words.features()
                log_odds = bias + np.bincount(rows, values * weights[buckets])
                return np.where(words.counts > 0, sigmoid(log_odds), 0.0)

            for batch in batches:
                yield pa.array(
                    np.concatenate([score_texts(texts) for texts in slices(batch)])
                )

        return quality_score(F.make_valid_utf8(text))


def fit_quality_model(
    docs: DataFrame, max_training_texts: int = 20_000
) -> QualityModel:
    """Fit a quality model in a single pass over the ``text`` column.

    Texts are deduplicated so that duplicates cannot bias the model, and the result is independent
    of row order and partitioning. Only vote pattern counts and the features of at most
    ``max_training_texts`` texts, sampled by hash, are collected to the driver.
    """
    # Oversample by 2x to still reach the sample size if half the rows are duplicates.
    hash_threshold = 2 * max_training_texts / max(docs.count(), 1) * 2**63

    def extract_signals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(map(slices, batches)):
            words = WordBatch(batch["text"])
            votes = words.votes()
            columns = {
                "draw": batch["draw"],
                "votes": _to_list_array(
                    np.full(len(votes), len(LABELLING_FUNCTIONS)), votes.ravel()
                ),
                **_sampled_features(words, batch["draw"].to_numpy() < hash_threshold),
            }
            yield pa.record_batch(columns).filter(words.counts > 0)

    texts = docs.select(
        F.shiftrightunsigned(F.xxhash64("text"), 1).alias("draw"), text_or_empty()
    )
    schema = (
        "draw bigint, votes array<tinyint>, buckets array<int>, values array<float>"
    )
    signals = materialize(map_batches(texts, extract_signals, schema), "votes")
    patterns = signals.select("draw", "votes").distinct().groupBy("votes").count()
    patterns = sorted(patterns.collect())
    votes = _vote_matrix([row["votes"] for row in patterns])
    label_model = fit_label_model(
        votes, np.array([row["count"] for row in patterns], float)
    )

    sample = signals.where(F.size("buckets") > 0).distinct()
    sample = sample.orderBy("draw").limit(max_training_texts).toArrow()
    targets = label_model.posterior(_vote_matrix(sample["votes"].to_pylist()))
    return QualityModel(label_model, *_fit_scorer(sample, targets))


def classify_quality(
    docs: DataFrame, model: QualityModel | None = None, threshold: float = THRESHOLD
) -> DataFrame:
    """Compute a quality ``score`` and ``keep`` flag for each row of ``doc_id``, ``text``.

    If no model is given, one is fitted to ``docs``. The threshold is inclusive. Null, empty and
    blank texts score 0, long texts are not truncated, and identical texts get identical scores.
    There is one output row per input row, including duplicate rows and rows with null or duplicate
    ids. Empty input produces empty output.
    """
    score = (model or fit_quality_model(docs)).score(F.col("text"))
    scored = docs.select(doc_id(), score.alias("score"))
    return scored.withColumn("keep", F.col("score") >= threshold)


def drop_low_quality(
    docs: DataFrame, model: QualityModel | None = None, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter to the rows `classify_quality` keeps, preserving all columns. No text is shuffled."""
    return docs.where(
        (model or fit_quality_model(docs)).score(F.col("text")) >= threshold
    )


def _sampled_features(words: WordBatch, is_sampled: np.ndarray) -> dict[str, pa.Array]:
    rows, buckets, values = words.features()
    mask = is_sampled[rows]
    lengths = np.bincount(rows[mask], minlength=len(is_sampled))
    return {
        "buckets": _to_list_array(lengths, buckets[mask]),
        "values": _to_list_array(lengths, values[mask]),
    }


def _to_list_array(lengths: np.ndarray, elements: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(lengths)), elements)


def _vote_matrix(votes: list[list[int]]) -> np.ndarray:
    return np.array(votes, float).reshape(-1, len(LABELLING_FUNCTIONS))


def _fit_scorer(sample: pa.Table, targets: np.ndarray) -> tuple[np.ndarray, float]:
    """Fit ridge logistic regression to soft labels with Nesterov accelerated gradient descent."""
    n_texts = len(targets)
    if not n_texts:
        return np.zeros(N_FEATURES), 0.0
    buckets = sample["buckets"].combine_chunks()
    rows = buckets.value_parent_indices().to_numpy()
    active_buckets, columns = np.unique(
        buckets.flatten().to_numpy(), return_inverse=True
    )
    values = sample["values"].combine_chunks().flatten().to_numpy().astype(float)

    def gradient(params: np.ndarray) -> np.ndarray:
        log_odds = np.bincount(rows, values * params[columns], n_texts) + params[-1]
        errors = (sigmoid(log_odds) - targets) / n_texts
        weight_grad = (
            np.bincount(columns, values * errors[rows]) + _L2_PENALTY * params[:-1]
        )
        return np.append(weight_grad, errors.sum())

    lipschitz_bound = (np.square(values).sum() / n_texts + 1) / 4 + _L2_PENALTY
    params = lookahead = np.zeros(len(active_buckets) + 1)
    for step in range(_N_ITERATIONS):
        prev_params, params = params, lookahead - gradient(lookahead) / lipschitz_bound
        lookahead = params + step / (step + 3) * (params - prev_params)
    return np.bincount(active_buckets, params[:-1], N_FEATURES), float(params[-1])
