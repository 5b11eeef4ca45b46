import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from closebell.llm import quality_model
from closebell.llm.quality_features import NUM_FEATURES, describe
from closebell.llm.quality_model import FactorisationMachine, fit_model
from tests.llm.corpus import make_df, make_edge_case_documents, generate_text

LABELS_SCHEMA = "doc_id long, label int"


def generate_corrupted_text(seed):
    """Generate deliberately corrupted text to use as a low-quality example."""
    words = generate_text(seed, 80).split()
    return [
        " | ".join(words),
        "!! ".join(words).upper(),
        "### ".join(words),
        f"{words[0]} " * 80,
    ][seed // 4 % 4]


def collect_scores(model, docs_df, metadata=()):
    probability = quality_model.score(
        docs_df.sparkSession, model, col("text"), metadata
    )
    return docs_df.select("doc_id", probability).collect()


@pytest.fixture(scope="module")
def rows():
    return describe(
        pa.array(["One two two.\nThree", "", "# #"]), np.array([[1], [2], [1]])
    )


@pytest.fixture
def model():
    return FactorisationMachine(
        np.random.default_rng(1).normal(0, 0.2, (NUM_FEATURES + 1, 4))
    )


def test_linear_time_score_matches_pairwise_sum(model, rows):
    for row_index, score in enumerate(model.log_odds(rows)):
        row = rows.take(np.array([row_index]))
        terms = model.parameters[row.features] * row.values[:, None]
        pairwise_sum = sum(
            left[1:] @ right[1:] for left, right in combinations(terms, 2)
        )
        assert score == pytest.approx(
            model.parameters[-1, 0] + terms[:, 0].sum() + pairwise_sum
        )


def test_gradient_matches_finite_differences(model, rows):
    labels = np.array([1, 0, 0])

    def compute_loss():
        return np.logaddexp(0, model.log_odds(rows) * (1 - 2 * labels)).mean()

    features, gradient = model.gradient(rows, labels)
    perturbation = np.random.default_rng(2).normal(0, 1e-7, gradient.shape)
    initial_loss = compute_loss()
    model.parameters[features] += perturbation
    assert compute_loss() - initial_loss == pytest.approx(
        (gradient * perturbation).sum(), rel=1e-3
    )


def test_rejects_held_out_corrupted_text_and_scores_edge_cases(spark):
    documents = [
        (n, generate_text(n, 5 + n % 90) if n % 4 else generate_corrupted_text(n))
        for n in range(400)
    ] + make_edge_case_documents()
    labels = [(n, int(n % 4 > 0)) for n in range(200)] + [
        (None, 0),
        (1, None),
        (5, 1),
        (904, 1),
        (904, 0),
        (5000, 0),
    ]
    docs_df = make_df(spark, documents)
    model = fit_model(docs_df, make_df(spark, labels, LABELS_SCHEMA), max_examples=150)
    result = collect_scores(model, docs_df)
    assert len(result) == len(documents) and all(0 <= score <= 1 for _, score in result)
    scores_by_id = dict(result)
    assert (
        np.mean([(scores_by_id[n] >= 0.5) == (n % 4 > 0) for n in range(200, 400)])
        >= 0.98
    )
    assert scores_by_id[900] == scores_by_id[901]
    assert dict(collect_scores(model, docs_df.filter("doc_id = 333"))) == {
        333: pytest.approx(scores_by_id[333])
    }


def test_learns_interaction_between_word_and_metadata(spark):
    # The label depends on the interaction of the word and the metadata, which a linear model cannot express.
    rng = random.Random(4)
    examples = [
        (n, rng.choice(["left", "right"]), rng.choice(["left", "right"]))
        for n in range(300)
    ]
    docs_df = make_df(spark, examples, "doc_id long, text string, side string")
    metadata = [col("side")]
    labels = [(n, int(text == side)) for n, text, side in examples]
    model = fit_model(docs_df, make_df(spark, labels[:200], LABELS_SCHEMA), metadata)
    assert (
        sorted(
            (doc_id, int(score >= 0.5))
            for doc_id, score in collect_scores(model, docs_df, metadata)
        )
        == labels
    )


def test_scores_are_one_half_without_training_data(spark):
    model = fit_model(make_df(spark, []), make_df(spark, [], LABELS_SCHEMA))
    assert collect_scores(model, make_df(spark, [])) == []
    assert dict(
        collect_scores(model, make_df(spark, [(1, "anything"), (2, None)]))
    ) == {1: 0.5, 2: 0.5}
