from random import Random

import numpy as np
import pytest

from tests.llm.corpus import collect_sorted_columns, documents, generate_words
from ullage.llm.toxicity import (
    TrainingConfig,
    non_negative_risk_gradient,
    score_toxicity,
    train_toxicity,
)

# Inoffensive placeholder words used instead of real insults.
INSULTS = ["grumbleweed", "snorkwit", "dunderplum", "fizzlegob"]


def make_corpus(seed, count):
    """Generate `count` texts, where every fifth text is toxic."""
    rng = Random(seed)
    return [
        " ".join(
            generate_words(rng, rng.randint(5, 150))
            + rng.sample(INSULTS, 2 * (n % 5 == 0))
        )
        for n in range(count)
    ]


@pytest.mark.parametrize(
    "training", [TrainingConfig(), TrainingConfig(max_confirmed=50, max_unlabelled=400)]
)
def test_detects_unseen_toxic_documents_with_a_quarter_of_positives_labelled(
    spark, training
):
    docs = documents(spark, make_corpus(6, 2000))
    model = train_toxicity(docs, docs.where("doc_id % 20 = 0"), 0.2, training)
    long_toxic_text = (
        " ".join(generate_words(Random(7), 20_000)) + " Snorkwit! (FIZZLEGOB),"
    )
    scored = collect_sorted_columns(
        score_toxicity(
            documents(spark, [*make_corpus(8, 300), long_toxic_text, "", None]), model
        )
    )
    assert scored["predicted"] == [*(int(n % 5 == 0) for n in range(300)), 1, 0, 0]
    assert all(0 <= score <= 1 for score in scored["score"])


def test_scores_equal_prior_without_labelled_positives(spark):
    docs = documents(spark, ["a b", None])
    scored = score_toxicity(docs, train_toxicity(docs, docs.limit(0), 0.25))
    assert collect_sorted_columns(scored)["score"] == pytest.approx([0.25, 0.25])


def test_gradient_reverses_when_non_toxic_risk_is_negative():
    confirmed = np.array([0.3, 0])
    unlabelled = np.array([0.1, 0.9])
    strata = np.zeros(2, int)
    assert non_negative_risk_gradient(np.zeros(2), confirmed, unlabelled, strata)[1] > 0
    assert (
        non_negative_risk_gradient(
            np.array([9.0, -9.0]), confirmed, unlabelled, strata
        )[1]
        < 0
    )
