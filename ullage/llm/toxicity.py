"""A toxicity classifier trained on confirmed toxic documents and unlabelled text.

See Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator" (NeurIPS 2017).
No document is assumed to be non-toxic. The negative-class risk is estimated as the risk on
unlabelled text minus the positive contribution, given by the class prior, and is kept non-negative.

Features indicate the presence of keywords: words that are far more common in confirmed documents
than in the corpus overall. Unlike term frequency, presence detects a single insult in a long text.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, desc, greatest, lit, when

from ullage.llm.arrays import Ragged, hash_strings, split_words
from ullage.llm.frames import (
    derive_columns,
    join_with_auto_broadcast,
    materialize,
    text_or_empty,
    uniform,
)
from ullage.llm.key_counts import count_keys
from ullage.storage.scratch import scratch_scope

_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡¿«»“”„‘’…"
# A keyword's short-text weight applies in full up to this many distinct words.
_SHORT_TEXT_LENGTH = 50
# The sigmoid loss divides margins by this, so badly misclassified rows still have a gradient.
_LOSS_WIDTH = 3.0
# The minimum margin with no keywords, and the initial margin with one high-confidence keyword.
_LEAST_BIAS, _SURE_MARGIN = -5.0, 2.0
# A keyword starts at half confidence if it accounts for this many confirmed documents.
_HALF_CONFIDENCE_DOC_COUNT = 6.0


@dataclass(frozen=True)
class TrainingConfig:
    """Size limits and hyperparameters for training.

    Keywords are selected from counts over all documents. Their weights are fitted on a sample of
    about `max_confirmed` confirmed and `max_unlabelled` other documents, each reduced to its
    keywords. `pull` is the strength of L2 regularisation towards the initial weights, in units of
    per-document loss.
    """

    max_confirmed: int = 100_000
    max_unlabelled: int = 400_000
    max_cues: int = 16_384
    min_evidence: float = 3.0
    steps: int = 300
    rate: float = 0.1
    pull: float = 0.2


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _hash_distinct_words(texts: pa.Array) -> Ragged:
    """Return each text's distinct word hashes, after lowercasing and trimming punctuation."""
    words = split_words(texts)
    encoded = pc.dictionary_encode(words.values)
    normalized = pc.utf8_trim(pc.utf8_lower(encoded.dictionary), _PUNCTUATION)
    hashes = hash_strings(normalized).view(np.int64)[encoded.indices.to_numpy()]
    return Ragged(hashes, words.offsets).distinct()


def _extract_features(texts: pa.Array, keywords: pd.Index) -> tuple[Ragged, np.ndarray]:
    """Return each text's keyword ids and length norm (0 to 1), which offsets chance matches."""
    words = _hash_distinct_words(texts)
    keyword_ids = keywords.get_indexer(words.values).astype(np.int32)
    length_norm = np.maximum(words.lengths / _SHORT_TEXT_LENGTH, 1) ** -0.5
    return Ragged(keyword_ids, words.offsets).where(keyword_ids >= 0), length_norm


def _log_odds(probability: float) -> float:
    return math.log(max(probability, 1e-9) / max(1 - probability, 1e-9))


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model with two weights per keyword: a base weight and one decaying with length."""

    cues: pd.Index
    weights: np.ndarray
    bias: float

    def margins(self, keyword_ids: Ragged, length_norm: np.ndarray) -> np.ndarray:
        """Return the log odds of toxicity for texts containing the given keywords."""
        base_term, short_text_term = (
            keyword_ids.sums(weights[keyword_ids.values]) for weights in self.weights
        )
        return self.bias + base_term + length_norm * short_text_term

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return _sigmoid(self.margins(*_extract_features(texts, self.cues)))


def non_negative_risk_gradient(
    margins: np.ndarray,
    positive_weights: np.ndarray,
    unlabelled_weights: np.ndarray,
    strata: np.ndarray,
) -> np.ndarray:
    """Return the gradient of the non-negative sigmoid-loss risk with respect to each margin.

    Both weight arrays are sample weights: over the corpus, `positive_weights` sums to the class
    prior times the sum of `unlabelled_weights`. A stratum's true negative-class risk cannot be
    below zero, so a negative estimate indicates overfitting and that term's gradient is reversed.
    """
    probs = _sigmoid(margins)
    negative_weights = unlabelled_weights - positive_weights
    is_non_negative = np.bincount(strata, negative_weights * probs)[strata] >= 0
    return (
        (
            np.where(is_non_negative, negative_weights, -negative_weights)
            - positive_weights
        )
        * probs
        * (1 - probs)
    )


def _initialize_model(
    keyword_ids: Ragged,
    keywords: pd.Index,
    positive_weights: np.ndarray,
    unlabelled_weights: np.ndarray,
) -> ToxicityModel:
    """Set the bias from the toxic rate of texts without keywords, and weights from keyword support.

    Each confirmed document's support is split equally among its keywords. The many rare words of
    one duplicated text therefore start near zero, while an insult that dominates many texts starts
    high enough to flag a text on its own.
    """
    no_keywords = keyword_ids.lengths == 0
    pseudocount = positive_weights.max()
    base_rate = (positive_weights[no_keywords].sum() + pseudocount) / (
        unlabelled_weights[no_keywords].sum() + 2 * pseudocount
    )
    bias = max(_log_odds(base_rate), _LEAST_BIAS)
    contributions = keyword_ids.spread(
        (positive_weights > 0) / keyword_ids.lengths.clip(min=1)
    )
    support = np.bincount(keyword_ids.values, contributions, len(keywords))
    base_weights = (
        max(_SURE_MARGIN - bias, 0) * support / (support + _HALF_CONFIDENCE_DOC_COUNT)
    )
    return ToxicityModel(
        keywords, np.stack([base_weights, np.zeros(len(keywords))]), bias
    )


def _fit(
    sample: pa.Table, keywords: pd.Index, prior: float, config: TrainingConfig
) -> ToxicityModel:
    """Minimise the risk with Adam, stratifying by keyword count. Weights stay non-negative."""
    arrow_ids = Ragged.from_arrow(sample["cues"].combine_chunks())
    keyword_ids = Ragged(arrow_ids.values.to_numpy(), arrow_ids.offsets)
    length_norm = sample["shortness"].to_numpy()
    unlabelled_weights = sample["stands_for"].to_numpy()
    positive_weights = unlabelled_weights * sample["confirmed"].to_numpy()
    positive_weights *= prior * unlabelled_weights.sum() / positive_weights.sum()
    model = initial_model = _initialize_model(
        keyword_ids, keywords, positive_weights, unlabelled_weights
    )
    first_moment, second_moment = np.zeros((2, *initial_model.weights.shape))
    for step in range(1, config.steps + 1):
        margins = model.margins(keyword_ids, length_norm) / _LOSS_WIDTH
        margin_grads = non_negative_risk_gradient(
            margins,
            positive_weights,
            unlabelled_weights,
            keyword_ids.lengths.clip(max=4),
        )
        gradient = config.pull * (model.weights - initial_model.weights)
        for row, feature in zip(gradient, (1, length_norm)):
            row += np.bincount(
                keyword_ids.values,
                keyword_ids.spread(margin_grads * feature),
                len(keywords),
            )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-5)
        )
        model = replace(
            model, weights=(model.weights - config.rate * update).clip(min=0)
        )
    return model


def _select_keywords(
    docs: DataFrame, confirmed_rate: float, prior: float, config: TrainingConfig
) -> pd.Index:
    """Select words whose documents are confirmed at about the same rate as toxic documents.

    Documents with a neutral word are confirmed at the corpus-wide `confirmed_rate`, and those with
    a high-confidence keyword at that rate divided by the prior. Evidence is the log-likelihood
    ratio of the latter rate against the geometric midpoint of the two.
    """
    toxic_rate = min(confirmed_rate / prior, 0.99)
    midpoint_rate = toxic_rate * math.sqrt(prior)
    n_confirmed = col("marked")
    n_unconfirmed = col("occurrences") - col("marked")
    evidence = n_confirmed * math.log(
        toxic_rate / midpoint_rate
    ) + n_unconfirmed * math.log((1 - toxic_rate) / (1 - midpoint_rate))
    words = count_keys(docs, _hash_distinct_words, col("confirmed")).withColumn(
        "evidence", evidence
    )
    candidates = words.where(
        (col("evidence") >= config.min_evidence) & (n_confirmed > 1)
    )
    top_words = candidates.orderBy(desc("evidence"), "key").limit(config.max_cues)
    return pd.Index(top_words.toArrow()["key"].to_numpy())


def train_toxicity(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train with documents whose `doc_id` is in `confirmed` as positives, and all as unlabelled.

    `prior` is the fraction of toxic documents in the corpus, confirmed or not. With no confirmed
    documents, or a prior of 0 or 1, the model predicts the prior for every text.
    """
    if not 0 <= prior <= 1:
        raise ValueError("prior must lie between 0 and 1")
    is_confirmed = col("confirmed")
    with scratch_scope():
        confirmed_ids = materialize(
            confirmed.select("doc_id", lit(True).alias("confirmed")).distinct()
        )
        docs = join_with_auto_broadcast(
            docs.select("doc_id", text_or_empty()), confirmed_ids, "doc_id", "left"
        )
        docs = docs.fillna(False, "confirmed")
        n_docs, n_confirmed = docs.agg(count("*"), count_if(is_confirmed)).first()
        if not n_confirmed or prior in (0, 1):
            return ToxicityModel(
                pd.Index([], np.int64), np.zeros((2, 0)), _log_odds(prior)
            )
        keywords = _select_keywords(docs, n_confirmed / n_docs, prior, config)

        def featurize_batch(batch: pa.RecordBatch) -> list:
            keyword_ids, length_norm = _extract_features(batch["text"], keywords)
            return [keyword_ids.to_arrow(), length_norm]

        sample_weight = when(
            is_confirmed, n_confirmed / config.max_confirmed
        ).otherwise((n_docs - n_confirmed) / config.max_unlabelled)
        sampled_docs = docs.withColumn("stands_for", greatest(sample_weight, lit(1.0)))
        sampled_docs = sampled_docs.where(
            uniform("toxicity", 0) * col("stands_for") < 1
        )
        sample = derive_columns(
            sampled_docs, featurize_batch, "cues array<int>, shortness double", ["text"]
        )
        return _fit(sample.toArrow().sort_by("doc_id"), keywords, prior, config)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each document's `doc_id`, `score` (0 to 1) and `predicted` (1 if score >= 0.5).

    The score depends only on the text, which is not truncated. A null or empty text scores the same
    as any text without keywords. Duplicate rows and rows with a null id are scored normally. Other
    columns are ignored, and empty input returns no rows.
    """

    def score_batch(batch: pa.RecordBatch) -> list:
        return [model.scores(batch["text"])]

    scored = derive_columns(
        docs.select("doc_id", text_or_empty()), score_batch, "score double", ["text"]
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))
