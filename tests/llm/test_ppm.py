import math
from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_columns,
    documents,
    generate_words,
    words_of,
)
from ullage.llm.ppm import (
    score_documents,
    score_with_trie,
    train_trie,
    unigram_baseline,
)

TEXTS = [
    *(" ".join(generate_words(Random(seed), 40)) for seed in range(60)),
    *EDGE_CASE_TEXTS,
]
N_TRAINING = 45


def get_context_symbol_pairs(text, order):
    symbols = [*["start"] * order, *" ".join(words_of(text)).encode(), "end"]
    return [
        (tuple(symbols[n - order : n]), symbols[n]) for n in range(order, len(symbols))
    ]


def brute_force_ppm(training_texts, texts, order):
    """Compute reference PPM scores symbol by symbol, using an explicit exclusion set."""
    counts = defaultdict(Counter)
    for text in training_texts:
        for context, symbol in get_context_symbol_pairs(text, order):
            for start in range(order + 1):
                counts[context[start:]][symbol] += 1

    def compute_probability(context, symbol):
        escape_prob, excluded = 1.0, set()
        for symbol_counts in filter(
            None, (counts[context[start:]] for start in range(order + 1))
        ):
            total = sum(
                count for sym, count in symbol_counts.items() if sym not in excluded
            ) + len(symbol_counts)
            if symbol in symbol_counts:
                return escape_prob * symbol_counts[symbol] / total
            escape_prob *= len(symbol_counts) / total
            excluded |= symbol_counts.keys()
        return escape_prob / (256 - len(excluded))

    return [
        sum(
            math.log10(compute_probability(*pair))
            for pair in get_context_symbol_pairs(text, order)
        )
        for text in texts
    ]


@pytest.mark.parametrize(("order", "frequent_keys"), [(2, 1 << 20), (6, 50)])
def test_scores_match_brute_force(spark, order, frequent_keys):
    is_training = col("doc_id") < N_TRAINING
    scores = collect_sorted_columns(
        score_documents(documents(spark, TEXTS), is_training, order, frequent_keys)
    )
    assert scores["score"] == pytest.approx(
        brute_force_ppm(TEXTS[:N_TRAINING], TEXTS, order)
    )


def test_trained_trie_scores_held_out_rows_and_favors_training_language(spark):
    trie = train_trie(documents(spark, TEXTS[:N_TRAINING]), 3)
    texts = [TEXTS[50], TEXTS[50], TEXTS[50][::-1]]
    scores = collect_sorted_columns(
        score_with_trie(documents(spark, texts, doc_id=[1, 1, None]), trie, 20)
    )
    assert scores["score"] == pytest.approx(
        brute_force_ppm(TEXTS[:N_TRAINING], texts, 3)
    )
    assert 2 * scores["bits_per_byte"][0] < scores["bits_per_byte"][2]


def test_untrained_model_scores_eight_bits_per_byte(spark):
    scores = collect_sorted_columns(
        score_documents(documents(spark, ["abc", None]), training=False)
    )
    assert scores["bits_per_byte"] == pytest.approx([8, 8])


def test_unigram_baseline_matches_laplace_smoothing_formula(spark):
    tokenized_docs = [[*words_of(text), " end "] for text in TEXTS]
    counts = Counter(
        token for tokens in tokenized_docs[:N_TRAINING] for token in tokens
    )
    denominator = counts.total() + len(counts) + 1
    actual = collect_sorted_columns(
        unigram_baseline(documents(spark, TEXTS), col("doc_id") < N_TRAINING, 30)
    )
    assert actual["n_tokens"] == list(map(len, tokenized_docs))
    assert actual["n_known"] == [
        sum(token in counts for token in tokens) for tokens in tokenized_docs
    ]
    assert set(actual["train_tokens"]) == {counts.total()}
    assert actual["base_score"] == pytest.approx(
        [
            sum(math.log10((counts[token] + 1) / denominator) for token in tokens)
            for tokens in tokenized_docs
        ]
    )
