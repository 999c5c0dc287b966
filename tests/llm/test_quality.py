from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import collect_sorted_columns, documents, generate_words
from ullage.llm.quality import kth_largest, resample_by_importance

# Transformations that turn a list of words into low-quality text.
TEXT_CORRUPTIONS = [
    lambda words: " ".join(f"{word.upper()}!!" for word in words),
    lambda words: " | ".join(words),
    lambda words: " ".join(word for word in words[:8] for _ in range(10)),
]


def test_rejects_corrupted_documents_and_keeps_clean_ones_outside_target(spark):
    rng = Random(9)
    clean = [" ".join(generate_words(rng, rng.randint(40, 200))) for _ in range(900)]
    corrupted = [corrupt(generate_words(rng, 80)) for corrupt in TEXT_CORRUPTIONS * 50]
    docs = documents(spark, [*clean, *corrupted])
    result = collect_sorted_columns(
        resample_by_importance(docs, docs.where("doc_id < 300"))
    )
    assert result["kept"] == [True] * len(clean) + [False] * len(corrupted)


def test_small_sample_is_proportional_to_importance_weights(spark):
    docs = documents(spark, ["a", "b"] * 10_000)
    target = docs.where("doc_id % 2 = 0 or doc_id < 12000")
    result = resample_by_importance(docs, target, size=600).toPandas()
    by_text = result.groupby(result["doc_id"] % 2)
    weights = np.exp(by_text["log_weight"].mean())
    sample_counts = by_text["kept"].sum()
    assert sample_counts.sum() == 600
    # The two texts share their shape features and differ in one unigram and one bigram.
    assert weights[0] / weights[1] == pytest.approx((10 / 6) ** 2, rel=0.01)
    assert sample_counts[0] / 600 == pytest.approx(weights[0] / weights.sum(), abs=0.05)


def test_empty_target_keeps_all_documents(spark):
    docs = documents(spark, ["a", None, "b c"])
    result = collect_sorted_columns(resample_by_importance(docs, docs.limit(0)))
    assert result["log_weight"] == [0, 0, 0] and all(result["kept"])


@pytest.mark.parametrize("k", [1, 700, 1500, 3000])
def test_kth_largest_is_exact_with_ties(spark, k):
    values = np.append(np.random.default_rng(10).standard_normal(2000), np.zeros(1000))
    df = spark.createDataFrame(pa.table({"value": values}))
    assert kth_largest(df, "value", k, max_fetched=20) == np.sort(values)[-k]
