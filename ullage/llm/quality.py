"""Quality selection by importance resampling.

See Xie et al., "Data Selection for Language Models via Importance Resampling" (NeurIPS 2023). Two
bags of hashed n-grams model the target documents and the raw corpus. A document's importance
weight is the ratio of its probabilities under the two models. Taking the top k log weights after
adding Gumbel noise gives a weighted sample without replacement.

In addition to word unigrams and bigrams, the features include word shape bigrams. These capture
all-caps text, runs of symbols and repeated words in any language, even when the words are rare.
"""

import math
import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, ln

from ullage.llm.arrays import (
    Ragged,
    get_string_bytes,
    hash_strings,
    splitmix64,
    split_words,
)
from ullage.llm.frames import (
    derive_columns,
    join_with_auto_broadcast,
    materialize,
    saves_only_its_result,
    text_or_empty,
    uniform,
)
from ullage.llm.key_counts import count_keys

# Hash buckets for word unigrams and bigrams. Shape bigrams use a separate range of the same size.
N_BUCKETS = 10_000

# Pseudocount added to the numerator and denominator, shrinking sparse buckets' ratios towards 1.
_SMOOTHING = 25.0
_MAX_COLLECTED_ROWS = 100_000
_QUANTILE_ERROR = 1e-4
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    string.punctuation,
)
_BYTE_TO_CLASS = np.array(
    [
        next((n for n, chars in enumerate(_CHAR_CLASSES) if chr(byte) in chars), 7)
        for byte in range(256)
    ],
    np.uint64,
)


def _hash_bigrams(hashes: np.ndarray, words: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return the previous word's hash (0 at the start of a text) and the bigram hash per word."""
    previous = np.roll(hashes, 1)
    previous[words.offsets[:-1][words.lengths > 0]] = 0
    return previous, splitmix64(splitmix64(previous) + hashes)


def hashed_ngrams(texts: pa.Array) -> Ragged:
    """Return three hash buckets per word: unigram, bigram and word shape bigram."""
    words = split_words(texts)
    hashes = hash_strings(words.values)
    previous, bigrams = _hash_bigrams(hashes, words)
    word_bytes = get_string_bytes(words.values)
    starts = word_bytes.offsets[:-1]
    ends = word_bytes.offsets[1:]
    shapes = 2 + (previous == hashes).astype(np.uint64)
    for positions in (starts, np.maximum(ends - 2, starts), ends - 1):
        shapes = 8 * shapes + _BYTE_TO_CLASS[word_bytes.values[positions]]
    buckets = (
        np.column_stack([hashes, bigrams, _hash_bigrams(shapes, words)[1]]) % N_BUCKETS
    )
    buckets[:, 2] += N_BUCKETS
    return Ragged(buckets.view(np.int64).ravel(), 3 * words.offsets)


def _compute_log_ratios(docs: DataFrame) -> np.ndarray:
    """Return each bucket's log probability ratio between the target set and the full corpus."""
    counts = count_keys(docs, hashed_ngrams, col("is_target")).toArrow()
    raw_counts, target_counts = np.zeros((2, 2 * N_BUCKETS))
    raw_counts[counts["key"].to_numpy()] = counts["occurrences"].to_numpy()
    target_counts[counts["key"].to_numpy()] = counts["marked"].to_numpy()
    expected = raw_counts * target_counts.sum() / max(raw_counts.sum(), 1)
    return np.log((target_counts + _SMOOTHING) / (expected + _SMOOTHING))


def kth_largest(
    df: DataFrame, column: str, k: int, max_fetched: int = _MAX_COLLECTED_ROWS
) -> float:
    """Return the exact k-th largest value, narrowing the range with approximate quantiles."""
    value = col(column)
    n_rows = df.count()
    while n_rows > max_fetched:
        quantile = 1 - (k - 1) / n_rows
        tolerance = 2 * _QUANTILE_ERROR + 2 / n_rows
        probabilities = [max(quantile - tolerance, 0.0), min(quantile + tolerance, 1.0)]
        low, high = df.approxQuantile(column, probabilities, _QUANTILE_ERROR)
        n_high, n_above_low = df.agg(
            count_if(value >= high), count_if(value > low)
        ).first()
        if not n_high < k <= n_above_low:
            return high if k <= n_high else low
        df = df.where((value > low) & (value < high))
        k, n_rows = k - n_high, n_above_low - n_high
    return float(np.sort(df.select(column).toArrow()[column])[-k])


@saves_only_its_result
def resample_by_importance(
    docs: DataFrame,
    target: DataFrame,
    size: int | None = None,
    min_share: float = 0.0,
    seed: int = 0,
) -> DataFrame:
    """Return each document's `doc_id`, `log_weight`, `priority` (log weight plus noise) and `kept`.

    `target` contains the `doc_id`s of known high-quality documents. The top `size` documents by
    priority are kept. By default, `size` is the number of documents with a weight of at least 1,
    and no less than `min_share` of the corpus.

    A null or empty text has weight 1, as does every text if the target is empty. Rows with the same
    id, including null, get the same noise, and ties at the threshold are all kept. Other columns
    are ignored, and empty input returns no rows.
    """
    docs = docs.select("doc_id", text_or_empty())
    target_ids = materialize(
        target.select("doc_id", lit(True).alias("is_target")).distinct()
    )
    log_ratios = _compute_log_ratios(
        join_with_auto_broadcast(docs, target_ids, "doc_id", "left")
    )

    def compute_log_weights(batch: pa.RecordBatch) -> list:
        buckets = hashed_ngrams(batch["text"])
        return [buckets.sums(log_ratios[buckets.values])]

    log_weight = col("log_weight")
    weighted = derive_columns(
        docs, compute_log_weights, "log_weight double", dropping=["text"]
    )
    gumbel = -ln(-ln(uniform("quality", seed)))
    ranked = materialize(weighted.withColumn("priority", log_weight + gumbel))
    n_docs, n_target_like = ranked.agg(count("*"), count_if(log_weight >= 0)).first()
    size = min(
        max(n_target_like, math.ceil(min_share * n_docs)) if size is None else size,
        n_docs,
    )
    threshold = kth_largest(ranked, "priority", size) if size > 0 else math.inf
    return ranked.withColumn("kept", col("priority") >= threshold)
