"""Language model scoring with byte-level prediction by partial matching (PPM).

See Cleary and Witten (1984), and Moffat, "Implementing the PPM Data Compression Scheme" (1990).
Each byte is coded in the longest context in which it was observed. Every longer context incurs an
escape, estimated by method C, and its observed bytes are excluded from the shorter contexts.

The context trie is a table with one row per node, trained on the whole corpus without pruning. In
a trained model, a byte's code length depends only on the byte and its longest context, so it is
computed once per distinct n-gram and then summed over each document's n-grams.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    log10,
    log2,
    map_from_entries,
    map_keys,
    max_by,
    sequence,
    shiftright,
    size,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from ullage.llm.arrays import Ragged, get_string_bytes, hash_words, split_words
from ullage.llm.frames import power_of_two, materialize, saves_only_its_result
from ullage.llm.key_counts import count_keys, sum_values
from ullage.operators.keyed import join_large

ORDER = 5
FREQUENT_KEYS = 1 << 20

_MAX_ORDER = 6
_ALPHABET = 256
# Two bytes that never occur in UTF-8 serve as start padding and the end-of-text marker.
_START, _END = b"\xfe", b"\xff"
_END_SYMBOL = 0


def _extract_ngrams(texts: pa.Array, order: int) -> Ragged:
    """Pack each byte of each normalised text and its `order` preceding bytes into an integer."""
    words = split_words(pc.ascii_lower(texts)).to_arrow()
    normalised = pc.binary_join(words, " ").cast(pa.binary())
    padded = get_string_bytes(
        pc.binary_join_element_wise(_START * 7, normalised, _END, b"")
    )
    windows = np.ndarray(len(padded.values) - 7, ">i8", padded.values, strides=1)
    ngrams = np.zeros(len(padded.values), np.int64)
    np.bitwise_and(windows, (1 << 8 * (order + 1)) - 1, out=ngrams[7:])
    return Ragged(ngrams, padded.offsets).where(padded.values != _START[0])


def _count_ngrams(docs: DataFrame, order: int, training: Column | bool) -> DataFrame:
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"order must lie between 0 and {_MAX_ORDER}")
    return count_keys(docs, partial(_extract_ngrams, order=order), training)


def _last_bytes(value: Column, n_bytes: Column) -> Column:
    return value % power_of_two(8 * n_bytes)


def _explode_depths(ngrams: DataFrame, min_depth: int, max_depth: int) -> DataFrame:
    """Explode each n-gram into one row per depth, with its symbol and context of that length."""
    exploded = ngrams.withColumn(
        "depth", explode(sequence(lit(min_depth), lit(max_depth)))
    )
    context = _last_bytes(shiftright("key", 8), col("depth"))
    return exploded.withColumns(
        {"context": context, "symbol": (col("key") % 256).cast("int")}
    )


def _build_trie(ngrams: DataFrame, order: int) -> DataFrame:
    observed = _explode_depths(ngrams.where(col("marked") > 0), 0, order)
    edges = observed.groupBy("depth", "context", "symbol").agg(
        F.sum("marked").alias("count")
    )
    counts = map_from_entries(collect_list(struct("symbol", "count"))).alias("counts")
    # Method C counts one escape for each distinct symbol.
    weight = (F.sum("count") + count("*")).alias("weight")
    nodes = materialize(edges.groupBy("depth", "context").agg(counts, weight))

    parents = nodes.toDF(*[f"parent_{name}" for name in nodes.columns])
    parent_depth = col("depth") - 1
    join_keys = {
        "parent_depth": parent_depth,
        "parent_context": _last_bytes(col("context"), parent_depth),
    }
    with_parents = join_large(
        nodes.withColumns(join_keys), parents, list(join_keys), "left"
    )
    # The root backs off to a uniform distribution, where every byte has a count of one.
    excluded = aggregate(
        map_keys("counts"),
        lit(0).cast("long"),
        lambda total, symbol: total + coalesce(col("parent_counts")[symbol], lit(1)),
    )
    parent_weight = coalesce("parent_weight", lit(_ALPHABET))
    escape = size("counts") / col("weight") * parent_weight / (parent_weight - excluded)
    return with_parents.select(*nodes.columns, log10(escape).alias("escape"))


@saves_only_its_result
def train_trie(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """Train a context trie that can be persisted and passed to `score_with_trie`.

    Each node has a `depth`, its `context` bytes packed into an integer, next-byte `counts`, a
    `weight` (the total count including escapes), and `escape`: log10 of the product of the escape
    probability and the factor that renormalises the parent after excluding this node's symbols.
    """
    return _build_trie(_count_ngrams(docs, order, True), order)


def _compute_log_probabilities(
    ngrams: DataFrame, trie: DataFrame, order: int
) -> DataFrame:
    """Return each n-gram's log10 probability as `score`, using shorter contexts only on escape."""
    join_keys = ["depth", "context"]
    log_prob = log10(try_element_at("counts", "symbol") / col("weight"))
    full_order = join_large(
        _explode_depths(ngrams, order, order), trie, join_keys, "left"
    )
    full_order = materialize(
        full_order.select("key", "occurrences", log_prob.alias("score"))
    )
    backoff = join_large(
        _explode_depths(full_order.where(isnull("score")), 0, order),
        trie,
        join_keys,
        "left",
    )
    backoff = backoff.select(
        "key", "occurrences", "depth", "escape", log_prob.alias("match")
    )
    escape_sum = zeroifnull(F.sum(when(isnull("match"), col("escape"))))
    longest_match = max_by("match", when(isnotnull("match"), col("depth")))
    score = escape_sum + coalesce(longest_match, -log10(lit(_ALPHABET)))
    backoff_scores = backoff.groupBy("key", "occurrences").agg(score.alias("score"))
    return full_order.where(isnotnull("score")).unionByName(backoff_scores)


def _score_documents(
    docs: DataFrame, ngrams: DataFrame, trie: DataFrame, order: int, frequent_keys: int
) -> DataFrame:
    log_probs = materialize(_compute_log_probabilities(ngrams, trie, order))
    sums = sum_values(
        docs, partial(_extract_ngrams, order=order), log_probs, ["score"], frequent_keys
    )
    bits_per_byte = -col("score") * log2(lit(10)) / col("n_keys")
    return sums.select("doc_id", "score", bits_per_byte.alias("bits_per_byte"))


@saves_only_its_result
def score_with_trie(
    docs: DataFrame, trie: DataFrame, frequent_keys: int = FREQUENT_KEYS
) -> DataFrame:
    """Score documents as in `score_documents`, using a trie pretrained on any corpus."""
    order = trie.agg(F.max("depth")).first()[0] or 0
    return _score_documents(
        docs, _count_ngrams(docs, order, False), trie, order, frequent_keys
    )


@saves_only_its_result
def score_documents(
    docs: DataFrame,
    training: Column | bool = True,
    order: int = ORDER,
    frequent_keys: int = FREQUENT_KEYS,
) -> DataFrame:
    """Train on rows matching `training`, and return `doc_id`, `score`, `bits_per_byte` for all rows.

    The score is the log10 probability of the text's words, ASCII-lowercased, joined by single
    spaces and followed by an end marker. A null or empty text is scored as the end marker alone.
    With no training rows, every byte is equally likely. Duplicate rows each count towards training,
    and rows with a null id are scored normally. Other columns are ignored, and empty input returns
    no rows. `frequent_keys` limits the broadcast size and affects only the execution plan.
    """
    ngrams = materialize(_count_ngrams(docs, order, training))
    return _score_documents(
        docs, ngrams, materialize(_build_trie(ngrams, order)), order, frequent_keys
    )


def _tokens(texts: pa.Array) -> Ragged:
    words = hash_words(texts)
    tokens = np.insert(words.values.view(np.int64), words.offsets[1:], _END_SYMBOL)
    return Ragged(tokens, words.offsets + np.arange(len(words) + 1))


@saves_only_its_result
def unigram_baseline(
    docs: DataFrame, training: Column | bool = True, frequent_keys: int = FREQUENT_KEYS
) -> DataFrame:
    """Compute a baseline for `score_documents` using word unigrams with add-one smoothing.

    Tokens are the words, compared by 64-bit hashes, plus an end marker. Returns `doc_id`,
    `n_tokens`, `n_known` (seen in training), `train_tokens` and `base_score`, a log10 probability.
    Edge cases are handled as in `score_documents`.
    """
    train_count = col("marked")
    tokens = materialize(count_keys(docs, _tokens, training))
    total, vocab_size = tokens.agg(
        zeroifnull(F.sum(train_count)), count_if(train_count > 0)
    ).first()
    values = {
        "n_known": (train_count > 0).cast("double"),
        "base_score": log10((train_count + 1) / (total + vocab_size + 1)),
    }
    sums = sum_values(
        docs, _tokens, tokens.withColumns(values), list(values), frequent_keys
    )
    return sums.select(
        "doc_id",
        col("n_keys").alias("n_tokens"),
        col("n_known").cast("long"),
        lit(total).cast("long").alias("train_tokens"),
        "base_score",
    )
