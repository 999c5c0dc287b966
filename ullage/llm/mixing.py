"""Corpus mixing to target proportions of several attributes, by iterative proportional fitting.

See Deming and Stephan (1940). Token counts are aggregated into cells, one per combination of
source, language, topic or any other attribute with a target. For each margin in turn, cell weights
are scaled so that each value's expected token count matches its target. Sampling is without
replacement, so weights are capped at 1 when used as probabilities. Each document is then sampled
with its cell's probability.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    least,
    lit,
    map_from_arrays,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from ullage.llm.arrays import hash_words
from ullage.llm.frames import (
    derive_columns,
    join_with_auto_broadcast,
    materialize,
    saves_only_its_result,
    text_or_empty,
    uniform,
    unique_column_name,
)

logger = logging.getLogger(__name__)

# Without a cap, weights diverge for cells with too few tokens to meet their target.
_MAX_WEIGHT = 1e6


@dataclass(frozen=True)
class Margin:
    """Target token shares for the values of one column, compared as strings.

    `shares` need not sum to one and may include a null key. Unlisted values are excluded from the
    sample. If `shares` is omitted, a value's share is proportional to its token count raised to
    `power`: 0 gives a uniform distribution, and 1 preserves the corpus distribution.
    """

    column: str
    shares: Mapping[str | None, float] | None = None
    power: float = 0.0

    def claim(self, value: Column, tokens: Column) -> Column:
        """Return the unnormalised target share for a value."""
        if self.shares is None:
            return F.pow(tokens, self.power)
        non_null = {
            name: float(share)
            for name, share in self.shares.items()
            if name is not None
        }
        names = lit(list(non_null))
        shares = lit(list(non_null.values()))
        share_map = map_from_arrays(
            names.cast("array<string>"), shares.cast("array<double>")
        )
        return when(value.isNull(), float(self.shares.get(None, 0))).otherwise(
            zeroifnull(try_element_at(share_map, value))
        )


@dataclass(frozen=True)
class RakingConfig:
    """Stopping criteria for raking, and the cell limit for running in memory instead of on Spark."""

    tolerance: float = 1e-7
    max_sweeps: int = 500
    max_local_cells: int = 500_000


def profile_documents(docs: DataFrame, topic_bits: int = 3) -> DataFrame:
    """Replace `text` with its word count, `n_tokens`, and a `topic`, for corpora that lack one.

    The topic is the SimHash of the text's distinct words, with one bit for each of `topic_bits`
    random hyperplanes. Texts with similar vocabulary tend to share a topic. A text with no words
    has topic 0.
    """

    def profile_batch(batch: pa.RecordBatch) -> list:
        words = hash_words(batch["text"])
        distinct = words.distinct()
        bit_counts = [
            distinct.sums(distinct.values >> bit & 1, np.uint64)
            for bit in range(topic_bits)
        ]
        simhash_bits = [
            (2 * count > distinct.lengths) << bit
            for bit, count in enumerate(bit_counts)
        ]
        return [words.lengths, sum(simhash_bits, np.zeros(len(words), np.int32))]

    texts = docs.withColumn("text", text_or_empty())
    return derive_columns(
        texts, profile_batch, "n_tokens long, topic int", dropping=["text"]
    )


def _add_token_targets(
    cells: DataFrame, margins: Sequence[Margin], budget: float
) -> DataFrame:
    """Add each margin's token target to the cells, and hash margin values to fixed-width keys."""
    keys = [xxhash64(f"value_{n}").alias(f"value_{n}") for n in range(len(margins))]
    with_targets = cells.select("cell", "tokens", *keys)
    for i, (margin, key) in enumerate(zip(margins, keys)):
        value_col = f"value_{i}"
        totals = cells.groupBy(value_col).agg(F.sum("tokens").alias("total"))
        share = margin.claim(col(value_col), col("total")).alias("claim")
        shares = materialize(totals.select(key, "total", share))
        total_tokens, total_share = shares.agg(F.sum("total"), F.sum("claim")).first()
        target = col("claim") * (
            budget * total_tokens / total_share if total_share else 0.0
        )
        targets = shares.select(value_col, target.alias(f"goal_{i}"))
        with_targets = join_with_auto_broadcast(with_targets, targets, value_col)
    return with_targets


def _rake_in_memory(
    cells: DataFrame, n_margins: int, raking: RakingConfig
) -> DataFrame:
    table = cells.toArrow().sort_by("cell")
    tokens = table["tokens"].to_numpy()
    weights = table["weight"].to_numpy()
    groups = [
        np.unique(table[f"value_{n}"], return_inverse=True)[1] for n in range(n_margins)
    ]
    targets = [table[f"goal_{n}"].to_numpy() for n in range(n_margins)]
    for _ in range(raking.max_sweeps):
        previous_probs = weights.clip(max=1)
        for group, target in zip(groups, targets):
            expected = np.bincount(group, tokens * weights.clip(max=1))[group]
            ratios = np.divide(
                target, expected, out=np.zeros_like(target), where=expected > 0
            )
            weights = (weights * ratios).clip(max=_MAX_WEIGHT)
        if (
            np.abs(weights.clip(max=1) - previous_probs).max(initial=0)
            <= raking.tolerance
        ):
            break
    else:
        logger.warning("The mix has not settled after %d sweeps", raking.max_sweeps)
    return cells.sparkSession.createDataFrame(
        pa.table({"cell": table["cell"], "weight": weights})
    )


def _rake_distributed(
    cells: DataFrame, n_margins: int, raking: RakingConfig
) -> DataFrame:
    probability = least("weight", lit(1.0))
    for _ in range(raking.max_sweeps):
        cells = cells.withColumn("before", probability)
        for i in range(n_margins):
            expected = F.sum(col("tokens") * probability)
            ratio = zeroifnull(try_divide(F.max(f"goal_{i}"), expected)).alias("ratio")
            ratios = materialize(cells.groupBy(f"value_{i}").agg(ratio))
            weight = least(col("weight") * col("ratio"), lit(_MAX_WEIGHT))
            scaled = join_with_auto_broadcast(cells, ratios, f"value_{i}").withColumn(
                "weight", weight
            )
            cells = materialize(scaled.drop("ratio"))
        if cells.where(F.abs(probability - col("before")) > raking.tolerance).isEmpty():
            break
    else:
        logger.warning("The mix has not settled after %d sweeps", raking.max_sweeps)
    return cells


def _margin_columns(margins: Sequence[Margin]) -> list[Column]:
    return [
        col(margin.column).cast("string").alias(f"value_{n}")
        for n, margin in enumerate(margins)
    ]


def _cell_key(margins: Sequence[Margin]) -> Column:
    # Hash each value first so that nulls in different columns produce different keys.
    return xxhash64(*map(xxhash64, _margin_columns(margins)))


@saves_only_its_result
def _compute_sampling_probabilities(
    rows: DataFrame, margins: Sequence[Margin], budget: float, raking: RakingConfig
) -> DataFrame:
    non_empty = rows.where(col("n_tokens") > 0)
    by_cell = non_empty.groupBy(
        _cell_key(margins).alias("cell"), *_margin_columns(margins)
    )
    cells = materialize(by_cell.agg(F.sum("n_tokens").alias("tokens")))
    rake = (
        _rake_in_memory
        if cells.count() <= raking.max_local_cells
        else _rake_distributed
    )
    initial_cells = _add_token_targets(cells, margins, budget).withColumn(
        "weight", lit(float(budget))
    )
    probability = least("weight", lit(1.0)).alias("probability")
    return rake(initial_cells, len(margins), raking).select("cell", probability)


def mix_to_targets(
    rows: DataFrame,
    margins: Sequence[Margin],
    budget: float,
    seed: int = 0,
    raking: RakingConfig = RakingConfig(),
) -> DataFrame:
    """Add each document's sampling `probability` and a `sampled` flag.

    The input must contain `doc_id`, `n_tokens` and the margin columns, and is read twice. In
    expectation, the sample contains the fraction `budget` of all tokens, distributed according to
    each margin. A value with too few tokens for its share is included in full, and the remaining
    values are fitted as closely as possible.

    Null is treated as a regular value. A document with no tokens has probability 0. Rows with the
    same id, including null, share one random draw. Other columns are preserved, and empty input
    returns no rows.
    """
    if not margins or not 0 < budget <= 1:
        raise ValueError("A mix needs a margin, and a budget above 0 and at most 1")
    cell_col = unique_column_name(rows, "cell")
    cell_probs = _compute_sampling_probabilities(rows, margins, budget, raking).toDF(
        cell_col, "probability"
    )
    keyed_rows = rows.withColumn(cell_col, _cell_key(margins)).drop("probability")
    probability = when(col("n_tokens") > 0, col("probability")).otherwise(0.0)
    sample_cols = {
        "probability": probability,
        "sampled": uniform("mixing", seed) < probability,
    }
    return (
        join_with_auto_broadcast(keyed_rows, cell_probs, cell_col, "left")
        .withColumns(sample_cols)
        .drop(cell_col)
    )
