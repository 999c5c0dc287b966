"""Near-duplicate detection for embeddings, using one HNSW graph per shard.

Identical vectors are deduplicated, and the rest are hash-partitioned by id into shards of bounded
size, so clusters of near-duplicates cause no skew. Each task takes a pair of shards and queries
each one's graph with the other's vectors. It increases the beam width until recall against brute
force meets the target, then computes all cosine similarities within each candidate component in
double precision. It returns an edge count per vector and spanning edges rather than every pair.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    floor,
    forall,
    greatest,
    isnotnull,
    lit,
    nvl,
    pmod,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from ullage.llm.arrays import merge_components, splitmix64
from ullage.llm.frames import (
    join_with_auto_broadcast,
    map_rows,
    materialize,
    saves_only_its_result,
)
from ullage.llm.hnsw import Graph
from ullage.operators.components import find_connected_components
from ullage.operators.keyed import join_large

logger = logging.getLogger(__name__)

_INITIAL_BEAM_WIDTH = 16
# Graphs use single precision, so searches also accept candidates just below the threshold.
_ROUNDING_TOLERANCE = 1e-4
_MATRIX_CELLS = 1 << 21
# Per-node overhead of edges and search state, in vector elements, regardless of dimension.
_NODE_VALUES = 64


@dataclass(frozen=True)
class RecallAudit:
    """The minimum recall a search must reach on `rows` randomly sampled queries per shard."""

    recall: float = 0.98
    rows: int = 512


@dataclass(frozen=True)
class _Shard:
    ids: np.ndarray
    copies: np.ndarray
    vectors: np.ndarray
    layers: list[np.ndarray]
    beam: int

    @cached_property
    def exact(self) -> np.ndarray:
        return _rescale_vectors(self.vectors)

    def graph(self) -> Graph:
        return Graph(_normalize_vectors(self.exact), self.layers)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale by a power of two so squares can't overflow, preserving cosines."""
    exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    return np.ldexp(vectors.astype(np.float64), -exponents)


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _brute_force_edges(
    left: np.ndarray, right: np.ndarray, cosine: float
) -> Iterator[tuple]:
    """Yield each batch of `left` as a slice, with its exact adjacency matrix against `right`."""
    right_norms = np.linalg.norm(right, axis=1)
    batch_size = _MATRIX_CELLS // len(right) + 1
    for start in range(0, len(left), batch_size):
        batch = slice(start, start + batch_size)
        similarities = left[batch] @ right.T
        similarities /= np.outer(np.linalg.norm(left[batch], axis=1), right_norms)
        yield batch, similarities >= cosine


def _find_min_beam_width(graph: Graph, cosine: float, audit: RecallAudit) -> int:
    """Find a beam width that meets the recall target for synthetic queries at the threshold.

    Queries are sampled nodes rotated by the largest angle that still matches. This tests the worst
    case even when the data has too few edges to estimate recall.
    """
    rng = np.random.default_rng(0)
    nodes = rng.choice(
        len(graph.vectors), min(audit.rows, len(graph.vectors)), replace=False
    )
    targets = graph.vectors[nodes]
    noise = rng.standard_normal(targets.shape, np.float32)
    noise -= targets * np.vecdot(noise, targets)[:, None]
    noise /= np.linalg.norm(noise, axis=1, keepdims=True).clip(min=1e-6)
    queries = cosine * targets + (1 - cosine**2) ** 0.5 * noise
    beam_width = _INITIAL_BEAM_WIDTH
    while beam_width < len(graph.vectors):
        hits = graph.within(queries, cosine - _ROUNDING_TOLERANCE, beam_width)
        if sum(len(np.unique(rows)) for rows, _ in hits) >= audit.recall * len(nodes):
            break
        beam_width *= 2
    return beam_width


def _build_shard(table: pa.Table, cosine: float, audit: RecallAudit) -> _Shard:
    _, shuffled_indices = np.unique(
        splitmix64(table["vec_id"].to_numpy().view(np.uint64)), return_index=True
    )
    table = table.take(shuffled_indices)
    vectors = (
        table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )
    graph = Graph.build(_normalize_vectors(_rescale_vectors(vectors)))
    ids = table["vec_id"].to_numpy()
    copy_counts = table["copies"].to_numpy()
    return _Shard(
        ids,
        copy_counts,
        vectors,
        graph.layers,
        _find_min_beam_width(graph, cosine, audit),
    )


def _search_to_target_recall(
    left: _Shard, right: _Shard, offset: int, cosine: float, audit: RecallAudit
) -> tuple[np.ndarray, float]:
    """Return candidate component labels and measured recall. Right indices start at `offset`."""
    sample = np.random.default_rng(0).permutation(len(left.ids))[: audit.rows]
    labels = np.arange(offset + len(right.ids))
    sides = [(left.graph(), 0), (right.graph(), offset)]
    beam_width = max(left.beam, right.beam)
    while beam_width < max(len(left.ids), len(right.ids)):
        for (query_graph, query_offset), (target_graph, node_offset) in [
            sides,
            sides[::-1],
        ][: 1 + bool(offset)]:
            for queries, nodes in target_graph.within(
                query_graph.vectors, cosine - _ROUNDING_TOLERANCE, beam_width
            ):
                labels = merge_components(
                    labels, query_offset + queries, node_offset + nodes
                )
        n_true = n_found = 0
        for batch, adjacency in _brute_force_edges(
            left.exact[sample], right.exact, cosine
        ):
            sampled_nodes = sample[batch, None]
            adjacency &= sampled_nodes != np.arange(offset, len(labels))
            n_true += np.count_nonzero(adjacency)
            n_found += np.count_nonzero(
                adjacency & (labels[sampled_nodes] == labels[offset:])
            )
        if n_found >= audit.recall * n_true:
            return labels, n_found / n_true if n_true else 1.0
        beam_width *= 2
    # A beam as wide as the shards is exhaustive, so put all vectors in one candidate component.
    return np.zeros_like(labels), 1.0


def _merge_edge_matrix(
    labels: np.ndarray, src: np.ndarray, dst: np.ndarray, adjacency: np.ndarray
):
    """Merge components using an adjacency matrix.

    Each row's first edge is merged first, which leaves few edges to process in a dense cluster.
    """
    rows = np.flatnonzero(adjacency.any(axis=1))
    labels = merge_components(labels, src[rows], dst[adjacency.argmax(axis=1)[rows]])
    rows, columns = np.nonzero(adjacency & (labels[src, None] != labels[dst]))
    return merge_components(labels, src[rows], dst[columns])


def _find_shard_pair_edges(
    left: _Shard, right: _Shard, cosine: float, audit: RecallAudit
) -> list:
    """Return the id, edge count, component root and recall for each vector matched in the pair."""
    shards = [left] if left is right else [left, right]
    offset = len(left.ids) * (len(shards) - 1)
    ids = np.concatenate([shard.ids for shard in shards])
    copy_counts = np.concatenate([shard.copies for shard in shards])
    candidate_labels, recall = _search_to_target_recall(
        left, right, offset, cosine, audit
    )
    edge_counts = np.zeros(len(ids), np.int64)
    root_ids = ids.copy()
    candidates = np.flatnonzero(np.bincount(candidate_labels)[candidate_labels] > 1)
    candidates = candidates[np.argsort(candidate_labels[candidates], kind="stable")]
    for group in np.split(
        candidates, np.flatnonzero(np.diff(candidate_labels[candidates])) + 1
    ):
        left_nodes = group[group < len(left.ids)]
        right_nodes = group[group >= offset]
        if not (left_nodes.size and right_nodes.size):
            continue
        labels = local_indices = np.arange(len(group))
        dst = local_indices[-len(right_nodes) :]
        for batch, adjacency in _brute_force_edges(
            left.exact[left_nodes], right.exact[right_nodes - offset], cosine
        ):
            src = local_indices[: len(left_nodes)][batch]
            adjacency &= src[:, None] < dst
            edge_counts[left_nodes[batch]] += adjacency @ copy_counts[right_nodes]
            edge_counts[right_nodes] += copy_counts[left_nodes[batch]] @ adjacency
            labels = _merge_edge_matrix(labels, src, dst, adjacency)
        root_ids[group] = ids[group[labels]]
    matched = np.flatnonzero(edge_counts)
    return [
        ids[matched],
        edge_counts[matched],
        root_ids[matched],
        np.full(len(matched), recall),
    ]


def _repartition_work(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to a fixed count so AQE does not coalesce small but compute-heavy partitions."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _find_duplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Find exact duplicate vectors by 128-bit hash, with their group's `first_id` and size."""
    digest = array(xxhash64("vector"), xxhash64(lit(1), "vector")).alias("digest")
    digests = materialize(vectors.select("vec_id", digest).dropDuplicates(["vec_id"]))
    groups = digests.groupBy("digest").agg(
        F.min("vec_id").alias("first_id"), count("*").alias("copies")
    )
    return join_large(digests, groups.where(col("copies") > 1), "digest").drop("digest")


def _build_shards(
    vectors: DataFrame,
    cosine: float,
    audit: RecallAudit,
    shard_values: int,
    min_shards: int,
) -> DataFrame:
    """Build one row per vector length and shard, with the pickled shard in `content`."""
    required_shards = ceil(
        count("*") * greatest("length", lit(_NODE_VALUES)) / shard_values
    )
    shard_counts = vectors.groupBy("length").agg(
        greatest(required_shards, lit(min_shards)).alias("n_shards")
    )
    sharded = join_with_auto_broadcast(vectors, materialize(shard_counts), "length")
    sharded = sharded.withColumn("shard", pmod(xxhash64("vec_id"), "n_shards"))
    shard_keys = ["length", "n_shards", "shard"]

    def build_shard_row(table: pa.Table) -> pa.Table:
        pickled_shard = cloudpickle.dumps(_build_shard(table, cosine, audit))
        return table.select(shard_keys)[:1].append_column(
            "content", pa.array([pickled_shard])
        )

    schema = "length int, n_shards long, shard long, content binary"
    return (
        _repartition_work(sharded, *shard_keys)
        .groupBy(*shard_keys)
        .applyInArrow(build_shard_row, schema)
    )


def _find_edges(shards: DataFrame, cosine: float, audit: RecallAudit) -> DataFrame:
    # Pair each shard with itself and the next half of the ring, so every pair is compared once.
    n_shards = col("n_shards")
    shard = col("shard")
    step = col("step")
    right_shards = shards.withColumn(
        "step", explode(sequence(lit(0), floor(n_shards / 2)))
    )
    left_shards = right_shards.where((2 * step < n_shards) | (shard < step))
    left_shards = left_shards.withColumns(
        {"shard": (shard + step) % n_shards, "guest": col("content")}
    )
    join_keys = ["length", "shard", "step"]
    left_shards = _repartition_work(left_shards.select(*join_keys, "guest"), *join_keys)
    shard_pairs = left_shards.hint("merge").join(
        _repartition_work(right_shards, *join_keys), join_keys
    )

    def compare_shards(
        step: pa.Scalar, pickled_left: pa.Scalar, pickled_right: pa.Scalar
    ) -> list:
        left = cloudpickle.loads(pickled_left.as_buffer())
        right = cloudpickle.loads(pickled_right.as_buffer()) if step.as_py() else left
        return _find_shard_pair_edges(left, right, cosine, audit)

    schema = "first_id long, n_links long, reached long, recall double"
    return map_rows(
        shard_pairs.select("step", "guest", "content"), compare_shards, schema
    )


@saves_only_its_result
def cosine_components(
    embeddings: DataFrame,
    cosine: float = 0.95,
    audit: RecallAudit = RecallAudit(),
    shard_values: int = 1 << 22,
    min_shards: int = 4,
) -> DataFrame:
    """Cluster near-duplicate vectors, returning `vec_id`, `n_links`, `component_id` and `kept`.

    Two rows share an edge if their `embedding`s have the same length and a double-precision cosine
    similarity of at least `cosine`. There are no false positives, and `audit` sets the recall
    target. Each connected component is identified by its smallest id, which is the row kept.

    A vector that is null, empty or zero, contains a null or non-finite value, or has no id gets no
    edges and is kept. Duplicate rows count as one vector and all get the same result. Other
    columns are ignored, and empty input returns no rows. Each shard holds at most roughly
    `shard_values` vector elements, and every vector is queried against every shard of its length.
    """
    if not 0 < cosine <= 1:
        raise ValueError("cosine must be above 0 and at most 1")
    is_float32 = dict(embeddings.dtypes)["embedding"] == "array<float>"
    vector = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    is_valid = is_finite & exists(vector, lambda x: x != 0) & isnotnull("vec_id")
    vec_id = col("vec_id").cast("long")
    valid_vectors = embeddings.where(is_valid).select(vec_id, vector.alias("vector"))
    duplicates = materialize(_find_duplicate_vectors(valid_vectors))

    def add_duplicate_groups(df: DataFrame) -> DataFrame:
        defaults = {
            "first_id": coalesce("first_id", "vec_id"),
            "copies": nvl("copies", lit(1)),
        }
        return join_with_auto_broadcast(df, duplicates, "vec_id", "left").withColumns(
            defaults
        )

    distinct_vectors = add_duplicate_groups(
        valid_vectors.withColumn("length", size("vector"))
    ).where("first_id = vec_id")
    shards = materialize(
        _build_shards(distinct_vectors, cosine, audit, shard_values, min_shards)
    )
    edges = materialize(_find_edges(shards, cosine, audit))
    logger.info(
        "Lowest audited recall of two shards: %s", edges.agg(F.min("recall")).first()[0]
    )

    edge_counts = edges.groupBy("first_id").agg(F.sum("n_links").alias("n_links"))
    roots = find_connected_components(edges, "first_id", "reached").withColumnRenamed(
        "node", "first_id"
    )
    with_counts = join_large(
        add_duplicate_groups(embeddings.select(vec_id)), edge_counts, "first_id", "left"
    )
    component_id = coalesce("root", "first_id")
    return join_large(with_counts, roots, "first_id", "left").select(
        "vec_id",
        (zeroifnull("n_links") + col("copies") - 1).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )
