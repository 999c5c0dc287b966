"""Exact Jaccard similarity self-join on word shingles, using the pigeonhole filter in `segments`.

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Count segment subsets across the corpus. A set with enough unique subsets has a zero-cost probe
   allocation, so it has no match. This prunes most sets before any neighbourhood is generated.
3. Verify each remaining set against a leader, the most typical set sharing its first segments. This
   connects a cluster of near-duplicates with one comparison per member instead of one per pair.
4. Pack groups into blocks of bounded size, and index their subsets and one-deletion neighbourhoods
   by block. Each set probes the index using its cheapest allocation. Entries from its own
   component have zero cost, because they cannot change the result.
5. Verify all pairs of sets in each candidate block pair, and emit spanning edges.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    lit,
    log2,
    pmod,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from ullage.llm.arrays import (
    Ragged,
    get_string_bytes,
    hash_words,
    merge_components,
    hash_ngrams,
    prefix_sums,
    splitmix64,
)
from ullage.llm.frames import (
    derive_columns,
    join_with_auto_broadcast,
    map_batches,
    map_rows,
    materialize,
    saves_only_its_result,
    text_or_empty,
)
from ullage.llm.segments import (
    JaccardThreshold,
    segment_for_both_bands,
    count_intersections,
)
from ullage.operators.components import find_connected_components
from ullage.operators.keyed import join_large

_N_ANCHORS = 8
_SETS_PER_BLOCK = 512
_BLOCK_COLUMNS = ["ids", "sizes", "tokens"]


def build_shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return each text's distinct shingles of `width` words as sorted hashes."""
    return hash_ngrams(hash_words(texts), width).distinct()


@saves_only_its_result
def _profile_sets(
    docs: DataFrame, width: int, threshold: JaccardThreshold
) -> DataFrame:
    """Compute each set's size, differences needed to prune it per band, and representative id."""

    def profile_batch(batch: pa.RecordBatch) -> list:
        sets = build_shingle_sets(batch["text"], width)
        bands, reaches_next = threshold.bands(sets.lengths)
        needed_own = threshold.differences_to_prove(sets.lengths, bands) * (
            sets.lengths > 0
        )
        needed_next = (
            threshold.differences_to_prove(sets.lengths, bands + 1) * reaches_next
        )
        needed = np.where(
            bands % 2 == 0, [needed_own, needed_next], [needed_next, needed_own]
        )
        fingerprint = [
            sets.sums(tokens, np.uint64)
            for tokens in (sets.values, splitmix64(sets.values))
        ]
        return [sets.lengths, *needed, *(half.view(np.int64) for half in fingerprint)]

    schema = "n_shingles long, needed_even long, needed_odd long, high long, low long"
    profiles = materialize(
        derive_columns(docs, profile_batch, schema, dropping=["text"])
    )
    non_empty = profiles.where(col("n_shingles") > 0)
    representatives = non_empty.groupBy("high", "low").agg(
        F.min("doc_id").alias("first_id")
    )
    first_id = when(isnotnull("doc_id"), coalesce("first_id", "doc_id"))
    joined = join_large(profiles, representatives, ["high", "low"], "left")
    return joined.withColumn("first_id", first_id).drop("high", "low")


@saves_only_its_result
def _find_candidate_representatives(
    docs: DataFrame, profiles: DataFrame, width: int, threshold: JaccardThreshold
) -> DataFrame:
    """Return representatives with too few unique subsets to prune, and their uniqueness ratio."""

    def extract_signatures(batch: pa.RecordBatch) -> list:
        segmentations = segment_for_both_bands(
            build_shingle_sets(batch["text"], width), threshold
        )
        # Band parity in the lowest bit distinguishes a set's two bands and is constant within a band.
        signatures = [
            seg.filled.values & ~1 | seg.filled.spread(seg.bands & 1)
            for seg in segmentations
        ]
        doc_indices = np.concatenate(
            [seg.filled.spread(seg.members) for seg in segmentations]
        )
        return [np.concatenate(signatures), batch["doc_id"].take(doc_indices)]

    is_representative = col("doc_id") == col("first_id")
    representatives = join_with_auto_broadcast(
        docs, profiles.where(~is_representative).select("doc_id"), "doc_id", "left_anti"
    )
    by_signature = map_batches(
        representatives, extract_signatures, "signature long, doc_id long"
    ).groupBy("signature")
    id_ranges = by_signature.agg(
        F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last_id")
    )
    unique_by_doc = id_ranges.where(col("doc_id") == col("last_id")).groupBy("doc_id")
    is_odd = col("signature") % 2 != 0
    counts = unique_by_doc.agg(
        count_if(~is_odd).alias("even"), count_if(is_odd).alias("odd")
    )
    with_counts = join_large(
        profiles.where(is_representative), counts, "doc_id", "left"
    )
    even = zeroifnull("even")
    odd = zeroifnull("odd")
    candidates = with_counts.where(
        (even < col("needed_even")) | (odd < col("needed_odd"))
    )
    uniqueness = (even + odd) / (col("needed_even") + col("needed_odd"))
    return candidates.select("doc_id", uniqueness.alias("oddness"))


def _build_candidate_sets(
    docs: DataFrame, candidates: DataFrame, width: int, threshold: JaccardThreshold
) -> DataFrame:
    """Serialize each candidate's set, adding the signatures of its first segments as `anchors`."""

    def serialize_batch(batch: pa.RecordBatch) -> list:
        sets = build_shingle_sets(batch["text"], width)
        anchors = [[] for _ in range(len(sets))]
        for seg in segment_for_both_bands(sets, threshold):
            for set_index, signatures in zip(seg.members, seg.filled):
                anchors[set_index] += signatures[:_N_ANCHORS].tolist()
        return [sets.lengths, [tokens.tobytes() for tokens in sets], anchors]

    candidate_docs = join_with_auto_broadcast(
        docs, candidates, "doc_id"
    ).dropDuplicates(["doc_id"])
    return derive_columns(
        candidate_docs,
        serialize_batch,
        "size long, tokens binary, anchors array<long>",
        ["text"],
    )


def _deserialize_sets(tokens: pa.Array) -> Ragged:
    raw = get_string_bytes(tokens)
    return Ragged(raw.values.view(np.uint64), raw.offsets // 8)


def _compare_with_leaders(sets: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Return each set's `leader` and whether they match (`linked`) or overlap heavily (`close`)."""
    anchors = sets.select("doc_id", "oddness", explode("anchors").alias("anchor"))
    anchor_leader = F.min(struct("oddness", "doc_id"))["doc_id"].alias("leader")
    candidates = join_large(
        anchors, anchors.groupBy("anchor").agg(anchor_leader), "anchor"
    )
    votes = (
        candidates.where(col("doc_id") != col("leader"))
        .groupBy("doc_id", "leader")
        .count()
    )
    most_voted = F.max(struct("count", "leader"))["leader"].alias("leader")
    assignments = votes.groupBy("doc_id").agg(most_voted)
    leaders = sets.select("doc_id", "size", "tokens").toDF(
        "leader", "leader_size", "leader_tokens"
    )
    followers = join_large(
        sets.select("doc_id", "size", "tokens"), assignments, "doc_id"
    )

    def count_overlap(batch: pa.RecordBatch) -> list:
        pairs = zip(
            _deserialize_sets(batch["tokens"]),
            _deserialize_sets(batch["leader_tokens"]),
        )
        return [[len(np.intersect1d(*pair, assume_unique=True)) for pair in pairs]]

    pairs = join_large(followers, leaders, "leader")
    with_overlap = derive_columns(
        pairs, count_overlap, "shared long", ["tokens", "leader_tokens"]
    )
    overlap = col("shared")
    size = col("size")
    leader_size = col("leader_size")
    is_match = threshold.is_met(overlap, size, leader_size)
    is_close = 4 * overlap >= size + leader_size
    return with_overlap.select(
        "doc_id", "leader", is_match.alias("linked"), is_close.alias("close")
    )


@saves_only_its_result
def _build_blocks(sets: DataFrame, checks: DataFrame, block_tokens: int) -> DataFrame:
    """Pack sets into blocks by known component, or by close leader if unmatched (`loose`).

    Blocks of the same component share a `family` id, and every other block gets its own. Larger
    groups get higher family ids.
    """
    roots = find_connected_components(checks.where("linked"), "doc_id", "leader")
    endpoints = explode(array("node", "root")).alias("doc_id")
    members = roots.select(endpoints, "root").distinct()
    close_pairs = checks.where("close").select("doc_id", "leader")
    doc_groups = join_large(sets.select("doc_id", "size"), members, "doc_id", "left")
    doc_groups = join_large(doc_groups, close_pairs, "doc_id", "left").select(
        "doc_id",
        coalesce("root", "leader", "doc_id").alias("group"),
        isnull("root").alias("loose"),
        greatest("size", lit(block_tokens // _SETS_PER_BLOCK)).alias("weight"),
    )
    doc_groups = materialize(doc_groups)
    group_stats = doc_groups.groupBy("group", "loose").agg(
        ceil(F.sum("weight") / block_tokens).alias("parts"),
        floor(log2(F.count("*"))).alias("magnitude"),
    )
    block = xxhash64("group", "loose", pmod(xxhash64("doc_id"), "parts"))
    family_hash = when(col("loose"), block).otherwise(xxhash64("group"))
    family = shiftleft("magnitude", 57) + shiftrightunsigned(family_hash, 7)
    assignments = join_large(doc_groups, group_stats, ["group", "loose"]).select(
        "doc_id", block.alias("block"), family.alias("family"), "loose"
    )
    by_block = join_with_auto_broadcast(
        sets, materialize(assignments), "doc_id"
    ).groupBy("block", "family", "loose")

    def compress_blocks(batch: pa.RecordBatch) -> list:
        blocks = Ragged.from_arrow(batch["sets"])
        ids, sizes, tokens = (
            Ragged(field, blocks.offsets) for field in blocks.values.flatten()
        )
        compressed = [
            zstandard.compress(get_string_bytes(chunk).values) for chunk in tokens
        ]
        return [ids.to_arrow(), sizes.to_arrow(), compressed]

    block_sets = by_block.agg(
        collect_list(struct("doc_id", "size", "tokens")).alias("sets")
    )
    schema = "ids array<long>, sizes array<long>, tokens binary"
    return derive_columns(block_sets, compress_blocks, schema, dropping=["sets"])


def _unpack_block(sizes: pa.ListScalar, tokens: pa.BinaryScalar) -> Ragged:
    values = np.frombuffer(zstandard.decompress(tokens.as_py()), np.uint64)
    return Ragged(values, prefix_sums(sizes.values.to_numpy()))


def _build_inverted_index(blocks: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Return entries for signatures shared across families, with both posting list lengths."""

    def build_entries(block, family, sizes, tokens) -> list:
        segmentations = segment_for_both_bands(_unpack_block(sizes, tokens), threshold)
        whole = pd.unique(np.concatenate([seg.whole.values for seg in segmentations]))
        deletions = pd.unique(np.concatenate([seg.deletions for seg in segmentations]))
        count = len(whole) + len(deletions)
        id_columns = [pa.repeat(block, count), pa.repeat(family, count)]
        return [
            np.concatenate([whole, deletions]),
            np.arange(count) < len(whole),
            *id_columns,
        ]

    schema = "signature long, whole boolean, block long, family long"
    entries = map_rows(
        blocks.select("block", "family", "sizes", "tokens"), build_entries, schema
    )
    posting_stats = entries.groupBy("signature").agg(
        count_if("whole").alias("n_whole"),
        count_if(~col("whole")).alias("n_deletions"),
        F.max("family").alias("top_family"),
        F.min("family").alias("low_family"),
    )
    is_shared = (col("n_whole") > 0) & (col("top_family") != col("low_family"))
    return join_with_auto_broadcast(
        entries,
        materialize(posting_stats.where(is_shared).drop("low_family")),
        "signature",
    )


@saves_only_its_result
def _find_candidate_block_pairs(
    blocks: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    """Return pairs of probing (`guest`) and indexed (`host`) blocks that may contain new matches.

    Either set in a matching pair would find the other, so only the lower family id probes.
    """
    index = materialize(_build_inverted_index(blocks, threshold))
    by_block = index.where(col("family") < col("top_family")).groupBy("block")
    cost = struct("signature", "n_whole", "n_deletions")
    probe_blocks = join_large(
        blocks, by_block.agg(collect_list(cost).alias("costs")), "block"
    )

    def build_probes(block, family, sizes, tokens, costs) -> list:
        signatures, *lengths = (field.to_numpy() for field in costs.values.flatten())
        signatures, first_indices = np.unique(signatures, return_index=True)
        signature_index = pd.Index(signatures)
        lengths = np.stack([np.append(field[first_indices], 0) for field in lengths])
        probes = [
            seg.cheapest_probes(
                lambda keys: lengths[:, signature_index.get_indexer(keys)]
            )
            for seg in segment_for_both_bands(_unpack_block(sizes, tokens), threshold)
        ]
        whole, deletions = (
            signatures[signature_index.isin(np.concatenate(arrays))]
            for arrays in zip(*probes)
        )
        count = len(whole) + len(deletions)
        id_columns = [pa.repeat(block, count), pa.repeat(family, count)]
        return [
            np.concatenate([whole, deletions]),
            np.arange(count) < len(whole),
            *id_columns,
        ]

    probe_blocks = probe_blocks.select("block", "family", "sizes", "tokens", "costs")
    schema = "signature long, whole boolean, guest long, guest_family long"
    hits = join_large(
        map_rows(probe_blocks, build_probes, schema), index, ["signature", "whole"]
    )
    cross_pairs = (
        hits.where(col("guest_family") < col("family"))
        .select("guest", "block")
        .distinct()
    )
    self_pairs = blocks.where(col("loose") & (F.size("ids") > 1)).select(
        "block", "block"
    )
    return cross_pairs.union(self_pairs).toDF("guest", "host")


def _verify_candidate_pairs(
    blocks: DataFrame, candidates: DataFrame, threshold: JaccardThreshold
) -> DataFrame:
    def verify_pair(
        left_ids, left_sizes, left_tokens, right_ids, right_sizes, right_tokens
    ) -> list:
        left = _unpack_block(left_sizes, left_tokens)
        right = _unpack_block(right_sizes, right_tokens)
        common_tokens = np.intersect1d(
            pd.unique(left.values), pd.unique(right.values), assume_unique=True
        )
        overlaps = count_intersections(left, right, common_tokens)
        left_indices, right_indices = np.nonzero(
            threshold.is_met(overlaps, left.lengths[:, None], right.lengths)
        )
        ids = np.concatenate([left_ids.values, right_ids.values])
        leaders = ids[
            merge_components(
                np.arange(len(ids)), left_indices, right_indices + len(left)
            )
        ]
        return [ids[ids != leaders], leaders[ids != leaders]]

    for side in ("guest", "host"):
        contents = blocks.select("block", *_BLOCK_COLUMNS).toDF(
            side, *[f"{side}_{x}" for x in _BLOCK_COLUMNS]
        )
        candidates = join_large(candidates, contents, side)
    return map_rows(
        candidates.drop("guest", "host"), verify_pair, "doc_id long, leader long"
    )


@saves_only_its_result
def jaccard_components(
    docs: DataFrame, width: int = 5, percent: int = 80, block_tokens: int = 1 << 19
) -> DataFrame:
    """Cluster near-duplicate documents, returning `doc_id`, `n_shingles`, `component_id` and `kept`.

    Each document is represented by its distinct shingles of `width` words, with ASCII letters
    lowercased; a shorter text is a single shingle. Two documents match if their Jaccard similarity
    is at least `percent`, with shingles compared by 64-bit hash. Each connected component is
    identified by its smallest `doc_id`, and that document is kept.

    Rows with null text, no words or a null id never match and are always kept. Duplicate rows get
    the same result. Other columns are ignored, and empty input produces empty output.
    `block_tokens` sets the size of a task's unit of work and does not affect the result.
    """
    threshold = JaccardThreshold(percent)
    docs = docs.select(col("doc_id").cast("long"), text_or_empty())
    profiles = _profile_sets(docs, width, threshold)
    docs_with_id = docs.where(isnotnull("doc_id"))
    candidates = _find_candidate_representatives(
        docs_with_id, profiles, width, threshold
    )
    sets = materialize(
        _build_candidate_sets(docs_with_id, candidates, width, threshold)
    )
    checks = materialize(_compare_with_leaders(sets, threshold))
    blocks = _build_blocks(sets, checks, block_tokens)
    edges = _verify_candidate_pairs(
        blocks, _find_candidate_block_pairs(blocks, threshold), threshold
    )
    edges = materialize(
        edges.unionByName(checks.where("linked").select(*edges.columns))
    )
    roots = find_connected_components(edges, "doc_id", "leader").withColumnRenamed(
        "node", "first_id"
    )
    component_id = coalesce("root", "first_id")
    return join_large(profiles, roots, "first_id", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )
