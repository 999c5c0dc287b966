"""Cross-document line deduplication using a sharded minimal perfect hash index.

A single aggregation computes the document frequency of each line hash. Each shard of those hashes
is indexed by a perfect hash, with arrays of fingerprints, counts and the ids of the documents that
retain each line. Hashes unique to one document are not indexed, since a fingerprint mismatch
already identifies them. Documents then probe the index: it is broadcast if it fits within the
broadcast threshold, and otherwise the line hashes are shuffled to their shards.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    explode,
    isnull,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from ullage.llm.arrays import Ragged
from ullage.llm.frames import (
    BROADCAST_THRESHOLD_BYTES,
    NULL_ID_SENTINEL,
    derive_columns,
    join_with_auto_broadcast,
    map_batches,
    map_partitions,
    row_keys,
    materialize,
    saves_only_its_result,
    text_or_empty,
    unique_column_name,
)
from ullage.llm.perfect_hash import PerfectHash
from ullage.operators.keyed import join_large

_MAX_COUNT = np.iinfo(np.uint16).max
_RESULT_SCHEMA = "text string, n_lines long, n_dropped long"


def _split_and_hash_lines(
    texts: pa.Array, min_length: int
) -> tuple[Ragged, np.ndarray, np.ndarray]:
    """Return all lines, plus indices and 128-bit hashes of the keys that meet `min_length`."""
    lines = Ragged.from_arrow(pc.split_pattern(texts, "\n"))
    keys = pc.ascii_lower(pc.ascii_trim_whitespace(lines.values))
    indices = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_length)
    eligible_keys = keys.take(indices).cast(pa.binary()).to_numpy(zero_copy_only=False)
    digests = b"".join(map(xxhash.xxh3_128_digest, eligible_keys))
    return lines, indices, np.frombuffer(digests, np.int64).reshape(-1, 2)


def _get_doc_ids(batch: pa.RecordBatch) -> np.ndarray:
    return batch["doc_id"].cast(pa.int64()).fill_null(NULL_ID_SENTINEL).to_numpy()


def _get_hashes(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.column_stack([rows["high"].to_numpy(), rows["low"].to_numpy()])


@dataclass(frozen=True)
class _Shard:
    function: PerfectHash
    fingerprints: np.ndarray
    counts: np.ndarray
    keepers: np.ndarray

    def drops(
        self, hashes: np.ndarray, doc_ids: np.ndarray, min_documents: int
    ) -> np.ndarray:
        """Return a boolean mask of the lines to drop, given their hashes and document ids."""
        slots = self.function.slots(hashes.view(np.uint64))
        is_indexed = (slots >= 0) & (self.fingerprints[slots] == hashes[:, 1])
        return (
            is_indexed
            & (self.counts[slots] >= min_documents)
            & (self.keepers[slots] != doc_ids)
        )


def _build_shard(lines: pa.Table) -> pa.Table:
    keys = _get_hashes(lines).view(np.uint64)
    perfect_hash = PerfectHash.build(keys)
    by_slot = lines.take(np.argsort(perfect_hash.slots(keys)))
    counts = np.minimum(by_slot["documents"].to_numpy(), _MAX_COUNT).astype(np.uint16)
    shard = _Shard(
        perfect_hash, by_slot["low"].to_numpy(), counts, by_slot["keeper"].to_numpy()
    )
    return pa.table({"shard": lines["shard"][:1], "arrays": [cloudpickle.dumps(shard)]})


@saves_only_its_result
def _build_line_index(docs: DataFrame, min_length: int, shard_keys: int) -> DataFrame:
    """Return one row per non-empty shard, with its id, serialised arrays and the shard count."""

    def get_distinct_line_hashes(batch: pa.RecordBatch) -> list[np.ndarray]:
        lines, indices, hashes = _split_and_hash_lines(batch["text"], min_length)
        high, low, doc_rows = np.unique(
            np.column_stack([hashes, lines.owners[indices]]), axis=0
        ).T
        return [high, low, _get_doc_ids(batch)[doc_rows]]

    texts = docs.select("doc_id", "text")
    line_hashes = map_batches(
        texts, get_distinct_line_hashes, "high long, low long, id long"
    )
    doc_counts = line_hashes.groupBy("high", "low").agg(
        count("*").alias("documents"), F.max("id").alias("keeper")
    )
    duplicates = materialize(doc_counts.where(col("documents") > 1))
    n_shards = duplicates.count() // shard_keys + 1
    sharded = duplicates.withColumn("shard", pmod("high", lit(n_shards))).groupBy(
        "shard"
    )
    shards = sharded.applyInArrow(_build_shard, "shard long, arrays binary")
    return shards.withColumn("n_shards", lit(n_shards))


def _remove_lines(lines: Ragged, drop_indices: np.ndarray) -> list:
    keep_mask = np.ones(len(lines.values), bool)
    keep_mask[drop_indices] = False
    retained = lines.where(keep_mask)
    return [
        pc.binary_join(retained.to_arrow(), "\n"),
        lines.lengths,
        lines.lengths - retained.lengths,
    ]


def _probe_with_broadcast(
    docs: DataFrame,
    index: DataFrame,
    n_shards: int,
    min_length: int,
    min_documents: int,
) -> DataFrame:
    shards = {row.shard: cloudpickle.loads(row.arrays) for row in index.collect()}

    def deduplicate_batch(batch: pa.RecordBatch) -> list:
        lines, indices, hashes = _split_and_hash_lines(batch["text"], min_length)
        doc_ids = _get_doc_ids(batch)[lines.owners[indices]]
        shard_ids = hashes[:, 0] % n_shards
        drop_mask = np.zeros(len(indices), bool)
        for shard_id, shard in shards.items():
            in_shard = shard_ids == shard_id
            drop_mask[in_shard] = shard.drops(
                hashes[in_shard], doc_ids[in_shard], min_documents
            )
        return _remove_lines(lines, indices[drop_mask])

    return derive_columns(docs, deduplicate_batch, _RESULT_SCHEMA)


def _probe_with_shuffle(
    docs: DataFrame,
    index: DataFrame,
    n_shards: int,
    min_length: int,
    min_documents: int,
) -> DataFrame:
    """Co-partition probes with their index shards, then join back only the lines to drop."""

    def build_probes(batch: pa.RecordBatch) -> list:
        lines, indices, hashes = _split_and_hash_lines(batch["text"], min_length)
        doc_rows = lines.owners[indices]
        line_refs = [
            _get_doc_ids(batch)[doc_rows],
            batch["version"].take(doc_rows),
            lines.places[indices],
        ]
        return [hashes[:, 0] % n_shards, hashes[:, 0], hashes[:, 1], *line_refs]

    def probe_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        shard_id = shard = None
        for batch in batches:
            shard_starts = np.flatnonzero(batch["arrays"].is_valid()).tolist()
            for start, end in zip([-1, *shard_starts], [*shard_starts, batch.num_rows]):
                if start >= 0:
                    shard_id = batch["shard"][start].as_py()
                    shard = cloudpickle.loads(batch["arrays"][start].as_py())
                probe_rows = batch[start + 1 : end]
                probe_rows = probe_rows.filter(
                    probe_rows["shard"].to_numpy() == shard_id
                )
                if probe_rows.num_rows:
                    drop_mask = shard.drops(
                        _get_hashes(probe_rows), _get_doc_ids(probe_rows), min_documents
                    )
                    yield probe_rows.filter(drop_mask).select(
                        ["doc_id", "version", "line"]
                    ).columns

    line_ref_schema = "doc_id long, version long, line long"
    versioned_docs = docs.select("doc_id", "text").withColumns(
        row_keys("doc_id", "version")
    )
    probes = materialize(
        map_batches(
            versioned_docs,
            build_probes,
            f"shard long, high long, low long, {line_ref_schema}",
        )
    )
    # Very common lines cause skew, so replicate hot shards and salt their probes across tasks.
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_replicas = ceil(count("*") * n_partitions / max(probes.count(), 1)).alias(
        "copies"
    )
    replica_counts = materialize(probes.groupBy("shard").agg(n_replicas))
    replica_id = explode(sequence(lit(0), col("copies") - 1))
    salt = pmod(xxhash64("doc_id", "line"), "copies")
    replicas = join_with_auto_broadcast(index, replica_counts, "shard").withColumn(
        "copy", replica_id
    )
    probes = join_with_auto_broadcast(probes, replica_counts, "shard").withColumn(
        "copy", salt
    )
    combined = probes.unionByName(replicas, allowMissingColumns=True).drop(
        "copies", "n_shards"
    )
    combined = combined.repartition("shard", "copy").sortWithinPartitions(
        "shard", isnull("arrays")
    )
    drops_by_doc = map_partitions(combined, probe_partition, line_ref_schema).groupBy(
        "doc_id", "version"
    )

    key_col, version_col, dropped_col = (
        unique_column_name(docs, name) for name in ("key", "version", "dropped")
    )

    def deduplicate_batch(batch: pa.RecordBatch) -> list:
        lines = Ragged.from_arrow(pc.split_pattern(batch["text"], "\n"))
        to_drop = Ragged.from_arrow(batch[dropped_col])
        return _remove_lines(
            lines, to_drop.spread(lines.offsets[:-1]) + to_drop.values.to_numpy()
        )

    keyed_docs = docs.withColumns(row_keys(key_col, version_col))
    drop_lists = drops_by_doc.agg(collect_set("line")).toDF(
        key_col, version_col, dropped_col
    )
    joined = join_large(keyed_docs, drop_lists, [key_col, version_col], "left")
    return derive_columns(
        joined,
        deduplicate_batch,
        _RESULT_SCHEMA,
        dropping=[key_col, version_col, dropped_col],
    )


def drop_repeated_lines(
    docs: DataFrame,
    min_length: int = 20,
    min_documents: int = 3,
    shard_keys: int = 1 << 18,
    max_broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Remove repeated lines from `text`, and add `n_lines` (before removal) and `n_dropped`.

    Texts are split on line feeds. A line's key is the line with ASCII whitespace trimmed and ASCII
    letters lowercased. If a key has at least `min_length` code points and appears in at least
    `min_documents` rows, its lines are retained only in the largest `doc_id` that contains it.

    A null or empty text counts as one empty line and is returned empty, as is a text whose lines
    are all removed. Duplicate rows are counted separately, and a null id sorts lowest. Other
    columns are preserved, and empty input returns no rows. Keys are compared by 128-bit hashes and
    64-bit fingerprints. `shard_keys` and `max_broadcast_bytes` affect only the execution plan.
    """
    if not 2 <= min_documents <= _MAX_COUNT:
        raise ValueError(f"min_documents must lie between 2 and {_MAX_COUNT}")
    docs = docs.withColumn("text", text_or_empty())
    index = _build_line_index(docs, min_length, shard_keys)
    index_bytes, n_shards = index.agg(
        F.sum(octet_length("arrays")), F.max("n_shards")
    ).first()
    probe = (
        _probe_with_broadcast
        if (index_bytes or 0) <= max_broadcast_bytes
        else _probe_with_shuffle
    )
    return probe(docs, index, n_shards or 1, min_length, min_documents)
