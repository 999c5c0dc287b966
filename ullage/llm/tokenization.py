"""SentencePiece encoding and decoding of a corpus.

Each distinct word is segmented once with the relational lattice. Documents are then encoded by
concatenating their words' piece ids, using a bounded broadcast for frequent words and a join for
the rest.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    length,
    make_valid_utf8,
    octet_length,
    posexplode,
    sort_array,
    struct,
)

from ullage.llm.arrays import Ragged, hash_strings
from ullage.llm.frames import (
    derive_columns,
    row_keys,
    materialize,
    setting,
    text_or_empty,
    unique_column_name,
)
from ullage.llm.key_counts import count_keys, collect_most_frequent
from ullage.llm.lattice import segment_words
from ullage.llm.piece_model import MAX_WORD_CHARS, PieceModel, WordSplitter
from ullage.operators.keyed import join_large

FREQUENT_WORDS = 1 << 19

_MAX_FREQUENT_BYTES = 32
_WORDS_PER_TASK = 5000
_AGG_FALLBACK_THRESHOLD_CONF = (
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
)
# No piece contains this character, so it separates a word from the space prepended to every text.
_NON_CHARACTER = "\U0010ffff"


def _segment_overlong(words: DataFrame, model: PieceModel) -> DataFrame:
    """Segment long words with SentencePiece, as the lattice fold is quadratic in word length."""
    encode = model.encode

    def segment_batch(batch: pa.RecordBatch) -> list:
        prefix_length = len(encode(_NON_CHARACTER))
        return [
            [
                encode(_NON_CHARACTER + word)[prefix_length:]
                for word in batch["word"].to_pylist()
            ]
        ]

    return derive_columns(words, segment_batch, "ids array<int>")


def _build_lexicon(
    docs: DataFrame, model: PieceModel, splitter: WordSplitter
) -> DataFrame:
    """Return each distinct `word` with its `occurrences` and `ids`.

    A word's lattice is about 100 times its size, which adaptive query execution cannot predict.
    Each task therefore gets a fixed number of words, so that it can aggregate their edges in memory
    without falling back to a sort.
    """
    spark = docs.sparkSession
    counts = count_keys(docs, splitter, key_type="string")
    words = materialize(counts.select(col("key").alias("word"), "occurrences"))
    n_tasks = max(
        words.count() // _WORDS_PER_TASK + 1, spark.sparkContext.defaultParallelism
    )
    within_limit = length("word") <= MAX_WORD_CHARS
    segmented = segment_words(
        words.where(within_limit).repartition(n_tasks, "word"), model
    )
    with setting(spark, _AGG_FALLBACK_THRESHOLD_CONF, 2 * _WORDS_PER_TASK):
        return materialize(
            segmented.unionByName(_segment_overlong(words.where(~within_limit), model))
        )


def _lookup_rare_word_ids(
    docs: DataFrame,
    lexicon: DataFrame,
    splitter: WordSplitter,
    frequent_index: pd.Index,
) -> DataFrame:
    """Return each row's keys and the piece ids of its infrequent words, in text order."""

    def extract_rare_words(batch: pa.RecordBatch) -> list:
        words = splitter(batch["text"])
        return [
            words.where(
                frequent_index.get_indexer(hash_strings(words.values)) < 0
            ).to_arrow()
        ]

    texts = docs.withColumns(row_keys("id", "version")).select("id", "version", "text")
    rare_words = derive_columns(
        texts, extract_rare_words, "words array<string>", dropping=["text"]
    )
    exploded = rare_words.select(
        "id", "version", posexplode("words").alias("place", "word")
    )
    grouped = join_large(exploded, lexicon, "word").groupBy("id", "version")
    return grouped.agg(sort_array(collect_set(struct("place", "ids")))["ids"])


def encode_documents(
    docs: DataFrame,
    model: PieceModel,
    max_frequent_words: int = FREQUENT_WORDS,
    verify: bool = False,
) -> DataFrame:
    """Replace each document's `text` with its `piece_ids`, without BOS or EOS tokens.

    The ids match those of the SentencePiece library, which is only called directly for unbroken
    runs of more than `MAX_WORD_CHARS` characters. With `verify`, the ids are decoded in the same
    pass, and `round_trip` indicates whether the result equals the original text.

    A null or empty text has no ids. Duplicate rows and rows with a null id are encoded normally.
    Other columns are preserved, and empty input returns no rows. `max_frequent_words` limits the
    broadcast lookup table, which is keyed by 64-bit hashes, and does not affect the result.
    """
    docs = docs.withColumn("text", text_or_empty())
    splitter = model.splitter()
    decoder = model.speller()
    lexicon = _build_lexicon(docs, model, splitter)
    short_words = lexicon.where(octet_length("word") <= _MAX_FREQUENT_BYTES)
    top_words = collect_most_frequent(short_words, max_frequent_words)
    frequent_index = pd.Index(hash_strings(top_words["word"].combine_chunks()))
    frequent_ids = top_words["ids"].combine_chunks()
    key_col, version_col, rare_col = (
        unique_column_name(docs, name) for name in ("key", "version", "rare")
    )

    def compress_batch(batch: pa.RecordBatch) -> list:
        compressor = zstandard.ZstdCompressor(level=1)
        return [
            list(map(compressor.compress, batch["text"].cast(pa.binary()).to_pylist()))
        ]

    def encode_batch(batch: pa.RecordBatch) -> list:
        decompressed = map(
            zstandard.ZstdDecompressor().decompress, batch["text"].to_pylist()
        )
        texts = pa.array(list(decompressed), pa.binary())
        words = splitter(texts)
        indices = frequent_index.get_indexer(hash_strings(words.values))
        indices[indices < 0] = len(frequent_index) + np.arange(
            np.count_nonzero(indices < 0)
        )
        id_lookup = pa.concat_arrays(
            [frequent_ids, batch[rare_col].flatten().cast(frequent_ids.type)]
        )
        ids_by_word = Ragged.from_arrow(id_lookup.take(indices))
        ids = Ragged(ids_by_word.values, ids_by_word.offsets[words.offsets]).to_arrow()
        return [ids, pc.equal(decoder(ids), texts)] if verify else [ids]

    # The texts are by far the largest side of the join, so compress them before the shuffle.
    compressed = derive_columns(
        docs.withColumns(row_keys(key_col, version_col)), compress_batch, "text binary"
    )
    rare_ids = materialize(
        _lookup_rare_word_ids(docs, lexicon, splitter, frequent_index).toDF(
            key_col, version_col, rare_col
        )
    )
    joined = join_large(compressed, rare_ids, [key_col, version_col], "left")
    schema = (
        "piece_ids array<int>, round_trip boolean" if verify else "piece_ids array<int>"
    )
    return derive_columns(
        joined, encode_batch, schema, dropping=["text", key_col, version_col, rare_col]
    )


def decode_documents(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's `piece_ids` into a `text` column.

    This inverts `encode_documents` up to the model's normalisation, which turns a literal space
    marker into a space. Null or empty ids decode to an empty string, out-of-vocabulary ids to the
    unknown piece, and invalid UTF-8 bytes to replacement characters.
    """
    decoder = model.speller()
    decoded = derive_columns(
        encoded, lambda batch: [decoder(batch["piece_ids"])], "text binary"
    )
    return decoded.withColumn("text", make_valid_utf8(col("text").cast("string")))
