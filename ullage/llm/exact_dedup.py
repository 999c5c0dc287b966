"""Exact deduplication behind a Bloom filter of repeated hashes, in built-in functions only.

The first pass counts how often each bit of a blocked Bloom filter is set, and keeps the bits set
twice or more. In the second, a row that misses any of its bits is the only one with its text and
passes straight through. Only the others are grouped and joined.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    broadcast,
    col,
    conv,
    count,
    explode,
    lit,
    regexp_replace,
    sha2,
    substring,
)

from ullage.llm.frames import (
    power_of_two,
    materialize,
    text_or_empty,
    unique_column_name,
)
from ullage.operators.keyed import join_large

MAX_FILTER_WORDS = 1 << 22

# A hash sets one bit in each quarter of one 64-bit word. Under 0.1% of single texts look repeated.
_QUARTERS = range(4)
_ROWS_PER_FILTER_WORD = 2


def text_digest() -> Column:
    """The SHA-256 of a text after each run of ASCII white space has become one space."""
    # Lone spaces need no change, and leaving them unmatched saves most of the copying.
    normalised = regexp_replace(text_or_empty(), r"[\x09-\x0D]\s*| \s+", " ")
    return sha2(normalised, 256)


def _parse_digest_slice(start: int, length: int) -> Column:
    return conv(substring("text_sha256", start, length), 16, 10).cast("long")


def _filter_word_index(n_words: int) -> Column:
    return _parse_digest_slice(5, 15) % n_words


def _filter_bit_masks() -> list[Column]:
    return [
        power_of_two(_parse_digest_slice(quarter + 1, 1) + 16 * quarter)
        for quarter in _QUARTERS
    ]


def _build_duplicate_filter(
    digests: DataFrame, max_words: int
) -> tuple[DataFrame, int]:
    """The non-empty words of the filter of repeated hashes, and how many words it has in all.

    Bits are counted in a filter sized for the corpus, which is then folded to `max_words` at most.
    """
    counted_words = 1 << (digests.count() // _ROWS_PER_FILTER_WORD).bit_length()
    n_words = min(counted_words, 1 << max_words.bit_length() - 1)
    bits = digests.select(
        _filter_word_index(counted_words), explode(array(*_filter_bit_masks()))
    ).toDF("word", "bit")
    twice = bits.groupBy("word", "bit").count().where(col("count") > 1)
    words = twice.groupBy("word").agg(bit_or("bit").alias("bits"))
    usable = words.where(bit_count("bits") >= len(_QUARTERS))
    folded = usable.groupBy((col("word") % n_words).alias("word"))
    return materialize(folded.agg(bit_or("bits").alias("bits"))), n_words


def split_by_filter(
    rows: DataFrame, digests: DataFrame, max_filter_words: int = MAX_FILTER_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split rows, without a shuffle, by whether their digest is single or may be repeated."""
    words, n_words = _build_duplicate_filter(digests, max_filter_words)
    word = unique_column_name(rows, "word")
    bits = unique_column_name(rows, "bits")
    probed = rows.join(
        broadcast(words.toDF(word, bits)),
        _filter_word_index(n_words) == col(word),
        "left",
    )
    mask = sum(_filter_bit_masks())
    may_repeat = col(bits).bitwiseAND(mask).eqNullSafe(mask)
    return probed.where(~may_repeat).drop(word, bits), probed.where(may_repeat).drop(
        word, bits
    )


def _add_duplicate_groups(
    rows: DataFrame, digests: DataFrame, max_filter_words: int
) -> DataFrame:
    singles, suspects = split_by_filter(rows, digests, max_filter_words)
    groups = suspects.groupBy("text_sha256").agg(
        F.min("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    alone = singles.withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("long")}
    )
    marked = alone.unionByName(join_large(suspects, groups, "text_sha256"))
    return marked.withColumn("kept", col("doc_id").eqNullSafe(col("keep_id")))


def _compute_digests(docs: DataFrame) -> DataFrame:
    return materialize(docs.select("doc_id", text_digest().alias("text_sha256")))


def exact_duplicate_groups(
    docs: DataFrame, max_filter_words: int = MAX_FILTER_WORDS
) -> DataFrame:
    """Give each document's `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256`.

    Texts are equal if they differ only in their runs of white space; null equals empty. The
    smallest `doc_id` of a group is kept. A repeated row counts each time and is kept or dropped
    with its copies; a row without an id is kept only if no row of its group has one. Other columns
    are ignored, and an empty table gives no rows. Texts are read once and never shuffled.

    `max_filter_words` bounds the broadcast filter. A filter too small for the corpus only lets
    more single rows into the shuffle; the result stays exact.
    """
    digests = _compute_digests(docs)
    marked = _add_duplicate_groups(digests, digests, max_filter_words)
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def mark_exact_duplicates(
    docs: DataFrame, max_filter_words: int = MAX_FILTER_WORDS
) -> DataFrame:
    """The whole documents, with the columns of `exact_duplicate_groups` added to filter on."""
    rows = docs.drop("keep_id", "group_size", "kept").withColumn(
        "text_sha256", text_digest()
    )
    return _add_duplicate_groups(rows, _compute_digests(docs), max_filter_words)
