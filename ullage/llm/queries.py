"""Jobs that run each corpus operator on the full tables in a data directory."""

import math
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    crc32,
    lit,
    sha2,
    size,
)

from ullage.llm import (
    embedding_dedup,
    exact_dedup,
    jaccard_join,
    line_dedup,
    mixing,
    ppm,
    quality,
    sharding,
    tokenization,
    toxicity,
)
from ullage.llm.frames import materialize, text_or_empty
from ullage.llm.piece_model import PieceModel
from ullage.operators.keyed import join_large

PIECE_MODEL_FILE = "piece_bpe_32k.model"

# Sample half the tokens, with equal shares per source and topic, and upweight rare languages.
MIX_MARGINS = (
    mixing.Margin("source"),
    mixing.Margin("lang", power=0.7),
    mixing.Margin("topic"),
)
MIX_BUDGET = 0.5


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the `documents`, `labels` or `embeddings` Parquet table from a data directory."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _in_fold(fold: int, n_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def resample_by_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Resample documents towards those labelled high quality.

    The minimum share kept is a lower confidence bound on the share of high-quality labels.
    """
    is_good = col("quality") == 1
    n_good, n_labelled = labels.agg(count_if(is_good), count("quality")).first()
    share = n_good / max(n_labelled, 1)
    standard_error = math.sqrt(share * (1 - share) / max(n_labelled, 1))
    lower_bound = share - 3 * standard_error
    return quality.resample_by_importance(
        docs, labels.where(is_good), min_share=lower_bound
    )


def mix_sources(docs: DataFrame) -> DataFrame:
    """Sample documents to match the standard mix of sources, languages and topics."""
    profiles = mixing.profile_documents(docs.select("doc_id", "source", "lang", "text"))
    return mixing.mix_to_targets(materialize(profiles), MIX_MARGINS, MIX_BUDGET)


def encode_and_verify(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Encode each document as piece ids, and flag whether they round-trip to the original text.

    The model defaults to `PIECE_MODEL_FILE` in the `$TOKENIZER_DIR` directory.
    """
    model = PieceModel.load(
        model_path or f"{os.environ['TOKENIZER_DIR']}/{PIECE_MODEL_FILE}"
    )
    encoded = tokenization.encode_documents(
        docs.select("doc_id", "text"), model, verify=True
    )
    n_pieces = size("piece_ids").alias("n_pieces")
    return encoded.select("doc_id", n_pieces, "piece_ids", "round_trip")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's edges at cosine similarity >= 0.95, and its connected component."""
    return embedding_dedup.cosine_components(read_table(spark, data_dir, "embeddings"))


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at Jaccard similarity >= 0.8 on 5-word shingles."""
    return jaccard_join.jaccard_components(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out one fifth of the documents from training.

    Labels are used only to identify confirmed positives and to estimate the class prior.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    is_toxic = col("toxic") == 1
    prior = labels.agg(avg(is_toxic.cast("double"))).first()[0] or 0.0
    model = toxicity.train_toxicity(
        docs.where(~held_out), labels.where(is_toxic), prior
    )
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 24
) -> DataFrame:
    """Assign each document a shard and slot so that shards are roughly equal in bytes."""
    docs = read_table(spark, data_dir, "documents")
    docs = docs.select("doc_id", "text", crc32(text_or_empty()).alias("text_crc32"))
    return sharding.assign_shards(docs, n_shards).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return PPM and unigram baseline scores per document, holding out one seventh from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, 7)
    # Wrap the id in an array to make the join null-safe.
    join_key = array("doc_id")
    baseline = ppm.unigram_baseline(docs, ~held_out).withColumn("key", join_key)
    scores = (
        ppm.score_documents(docs, ~held_out).withColumn("key", join_key).drop("doc_id")
    )
    return join_large(baseline, scores.dropDuplicates(["key"]), "key").select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight for the high-quality target, and its `kept` flag."""
    return resample_by_quality(
        *(read_table(spark, data_dir, name) for name in ("documents", "labels"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's calibrated probability in the standard mix, and its `sampled` flag."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def piece_ids(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids, and whether they round-trip to the original text."""
    return encode_and_verify(read_table(spark, data_dir, "documents"), model_path)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts, and the SHA-256 of its cleaned text."""
    cleaned = line_dedup.drop_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    digest = sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact duplicate group, and whether it is the retained copy."""
    return exact_dedup.exact_duplicate_groups(read_table(spark, data_dir, "documents"))
