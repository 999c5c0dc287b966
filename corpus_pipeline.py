"""Corpus pipeline: filter, clean, deduplicate, sample and tokenize raw documents into piece ids.

Each stage takes a session, the previous stage's output, and the data directory. All but the last
return documents. Stages filter by `doc_id`, so rows with a null id are never removed. See the
operators' docstrings for how other edge cases are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from ullage.llm import queries
from ullage.llm.frames import join_with_auto_broadcast, materialize
from ullage.llm.jaccard_join import jaccard_components
from ullage.llm.line_dedup import drop_repeated_lines
from ullage.storage.scratch import create_scratch_folder, scratch_scope

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    ids = materialize(rejected.select("doc_id"))
    return join_with_auto_broadcast(
        docs.select(*DOCUMENT_COLUMNS), ids, "doc_id", "left_anti"
    )


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Select documents by importance resampling, targeting those labelled high quality."""
    flagged = queries.resample_by_quality(
        docs, queries.read_table(spark, sf_dir, "labels")
    )
    return _exclude_documents(docs, flagged.where(~col("kept")))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines repeated across documents and recompute `n_chars`. Null text becomes empty."""
    cleaned = drop_repeated_lines(docs.select(*DOCUMENT_COLUMNS))
    return cleaned.withColumn("n_chars", length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster and deduplicate its rows."""
    flagged = jaccard_components(docs)
    id_counts = flagged.where("kept").groupBy("doc_id").count()
    duplicate_ids = materialize(id_counts.where(col("count") > 1).select("doc_id"))
    # Only texts with duplicate ids are shuffled, and each task deduplicates them map-side first.
    deduplicated = join_with_auto_broadcast(
        docs.select(*DOCUMENT_COLUMNS), duplicate_ids, "doc_id", "left_semi"
    ).distinct()
    rejected_ids = flagged.where(~col("kept")).select("doc_id")
    return _exclude_documents(docs, rejected_ids.union(duplicate_ids)).unionByName(
        deduplicated
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target source, language and topic proportions."""
    return _exclude_documents(docs, queries.mix_sources(docs).where(~col("sampled")))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's piece ids and whether they decode back to the original text."""
    return queries.encode_and_verify(docs)


STAGES = [
    ("quality", select_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix_sources),
    ("encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet on shared storage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        folder = create_scratch_folder(spark)
        with scratch_scope():
            docs = materialize(stage(spark, docs, sf_dir), folder)
    return docs
