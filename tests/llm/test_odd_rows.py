"""Test jobs and stages on nulls, duplicates, long texts, column name conflicts and empty input."""

from collections import Counter
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_words
from tests.running import run_concurrently
from ullage.catalog import get_module_jobs
from ullage.llm import queries

JOBS = {
    name: job
    for name, job in get_module_jobs(queries).items()
    if name != "embedding_duplicates"
}
CONFLICTING_COLUMNS = """key id version cell word bits rare size shard slot score kept marked confirmed topic
    n_tokens n_lines piece_ids probability component_id text_sha256 quality toxic""".split()
LONG_TEXT = " ".join(generate_words(Random(13), 2000) * 150)
TEXTS = [
    *EDGE_CASE_TEXTS,
    LONG_TEXT,
    LONG_TEXT + " more",
    "a repeated row",
    "a repeated row",
    "no id",
]
IDS = [-(2**62), *range(len(TEXTS) - 4), 2**62, 2**62, None]


def write_corpus(folder, n_rows):
    texts = pa.array(TEXTS)
    categories = [["en", None, "fr"][n % 3] for n in range(len(TEXTS) - 3)] + [None] * 3
    docs = {
        "doc_id": IDS,
        "text": texts,
        "lang": categories,
        "source": categories,
        "n_chars": IDS,
    }
    docs = pa.table(docs | dict.fromkeys(CONFLICTING_COLUMNS, ["other"] * len(TEXTS)))
    label_values = pa.array([1, 1, None, 0, 1, 1], pa.int32())
    labels = pa.table(
        {
            "doc_id": [2, 2, 3, 4, None, 999],
            "quality": label_values,
            "toxic": label_values,
        }
    )
    pq.write_table(docs[:n_rows], folder / "documents.parquet")
    pq.write_table(labels[:n_rows], folder / "labels.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("odd"), len(TEXTS))


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty"), 0)


@pytest.fixture(scope="module")
def odd_results(request, spark, odd_dir):
    return run_concurrently(
        request, lambda name: JOBS[name](spark.newSession(), odd_dir)
    )


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_dir):
    return run_concurrently(
        request, lambda name: JOBS[name](spark.newSession(), empty_dir)
    )


@pytest.mark.parametrize("name", JOBS)
def test_returns_one_result_per_row_and_identical_results_for_duplicates(
    odd_results, name
):
    result = odd_results[name].result()
    checked_columns = set(result.column_names) - {
        "slot",
        "grown_shard",
        "lang",
        "source",
    }
    rows = result.select(list(checked_columns)).to_pylist()
    assert Counter(row["doc_id"] for row in rows) == Counter(IDS)
    assert all(None not in row.values() for row in rows if row["doc_id"] is not None)
    first, second = (row for row in rows if row["doc_id"] == 2**62)
    assert first == second


@pytest.mark.parametrize("name", JOBS)
def test_empty_input_returns_no_rows(empty_results, name):
    assert empty_results[name].result().num_rows == 0


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_returns_document_columns_and_retains_null_id_rows(
    spark, odd_dir, name, stage
):
    output_df = stage(spark, queries.read_table(spark, odd_dir, "documents"), odd_dir)
    assert output_df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    id_counts = Counter(output_df.toArrow()["doc_id"].to_pylist())
    assert id_counts <= Counter(IDS) and id_counts[None] == 1
    assert id_counts[2**62] in ([1] if name == "near_dedup" else [0, 2])


def test_pipeline_handles_empty_input(spark, empty_dir):
    assert corpus_pipeline.run(spark, empty_dir).collect() == []
