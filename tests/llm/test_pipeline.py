"""Test that each pipeline stage passes its output to the next."""

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpus import collect_sorted_columns, generate_words

FOOTER = "this footer ends every one of the pages"


def test_stages_filter_deduplicate_sample_and_encode_in_order(
    spark, tmp_path, monkeypatch
):
    rng = Random(14)
    bodies = [" ".join(generate_words(rng, 150)) for _ in range(400)]
    near_duplicates = [f"{body} again" for body in bodies[:20]]
    # Deliberately corrupted texts for the quality stage to reject.
    low_quality = [
        " ".join(f"{word}$$$" for word in generate_words(rng, 150)) for _ in range(80)
    ]
    texts = [f"{body}\n{FOOTER}" for body in (*bodies, *near_duplicates, *low_quality)]
    columns = {
        "doc_id": range(500),
        "text": texts,
        "lang": ["en"] * 500,
        "source": ["rare", "common", "common", "common"] * 125,
        "n_chars": list(map(len, texts)),
    }
    pq.write_table(pa.table(columns), tmp_path / "documents.parquet")
    labels = {
        "doc_id": range(0, 500, 3),
        "quality": [int(n < 420) for n in range(0, 500, 3)],
    }
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")

    inputs = {}

    def wrap_stage(name, stage):
        def capture_input(session, docs, data_dir):
            inputs[name] = collect_sorted_columns(docs)
            return stage(session, docs, data_dir)

        return name, capture_input

    stages = [wrap_stage(*entry) for entry in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    encoded = collect_sorted_columns(corpus_pipeline.run(spark, str(tmp_path)))

    assert inputs["line_dedup"]["doc_id"] == list(range(420))
    assert inputs["near_dedup"]["text"] == [*bodies, *near_duplicates[:-1], texts[419]]
    assert inputs["near_dedup"]["n_chars"] == list(
        map(len, inputs["near_dedup"]["text"])
    )
    assert inputs["mixing"]["doc_id"] == list(range(400))
    sources = inputs["encoding"]["source"]
    assert 80 < sources.count("rare") <= 100 and 80 < sources.count("common") < 120
    assert encoded["doc_id"] == inputs["encoding"]["doc_id"]
    assert all(encoded["round_trip"]) and min(encoded["n_pieces"]) > 150
