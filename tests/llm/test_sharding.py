from random import Random

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_columns,
    documents,
    generate_words,
)
from ullage.llm.sharding import assign_shards, write_shards


def texts(count):
    rng = Random(1)
    return [" ".join(generate_words(rng, rng.randint(3, 40))) for _ in range(count)]


@pytest.mark.parametrize("hot_copies", [0, 2000])
def test_shards_have_balanced_sizes_and_contiguous_slots(spark, hot_copies):
    corpus = [*EDGE_CASE_TEXTS, *texts(4000), *["the same long line " * 6] * hot_copies]
    result = (
        assign_shards(documents(spark, corpus), 24).toPandas().sort_values("doc_id")
    )
    assert result["size"].tolist() == [
        len((text or "").encode()) + 8 for text in corpus
    ]
    shards = result.groupby("shard")
    assert list(shards.groups) == list(range(24))
    assert (shards["size"].sum() - result["size"].sum() / 24).abs().max() <= result[
        "size"
    ].max()
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in shards["slot"])


def test_small_duplicate_groups_share_a_shard_regardless_of_input_order(spark):
    docs = documents(spark, ["x" * 2000, *texts(500) * 3])
    sharded_df = assign_shards(docs, 24)
    assert sharded_df.toPandas().groupby("text")["shard"].nunique().max() == 1
    assert collect_sorted_columns(sharded_df) == collect_sorted_columns(
        assign_shards(docs.orderBy("text").repartition(5), 24)
    )


def test_duplicate_rows_get_distinct_slots_with_more_shards_than_rows(spark):
    sharded_df = assign_shards(
        documents(spark, ["a"] * 3, doc_id=[5] * 3, key=[1] * 3, cell=[2] * 3), 24
    )
    assert sorted(map(tuple, sharded_df.select("slot", "key", "cell").collect())) == [
        (slot, 1, 2) for slot in range(3)
    ]


def test_output_is_partitioned_by_shard(spark, tmp_path):
    write_shards(documents(spark, texts(100)), str(tmp_path / "shards"), 3)
    assert len(list((tmp_path / "shards").glob("shard=*"))) == 3
    assert collect_sorted_columns(spark.read.parquet(str(tmp_path / "shards")))[
        "text"
    ] == texts(100)
