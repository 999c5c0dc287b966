import hashlib
import re

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_sorted_columns, documents
from ullage.llm.exact_dedup import (
    exact_duplicate_groups,
    mark_exact_duplicates,
    split_by_filter,
    text_digest,
)

TEXTS = [
    *EDGE_CASE_TEXTS,
    "a b",
    "a\tb",
    "a \n b",
    "a  b ",
    " ",
    *map(str, range(200)),
    *["hot"] * 100,
]


@pytest.mark.parametrize("max_filter_words", [1, 1 << 20])
def test_groups_match_brute_force_regardless_of_filter_size(spark, max_filter_words):
    normalised = [re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for text in TEXTS]
    keep_ids = list(map(normalised.index, normalised))
    assert collect_sorted_columns(
        exact_duplicate_groups(documents(spark, TEXTS), max_filter_words)
    ) == {
        "doc_id": list(range(len(TEXTS))),
        "keep_id": keep_ids,
        "group_size": list(map(normalised.count, normalised)),
        "kept": [doc_id == keep_id for doc_id, keep_id in enumerate(keep_ids)],
        "text_sha256": [
            hashlib.sha256(text.encode()).hexdigest() for text in normalised
        ],
    }


def test_filter_flags_all_duplicates_with_few_false_positives(spark):
    digests = documents(spark, [*map(str, range(5000)), "7", "8"]).withColumn(
        "text_sha256", text_digest()
    )
    unique_df, candidates_df = split_by_filter(digests, digests)
    candidate_ids = collect_sorted_columns(candidates_df)["doc_id"]
    assert {7, 8, 5000, 5001} <= set(candidate_ids) and len(candidate_ids) < 20
    assert unique_df.count() == 5002 - len(candidate_ids)


def test_marking_duplicates_preserves_input_columns(spark):
    docs = documents(
        spark, list("aaab"), doc_id=[1, 1, None, None], word=[1] * 4, bits=[2] * 4
    )
    marked = mark_exact_duplicates(docs).select(
        "text", "word", "bits", "group_size", "kept"
    )
    assert sorted(map(tuple, marked.collect())) == [
        ("a", 1, 2, 3, False),
        ("a", 1, 2, 3, True),
        ("a", 1, 2, 3, True),
        ("b", 1, 2, 1, True),
    ]
