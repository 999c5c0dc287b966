from collections import defaultdict
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_sorted_columns,
    documents,
    generate_words,
)
from ullage.llm.line_dedup import drop_repeated_lines
from ullage.llm.perfect_hash import PerfectHash

BROADCAST_AND_SHUFFLE = pytest.mark.parametrize("max_broadcast_bytes", [0, 1 << 20])


@pytest.mark.parametrize("n_keys", [0, 1, 2, 64, 50_000])
def test_hash_is_minimal_and_perfect(n_keys):
    keys = np.column_stack([np.arange(n_keys) // 2, np.arange(n_keys) % 2]).astype(
        np.uint64
    )
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(n_keys))
    assert 64 * len(perfect_hash.words) <= 4 * n_keys + 512


def brute_force_line_dedup(texts):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_lines = [(text or "").split("\n") for text in texts]
    doc_ids_by_line = defaultdict(set)
    for doc_id, lines in enumerate(doc_lines):
        for line in lines:
            doc_ids_by_line[normalize(line)].add(doc_id)
    keep_ids = {
        key: max(ids)
        for key, ids in doc_ids_by_line.items()
        if len(key) >= 20 and len(ids) >= 3
    }
    deduplicated = [
        [x for x in lines if keep_ids.get(normalize(x), n) == n]
        for n, lines in enumerate(doc_lines)
    ]
    return {
        "doc_id": list(range(len(texts))),
        "text": list(map("\n".join, deduplicated)),
        "n_lines": list(map(len, doc_lines)),
        "n_dropped": [
            len(before) - len(after) for before, after in zip(doc_lines, deduplicated)
        ],
    }


@BROADCAST_AND_SHUFFLE
def test_line_dedup_matches_brute_force(spark, max_broadcast_bytes):
    rng = Random(2)
    lines = [" ".join(generate_words(rng, rng.randint(1, 8))) for _ in range(400)]
    hot_line = "A line that most documents hold"
    edge_cases = [
        "é" * 19,
        "é" * 20,
        "É" * 20,
        f" {hot_line.upper()}\r",
        f" {hot_line}",
        "",
    ]
    texts = [
        "\n".join(
            rng.choices(
                [*lines, *edge_cases * 2, *[hot_line] * 200], k=rng.randint(1, 9)
            )
        )
        for _ in range(300)
    ]
    texts = [*EDGE_CASE_TEXTS, *texts, f"{hot_line}\n{hot_line}"]
    options = {"shard_keys": 16, "max_broadcast_bytes": max_broadcast_bytes}
    assert collect_sorted_columns(
        drop_repeated_lines(documents(spark, texts), **options)
    ) == brute_force_line_dedup(texts)


@BROADCAST_AND_SHUFFLE
def test_duplicate_rows_are_counted_and_null_ids_never_retain_repeated_lines(
    spark, max_broadcast_bytes
):
    line = "twenty characters or more"
    docs = documents(
        spark, [f"a\n{line}", f"{line}\nb", line, line], doc_id=[None, None, -3, -3]
    )
    cleaned = drop_repeated_lines(docs, max_broadcast_bytes=max_broadcast_bytes)
    assert collect_sorted_columns(cleaned, "text")["text"] == ["a", "b", line, line]
