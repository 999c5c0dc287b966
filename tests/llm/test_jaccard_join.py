from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_columns,
    find_connected_components,
    documents,
    generate_words,
    words_of,
)
from ullage.llm.arrays import Ragged, splitmix64
from ullage.llm.jaccard_join import jaccard_components
from ullage.llm.segments import JaccardThreshold, segment_for_both_bands


@settings(max_examples=400, deadline=None)
@given(
    st.integers(1, 600), st.integers(51, 100), st.floats(0, 1), st.integers(0, 2**32)
)
def test_any_probe_allocation_finds_match_at_threshold(n_shared, percent, split, seed):
    n_unshared = n_shared * 100 // percent - n_shared
    tokens = np.random.default_rng(seed).integers(
        2**64, size=n_shared + n_unshared, dtype=np.uint64
    )
    n_query_only = round(split * n_unshared)
    query_bands, target_bands = (
        segment_for_both_bands(
            Ragged(np.sort(token_set), np.array([0, len(token_set)])),
            JaccardThreshold(percent),
        )
        for token_set in (tokens[: n_query_only + n_shared], tokens[n_query_only:])
    )
    whole = np.concatenate([band.whole.values for band in target_bands])
    deletions = np.concatenate([band.deletions for band in target_bands])

    def compute_adversarial_costs(signatures):
        noise = (splitmix64(signatures.view(np.uint64)) % 3).astype(np.int64)
        return np.stack(
            [1000 * np.isin(signatures, index) + noise for index in (whole, deletions)]
        )

    probes = [band.cheapest_probes(compute_adversarial_costs) for band in query_bands]
    assert any(
        np.isin(a, whole).any() or np.isin(b, deletions).any() for a, b in probes
    )


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 2)] = generate_words(
            rng, rng.randint(0, 2)
        )
    return words


def make_near_duplicate_corpus():
    """Generate clusters and edit chains near the threshold, prefixes, and a widely shared passage."""
    rng = Random(3)
    texts = []
    for length, n_copies, max_edits in [
        (9, 6, 1),
        (40, 12, 2),
        (130, 120, 5),
        (2100, 12, 60),
    ]:
        base = generate_words(rng, length)
        texts += [
            apply_random_edits(rng, base, rng.randint(0, max_edits))
            for _ in range(n_copies)
        ]
    for _ in range(30):
        texts.append(apply_random_edits(rng, texts[-1][:300], 5))
    passage = generate_words(rng, 70)
    texts += [passage + generate_words(rng, rng.randint(2, 60)) for _ in range(60)]
    texts += [passage[:length] for length in (3, 4, 5, 8, 9, 20, 24, 32, 40)]
    texts += [generate_words(rng, rng.randint(1, 200)) for _ in range(50)]
    rng.shuffle(texts)
    return [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *map(" ".join, texts)]


@pytest.mark.parametrize(
    ("width", "percent", "block_tokens"), [(5, 80, 2048), (3, 90, 1 << 19)]
)
def test_components_match_brute_force(spark, width, percent, block_tokens):
    texts = make_near_duplicate_corpus()
    shingle_sets = [
        {
            tuple(words[n : n + width])
            for n in range(max(len(words) - width, 0) + 1)
            if words
        }
        for words in map(words_of, texts)
    ]
    edges = [
        (src, dst)
        for (src, a), (dst, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= percent * len(a | b)
    ]
    actual = collect_sorted_columns(
        jaccard_components(documents(spark, texts), width, percent, block_tokens)
    )
    assert actual["n_shingles"] == list(map(len, shingle_sets))
    assert actual["component_id"] == find_connected_components(len(texts), edges)
