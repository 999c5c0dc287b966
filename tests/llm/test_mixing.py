import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import collect_sorted_columns, documents
from ullage.llm.mixing import Margin, RakingConfig, mix_to_targets, profile_documents

SOURCE_SHARES = {"web": 2, "books": 1, None: 1}
LANGUAGE_SHARES = {"en": 0.6, "fr": 0.4}


def make_skewed_df(spark, n_rows=30_000):
    rng = np.random.default_rng(11)
    sources = rng.choice(
        ["web", "books", None, "spam"], n_rows, p=[0.6, 0.15, 0.15, 0.1]
    )
    is_french = rng.random(n_rows) < np.where(sources == "web", 0.2, 0.5)
    columns = {
        "doc_id": np.arange(n_rows),
        "source": sources,
        "lang": np.where(is_french, "fr", "en"),
        "topic": rng.binomial(2, 0.45, n_rows),
        "n_tokens": rng.integers(0, 200, n_rows),
    }
    return spark.createDataFrame(pa.table(columns))


def test_sample_matches_all_three_target_margins(spark):
    margins = [
        Margin("source", SOURCE_SHARES),
        Margin("lang", LANGUAGE_SHARES),
        Margin("topic"),
    ]
    mixed = (
        mix_to_targets(make_skewed_df(spark), margins, 0.3)
        .toPandas()
        .fillna({"source": "none"})
    )
    targets = {
        "source": {"web": 0.5, "books": 0.25, "none": 0.25, "spam": 0},
        "lang": LANGUAGE_SHARES,
        "topic": dict.fromkeys(range(3), 1 / 3),
    }
    for weight_col, tolerance in (("probability", 1e-5), ("sampled", 0.02)):
        shares = mixed[weight_col] * mixed["n_tokens"] / (0.3 * mixed["n_tokens"].sum())
        for column, target in targets.items():
            assert shares.groupby(mixed[column]).sum().to_dict() == pytest.approx(
                target, abs=tolerance
            )
    assert not mixed["sampled"][mixed["n_tokens"] == 0].any()


def test_distributed_raking_matches_local_probabilities(spark):
    df = make_skewed_df(spark, 500)
    margins = [Margin("source", power=0.5), Margin("lang", LANGUAGE_SHARES)]
    local, distributed = (
        collect_sorted_columns(
            mix_to_targets(
                df, margins, 0.4, raking=RakingConfig(0.02, max_local_cells=limit)
            )
        )
        for limit in (100, 0)
    )
    assert distributed["probability"] == pytest.approx(local["probability"])


def test_source_smaller_than_target_share_is_fully_sampled(spark):
    docs = documents(
        spark, ["a b c d e f g h i", "j", None], source=["large", "small", "empty"]
    )
    mixed = collect_sorted_columns(
        mix_to_targets(profile_documents(docs), [Margin("source")], 0.6)
    )
    assert mixed["n_tokens"] == [9, 1, 0]
    assert mixed["probability"] == pytest.approx([1 / 3, 1, 0])
