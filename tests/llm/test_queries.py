"""Validate the LLM jobs on the generated corpus against reference SQL and labels."""

import pytest

from tests.comparing import assert_matches_sql
from ullage.llm import queries


@pytest.mark.parametrize(
    "name", ["exact_duplicates", "repeated_lines", "shingle_components"]
)
def test_job_matches_reference_sql(spark, plant_dir, name):
    assert_matches_sql(getattr(queries, name)(spark, plant_dir), name, plant_dir)


def join_labels(spark, df, data_dir):
    return df.join(queries.read_table(spark, data_dir, "labels"), "doc_id").toPandas()


def test_detects_toxicity_in_held_out_documents(spark, large_dir):
    scored = join_labels(spark, queries.toxicity_scores(spark, large_dir), large_dir)
    positive_rate = scored[scored["held_out"]].groupby("toxic")["predicted"].mean()
    assert positive_rate[1] > 0.85 and positive_rate[0] < 0.01


def test_quality_selection_matches_held_out_labels(spark, large_dir):
    docs, labels = (
        queries.read_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    held_out_df = queries.resample_by_quality(
        docs, labels.where("doc_id % 3 > 0")
    ).where("doc_id % 3 = 0")
    keep_rate = (
        join_labels(spark, held_out_df, large_dir).groupby("quality")["kept"].mean()
    )
    assert keep_rate[1] > 0.98 and keep_rate[0] < 0.05


@pytest.mark.parametrize("job", [queries.document_shards, queries.exact_duplicates])
def test_plan_has_no_python_udfs_or_cartesian_products(spark, plant_dir, job):
    plan = job(spark, plant_dir)._jdf.queryExecution().executedPlan().toString()
    assert not [
        node for node in ("Python", "Pandas", "InArrow", "Cartesian") if node in plan
    ]
