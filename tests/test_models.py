"""Test the models on held-out data or injected faults."""

from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, lit, when

from tests.building import parse_utc, write_tables
from tests.comparing import assert_same_rows, run_sql
from ullage.catalog import get_all_jobs
from ullage.defaults import PREDICTION_DATE
from ullage.functions.times import MINUTE, midnight
from ullage.models.event_anomalies import score_event_anomalies
from ullage.models.pump_state import infer_pump_state
from ullage.models.pump_suggestions import suggest_extra_pumps
from ullage.models.trends import segment_level_trends
from ullage.models.usage import cluster_usage_profiles, forecast_hourly_draw
from ullage.operators.series import MAX_ROWS_SETTING
from ullage.plain_sql import render_plain_sql
from ullage.sources.tables import Tables

CUTOFF = midnight(PREDICTION_DATE)
HOURLY_DRAWS_SQL = render_plain_sql("hourly_draws")


def perturb_future_data(spark, data_dir, output_dir, col_name, value) -> str:
    perturbed_col = when(col("ts") >= CUTOFF, value).otherwise(col(col_name))
    readings = Tables(spark, data_dir).readings.withColumn(col_name, perturbed_col)
    readings.write.parquet(str(output_dir / "tank_readings.parquet"))
    return str(output_dir)


def simulate_readings(tank, segments, level=50.0):
    """Generate noisy two-minute readings from (slot count, level change per slot, pump) segments."""
    rng, rows = Random(tank), []
    for n_slots, level_delta, pump in segments:
        for _ in range(n_slots):
            level += level_delta
            measurements = {
                "level_pct": level + rng.uniform(-0.02, 0.02),
                "kilos": 900 * level,
            }
            ts = parse_utc("00:00") + 2 * len(rows) * MINUTE
            rows.append(
                {"tank": tank, "ts": ts, "pump": pump, "density": 1, **measurements}
            )
    return rows


def test_infers_pump_state_on_held_out_day_without_leakage(spark, plant_dir, tmp_path):
    predictions = infer_pump_state(spark, plant_dir)
    labelled_df = predictions.join(
        Tables(spark, plant_dir).readings.where("pump IN (0, 1)"), "reading_id"
    )
    recalls = (
        labelled_df.groupBy("pump")
        .agg(expr("avg(int(predicted_pump = pump))"))
        .collect()
    )
    assert len(recalls) == 2
    assert all(recall > 0.85 for _, recall in recalls)
    perturbed_dir = perturb_future_data(spark, plant_dir, tmp_path, "pump", 1.0)
    assert_same_rows(infer_pump_state(spark, perturbed_dir), predictions)


def test_infers_pump_state_for_every_held_out_reading(spark, awkward_dir):
    held_out = run_sql(
        awkward_dir, f"SELECT * FROM tank_readings WHERE ts >= '{CUTOFF}'"
    ).to_pandas()
    predictions = infer_pump_state(spark, awkward_dir).toArrow().to_pandas()
    assert sorted(predictions["reading_id"]) == sorted(held_out["reading_id"])
    assert predictions["p_running"].between(0, 1).all()
    assert (predictions["predicted_pump"] == (predictions["p_running"] >= 0.5)).all()


def test_forecast_covers_every_hour_without_leakage(spark, either_dir, tmp_path):
    draws = run_sql(either_dir, HOURLY_DRAWS_SQL).to_pandas()
    forecast = forecast_hourly_draw(spark, either_dir)
    joined = forecast.toArrow().to_pandas().merge(draws, "left", ["tank", "hour_start"])
    assert len(joined) == 24 * draws[draws["hour_start"] < CUTOFF]["tank"].nunique()
    assert (joined["predicted_draw"] >= 0).all()
    np.testing.assert_allclose(joined["actual_draw"], joined["draw"])
    perturbed_dir = perturb_future_data(spark, either_dir, tmp_path, "level_pct", 1.0)
    perturbed_forecast = forecast_hourly_draw(spark, perturbed_dir)
    assert_same_rows(
        perturbed_forecast.drop("actual_draw"), forecast.drop("actual_draw")
    )


def test_forecast_outperforms_per_tank_mean_baseline(spark, plant_dir):
    draws = run_sql(plant_dir, HOURLY_DRAWS_SQL).to_pandas()
    tank_means = draws[draws["hour_start"] < CUTOFF].groupby("tank")["draw"].mean()
    forecast = forecast_hourly_draw(spark, plant_dir).dropna().toArrow().to_pandas()

    def rmse(predicted):
        return np.sqrt(((predicted - forecast["actual_draw"]) ** 2).mean())

    assert rmse(forecast["predicted_draw"]) < 0.95 * rmse(
        forecast["tank"].map(tank_means)
    )


def compute_cluster_distances(spark, data_dir):
    """Return each tank-day's profile and its distances to the assigned and nearest centroids."""
    draws = run_sql(data_dir, HOURLY_DRAWS_SQL).to_pandas()
    hourly_draws = draws.pivot_table(
        "draw", ["tank", "data_date"], "hour", fill_value=0
    )
    hourly_draws = hourly_draws[hourly_draws.sum(axis=1) > 0]
    profiles = hourly_draws.div(hourly_draws.sum(axis=1), axis=0)
    assignments = cluster_usage_profiles(spark, data_dir).toArrow().to_pandas()
    assert len(assignments) == len(profiles)
    assignments = assignments.set_index(["tank", "data_date"]).loc[profiles.index]
    centroids = profiles.groupby(assignments["cluster_no"]).mean()
    assert set(centroids.index) == {0, 1, 2, 3}
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_dist = distances[np.arange(len(assignments)), assignments["cluster_no"]]
    np.testing.assert_allclose(assignments["distance"], assigned_dist, atol=1e-9)
    np.testing.assert_allclose(assignments["total_draw"], hourly_draws.sum(axis=1))
    return profiles, assigned_dist, distances.min(axis=1)


def test_usage_clusters_have_low_within_cluster_variance(spark, plant_dir):
    profiles, assigned_dist, nearest_dist = compute_cluster_distances(spark, plant_dir)
    assert (assigned_dist <= nearest_dist + 1e-12).mean() >= 0.95
    assert (assigned_dist**2).sum() <= 0.85 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


def test_usage_clustering_handles_edge_case_data(spark, awkward_dir):
    _, assigned_dist, nearest_dist = compute_cluster_distances(spark, awkward_dir)
    assert (assigned_dist <= nearest_dist + 1e-12).mean() >= 0.95


def test_injected_faults_have_highest_anomaly_scores(spark, tmp_path):
    normal = [(30, 0.5, 1), (60, -0.25, 0)]
    leak = [(30, 0.5, 1), (60, -0.9, 0)]
    theft = [(30, 0.5, 1), (30, -0.05, 0), (1, -12, 0), (29, -0.05, 0)]
    rows = simulate_readings("leaking", normal * 11 + leak) + simulate_readings(
        "robbed", normal * 11 + theft
    )
    rows += simulate_readings("fine", normal * 12) + simulate_readings(
        "jammed", normal * 12
    )
    for row in rows[-60:]:
        row["kilos"] = 50_000
    config = [{"tank": tank} for tank in ("leaking", "robbed", "fine", "jammed")]
    data_dir = write_tables(tmp_path, tank_readings=rows, tank_config=config)
    ranked = score_event_anomalies(spark, data_dir).orderBy("rank").collect()
    assert {(event.tank, event.symptom) for event in ranked[:3]} == {
        ("leaking", "fast_draw"),
        ("robbed", "sudden_drop"),
        ("jammed", "mass_mismatch"),
    }
    assert ranked[2].score > 5 > 3 > ranked[3].score


def test_recovers_trend_segments_despite_spike_and_gap(spark, tmp_path):
    rows = simulate_readings(
        "a", [(60, 0, 0), (30, 0.5, 0), (60, -0.1, 0), (120, 0, 0)]
    )
    rows[20]["level_pct"] = 99
    del rows[200:230]
    segments = segment_level_trends(spark, write_tables(tmp_path, tank_readings=rows))
    result = segments.orderBy("time_start").collect()
    assert [row.trend for row in result] == [
        "idle",
        "filling",
        "drawing",
        "idle",
        "unknown",
        "idle",
    ]
    assert [row.minutes for row in result] == pytest.approx(
        [120, 60, 120, 100, 60, 80], abs=8
    )


def test_trend_segments_are_contiguous_and_unaffected_by_series_splitting(
    spark, configure, awkward_dir
):
    unsplit_result = segment_level_trends(spark, awkward_dir).toArrow()
    for _, segments in unsplit_result.sort_by("time_start").to_pandas().groupby("tank"):
        assert list(segments["time_start"][1:]) == list(segments["time_end"][:-1])
        assert (segments["trend"] != segments["trend"].shift()).all()
    configure(MAX_ROWS_SETTING, 50)
    assert_same_rows(segment_level_trends(spark, awkward_dir), unsplit_result)


def test_detects_filling_trends_without_pump_signal(spark, plant_dir):
    pump_on_readings = run_sql(
        plant_dir, "SELECT tank, ts FROM tank_readings WHERE pump = 1 ORDER BY ts"
    )
    segments = (
        segment_level_trends(spark, plant_dir)
        .toArrow()
        .sort_by("time_start")
        .to_pandas()
    )
    trends = pd.merge_asof(
        pump_on_readings.to_pandas(),
        segments,
        left_on="ts",
        right_on="time_start",
        by="tank",
    )
    assert (trends["trend"] == "filling").mean() > 0.85


@pytest.mark.parametrize("pause", [90, 7 * 720])
def test_suggests_every_unconfigured_pump_with_two_matches(spark, tmp_path, pause):
    def build_segments(level_delta, first_pump, second_pump):
        deliveries = [
            (20, level_delta, first_pump),
            (pause, 0, 0),
            (35, level_delta, second_pump),
        ]
        return [(50, 0, 0), *deliveries, (40, 0, 0)]

    segments_by_tank = {
        "fed": build_segments(0.4, 0, 0),
        "listing": build_segments(0.4, 0, 0),
        "spot": build_segments(0, 1, 1),
        "spot twin": build_segments(0, 1, 1),
        "by chance": build_segments(0, 1, 0),
    }
    data_dir = write_tables(
        tmp_path,
        tank_readings=[
            row
            for tank, segments in segments_by_tank.items()
            for row in simulate_readings(tank, segments)
        ],
        tank_config=[{"tank": "fed"}, {"tank": "listing", "extra_pumps": "spot"}],
    )
    suggestions = suggest_extra_pumps(spark, data_dir).drop("last_matched_at")
    assert sorted(suggestions.collect()) == [
        ("fed", "spot", 2, 2, 1.0, 1),
        ("fed", "spot twin", 2, 2, 1.0, 1),
    ]


def test_recovers_pump_links_removed_from_config(spark, plant_dir, tmp_path):
    tables = Tables(spark, plant_dir)
    tables.readings.write.parquet(str(tmp_path / "tank_readings.parquet"))
    cleared_config = tables.config.withColumn("extra_pumps", lit(None).cast("string"))
    cleared_config.write.parquet(str(tmp_path / "tank_config.parquet"))

    def get_suggested_links(data_dir):
        return set(
            suggest_extra_pumps(spark, data_dir).select("tank", "pump_tank").collect()
        )

    links = run_sql(plant_dir, render_plain_sql("pump_links")).to_pylist()
    recovered = get_suggested_links(str(tmp_path)) - get_suggested_links(plant_dir)
    assert len(recovered) >= 4
    assert recovered <= {(link["tank"], link["pump_tank"]) for link in links}


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, job in get_all_jobs().items()
        if job.__module__.startswith("ullage.models")
    ],
)
def test_model_returns_empty_result_for_empty_input(spark, tmp_path, name):
    assert get_all_jobs()[name](spark, write_tables(tmp_path)).isEmpty()
