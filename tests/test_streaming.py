"""Tests that streaming results match batch results regardless of arrival order or restarts."""

from datetime import date

import pytest
from tests.building import (
    parse_utc,
    column,
    append_rows,
    registry_line,
    sample,
    write_tables,
)
from tests.comparing import assert_matches_sql, files_under
from ullage.catalog import get_all_jobs
from ullage.functions.times import DAY, MINUTE
from ullage.streaming.alarms import stream_level_faults, stream_silent_gauges
from ullage.streaming.grid_readings import stream_grid_readings
from ullage.streaming.runner import Journal, Schedule
from ullage.streaming.tank_events import stream_tank_events

# Source and sink table for each streaming job.
STREAMS = {
    "stream_grid_readings": ("tag_samples", "grid_readings"),
    "stream_hourly_tag_stats": ("tag_samples", "hourly_tag_stats"),
    "stream_level_faults": ("tank_readings", "level_faults"),
    "stream_payload_ingest": ("sample_payloads", "fetched_samples"),
    "stream_pump_runs": ("tag_samples", "pump_runs"),
    "stream_silent_gauges": ("tag_samples", "silent_gauges"),
    "stream_tank_events": ("tank_readings", "live_events"),
    "stream_tank_state": ("tag_samples", "tank_state"),
}


def test_late_sample_is_forward_filled_into_affected_days_only(spark, tmp_path):
    samples = [
        sample("a.level", f"2024-01-0{day} 12:00", str(day)) for day in (1, 2, 5, 6, 7)
    ]
    data_dir = write_tables(
        tmp_path / "data", tag_samples=samples, tag_registry=[registry_line("a")]
    )

    def run_stream_and_verify():
        readings_df = stream_grid_readings(spark, data_dir, str(tmp_path))
        assert_matches_sql(readings_df, "stream_grid_readings", data_dir)

    run_stream_and_verify()
    unaffected_partitions = [
        tmp_path / "grid_readings" / f"data_date=2024-01-0{day}" for day in (1, 6, 7)
    ]
    files_before = list(map(files_under, unaffected_partitions))

    append_rows(
        data_dir, "tag_samples", [sample("a.level", "2024-01-02 18:00", "late")]
    )
    run_stream_and_verify()
    assert list(map(files_under, unaffected_partitions)) == files_before

    append_rows(data_dir, "tag_samples", [sample("a.pump", "2024-01-09 23:59", "1")])
    run_stream_and_verify()


def test_late_extra_pump_reading_replaces_another_tanks_event(spark, tmp_path):
    def make_hour_of_readings(tank, pump):
        return [
            {"tank": tank, "ts": parse_utc("08:00") + n * MINUTE, "pump": pump}
            for n in range(60)
        ]

    config = [{"tank": "a", "extra_pumps": "spot"}]
    data_dir = write_tables(
        tmp_path / "data",
        tank_readings=make_hour_of_readings("a", 0),
        tank_config=config,
    )

    def run_and_get_event_types():
        return column(
            stream_tank_events(spark, data_dir, str(tmp_path)), "event_type", "tank"
        )

    assert run_and_get_event_types() == ["Discharge"]
    append_rows(data_dir, "tank_readings", make_hour_of_readings("spot", 1)[:1])
    assert run_and_get_event_types() == ["Unloading"]


def test_alert_fires_when_other_tags_advance_event_time_and_clears_on_late_sample(
    spark, tmp_path
):
    initial_samples = [sample("a.level", "00:00", "1"), sample("other", "02:00", "1")]
    data_dir = write_tables(
        tmp_path / "data",
        tag_samples=initial_samples,
        tag_registry=[registry_line("a")],
    )

    def run_and_get_alerts():
        return column(
            stream_silent_gauges(spark, data_dir, str(tmp_path)), "last_seen", "tank"
        )

    assert run_and_get_alerts() == []
    append_rows(data_dir, "tag_samples", [sample("other", "04:00", None, quality=0)])
    assert run_and_get_alerts() == [parse_utc("00:00")]
    append_rows(data_dir, "tag_samples", [sample("a.level", "02:00", "1")])
    assert run_and_get_alerts() == []


def test_late_fault_merges_two_episodes_and_empty_file_is_tolerated(spark, tmp_path):
    def make_fault(time):
        return {"tank": "a", "ts": parse_utc(time), "level_pct": 101}

    data_dir = write_tables(tmp_path / "data")
    for rows in (
        [make_fault("2024-01-06 23:40"), make_fault("00:20")],
        [],
        [make_fault("00:00")],
    ):
        append_rows(data_dir, "tank_readings", rows)
    episodes_df = stream_level_faults(
        spark, data_dir, str(tmp_path), Schedule(files_per_batch=1)
    )
    assert column(episodes_df, "n_faults", "tank") == [3]
    assert (
        len(list((tmp_path / "level_faults_checkpoint" / "commits").glob("[0-9]"))) == 4
    )


def test_late_sample_rewrites_one_bucket_of_its_partition(spark, tmp_path):
    tanks = [f"t{index}" for index in range(12)]
    samples = [
        sample(f"{tank}.level", time, "1")
        for tank in tanks
        for time in ("00:00", "01:00")
    ]
    registry = map(registry_line, tanks)
    data_dir = write_tables(
        tmp_path / "data", tag_samples=samples, tag_registry=registry
    )
    stream_grid_readings(spark, data_dir, str(tmp_path))
    partition = tmp_path / "grid_readings" / "data_date=2024-01-07"
    files_before = files_under(partition)

    append_rows(data_dir, "tag_samples", [sample("t0.level", "00:30", "late")])
    readings_df = stream_grid_readings(spark, data_dir, str(tmp_path))
    assert_matches_sql(readings_df, "stream_grid_readings", data_dir)
    rewritten_buckets = {
        file.parent for file, _ in files_under(partition).items() ^ files_before.items()
    }
    assert len(rewritten_buckets) == 1 < len(list(partition.iterdir()))


@pytest.mark.parametrize(
    "name",
    [
        "stream_grid_readings",
        "stream_level_faults",
        "stream_pump_runs",
        "stream_silent_gauges",
    ],
)
def test_micro_batch_does_not_read_old_partitions(spark, tmp_path, name):
    def make_source_rows(day, pump):
        time = str(parse_utc("2024-01-01 12:00") + day * DAY)[:16]
        return {
            "tag_samples": [sample("a.level", time, "5"), sample("a.pump", time, pump)],
            "tank_readings": [{"tank": "a", "ts": parse_utc(time), "level_pct": 101}],
        }[source]

    job, (source, sink) = get_all_jobs()[name], STREAMS[name]
    history = [
        row for day, pump in enumerate("001111") for row in make_source_rows(day, pump)
    ]
    data_dir = write_tables(
        tmp_path / "data", tag_registry=[registry_line("a")], **{source: history}
    )
    job(spark, data_dir, str(tmp_path))

    # Corrupt the old files for the duration of the next batch so that reading them would fail.
    old_files = tmp_path.glob(f"{sink}*/*=2024-01-0[1-4]/*/*.parquet")
    original_contents = {file: file.read_bytes() for file in old_files}
    assert original_contents
    for file in original_contents:
        file.write_bytes(b"unreadable")
    append_rows(data_dir, source, make_source_rows(7, "0"))
    updated_df = job(spark, data_dir, str(tmp_path))
    for file, content in original_contents.items():
        file.write_bytes(content)
    stored_df = spark.read.parquet(str(tmp_path / sink))
    assert_matches_sql(stored_df.select(*updated_df.columns), name, data_dir)


def test_journal_is_compacted_and_batch_replay_is_idempotent(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("ullage.storage.partitioned.MAX_WRITES", 3)
    journal = Journal(spark, str(tmp_path / "journal"), "tag string, value int", "tag")
    for batch_id in (0, 1, 1, 2, 3, 4, 5):
        batch_df = spark.createDataFrame(
            [("t", batch_id, date(2024, 1, 7))], "tag string, value int, data_date date"
        )
        journal.append(batch_df, batch_id)
    assert column(journal.matching(batch_df.drop("value")), "value", "value") == list(
        range(6)
    )
    assert len(list(tmp_path.glob("journal/data_date=*/*/*.parquet"))) <= 3
