"""Tests for series retrieval from the archive and for wide-format frames."""

import pytest
from pyspark.sql.functions import col

from tests.building import parse_utc, column, sample, write_tables
from tests.comparing import assert_same_rows
from ullage.operators.wide import LABELLED_COLUMNS, pivot_tanks, unpivot_tanks
from ullage.plans.wide_frames import (
    build_csv_file_report,
    build_csv_frame_report,
    build_wide_event_report,
    wide_to_readings,
)
from ullage.sources.tables import Tables

TAG = "yard.12#LT.PV"
SAMPLES = [
    sample(TAG, "00:01", "10"),
    sample(TAG, "00:04", "16"),
    sample(TAG, "00:07", "0", quality=0),
    sample(TAG, "00:09", "26"),
]


def test_labelled_frames_round_trip_through_pivot_and_unpivot(spark, plant_dir):
    wide_df = Tables(spark, plant_dir).wide_readings
    readings_df = unpivot_tanks(wide_df, "abcd", ["line_no"])
    numbered_df = readings_df.withColumn("reading_id", col("line_no"))
    labelled_df = pivot_tanks(numbered_df, "abcd", ["line_no"], LABELLED_COLUMNS)
    assert {"Temp. a", "b", "Discharge c"} < set(labelled_df.columns)
    assert_same_rows(
        unpivot_tanks(labelled_df, "abcd", ["line_no"], LABELLED_COLUMNS), readings_df
    )


def test_tank_with_missing_column_is_skipped_but_its_pump_is_still_used(
    spark, awkward_dir, tmp_path
):
    data_dir = str(tmp_path / "data")
    wide_df = Tables(spark, awkward_dir).wide_readings.drop("gcas_c")
    wide_df.write.parquet(f"{data_dir}/wide_readings.parquet")

    report_df = build_wide_event_report(spark, data_dir, str(tmp_path))
    assert_same_rows(
        report_df, build_wide_event_report(spark, awkward_dir).where("tank <> 'c'")
    )
    skipped_df = spark.read.parquet(str(tmp_path / "skipped_frames"))
    missing_column_df = skipped_df.where("tank = 'c' AND reason = 'no column gcas_c'")
    assert column(missing_column_df, "frame_id", "frame_id") == list(range(6))
    with pytest.raises(ValueError, match="gcas_c"):
        wide_to_readings(spark, data_dir)


def test_labelled_csv_report_uses_tank_config(spark, tmp_path):
    (tmp_path / "frame.csv").write_text(
        "Time,Level 012,Temp. 012,Density 012,Kilos 012,GCAS 012,012,spot,Level 30C\n"
        "2024-01-07 00:00:00,40,20,1,40000,m,0,1,5\n"
        "2024-01-07T00:15:00Z,,20,1,,m,0,,5\n"
        "2024-01-07 01:30:00+01:00,60,20,1,60000,m,0,1,5\n"
    )
    config = [{"tank": "012", "extra_pumps": "spot"}, {"tank": "30C"}, {"tank": "gone"}]
    data_dir = write_tables(tmp_path / "data", tank_config=config)

    report_df = build_csv_file_report(
        spark, data_dir, str(tmp_path / "frame.csv"), str(tmp_path)
    )
    assert column(report_df, "event_id", "tank") == [parse_utc("00:00")]
    events_df = report_df.select(
        "tank", "event_type", "minutes", "level_mean", "quantity"
    )
    assert events_df.collect() == [("012", "Unloading", 30, 50, 20)]
    for table_name, tank in {
        "skipped_frames": "30C",
        "tanks_without_readings": "gone",
    }.items():
        assert set(
            column(spark.read.parquet(str(tmp_path / table_name)), "tank", "tank")
        ) == {tank}


def test_each_stored_frame_is_parsed_with_its_own_header(spark, tmp_path):
    tank_header = (
        '"Level a,b","a,b",Time,"Kilos a,b","Temp. a,b","GCAS a,b","Density a,b"'
    )
    # The malformed lines are synthetic.
    frame_lines = [
        (1, f"spot,{tank_header},Level c,spot"),
        (1, '1,40,0,2024-01-07 00:00:00,40000,20,"say ""m""",1,5,0'),
        (1, '1,"60",0,2024-01-07 00:30:00,60000,20,m,1,5,0'),
        (1, '1,99,0,2024-01-07 00:40:00,60000,20,"m,1,5,0'),
        (1, "1,99,0,2024-01-07 00:40:00,60000,20,m,1,5"),
        (1, "1,99,0,2024-01-07T00:40:00,60000,20,m,1,5,0"),
        (2, "Time,c"),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        csv_frame_lines=[
            {"frame_id": frame_id, "csv_line": line} for frame_id, line in frame_lines
        ],
        tank_config=[
            {"tank": "a,b", "extra_pumps": "spot"},
            {"tank": "c"},
            {"tank": "gone"},
        ],
    )
    report_df = build_csv_frame_report(spark, data_dir, str(tmp_path))
    events_df = report_df.select(
        "frame_id", "tank", "event_type", "minutes", "level_mean", "quantity"
    )
    assert events_df.collect() == [(1, "a,b", "Unloading", 30, 50, 20)]
    dropped_df = spark.read.parquet(str(tmp_path / "dropped_lines"))
    assert column(dropped_df, "reason", "line_no") == [
        "broken_quoting",
        "cell_count",
        "no_time",
    ]
    skipped_df = spark.read.parquet(str(tmp_path / "skipped_frames")).select(
        "frame_id", "tank"
    )
    assert set(skipped_df.collect()) == {(1, "c"), (2, "c")}


def make_request(mode, start, end, tags=(TAG,)):
    bounds = {"start_ts": parse_utc(start), "end_ts": parse_utc(end)}
    return {"tag_names": tags, "retrieval_mode": mode, "interval_ms": 120_000, **bounds}


@pytest.mark.parametrize("texts", [("No Signal", "1"), ("1", "No Signal")])
def test_non_numeric_value_at_duplicate_timestamp_turns_extra_pump_off(
    spark, tmp_path, texts
):
    pump_values = zip(["00:00", "00:15", "00:15", "00:30"], ["1", *texts, "1"])
    rows = [
        {"frame_id": 1, "ts": parse_utc(time), "pump_b": "0", "pump_c": value}
        for time, value in pump_values
    ]
    report_df = build_wide_event_report(
        spark, write_tables(tmp_path, wide_readings=rows)
    )
    assert report_df.select("tank", "event_type").collect() == [("b", "Discharge")]
