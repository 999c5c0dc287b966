"""Tests for decoding responses and merging them into the archive. All payloads are synthetic."""

import json
from datetime import date

from tests.building import parse_utc, column, payload, sample, write_tables
from tests.comparing import assert_same_rows, files_under
from ullage.plans import archive, fetching, responses

TIME = "2024-01-07T00:02:00Z"
VALID_PAYLOAD = payload({"TimeStamp": TIME, "Value": "61.25", "Quality": 3})


def response(body, tag="t", mode="lab"):
    return {
        "tag": tag,
        "retrieval_mode": mode,
        "data_date": date(2024, 1, 7),
        "payload": body,
    }


def test_unquoted_values_preserve_raw_text(spark, tmp_path):
    raw_values = ["1.50", "1e3", "-0", "12345678901234567890.123456789", "true"]
    bodies = [VALID_PAYLOAD.replace('"61.25"', raw_value) for raw_value in raw_values]
    body_with_quotes = payload({"TimeStamp": TIME, "Value": 'said "Value": 1.0, twice'})
    data_dir = write_tables(
        tmp_path, sample_payloads=map(response, [*bodies, body_with_quotes])
    )
    decoded = column(
        responses.decode_sample_payloads(spark, data_dir), "raw_value", "response_id"
    )
    assert decoded == [*raw_values, 'said "Value": 1.0, twice']


def test_classifies_responses_and_quarantines_invalid_ones(spark, tmp_path):
    expected_statuses = {
        VALID_PAYLOAD: "ok",
        VALID_PAYLOAD[:-2] + ", 5]}": "ok",
        f" {VALID_PAYLOAD}\n": "ok",
        VALID_PAYLOAD.replace(
            '"Quality": 3', '"Quality": "3", "note": 1, "note": 2'
        ): "ok",
        payload(): "empty",
        payload(json.dumps({"TimeStamp": TIME})): "bad_time",
        '{"Data": [{"Samples": "[]"}]}': "malformed",
        json.dumps(
            {"Data": [{"Samples": json.dumps([{"TimeStamp": TIME}])}]}
        ): "malformed",
        json.dumps({"Data": ['{"Samples": []}']}): "malformed",
        json.dumps({"Data": '[{"Samples": []}]'}): "malformed",
        payload(7): "bad_time",
        VALID_PAYLOAD.replace(TIME, "yesterday"): "bad_time",
        VALID_PAYLOAD + " trailing": "malformed",
        VALID_PAYLOAD + ', "more": 1': "malformed",
        VALID_PAYLOAD[:-1]: "malformed",
        VALID_PAYLOAD.replace('"61.25"', "NaN"): "malformed",
        VALID_PAYLOAD.replace('"61.25"', "061"): "malformed",
        None: "malformed",
    }
    response_rows = [
        response(body, tag=f"t{index}") for index, body in enumerate(expected_statuses)
    ]
    data_dir = write_tables(tmp_path / "data", sample_payloads=response_rows)
    output_dir = str(tmp_path)

    triage_df = responses.triage_responses(spark, data_dir, output_dir)
    assert column(triage_df, "status", "response_id") == list(
        expected_statuses.values()
    )
    refetch_df = spark.read.parquet(f"{output_dir}/refetch")
    assert set(column(refetch_df, "tag", "tag")) == {
        row["tag"] for row in response_rows[5:]
    }
    responses.decode_sample_payloads(spark, data_dir, output_dir)
    quarantined_df = spark.read.parquet(f"{output_dir}/quarantined_responses")
    assert (
        column(quarantined_df, "payload", "response_id") == list(expected_statuses)[5:]
    )


def test_merge_is_idempotent_and_rewrites_only_affected_partitions(spark, tmp_path):
    fetched_samples = [
        {"TimeStamp": f"2024-01-07T00:0{minute}:00.5Z", "Value": value, "Quality": 3}
        for minute, value in enumerate(["1", None, "3"])
    ]
    stored_values = {"2024-01-06 12:00": "0", "00:00": "1", "00:01": "2"}
    data_dir = write_tables(
        tmp_path / "data",
        tag_samples=[sample("t", time, value) for time, value in stored_values.items()],
        sample_payloads=[response(payload(*fetched_samples), mode="RawByTime")],
    )
    archive.clean_raw_samples(spark, data_dir, str(tmp_path))
    unaffected_partition = tmp_path / "clean_samples" / "data_date=2024-01-06"
    files_before = files_under(unaffected_partition)

    first_run_df = archive.merge_payloads_into_archive(spark, data_dir, str(tmp_path))
    assert column(first_run_df, "outcome") == [
        "unchanged",
        "unchanged",
        "updated",
        "inserted",
    ]
    expected = first_run_df.drop("outcome").toArrow()
    second_run_df = archive.merge_payloads_into_archive(spark, data_dir, str(tmp_path))
    assert_same_rows(second_run_df.drop("outcome"), expected)
    assert files_under(unaffected_partition) == files_before


def test_fetch_plan_deduplicates_shared_tags_and_skips_successful_fetches(
    spark, tmp_path
):
    registry = [
        {
            "tank": "a",
            "level_tag": "yard#1",
            "kilos_tag": "yard#1",
            "pump_tag": "landed",
        },
        {"tank": "b", "level_tag": "yard#1", "pump_tag": "failed"},
    ]
    response_rows = [
        response(VALID_PAYLOAD, "landed"),
        response(VALID_PAYLOAD, "failed"),
        response("<html>", "failed"),
    ]
    data_dir = write_tables(
        tmp_path, sample_payloads=response_rows, tag_registry=registry
    )
    fetch_plan_df = fetching.plan_historian_fetches(spark, data_dir, date(2024, 1, 8))
    assert set(
        fetch_plan_df.select("lookup_tag", "n_tanks", "last_status", "is_due").collect()
    ) == {
        ("yard*1", 2, "no_response", True),
        ("landed", 1, "ok", False),
        ("failed", 1, "malformed", True),
    }
    bounds = fetch_plan_df.select("start_time", "end_time").distinct().collect()
    assert bounds == [("2024-01-07T00:00:00.000Z", "2024-01-07T23:59:59.000Z")]


def test_reconciliation_reports_first_mismatch_for_missing_archive_sample(
    spark, tmp_path
):
    held_values = {"00:00": "NaN", "00:02": "5.0", "00:04": "6", "00:06": "6"}
    points = [
        {"TimeStamp": parse_utc(time).isoformat(), "Value": value}
        for time, value in held_values.items()
    ]
    response_rows = [response(payload(*points))]
    archived_samples = [sample("t", "00:01", " 5")]
    data_dir = write_tables(
        tmp_path, sample_payloads=response_rows, tag_samples=archived_samples
    )
    reconciled_df = fetching.reconcile_held_responses(spark, data_dir)
    assert reconciled_df.select("n_points", "n_mismatches").collect() == [(4, 2)]
    assert column(reconciled_df, "first_mismatch_at", "tag") == [parse_utc("00:04")]
