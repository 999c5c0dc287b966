"""Test loading manually maintained sheets and grouping tanks by shared pumps."""

from random import Random

import pytest
from pyspark.errors import SparkRuntimeException

from tests.building import column, registry_line, sample, write_tables
from ullage.plans.archive import label_samples_by_tank
from ullage.plans.master_data import load_tank_config, find_pump_sharing_groups
from ullage.sources.sheets import CONFIG_HEADERS, read_sheet
from ullage.sources.tables import Tables


def test_reads_sheet_by_header_and_numbers_rows_in_file_order(spark, tmp_path):
    text = '\ufeffExtra Pumps,Rev. no,Tank\r\n"007, ä",1,12\r\n,2,007\r\n  ,3,\r\n'
    (tmp_path / "tank_config.csv").write_bytes(text.encode())
    assert sorted(Tables(spark, str(tmp_path)).config.collect()) == [
        (1, "12", "007, ä"),
        (2, "007", None),
        (3, None, "  "),
    ]


def test_rejects_sheet_with_missing_column(spark, tmp_path):
    (tmp_path / "sheet.csv").write_text("Tank\n12\n")
    with pytest.raises(ValueError, match="Extra Pumps"):
        read_sheet(spark, str(tmp_path / "sheet.csv"), CONFIG_HEADERS)


def test_loads_and_validates_factors_from_optional_sheet(spark, tmp_path):
    def load_factors():
        return Tables(spark, str(tmp_path)).factors.collect()

    sheet_path = tmp_path / "quantity_factors.csv"
    assert load_factors() == []
    sheet_path.write_text("Factor,Tank\n 2.5e3 ,007\n9,007\n,blank\n")
    assert load_factors() == [("007", 2500)]
    sheet_path.write_text('Factor,Tank\n"2,5",007\n')
    with pytest.raises(SparkRuntimeException, match="007 has the unreadable factor"):
        load_factors()


def test_invalid_config_rows_are_quarantined_with_reason(spark, tmp_path):
    config = [{"tank": tank} for tank in ("a", None, "a", "A")]
    data_dir = write_tables(tmp_path / "data", tank_config=config)
    tanks = load_tank_config(spark, data_dir, str(tmp_path))
    assert column(tanks, "tank", "tank_position") == ["a", "A"]
    ignored_df = spark.read.parquet(str(tmp_path / "config_ignored_lines"))
    assert column(ignored_df, "reason", "line_no") == ["no_tank", "repeated_tank"]


def test_samples_with_unknown_tags_are_quarantined(spark, tmp_path):
    samples = [sample("a.level", "00:00", "1"), sample("A.LEVEL", "00:00", "2")]
    data_dir = write_tables(
        tmp_path / "data", tag_samples=samples, tag_registry=[registry_line("a")]
    )
    assert column(label_samples_by_tank(spark, data_dir, str(tmp_path)), "signal") == [
        "level"
    ]
    assert column(spark.read.parquet(str(tmp_path / "unlabelled_samples")), "tag") == [
        "A.LEVEL"
    ]


def test_chain_and_star_graphs_each_form_one_connected_component(spark, tmp_path):
    chain = Random(3).sample([f"c{number:03}" for number in range(300)], 300)
    config = [
        {"tank": tank, "extra_pumps": pump} for tank, pump in zip(chain, chain[1:])
    ]
    config += [
        {"tank": f"s{number:03}", "extra_pumps": "the hub"} for number in range(500)
    ]
    groups = find_pump_sharing_groups(spark, write_tables(tmp_path, tank_config=config))
    sizes = groups.groupBy("group_name", "group_size").count()
    assert set(sizes.collect()) == {("c000", 300, 300), ("s000", 501, 501)}
