"""A second folder, a second delivery and a second run lose, double and keep nothing that they should not."""

import os
import shutil
from datetime import datetime
from pathlib import Path

import pytest

from hazecast.catalog import STATE, WEATHER_FEEDS
from hazecast.jobs import streams
from hazecast.jobs.deliveries import (
    feed_file_ingest,
    monthly_late_refresh,
    reading_revision_merge,
)
from hazecast.jobs.features import state_features
from hazecast.jobs.forecast_tables import forecast_upsert
from hazecast.sources.daily_csv import YEAR_MARGIN_SETTING
from hazecast.sources.inputs import Inputs
from hazecast.storage.files import Files
from hazecast.storage.keyed import read_table
from tests.compare import assert_same_rows
from tests.tables import (
    EARLY,
    LATE,
    make_grid_row,
    make_forecast_log_row,
    make_pollutant_row,
    weather,
    write_daily,
    write_table,
    write_tables,
)

OZONE_FILE = "daily_44201_2016.csv"


def list_data_files(folder: Path) -> set[Path]:
    return set(folder.glob("*/snapshot=*/**/*.parquet"))


def test_every_folder_is_read_once_whatever_its_format(spark, monkeypatch, tmp_path):
    def folder(state: int) -> str:
        rows = {
            "daily_pollutant": [make_pollutant_row(state=str(state))],
            "state_outlooks": [make_forecast_log_row(state, state=state)],
        }
        lines = [{"file_path": f"{state}.csv", "line_no": 1, "line_text": ""}]
        return write_tables(
            tmp_path / str(state),
            state_grid=[make_grid_row(state)],
            feed_lines=lines,
            **rows,
        )

    write_daily(tmp_path / "7" / OZONE_FILE, ("2016-07-04", 1), state=8)
    write_daily(tmp_path / "files" / OZONE_FILE, ("2016-07-04", 1), state=9)
    monkeypatch.delattr(Files, "first_line")
    inputs = Inputs(
        spark,
        [folder(6), folder(7), f"file:{tmp_path}/7/", str(tmp_path / "files")],
        STATE,
    )
    assert_same_rows(inputs.pollutants().select("state_code"), [(6,), (7,), (8,), (9,)])
    for table in (inputs.grid(), inputs.outlook_log()):
        assert_same_rows(table.select("state_code"), [(6,), (7,)])
    assert inputs.feed_lines().count() == 6


def test_streams_watch_every_folder(spark, tmp_path):
    folders = [
        write_tables(
            tmp_path / value, daily_pollutant=[make_pollutant_row(value=value)]
        )
        for value in ("10", "20")
    ]
    assert_same_rows(
        streams.stream_monthly_means(spark, folders).select("readings", "max_value"),
        [(2, 15.0)],
    )


def test_the_date_and_not_the_file_name_gives_the_year(spark, configure, tmp_path):
    write_daily(tmp_path / "daily_44201_2017.csv", ("2017-12-30", 10))
    write_daily(
        tmp_path / "daily_44201_2018.csv", ("2017-12-31", 30), ("2018-01-01", 99)
    )
    inputs = Inputs(spark, str(tmp_path), STATE)
    assert_same_rows(
        inputs.pollutants(years=(1998, 2017)).select("max_value"), [(10.0,), (30.0,)]
    )
    configure({YEAR_MARGIN_SETTING: "0"})
    assert len(inputs.pollutants(years=(1998, 2017)).inputFiles()) == 1


def test_refresh_counts_rows_whenever_they_were_received(spark, tmp_path):
    table = tmp_path / "in/daily_pollutant.parquet"
    store = str(tmp_path / "store")
    first = [
        make_pollutant_row(value="10"),
        make_pollutant_row(value="20", received_at=LATE),
    ]
    write_table(table / "1.parquet", "daily_pollutant", first)
    monthly_late_refresh(spark, str(table.parent), store)

    # Made unreadable for the test, with its size and time kept: a refresh must not open it again.
    old = (table / "1.parquet").stat()
    (table / "1.parquet").write_bytes(b"x" * old.st_size)
    os.utime(table / "1.parquet", ns=(old.st_atime_ns, old.st_mtime_ns))
    write_table(
        table / "2.parquet",
        "daily_pollutant",
        [make_pollutant_row(value="70", received_at=at) for at in (EARLY, LATE)],
    )
    report = monthly_late_refresh(spark, str(table.parent), store, cutoffs=())
    assert_same_rows(
        report.select("readings", "max_value", "previous_max_value"), [(4, 42.5, 15.0)]
    )


def test_refresh_equals_a_rebuild_as_a_file_is_sent_again(
    spark, stop_before_publishing, tmp_path
):
    def refresh(folder: str, **settings):
        report = monthly_late_refresh(
            spark,
            str(tmp_path / folder),
            str(tmp_path / "store"),
            cutoffs=(),
            **settings,
        )
        return report.select("month", "readings", "max_value", "previous_max_value")

    july = [("2016-07-04", 10)] * 2
    for seconds in (1, 2):
        os.utime(
            write_daily(tmp_path / "in" / OZONE_FILE, *july, ("2016-08-01", 5)),
            (seconds, seconds),
        )
        assert_same_rows(refresh("in"), [(7, 2, 10.0, None), (8, 1, 5.0, None)])
    shutil.copytree(tmp_path / "in", tmp_path / "copy", copy_function=shutil.copy)
    assert_same_rows(refresh("copy"), [(7, 2, 10.0, None), (8, 1, 5.0, None)])

    write_daily(tmp_path / "copy" / OZONE_FILE, *july, ("2016-07-05", 40))
    stop_before_publishing(
        lambda: refresh("copy"), "/counted_files/_commits/0000000004.json"
    )
    for folder in ("copy", "in"):
        assert_same_rows(refresh(folder), [(7, 3, 20.0, 10.0)])
    write_daily(tmp_path / "corrected" / OZONE_FILE, ("2016-07-05", 4))
    assert_same_rows(refresh("corrected", reissued=True), [(7, 1, 4.0, 20.0)])


def test_a_corrected_file_replaces_all_its_rows_and_an_unchanged_one_is_skipped(
    spark, tmp_path
):
    drops = tmp_path / "drops"
    store = tmp_path / "store"
    write_daily(
        drops / OZONE_FILE, ("2061-07-04", 1), ("2016-13-01", 2), ("2016-08-01", 3)
    )
    write_daily(drops / "daily_TEMP_2016.csv", ("2016-07-04", 50), ("never", 0))
    feed_file_ingest(spark, str(drops), str(store))
    write_daily(drops / OZONE_FILE, ("2016-07-04", 1), ("2016-12-01", 2))
    readings = feed_file_ingest(spark, str(drops), str(store))
    expected = [
        ("44201", 2, "2016-07-04"),
        ("44201", 3, "2016-12-01"),
        ("TEMP", 2, "2016-07-04"),
    ]
    assert_same_rows(
        readings.selectExpr("parameter", "line_no", "string(date_local)"), expected
    )
    assert [
        row.file_path[-13:]
        for row in read_table(spark, f"{store}/rejected_lines").collect()
    ] == ["TEMP_2016.csv"]
    assert all(
        ("snapshot=1_" in path) == ("TEMP" in path) for path in readings.inputFiles()
    )

    written = list_data_files(store)
    assert feed_file_ingest(spark, str(drops), str(store)).count() == 3
    assert list_data_files(store) == written


def test_features_read_only_their_partitions_of_the_loaded_table(
    spark, configure, capsys, tmp_path
):
    write_daily(tmp_path / "drops" / OZONE_FILE, ("2016-07-04", 10), ("2010-07-04", 99))
    feed_file_ingest(spark, str(tmp_path / "drops"), str(tmp_path / "store"))
    history = {
        "daily_pollutant": [make_pollutant_row(value="20")],
        "daily_weather": list(map(weather, WEATHER_FEEDS)),
    }
    folders = [str(tmp_path / "store"), write_tables(tmp_path / "history", **history)]
    features = state_features(spark, folders, years=(2013, 2017))
    assert_same_rows(features.select("year", "max_value"), [(2016, 15.0)])

    configure({"spark.sql.maxMetadataStringLength": "2000"})
    features.select("*").explain()
    scans = [
        line for line in capsys.readouterr().out.splitlines() if "/readings/" in line
    ]
    # Dynamic pruning prints the weather scan again for each of its subqueries.
    filters = {
        scan.partition("PartitionFilters")[2].partition("PushedFilters")[0]
        for scan in scans
    }
    assert len(filters) == 2
    assert all(">= 2013" in found and "parameter" in found for found in filters)


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (reading_revision_merge, "daily_pollutant"),
        (streams.stream_monthly_means, "daily_pollutant"),
        (streams.stream_aqi_alerts, "daily_pollutant"),
        (forecast_upsert, "county_outlooks"),
        (streams.stream_forecast_index, "county_outlooks"),
    ],
)
def test_a_one_day_delivery_rewrites_only_its_month(spark, tmp_path, job, table):
    def deliver(name: str, months: list[int]) -> set[Path]:
        issued = datetime(2017, 12, len(months) + 1)
        rows = {
            "daily_pollutant": [
                make_pollutant_row(date=f"2018-0{month}-04", received_at=issued)
                for month in months
            ],
            "county_outlooks": [
                make_forecast_log_row(-10 * len(months) + month, month=month)
                for month in months
            ],
        }
        folder = tmp_path / ("landing" if job.__name__.startswith("stream") else name)
        write_table(folder / f"{table}.parquet" / f"{name}.parquet", table, rows[table])
        before = list_data_files(tmp_path / "store")
        job(spark, str(folder), str(tmp_path / "store"))
        return list_data_files(tmp_path / "store") - before

    deliver("history", [6, 7, 8])
    assert {path.parent.name for path in deliver("day", [7])} == {"month=7"}
    assert deliver("nothing", []) == set()
