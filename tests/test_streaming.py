"""Test that streaming results match batch results regardless of arrival order or mid-batch failures."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path

import pytest

from hazecast.catalog import CALENDAR_FEATURES, STATE, WEATHER_FEEDS
from hazecast.jobs import streams
from hazecast.plain_sql import load_sql
from hazecast.storage.files import Files
from tests import brute_force
from tests.compare import assert_matches_sql, assert_same_rows
from tests.tables import (
    make_forecast_log_row,
    make_pollutant_row,
    read_rows,
    weather,
    write_table,
)


@pytest.fixture
def arrive(tmp_path):
    """Return a function that writes rows as a new file in a table's landing directory."""

    def write_landing_file(table: str, rows: list[dict]) -> Path:
        landing_dir = tmp_path / "landing" / f"{table}.parquet"
        write_table(landing_dir / "_arriving", table, rows)
        return (landing_dir / "_arriving").rename(
            landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet"
        )

    return write_landing_file


@pytest.fixture
def interrupted_replay(spark, rough, arrive, stop_before_publishing, tmp_path):
    """Return a function that runs a job on randomly ordered rows in three micro-batches.

    The job fails before committing the second micro-batch and is then restarted.
    """

    def replay(job, tables: list[str], output_table: str):
        batches_by_table = {}
        for table in tables:
            rows = read_rows(rough, table)
            random.Random(3).shuffle(rows)
            batches_by_table[table] = [rows[start::3] for start in range(3)]
            arrive(table, batches_by_table[table][0])
            arrive(table, batches_by_table[table][1])
        arrive("state_grid", read_rows(rough, "state_grid"))
        run = partial(
            job,
            spark,
            str(tmp_path / "landing"),
            str(tmp_path / "store"),
            files_per_batch=1,
        )
        stop_before_publishing(run, f"/{output_table}/_commits/0000000002.json")
        for table in tables:
            arrive(table, batches_by_table[table][2])
        return run()

    return replay


def test_final_forecast_matches_batch_fit(interrupted_replay, rough):
    labels = brute_force.compute_monthly_labels(rough, STATE, "weather", 2013, 2017)
    grid = brute_force.grid(rough, STATE)
    expected = brute_force.forecast(
        labels, grid, STATE, CALENDAR_FEATURES, brute_force.least_squares
    )
    actual = interrupted_replay(
        streams.stream_forecast_refresh, ["daily_weather"], "state_weather_forecast"
    )
    assert_same_rows(actual, expected)


def test_single_file_table_can_be_streamed(spark, rough):
    assert_matches_sql(
        streams.stream_aqi_alerts(spark, rough), rough, load_sql("stream_aqi_alerts")
    )


def test_monthly_features_require_all_feeds_and_include_late_weather_data(
    spark, arrive, tmp_path
):
    run = partial(
        streams.stream_state_features,
        spark,
        str(tmp_path / "landing"),
        str(tmp_path / "store"),
    )
    arrive(
        "daily_pollutant", [make_pollutant_row("44201"), make_pollutant_row("88101")]
    )
    arrive(
        "daily_weather",
        [weather(feed, value="10") for feed in WEATHER_FEEDS if feed != "PRESS"],
    )
    assert run().count() == 0
    arrive("daily_weather", [weather("PRESS"), weather("TEMP", value="20")])
    assert_same_rows(
        run().select("parameter", "am_temp"), [("44201", 15.0), ("88101", 15.0)]
    )


def test_stream_with_trigger_interval_runs_until_stopped(spark, arrive, tmp_path):
    def wait_for_commit(version: int) -> None:
        deadline = time.monotonic() + 120
        while not (tmp_path / f"store/alerts/_commits/{version:010d}.json").exists():
            assert time.monotonic() < deadline
            time.sleep(0.1)

    arrive("daily_pollutant", [make_pollutant_row(value="0.08")])
    with ThreadPoolExecutor(1) as pool:
        paths = (str(tmp_path / "landing"), str(tmp_path / "store"))
        future = pool.submit(
            streams.stream_aqi_alerts, spark, *paths, interval="200 milliseconds"
        )
        try:
            wait_for_commit(1)
            arrive(
                "daily_pollutant",
                [make_pollutant_row(value="0.09"), make_pollutant_row(value="0.01")],
            )
            wait_for_commit(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert_same_rows(future.result().select("peak_value"), [(0.09,)])


def test_file_with_an_old_modification_time_is_not_skipped(spark, arrive, tmp_path):
    run = partial(
        streams.stream_aqi_alerts,
        spark,
        str(tmp_path / "landing"),
        str(tmp_path / "store"),
    )
    arrive("daily_pollutant", [make_pollutant_row(date="2016-07-04")])
    run()
    os.utime(
        arrive("daily_pollutant", [make_pollutant_row(date="2016-07-05")]), (1e9, 1e9)
    )
    assert run().count() == 2


def test_newer_write_lowers_aqi_and_stale_write_is_ignored(spark, arrive, tmp_path):
    original_conf = spark.conf.getAll
    for write_id, predicted in ((1, 0.071), (3, 0.055), (2, 0.201)):
        arrive(
            "county_outlooks", [make_forecast_log_row(write_id, predicted=predicted)]
        )
    aqi_df = streams.stream_forecast_index(
        spark, str(tmp_path / "landing"), files_per_batch=1
    )
    assert_same_rows(aqi_df.select("global_aqi"), [(51.0,)])
    assert spark.conf.getAll == original_conf


def test_redelivered_rows_are_deduplicated_without_state_store(
    spark, arrive, stop_before_publishing, tmp_path
):
    run = partial(
        streams.stream_monthly_means,
        spark,
        str(tmp_path / "landing"),
        str(tmp_path / "store"),
    )
    arrive("daily_pollutant", [make_pollutant_row(value="1")] * 2)
    run()
    arrive("daily_pollutant", [make_pollutant_row(value="1")])
    assert_same_rows(run().select("readings", "max_value"), [(1, 1.0)])
    arrive(
        "daily_pollutant",
        [make_pollutant_row(value=value) for value in ("1", "4", None)],
    )
    stop_before_publishing(run, "/monthly_means/_commits/0000000002.json")
    arrive(
        "daily_pollutant",
        [
            make_pollutant_row(value="4"),
            make_pollutant_row(date="2017-01-01", value="n/a"),
        ],
    )
    assert_same_rows(
        run().select("year", "readings", "max_value"), [(2016, 3, 2.5), (2017, 1, None)]
    )
    assert not (tmp_path / "store/_checkpoints/monthly_means/state").exists()


def test_replaying_committed_batch_is_idempotent(spark, arrive, monkeypatch, tmp_path):
    def publish_then_fail(*args) -> None:
        original_publish(*args)
        raise RuntimeError("simulated stop")

    original_publish = Files.publish
    run = partial(
        streams.stream_monthly_means,
        spark,
        str(tmp_path / "landing"),
        str(tmp_path / "store"),
    )
    arrive("daily_pollutant", [make_pollutant_row(value="1")])
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="simulated stop"
    ):
        patch.setattr(Files, "publish", publish_then_fail)
        run()
    arrive(
        "daily_pollutant",
        [make_pollutant_row(value="1"), make_pollutant_row(value="3")],
    )
    assert_same_rows(run().select("readings", "max_value"), [(2, 2.0)])
