"""Tests for running the jobs sequentially through intermediate CSV files and as a single resumable chain."""

from functools import partial
from pathlib import Path

import pytest

from hazecast.catalog import FORECAST_COLUMNS, POLLUTANTS, WEATHER_FEEDS
from hazecast.jobs import chain, features, index, pollutants, trends, weather
from hazecast.plain_sql import load_sql
from hazecast.plans.stages import STAGES
from tests.compare import assert_matches_sql, assert_same_rows, read_csv_parts


@pytest.fixture(scope="module")
def state_index(spark, rough):
    return chain.state_aqi_forecast(spark, rough)


def list_subfolders(folder: Path) -> set[str]:
    return {path.name for path in folder.iterdir() if path.is_dir()}


def test_state_jobs_consume_upstream_csv_output(
    spark, rough, rough_csv, state_index, tmp_path
):
    def run_job(job, output_name: str, **options):
        return job(spark, rough_csv, f"{tmp_path}/{output_name}", **options)

    expected_features_sql = (
        f"{load_sql('state_features')} WHERE parameter IN {POLLUTANTS}"
    )
    assert_matches_sql(
        run_job(features.state_features, "features", single_file=True),
        rough,
        expected_features_sql,
    )
    forecast_df = run_job(weather.state_weather_forecast, "weather")
    weather_options = {"weather_forecasts": f"{tmp_path}/weather/forecast"}
    run_job(
        pollutants.state_pollutant_forecast,
        "levels",
        features=f"{tmp_path}/features",
        shard_size=3,
        **weather_options,
    )
    run_job(
        index.state_forecast_combine,
        "combined",
        pollutant_forecasts=f"{tmp_path}/levels",
    )
    result_df = run_job(index.state_aqi_index, "index", combined=f"{tmp_path}/combined")
    assert_same_rows(result_df, state_index.drop(*FORECAST_COLUMNS.values()), 0)

    assert list_subfolders(tmp_path / "weather/history") == {
        f"parameter={feed}" for feed in WEATHER_FEEDS
    }
    forecast_flags = [
        row["is_forecast"]
        for part in read_csv_parts(tmp_path / "weather/history")
        for row in part
    ]
    assert forecast_flags.count("true") == forecast_df.count() < len(forecast_flags)
    assert (
        max(
            len({row["state_code"] for row in shard})
            for shard in read_csv_parts(tmp_path / "levels")
        )
        == 3
    )
    for part in read_csv_parts(tmp_path / "features"):
        sort_keys = [
            (int(row["state_code"]), int(row["year"]), int(row["month"]))
            for row in part
        ]
        assert sort_keys == sorted(sort_keys)

    single_file_outputs = {
        "index": result_df,
        "warming": run_job(trends.warming_trend, "warming", **weather_options),
        "air": run_job(trends.aqi_trend, "air", index=f"{tmp_path}/index"),
    }
    for output_name, part in single_file_outputs.items():
        (csv_rows,) = read_csv_parts(tmp_path / output_name)
        assert len(csv_rows) == part.count() > 0
    run_job(trends.weather_trend_daily, "daily", **weather_options)
    assert list_subfolders(tmp_path / "daily") == {
        "parameter=PRESS",
        "parameter=RH_DP",
        "parameter=WIND",
    }


def test_county_jobs_match_both_county_chains(spark, rough, rough_csv, tmp_path):
    def run_job(job, output_name: str, **inputs):
        input_paths = {key: f"{tmp_path}/{value}" for key, value in inputs.items()}
        return job(spark, rough_csv, f"{tmp_path}/{output_name}", **input_paths)

    run_job(features.county_features, "features")
    run_job(weather.county_weather_forecast, "weather")
    run_job(
        pollutants.county_pollutant_forecast,
        "levels",
        features="features",
        weather_forecasts="weather",
    )
    run_job(index.county_forecast_combine, "combined", pollutant_forecasts="levels")
    stepwise_df = run_job(index.county_aqi_index, "index", combined="combined")

    single_state_df = chain.county_aqi_forecast(spark, rough)
    national_df = chain.national_county_aqi_forecast(
        spark, rough, str(tmp_path / "national")
    )
    assert_same_rows(
        stepwise_df.filter("state_code = 6"),
        single_state_df.drop(*FORECAST_COLUMNS.values()),
        0,
    )
    assert_same_rows(national_df.filter("state_code = 6"), single_state_df, 0)
    assert any(
        "/state_code=6/" in path and path.endswith(".csv")
        for path in national_df.inputFiles()
    )


def test_chain_resumes_at_first_unfinished_stage(
    spark, rough, state_index, stop_before_publishing, tmp_path
):
    run_chain = partial(chain.state_aqi_forecast, spark, rough, str(tmp_path))
    with pytest.raises(FileNotFoundError, match="has not finished"):
        run_chain(stage="combined")
    run_chain(stage="monthly_weather")
    assert list_subfolders(tmp_path) == {"_finished", "monthly_weather"}

    stop_before_publishing(run_chain, "weather_forecast.json")
    (uncommitted_dir,) = (tmp_path / "weather_forecast").iterdir()
    (uncommitted_dir / "part-99999.parquet").write_text(
        "made-up remains of an interrupted write"
    )
    assert_same_rows(run_chain(), state_index, 0)
    attempt_counts = {stage: len(list_subfolders(tmp_path / stage)) for stage in STAGES}
    assert attempt_counts == dict.fromkeys(STAGES, 1) | {
        "weather_forecast": 2,
        "index": 0,
    }
    assert sum(map(len, read_csv_parts(tmp_path / "index"))) == state_index.count()

    with pytest.raises(ValueError, match="other settings"):
        run_chain(model="linear")


def test_keyed_chain_resumes_and_rerun_returns_same_rows(
    spark, rough, stop_before_publishing, tmp_path
):
    run_chain = partial(
        chain.keyed_aqi_forecast, spark, rough, str(tmp_path), store_format="orc"
    )
    stop_before_publishing(run_chain, "000001/pollutant_forecast.json")
    first_run_rows = run_chain().collect()
    assert len(list((tmp_path / "features").glob("snapshot=*"))) == 1
    assert_same_rows(
        first_run_rows, chain.state_aqi_forecast(spark, rough, years=(2013, 2017)), 0
    )
    assert_same_rows(run_chain(), first_run_rows, 0)
    assert len(list((tmp_path / "features").glob("snapshot=*"))) == 2

    run_chain(stage="monthly_weather")
    with pytest.raises(ValueError, match="other settings"):
        run_chain(stage="monthly_weather", model="linear")
    run_chain(stage="monthly_weather", model="linear", restart=True)
