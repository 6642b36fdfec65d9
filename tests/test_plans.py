"""Test the physical plan properties that determine how jobs perform at scale."""

import re

import pytest

from hazecast.cli import discover_commands
from tests.tables import write_tables

PYTHON_MODEL_QUERIES = [
    "state_weather_forecast",
    "county_pollutant_forecast",
    "holdout_model_scores",
    "cross_validation_scores",
    "boosting_settings_search",
    "feature_importance",
    "network_adjusted_trend",
]
NATIVE_QUERIES = [
    "state_features",
    "county_aqi_index",
    "aqi_trend",
    "weather_forecast_linear",
    "rolling_backtest",
    "monthly_pollutant_rollup",
    "reading_quality_report",
    "reading_outliers",
    "approx_network_coverage",
    "long_term_trend",
    "daily_county_aqi",
    "site_day_features",
    "feed_file_ingest",
]


@pytest.fixture
def plan_of(spark, rough, configure, capsys):
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(name: str, mode: str = "simple", **options) -> str:
        discover_commands()[name](spark, rough, **options).explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", PYTHON_MODEL_QUERIES + NATIVE_QUERIES)
def test_readings_are_scanned_once_and_python_runs_only_for_model_fitting(
    plan_of, name
):
    plan = plan_of(name)
    assert plan.count("daily_pollutant.parquet") <= 1
    assert plan.count("daily_weather.parquet") <= 1
    assert plan.count("InArrow") == (name in PYTHON_MODEL_QUERIES)
    for operator in (
        "EvalPython",
        "CartesianProduct",
        "NestedLoopJoin",
        "SinglePartition",
    ):
        assert operator not in plan


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("county_pollutant_forecast")
    (scan,) = (line for line in plan.splitlines() if "daily_pollutant.parquet" in line)
    assert "GreaterThanOrEqual(date_local,1998)" in scan
    assert "StringEndsWith(state_code,6)" in scan
    assert "site_name" not in scan
    assert "max_hour" not in scan


def test_each_date_is_parsed_once(plan_of):
    assert plan_of("weather_forecast_linear").count(" as date)") == 1


@pytest.mark.parametrize(
    "name", [*NATIVE_QUERIES, "reading_sub_index", "published_aqi_reconciliation"]
)
def test_codegen_methods_stay_below_jit_size_limit(plan_of, configure, name):
    configure({"spark.sql.adaptive.enabled": "false"})
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(name, "codegen"))
    assert 0 < max(map(int, method_sizes)) < 8000


def test_pooled_models_use_partition_pruning(plan_of):
    scans = [
        line
        for line in plan_of("pooled_daily_model", model="linear").splitlines()
        if "FileScan" in line
    ]
    assert scans
    assert all(re.search(r"PartitionFilters: \[[^]]*parameter", scan) for scan in scans)


def test_model_fitting_repartitions_by_series_key_using_shuffle_partition_count(
    plan_of, configure
):
    configure({"spark.sql.shuffle.partitions": "37"})
    plan = plan_of("state_weather_forecast")
    assert re.search(
        r"hashpartitioning\(parameter#\d+, state_code#\d+, 37\), REPARTITION", plan
    )


def test_ranking_applies_partial_limit_before_shuffle(plan_of):
    assert "row_number(), 10, Partial" in plan_of("worst_forecast_counties")


@pytest.mark.parametrize(
    "name",
    [
        "national_county_aqi_forecast",
        "best_model_forecast",
        "pooled_daily_model",
        "county_climate_clusters",
        "forecast_accuracy",
        "forecast_upsert",
        "forecast_shard_export",
        "monthly_late_refresh",
        "feed_file_audit",
    ],
)
def test_jobs_with_eager_actions_handle_empty_input(spark, tmp_path, name):
    assert discover_commands()[name](spark, write_tables(tmp_path)).collect() == []
