"""Tests for the code paths that handle very large or skewed input, triggered here by low thresholds."""

import random
import statistics

import pytest

from hazecast.operators.joins import BROADCAST_LIMIT_SETTING, lookup_join
from hazecast.operators.medians import compute_distributed_median
from hazecast.operators.monitors import find_outliers, compute_quality_counts
from hazecast.operators.running_totals import with_running_total
from hazecast.plain_sql import load_sql
from hazecast.sources.inputs import Inputs
from hazecast.streaming.readings import drop_duplicates_within_batch
from tests.compare import assert_matches_sql, assert_same_rows
from tests.tables import make_pollutant_row, write_tables


@pytest.fixture
def many_partitions(configure):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "7",
        }
    )


def test_lookup_join_splits_hot_key_above_broadcast_limit(
    spark, configure, many_partitions
):
    configure(
        {BROADCAST_LIMIT_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    df = spark.range(0, 3000, 1, 12).selectExpr(
        "if(id % 3 = 0, 0, nullif(id % 50, 1)) AS key", "'copy' AS payload"
    )
    lookup_df = spark.range(40).selectExpr(
        "id AS key", "explode(array('a', 'b')) AS detail"
    )
    joined_df = lookup_join(df, lookup_df, ["key"], rows_per_slice=100)
    assert_same_rows(joined_df, df.join(lookup_df, "key"))
    key_partitions = joined_df.selectExpr(
        "key", "spark_partition_id() AS task"
    ).collect()
    assert len({row.task for row in key_partitions if row.key == 0}) > 3


def test_duplicates_are_reduced_before_streaming_shuffle(spark):
    df = spark.range(0, 60_000, 1, 2).selectExpr(
        "if(id % 3 = 0, NULL, id) AS value", "'same' AS feed"
    )
    deduplicated_df = drop_duplicates_within_batch(df)
    assert 1 <= deduplicated_df.filter("value IS NULL").count() <= 10
    assert_same_rows(deduplicated_df.distinct(), df.distinct())


def test_running_total_continues_across_partitions(spark, many_partitions):
    df = spark.range(1, 301).selectExpr("id > 20 AS key", "id")
    expected = [
        (number > 20, number, sum(range(start, number)))
        for start, stop in ((1, 21), (21, 301))
        for number in range(start, stop)
    ]
    assert_same_rows(with_running_total(df, ["key"], ["id"], "id"), expected)


def test_distributed_median_is_exact(spark, many_partitions):
    rng = random.Random(2)
    groups = {
        size: [rng.randint(-size, size) / 4 for _ in range(size)]
        for size in (1, 2, 3, 4, 9, 1000, 1001)
    }
    groups |= {-1: [5.0] * 50, -2: [1.0] * 25 + [2.0] * 25, -3: [0.0, -0.0]}
    df = spark.createDataFrame(
        [(key, value) for key in groups for value in groups[key]], "key int, v double"
    )
    df = df.union(df.selectExpr("key", "NULL"))
    expected = [(key, statistics.median(values)) for key, values in groups.items()]
    assert_same_rows(
        compute_distributed_median(df, ["key"], "v", "median"), expected, 0
    )


def test_outliers_match_sql_when_some_groups_exceed_row_limit(
    spark, rough, many_partitions
):
    outliers_df = find_outliers(
        Inputs(spark, rough).raw_pollutants(), max_site_rows=400
    )
    assert_matches_sql(outliers_df, rough, load_sql("reading_outliers"))


def test_quality_counts_bound_partition_size_before_aggregating(
    spark, monkeypatch, capsys, tmp_path
):
    monkeypatch.setattr("hazecast.session.ROWS_PER_TASK", 10)
    folder = write_tables(
        tmp_path,
        daily_pollutant=[
            make_pollutant_row(value=str(number)) for number in range(230)
        ],
    )
    compute_quality_counts(
        Inputs(spark, folder).raw_pollutants(), sample_share=1.0
    ).explain()
    pre_shuffle_plan = capsys.readouterr().out.rpartition("Exchange")[2]
    assert ", 23), REPARTITION" in pre_shuffle_plan
    assert "Aggregate" not in pre_shuffle_plan


@pytest.mark.parametrize("sample_share", [1e-9, 0.5])
def test_quality_counts_are_exact_whether_or_not_sampling_detects_hot_keys(
    spark, tmp_path, sample_share
):
    rows = (
        [make_pollutant_row(value="-1")] * 300
        + [make_pollutant_row(date="")] * 200
        + [make_pollutant_row(value="2")] * 2
        + [make_pollutant_row()]
    )
    df = (
        Inputs(spark, write_tables(tmp_path, daily_pollutant=rows))
        .raw_pollutants()
        .repartition(5)
    )
    assert_same_rows(
        compute_quality_counts(df, sample_share, max_copies=50),
        [("44201", 503, 0, 0, 200, 0, 300, 0, 499)],
    )
