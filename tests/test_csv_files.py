"""Tests for the CSV readers and writers."""

import pytest
from pyspark.errors import AnalysisException

from hazecast.catalog import COUNTY, POLLUTANTS, STATE
from hazecast.jobs.forecast_tables import forecast_grid_build, forecast_shard_export
from hazecast.plain_sql import load_sql
from hazecast.sources import schemas
from hazecast.sources.daily_csv import YEAR_MARGIN_SETTING, find_daily_files, read_daily
from hazecast.sources.inputs import Inputs
from hazecast.sources.stage_csv import read_delimited_text, read_stage, write_csv
from tests.compare import assert_matches_sql, assert_same_rows, read_csv_parts, select


def test_daily_files_map_columns_by_header(spark, configure, tmp_path):
    configure({YEAR_MARGIN_SETTING: "0"})
    (tmp_path / "drop [1] 50%").mkdir()
    files = {
        "daily_RH_DP_2016.csv": '﻿State Code,Note,Date Local,Arithmetic Mean\n06,"a, ""b"",",2016-07-04,1.5\n',
        "drop [1] 50%/daily_TEMP_2017.csv": '"Arithmetic Mean","Date Local"," State Code"\r\n"2","2017-01-01","CC"\r\n',
        "daily_TEMP_2015.csv": "State Code\nleft out by its year\n",
        "daily_WIND_2016.csv": "State Code\nleft out by its feed\n",
        "daily_TEMP_2016.csv.bak": "State Code\nleft out by its name\n",
        "daily_TEMP_2016.csv": "",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    paths = find_daily_files(spark, [str(tmp_path)], ["RH_DP", "TEMP"], (2016, 2017))
    df = read_daily(spark, paths, schemas.DAILY_WEATHER)
    assert df.dtypes == spark.createDataFrame([], schemas.DAILY_WEATHER).dtypes
    actual_df = df.select("parameter", *COUNTY, "date_local", "arithmetic_mean")
    assert_same_rows(
        actual_df,
        [
            ("RH_DP", "06", None, "2016-07-04", "1.5"),
            ("TEMP", "CC", None, "2017-01-01", "2"),
        ],
    )


def test_raises_when_no_daily_files_match(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no daily files"):
        Inputs(spark, str(tmp_path)).weather()


def test_csv_round_trip_is_lossless(spark, tmp_path):
    schema = schemas.struct(
        parameter=schemas.TEXT, note=schemas.TEXT, value=schemas.DOUBLE
    )
    rows = [
        ("0042", 'a, "b" \\', 0.1 + 0.2),
        ("44201", None, None),
        ("44201", " é ", -1e-300),
    ]
    write_csv(
        spark.createDataFrame(rows, schema),
        str(tmp_path / "out"),
        partition_by=["parameter"],
    )
    assert_same_rows(read_stage(spark, str(tmp_path / "out"), schema), rows, 0)


def test_read_stage_rejects_schema_mismatch(spark, tmp_path):
    (tmp_path / "stage.csv").write_text("state_code,year,month\n6,2018,7\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_stage(spark, str(tmp_path), schemas.grid(STATE)).collect()


def test_read_stage_rejects_incomplete_write(spark, tmp_path):
    (tmp_path / "_temporary").mkdir()
    with pytest.raises(ValueError, match="still being written"):
        read_stage(spark, str(tmp_path), schemas.grid(STATE))


def test_read_stage_rejects_part_files_without_success_marker(spark, tmp_path):
    df = spark.range(1).selectExpr("id", "'TEMP' AS parameter")
    write_csv(df, str(tmp_path / "out"), partition_by=["parameter"])
    assert read_delimited_text(spark, f"{tmp_path}/out/*").count() == 1
    (tmp_path / "out/_SUCCESS").unlink()
    for path in ("out", "out/*"):
        with pytest.raises(ValueError, match="still being written"):
            read_stage(spark, f"{tmp_path}/{path}", df.schema)


@pytest.mark.parametrize("single_file", [False, True])
def test_write_csv_sorts_across_part_files(spark, configure, tmp_path, single_file):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(1000).selectExpr("'TEMP' AS parameter", "id * 7 % 1000 AS number")
    write_csv(
        df,
        str(tmp_path / "out"),
        partition_by=["parameter"],
        sort_by=["number"],
        single_file=single_file,
    )
    parts = read_csv_parts(tmp_path)
    assert (len(parts) == 1) == single_file
    assert [int(row["number"]) for part in parts for row in part] == list(range(1000))


def test_write_csv_does_not_overwrite_existing_output(spark, tmp_path):
    (tmp_path / "keep.txt").write_text("mine")
    with pytest.raises(AnalysisException, match="already exists"):
        write_csv(spark.range(1), str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["keep.txt"]


def test_read_delimited_text_drops_repeated_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("x,y\n1,2\nx,y\n\n3\n")
    (tmp_path / "b.csv").write_text("x,y\n1,\n")
    df = read_delimited_text(spark, str(tmp_path))
    assert df.columns == ["x", "y"]
    assert_same_rows(df, [("1", "2"), ("3", None), ("1", "")])


def test_wrong_header_option_does_not_drop_grid_rows(spark, tmp_path):
    (tmp_path / "with.csv").write_text("state_code,month,year\n6,7,2018\n")
    (tmp_path / "without.csv").write_text("6,7,2018\n6,8,2018\n")
    inputs = Inputs(spark, str(tmp_path), STATE)
    assert_same_rows(
        inputs.grid(str(tmp_path / "with.csv"), header=False), [(6, 2018, 7)]
    )
    with pytest.raises(Exception, match="header does not conform"):
        inputs.grid(str(tmp_path / "without.csv"), header=True).collect()


def test_county_grid_without_state_column_requires_state_argument(spark, tmp_path):
    (tmp_path / "county_grid.csv").write_text("county_code,month,year\n37,7,2018\n")
    assert_same_rows(
        Inputs(spark, str(tmp_path), COUNTY, state=6).grid(), [(6, 37, 2018, 7)]
    )
    with pytest.raises(ValueError, match="must have the columns state_code"):
        Inputs(spark, str(tmp_path), COUNTY).grid()


@pytest.mark.parametrize("header", [True, False])
def test_grid_round_trip_preserves_all_rows(spark, rough, tmp_path, header):
    grid_df = forecast_grid_build(spark, rough, str(tmp_path / "grid"), header=header)
    assert_matches_sql(grid_df, rough, load_sql("forecast_grid_build"))


@pytest.mark.parametrize("shard_size", [4, 15])
def test_shards_are_full_and_numbered_without_gaps(
    spark, network, tmp_path, shard_size
):
    exported = forecast_shard_export(
        spark, network, str(tmp_path / "shards"), shard_size=shard_size
    ).toPandas()
    expected = select(network, f"FROM county_holding WHERE parameter IN {POLLUTANTS}")
    assert_same_rows(exported.drop(columns="shard"), expected[exported.columns[:-1]], 0)
    counties = exported[["parameter", *COUNTY, "shard"]].drop_duplicates()
    assert not counties.duplicated(["parameter", *COUNTY]).any()
    for _, shards in counties.groupby("parameter").shard:
        assert sorted(shards) == [index // shard_size for index in range(len(shards))]
    assert (
        len(read_csv_parts(tmp_path))
        == counties.groupby(["parameter", "shard"]).ngroups
    )


def test_feed_is_derived_without_file_path_column(spark, configure, capsys, tmp_path):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    for feed in ("RH_DP", "TEMP"):
        (tmp_path / f"daily_{feed}_2016.csv").write_text(
            "State Code,Date Local\n06,2016-07-04\n"
        )
    (tmp_path / "daily_WIND_2016.csv").write_text("Other heading\n1\n")
    df = Inputs(spark, str(tmp_path)).raw_weather().select("parameter", "state_code")
    df.explain()
    assert "file_path" not in capsys.readouterr().out
    assert_same_rows(df, [("RH_DP", "06"), ("TEMP", "06"), ("WIND", None)])


@pytest.mark.parametrize("compression", ["gzip", "snappy"])
def test_reads_compressed_daily_part_files(spark, tmp_path, compression):
    df = spark.range(3).selectExpr(
        "string(id) AS `State Code`", "'2016-07-04' AS `Date Local`"
    )
    df.write.csv(
        str(tmp_path / "daily_TEMP_2016.csv"), header=True, compression=compression
    )
    actual_df = (
        Inputs(spark, str(tmp_path), STATE)
        .weather()
        .select("parameter", "state_code", "month")
    )
    assert_same_rows(actual_df, [("TEMP", state, 7) for state in range(3)])
