"""Tests for keyed tables and the jobs that upsert into them."""

import json
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)

from hazecast.catalog import STATE, series_month_key
from hazecast.jobs.deliveries import monthly_late_refresh, reading_revision_merge
from hazecast.jobs.features import keyed_feature_load
from hazecast.jobs.forecast_tables import forecast_upsert
from hazecast.operators.merges import keep_greatest
from hazecast.plain_sql import load_sql
from hazecast.sources import schemas
from hazecast.sources.schemas import INT, TEXT, struct
from hazecast.storage.files import Files
from hazecast.storage.keyed import FileTable, KeyedStore, read_table
from hazecast.storage.scratch import create_scratch_folder
from tests import brute_force
from tests.compare import assert_matches_sql, assert_same_rows
from tests.tables import LATE, make_pollutant_row, read_rows, write_tables

SCHEMA = struct(feed=TEXT, region=INT, value=INT)
KEY = ["feed", "region"]


@pytest.fixture
def batch(spark):
    return lambda *rows: spark.createDataFrame(list(rows), SCHEMA)


@pytest.mark.parametrize(
    ("data_format", "options", "partition_by"),
    [
        ("parquet", {}, ["feed"]),
        ("orc", {"compression": "zlib"}, []),
        ("json", {"compression": "gzip"}, KEY),
    ],
)
def test_upsert_replaces_only_matching_keys(
    spark, batch, tmp_path, data_format, options, partition_by
):
    table = KeyedStore(spark, str(tmp_path), data_format, options).table(
        "levels", SCHEMA, KEY, partition_by
    )
    assert table.read().count() == 0
    edge_case_rows = [("", 1, 1), ("007", 1, 1), ("a/b=c *", 1, 1)]
    table.upsert(batch(("TEMP", 1, 1), ("TEMP", 2, 2), *edge_case_rows))
    previous_df = table.read()
    for rows in ([("TEMP", 1, None), ("", 2, 3)], [], [("TEMP", 1, None), ("", 2, 3)]):
        table.upsert(batch(*rows))
    assert_same_rows(
        table.read(), [("TEMP", 1, None), ("TEMP", 2, 2), ("", 2, 3), *edge_case_rows]
    )
    assert_same_rows(previous_df, [("TEMP", 1, 1), ("TEMP", 2, 2), *edge_case_rows])


def test_upsert_rewrites_only_affected_partitions(spark, batch, tmp_path):
    table = KeyedStore(spark, str(tmp_path)).table("levels", SCHEMA, KEY, ["feed"])
    table.upsert(batch(("TEMP", 1, 1), ("WIND", 1, 1)))
    files_before = set(table.read().inputFiles())
    table.upsert(batch(("TEMP", 2, 2)))
    assert files_before & set(table.read().inputFiles()) == {
        path for path in files_before if "feed=WIND" in path
    }
    assert table.superseded_folders() == []
    table.upsert(batch(("WIND", 1, 5)))
    assert table.superseded_folders() == [
        str(path) for path in (tmp_path / "levels").glob("snapshot=1_*")
    ]


def test_merge_by_version_is_order_independent_and_idempotent(spark, batch):
    batches = [
        batch(("TEMP", 1, 7), ("TEMP", 1, 2), ("TEMP", 2, None)),
        batch(("TEMP", 1, 5), ("TEMP", 2, -1)),
    ]
    for ordered_batches in (batches, [*batches[::-1], batches[1]]):
        table = KeyedStore(spark).table("levels", SCHEMA, KEY)
        for batch_df in ordered_batches:
            table.upsert(batch_df, partial(keep_greatest, keys=KEY, order=["value"]))
        assert_same_rows(table.read(), [("TEMP", 1, 7), ("TEMP", 2, -1)])


def test_partition_columns_must_be_key_columns(spark):
    with pytest.raises(ValueError, match="columns of its key"):
        KeyedStore(spark).table("levels", SCHEMA, KEY, ["value"])


def test_store_rejects_lossy_formats(spark):
    with pytest.raises(ValueError, match="cannot hold a keyed table"):
        KeyedStore(spark, data_format="csv")


def test_reopening_table_with_different_key_raises(spark, batch):
    store = KeyedStore(spark)
    store.table("levels", SCHEMA, KEY).upsert(batch(("TEMP", 1, 1)))
    with pytest.raises(ValueError, match="another layout"):
        store.table("levels", SCHEMA, ["feed"]).read()


def test_publish_does_not_overwrite_existing_file(spark, tmp_path):
    fs, path = Files(spark), f"{tmp_path}/marker.json"
    fs.publish(path, "first")
    with pytest.raises(FileExistsError):
        fs.publish(path, "second")
    assert fs.first_line(path) == "first"


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    folder = create_scratch_folder(spark, "test")
    assert folder.startswith(spark.conf.get("spark.checkpoint.dir", None) or "/")
    assert folder != create_scratch_folder(spark, "test")


def test_connector_store_passes_options_and_uses_append_mode(spark, rough, tmp_path):
    schema = schemas.features(STATE).add("run", INT)
    key = series_month_key(STATE)

    class FilePerKeyReaderWriter(DataSourceReader, DataSourceWriter):
        """Fake database that upserts by primary key, storing one file per key."""

        def __init__(self, options):
            self.folder = Path(options["keyspace"]) / options["table"]

        def write(self, iterator):
            self.folder.mkdir(exist_ok=True)
            for row in iterator:
                (self.folder / "-".join(str(row[name]) for name in key)).write_text(
                    json.dumps(row)
                )
            return WriterCommitMessage()

        def read(self, partition):
            return (
                tuple(json.loads(path.read_text())) for path in self.folder.iterdir()
            )

    class KeyedDatabase(DataSource):
        def schema(self):
            return schema

        def reader(self, schema):
            return FilePerKeyReaderWriter(self.options)

        def writer(self, schema, overwrite):
            assert not overwrite
            return FilePerKeyReaderWriter(self.options)

    spark.dataSource.register(KeyedDatabase)
    df = keyed_feature_load(
        spark,
        rough,
        store_format="KeyedDatabase",
        store_options={"keyspace": str(tmp_path)},
    )
    assert_matches_sql(df, rough, load_sql("keyed_feature_load"))


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (keyed_feature_load, "features"),
        (forecast_upsert, "forecasts"),
        (reading_revision_merge, "current_readings"),
        (monthly_late_refresh, "monthly_totals"),
    ],
)
def test_interrupted_merge_keeps_previous_snapshot(
    spark, rough, stop_before_publishing, tmp_path, job, table
):
    run_job = partial(job, spark, rough, str(tmp_path))
    stop_before_publishing(run_job, f"/{table}/_commits/0000000002.json")
    previous_df = read_table(spark, f"{tmp_path}/{table}")
    assert previous_df.count() > 0
    assert all("/snapshot=1_" in path for path in previous_df.inputFiles())
    assert_matches_sql(run_job(), rough, load_sql(job.__name__))


def test_forecasts_with_a_null_key_are_quarantined(spark, rough, tmp_path):
    forecast_upsert(spark, rough, str(tmp_path))
    log = read_rows(rough, "county_outlooks")
    null_key_rows = [
        row
        for row in log
        if None in (row["state_code"], row["county_code"], row["year"], row["month"])
    ]
    rejected_df = read_table(spark, f"{tmp_path}/rejected_forecasts")
    assert_same_rows(
        rejected_df.select("write_id", "reason"),
        [(row["write_id"], "null_key") for row in null_key_rows],
    )


def test_readings_with_a_bad_date_are_quarantined_once(spark, tmp_path):
    dates = ["2016-07-04", "2016-13-01", "2016-13-01", None]
    folder = write_tables(
        tmp_path / "in",
        daily_pollutant=[make_pollutant_row(date=date) for date in dates],
    )
    for _ in range(2):
        current_df = reading_revision_merge(spark, folder, str(tmp_path / "store"))
    assert_same_rows(current_df.select("date_local"), [(brute_force.day(dates[0]),)])
    rejected_df = read_table(spark, f"{tmp_path}/store/rejected_readings")
    assert_same_rows(
        rejected_df.select("date_local", "copies"), [("2016-13-01", 2), (None, 1)]
    )


def test_refresh_picks_up_rows_appended_to_the_same_folder(spark, tmp_path):
    store_path = str(tmp_path / "store")
    rows = [make_pollutant_row(value="10")]
    report_df = monthly_late_refresh(
        spark, write_tables(tmp_path / "in", daily_pollutant=rows), store_path
    )
    assert_same_rows(report_df.select("readings", "status"), [(1, "untouched")])
    folder = write_tables(
        tmp_path / "in",
        daily_pollutant=[*rows, make_pollutant_row(value="20", received_at=LATE)],
    )
    for input_path, cutoffs in ((folder, ["2019-01-01"]), (f"file:{folder}/", [])):
        report_df = monthly_late_refresh(spark, input_path, store_path, cutoffs=cutoffs)
        assert_same_rows(
            report_df.select("readings", "max_value", "status"), [(2, 15.0, "updated")]
        )


def test_late_refresh_is_incremental_and_idempotent(spark, tmp_path):
    initial_rows = [
        make_pollutant_row(value="10"),
        make_pollutant_row(date="2015-01-01", value="7"),
    ]
    late_rows = [
        make_pollutant_row(value="20", received_at=LATE),
        make_pollutant_row(date="2018-01-01", value=None, received_at=LATE),
    ]
    store_path = str(tmp_path / "store")
    monthly_late_refresh(
        spark,
        write_tables(tmp_path / "old", daily_pollutant=initial_rows),
        store_path,
        cutoffs=(),
    )
    late_folder = write_tables(tmp_path / "new", daily_pollutant=late_rows)
    expected = [
        (2015, 1, 7.0, 7.0, "untouched"),
        (2016, 2, 15.0, 10.0, "updated"),
        (2018, 1, None, None, "inserted"),
    ]
    for _ in range(2):
        report_df = monthly_late_refresh(spark, late_folder, store_path, cutoffs=())
        assert_same_rows(
            report_df.select(
                "year", "readings", "max_value", "previous_max_value", "status"
            ),
            expected,
        )


@pytest.mark.parametrize("fits_one_task", [True, False])
def test_merge_uses_join_only_for_oversized_partitions(
    spark, batch, monkeypatch, capsys, fits_one_task
):
    def explain_and_commit(table, df, *args):
        df.explain()
        original_commit(table, df, *args)

    table = KeyedStore(spark).table("levels", SCHEMA, KEY, ["feed"])
    original_commit = FileTable._commit
    table.upsert(batch(("", 1, 7), ("", 2, 1), ("", 3, None), ("WIND", 1, 1)))
    monkeypatch.setattr(FileTable, "_commit", explain_and_commit)
    if not fits_one_task:
        monkeypatch.setattr("hazecast.storage.keyed.MAX_PARTITION_ROWS", 4)
    table.upsert(
        batch(("", 1, 5), ("", 2, 2), ("TEMP", 1, 3)),
        partial(keep_greatest, keys=KEY, order=["value"]),
    )
    assert ("Join" not in capsys.readouterr().out) == fits_one_task
    assert_same_rows(
        table.read(),
        [("", 1, 7), ("", 2, 2), ("", 3, None), ("TEMP", 1, 3), ("WIND", 1, 1)],
    )
