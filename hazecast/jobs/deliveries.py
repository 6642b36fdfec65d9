"""Jobs that incrementally ingest new, revised and late-arriving readings."""

from collections.abc import Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazecast.catalog import COUNTY, DELIVERY_CUTOFF
from hazecast.functions.dates import year_month
from hazecast.functions.parsing import calendar_date
from hazecast.operators.feed_lines import (
    LINE_KEY,
    get_valid_readings,
    parse_lines,
    get_rejected_lines,
)
from hazecast.operators.joins import lookup_join
from hazecast.operators.merges import keep_greatest
from hazecast.operators.readings import filter_received_between, parse_readings
from hazecast.sources.daily_csv import DAILY_PATH_PATTERN
from hazecast.sources.inputs import LOADED_READINGS, Folders, Inputs
from hazecast.sources.schemas import DATE, DOUBLE, INT, LONG, TEXT, TIMESTAMP, struct
from hazecast.storage.keyed import KeyedStore, read_table
from hazecast.storage.loaded_files import LoadedFileRegistry, compute_file_digests
from hazecast.storage.monthly_totals import MonthlyTotals
from hazecast.storage.quarantine import quarantine
from hazecast.storage.scratch import materialize, materialize_as_parquet

CURRENT_READINGS = struct(
    parameter=TEXT,
    site_id=LONG,
    poc=INT,
    date_local=DATE,
    max_value=DOUBLE,
    arithmetic_mean=DOUBLE,
    received_at=TIMESTAMP,
    year=INT,
    month=INT,
)

_PARTITION_COLUMNS = ("parameter", "year", "month")


def feed_file_ingest(
    spark: SparkSession,
    folder: Folders,
    output: str | None = None,
    *,
    reissued: bool = False,
) -> DataFrame:
    """Ingest delivered daily CSV files, in any column order, into one typed readings table.

    Writes two tables to `output`: the keyed table `readings`, partitioned by feed, year and month, and
    `rejected_lines`, with a rejection reason per line. Other jobs can use that folder as input. Unchanged and
    duplicate files are skipped, and a changed file replaces all its previous rows in both tables. With `reissued`,
    a file with the same name from another folder also replaces them.
    """
    inputs = Inputs(spark, folder)
    if output is None:
        return get_valid_readings(parse_lines(inputs.feed_lines()))
    store = KeyedStore(spark, output)
    registry = LoadedFileRegistry(store, "ingested_files")
    listing = materialize(inputs.feed_files())
    lines = inputs.feed_lines(registry.to_read(listing))
    files = registry.identify(
        listing, compute_file_digests(lines, ["line_no", "line_text"]), reissued
    )
    pending_files = files.filter("is_due").select("file_path", "file_id")
    if registry.number == 1 or not pending_files.isEmpty():
        lines = lookup_join(lines, pending_files, ["file_path"]).selectExpr(
            "file_id AS file_path", "line_no", "line_text"
        )
        _replace_file_records(
            store,
            lines,
            pending_files.selectExpr("file_id AS file_path"),
            registry.number,
        )
    registry.record(files)
    return read_table(spark, f"{output}/{LOADED_READINGS}").drop("year", "month")


def reading_revision_merge(
    spark: SparkSession,
    folder: Folders,
    output: str | None = None,
    *,
    cutoffs: Sequence[str] = (DELIVERY_CUTOFF,),
) -> DataFrame:
    """Upsert readings into `current_readings`, keeping the latest version for each instrument and date.

    The `cutoffs` split the rows into deliveries by `received_at`. Each delivery is merged into the affected
    feed and month partitions. Ties on `received_at` are broken by the greater values, so merges are
    idempotent and order-independent. Rows with an invalid date or a null instrument key are quarantined in
    `rejected_readings`.
    """
    raw = Inputs(spark, folder).raw_pollutants()
    store = KeyedStore(spark, output)
    key_cols = [*_PARTITION_COLUMNS, "site_id", "poc", "date_local"]
    table = store.table(
        "current_readings", CURRENT_READINGS, key_cols, _PARTITION_COLUMNS
    )
    keep_latest = partial(
        keep_greatest,
        keys=key_cols,
        order=["received_at", "max_value", "arithmetic_mean"],
    )
    has_instrument = F.expr("site_id IS NOT NULL AND poc IS NOT NULL")
    has_valid_date = calendar_date("date_local").isNotNull()
    reason = F.when(has_valid_date, "no_instrument").otherwise("bad_date")
    quarantine(
        store,
        "rejected_readings",
        raw.filter(~(has_instrument & has_valid_date)),
        reason,
        arrival="received_at",
    )
    for start, end in pairwise([None, *sorted(cutoffs), None]):
        delivery = parse_readings(
            filter_received_between(raw.filter(has_instrument), start, end)
        )
        table.upsert(delivery.selectExpr(*table.schema.names), keep_latest, cache=False)
    return table.read().drop("year", "month")


def monthly_late_refresh(
    spark: SparkSession,
    folder: Folders,
    output: str | None = None,
    *,
    cutoffs: Sequence[str] = (DELIVERY_CUTOFF,),
    reissued: bool = False,
) -> DataFrame:
    """Incrementally refresh the stored monthly county means and report the changes from the latest delivery.

    Only new and changed files are read, regardless of when their rows were received. Duplicate files are counted
    once, and a changed file replaces its previous contribution; with `reissued`, so does a file with the same name
    from another folder. The `cutoffs` split the rows by `received_at`, and rows received at or after the last
    cutoff are reported as new.
    """
    inputs = Inputs(spark, folder)
    store = KeyedStore(spark, output)
    monthly_totals = MonthlyTotals(store)
    registry = LoadedFileRegistry(store, "counted_files")
    listing = materialize(inputs.pollutant_files())
    if paths := registry.to_read(listing):
        raw = inputs.raw_pollutants_in(paths)
        # For CSV files, `received_at` is file metadata rather than content, so exclude it from the digest.
        received_at_expr = f"if(contains(file_path, '.csv') AND file_path RLIKE r'{DAILY_PATH_PATTERN}', NULL, received_at)"
        digests = compute_file_digests(
            raw, [*raw.drop("file_path", "received_at").columns, received_at_expr]
        )
        files = registry.identify(listing, digests, reissued)
        pending_files = files.filter("is_due").select("file_path", "file_id")
        raw = lookup_join(raw, pending_files, ["file_path"])
        for period, (start, end) in enumerate(pairwise([None, *sorted(cutoffs), None])):
            readings = parse_readings(filter_received_between(raw, start, end), COUNTY)
            monthly_totals.set_shares(
                pending_files.select("file_id"),
                readings,
                registry.number,
                period,
                is_last=end is None,
            )
        registry.record(files)
    return monthly_totals.report()


def _replace_file_records(
    store: KeyedStore, lines: DataFrame, files: DataFrame, load: int
) -> None:
    """Parse `lines` once and replace all existing rows for `files` in the readings and rejected-lines tables."""
    parsed = parse_lines(lines).withColumn(
        "line_text", F.expr("if(verdict = 'ok', NULL, line_text)")
    )
    parsed = materialize_as_parquet(parsed, "parsed-lines")
    rejected = get_rejected_lines(parsed).withColumn("load", F.lit(load))
    store.table(
        "rejected_lines", rejected.schema, [*LINE_KEY, "load"], ["load"]
    ).upsert(rejected, replacing=files)
    readings = get_valid_readings(parsed).withColumns(year_month("date_local"))
    table = store.table(
        LOADED_READINGS,
        readings.schema,
        [*_PARTITION_COLUMNS, *LINE_KEY],
        _PARTITION_COLUMNS,
    )
    table.upsert(readings, replacing=files)
