"""Tables maintained from streams of daily readings. Each job runs a streaming query and returns its output table."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.catalog import (
    COUNTY,
    POLLUTANTS,
    STATE,
    WEATHER_COLUMNS,
    WEATHER_FEEDS,
    month_key,
    series_key,
    series_month_key,
)
from hazecast.functions.index import ALERT_LEVEL, reaches_level
from hazecast.functions.numeric import mean_of_totals, mean_totals, stable_mean
from hazecast.functions.parsing import row_fingerprint
from hazecast.operators.monthly import join_weather
from hazecast.operators.readings import parse_readings
from hazecast.sources.schemas import DOUBLE, columns_of_type, series_month_schema
from hazecast.storage.counted_rows import DeduplicationStore
from hazecast.storage.keyed import KeyedStore
from hazecast.streaming.runner import run_update_stream


def maintain_monthly_means(
    pollutants_df: DataFrame, store: KeyedStore, interval: str | None = None
) -> DataFrame:
    """Update `monthly_means` per county and pollutant, deduplicating redelivered rows.

    The streaming query is stateless. Each micro-batch is deduplicated against the 16-byte fingerprints of rows
    already processed, then added to running totals stored alongside the means. Only the affected month
    partitions are rewritten. The store must use a file format.
    """
    fingerprint_cols = row_fingerprint(pollutants_df.columns)
    measures = ("max_value", "arithmetic_mean")
    key_cols = series_month_key(COUNTY)
    readings_df = parse_readings(
        pollutants_df.withColumns(fingerprint_cols), COUNTY
    ).selectExpr(*key_cols, *measures, *fingerprint_cols)
    total_exprs = {"readings": "count(*)"}
    for measure in measures:
        total_exprs |= mean_totals(measure)

    def aggregate_by_month(df: DataFrame, agg_exprs: dict[str, str]) -> DataFrame:
        monthly_df = df.groupBy(*key_cols).agg(
            *(F.expr(f"{sql} AS {name}") for name, sql in agg_exprs.items())
        )
        return monthly_df.withColumns({name: mean_of_totals(name) for name in measures})

    def merge_totals(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        return aggregate_by_month(
            existing_df.unionByName(batch_df),
            {name: f"sum({name})" for name in total_exprs},
        )

    table = store.table(
        "monthly_means",
        aggregate_by_month(readings_df, total_exprs).schema,
        key_cols,
        partition_by=["year", "month"],
    )
    dedup_store = DeduplicationStore(table, list(fingerprint_cols))

    def upsert_monthly_totals(batch_df: DataFrame) -> None:
        table.upsert(
            aggregate_by_month(dedup_store.stage(batch_df), total_exprs), merge_totals
        )

    run_update_stream(
        drop_duplicates_within_batch(readings_df),
        store,
        table.name,
        upsert_monthly_totals,
        interval,
    )
    return table.read().select(*key_cols, "readings", *measures)


def drop_duplicates_within_batch(df: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow record batch, without a shuffle.

    This limits skew in the downstream shuffle by fingerprint, which could otherwise send millions of
    duplicates of one row to a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)


def maintain_state_features(
    pollutants_df: DataFrame,
    weather_df: DataFrame,
    store: KeyedStore,
    interval: str | None = None,
) -> DataFrame:
    """Update `state_features` from separate streams of pollutant and weather readings.

    A stream-stream join would keep every reading in state. Instead, the streams are unioned and aggregated into
    a running mean per feed and month, and each micro-batch joins the stored means for the months it changed.
    """
    key_cols = series_month_key(STATE)
    join_keys = month_key(STATE)
    pollutant_values_df = parse_readings(pollutants_df, STATE).selectExpr(
        *key_cols, "false AS is_weather", "max_value AS value"
    )
    weather_values_df = parse_readings(
        weather_df, STATE, parameters=WEATHER_FEEDS
    ).selectExpr(*key_cols, "true AS is_weather", "arithmetic_mean AS value")
    running_means_df = (
        pollutant_values_df.unionByName(weather_values_df)
        .groupBy(*key_cols, "is_weather")
        .agg(stable_mean("value").alias("value"))
    )
    means_table = store.table(
        "state_feed_means", running_means_df.schema, [*key_cols, "is_weather"]
    )
    schema = series_month_schema(
        STATE, **columns_of_type(DOUBLE, ["max_value", *WEATHER_COLUMNS.values()])
    )
    features_table = store.table("state_features", schema, key_cols)

    def rebuild_changed_months(changed_df: DataFrame) -> None:
        means_table.upsert(changed_df)
        means_df = means_table.read()
        pollutant_means_df = means_df.filter("NOT is_weather").selectExpr(
            *key_cols, "value AS max_value"
        )
        weather_means_df = means_df.filter("is_weather").selectExpr(
            *key_cols, "value AS arithmetic_mean"
        )
        features_table.upsert(
            join_weather(
                pollutant_means_df.join(changed_df, join_keys, "left_semi"),
                weather_means_df,
                join_keys,
            )
        )

    run_update_stream(
        running_means_df, store, features_table.name, rebuild_changed_months, interval
    )
    return features_table.read()


def maintain_alerts(
    pollutants_df: DataFrame,
    store: KeyedStore,
    interval: str | None = None,
    alert_level: int = ALERT_LEVEL,
) -> DataFrame:
    """Update `alerts` with one row per county, pollutant and day on which a reading's index reached `alert_level`.

    The streaming query is stateless. Peak value and first arrival time are merged with max and min, so upserts
    are idempotent and order-independent.
    """
    key_cols = [*series_key(COUNTY), "date_local", "year", "month"]
    readings_df = parse_readings(pollutants_df, COUNTY, parameters=POLLUTANTS).filter(
        reaches_level("max_value", alert_level)
    )
    alerts_df = readings_df.selectExpr(
        *key_cols, "max_value AS peak_value", "received_at AS first_received_at"
    )
    table = store.table(
        "alerts", alerts_df.schema, key_cols, partition_by=["year", "month"]
    )

    def merge_alerts(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        grouped = existing_df.unionByName(batch_df).groupBy(*key_cols)
        return grouped.agg(
            F.expr("max(peak_value) AS peak_value"),
            F.expr("min(first_received_at) AS first_received_at"),
        )

    run_update_stream(
        alerts_df,
        store,
        table.name,
        lambda batch_df: table.upsert(batch_df, merge_alerts),
        interval,
    )
    return table.read().drop("year", "month")
