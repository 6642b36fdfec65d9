"""Quarantine tables that store rejected rows for inspection."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.functions.parsing import row_fingerprint
from hazecast.storage.keyed import KeyedStore


def quarantine(
    store: KeyedStore,
    table_name: str,
    df: DataFrame,
    reason: Column | str,
    arrival: str,
) -> DataFrame:
    """Upsert rows without a valid key into a quarantine table and return its contents.

    Rows are keyed by fingerprint and stored once with their duplicate count in `copies`, so reloads are idempotent.
    The table is partitioned by the year of the `arrival` timestamp column to avoid rewriting earlier years.
    """
    fingerprint_cols = row_fingerprint(df.columns)
    deduplicated_df = df.groupBy(*df.columns).agg(F.expr("count(*) AS copies"))
    arrival_year = F.coalesce(F.year(arrival), F.lit(0))
    rejected_df = deduplicated_df.withColumns(
        {"reason": F.lit(reason), **fingerprint_cols, "arrival_year": arrival_year}
    )
    table = store.table(
        table_name,
        rejected_df.schema,
        ["arrival_year", *fingerprint_cols],
        partition_by=["arrival_year"],
    )
    table.upsert(rejected_df)
    return table.read()
