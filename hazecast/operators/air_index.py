"""Air quality index (AQI) tables: monthly from wide forecasts, daily from readings or published values."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazecast.catalog import (
    FORECAST_COLUMNS,
    INDEX_COLUMNS,
    POLLUTANTS,
    Keys,
    month_key,
)
from hazecast.functions.index import (
    ALERT_LEVEL,
    BANDS,
    index_band,
    parameter_sub_index,
    sub_index,
)
from hazecast.functions.numeric import TOLERANCE


def with_overall_index(combined_df: DataFrame) -> DataFrame:
    """Add the six sub-indices and `global_aqi`, their maximum ignoring nulls, to a combined forecast."""
    sub_indices = {
        INDEX_COLUMNS[code]: sub_index(FORECAST_COLUMNS[code], code)
        for code in POLLUTANTS
    }
    return combined_df.withColumns(sub_indices).withColumn(
        "global_aqi", F.greatest(*sub_indices)
    )


def build_index_table(combined_df: DataFrame) -> DataFrame:
    """Apply `with_overall_index` and drop the source concentration columns."""
    return with_overall_index(combined_df).drop(*FORECAST_COLUMNS.values())


def rank_worst_regions(forecasts_df: DataFrame, keys: Keys, top_n: int) -> DataFrame:
    """Return the `top_n` regions with the highest forecast AQI per month, breaking ties by lowest region code.

    Spark also applies the rank limit before the shuffle, so a month's task sees only each partition's top rows.
    """
    aqi_df = forecasts_df.groupBy(*month_key(keys)).agg(
        F.max(parameter_sub_index("predicted")).alias("global_aqi")
    )
    rank_window = Window.partitionBy("year", "month").orderBy(
        F.round("global_aqi", 6).desc(), *keys
    )
    ranked_df = aqi_df.filter("global_aqi IS NOT NULL").withColumn(
        "place", F.row_number().over(rank_window)
    )
    return ranked_df.filter(f"place <= {top_n:d}").selectExpr(
        "year", "month", "place", *keys, "global_aqi"
    )


def compute_daily_index(readings_df: DataFrame, keys: Keys) -> DataFrame:
    """Compute each region's daily `aqi`, defining pollutant (the lowest code on a tie) and number of `sites`."""
    day_key = [*keys, "date_local"]
    max_sub_indices = (
        F.max(
            F.when(F.expr(f"parameter = '{code}'"), sub_index("max_value", code))
        ).alias(name)
        for code, name in INDEX_COLUMNS.items()
    )
    site_days_df = readings_df.groupBy(*day_key, "site_id").agg(*max_sub_indices)
    site_days_df = site_days_df.withColumn(
        "aqi", F.greatest(*INDEX_COLUMNS.values())
    ).filter("aqi IS NOT NULL")
    daily_df = site_days_df.groupBy(*day_key).agg(
        F.expr("count(*) AS sites"),
        *(
            F.expr(f"max({name}) AS {name}")
            for name in ("aqi", *INDEX_COLUMNS.values())
        ),
    )
    when_clauses = " ".join(
        f"WHEN aqi - {INDEX_COLUMNS[code]} <= {TOLERANCE} THEN '{code}'"
        for code in sorted(POLLUTANTS)
    )
    return daily_df.selectExpr(
        *day_key, "aqi", f"CASE {when_clauses} END AS defining_parameter", "sites"
    )


def deduplicate_published_index(published_df: DataFrame, keys: Keys) -> DataFrame:
    """Return the maximum published AQI per region and day, dropping days with no value."""
    return (
        published_df.groupBy(*keys, "date_local")
        .agg(F.expr("max(aqi) AS aqi"))
        .filter("aqi IS NOT NULL")
    )


def reconcile_index(
    readings_df: DataFrame, published_df: DataFrame, keys: Keys
) -> DataFrame:
    """Compare computed and published AQI per region and year: day counts, and mean differences on shared days."""
    day_key = [*keys, "date_local"]
    unioned_df = readings_df.unionByName(published_df, allowMissingColumns=True)
    daily_df = unioned_df.groupBy(*day_key).agg(
        F.max(parameter_sub_index("max_value")).alias("computed"),
        F.expr("max(aqi) AS published"),
    )
    return (
        daily_df.filter("computed IS NOT NULL OR published IS NOT NULL")
        .groupBy(*keys, F.year("date_local").alias("year"))
        .agg(
            F.expr("count(computed - published) AS both_days"),
            F.expr("count_if(published IS NULL) AS computed_only_days"),
            F.expr("count_if(computed IS NULL) AS published_only_days"),
            F.expr("avg(computed - published) AS mean_gap"),
            F.expr("avg(abs(computed - published)) AS mean_abs_gap"),
        )
    )


def count_band_days(daily_df: DataFrame, keys: Keys) -> DataFrame:
    """Return the days in each band and the median and maximum AQI per region and year (at most 366 rows each)."""
    return (
        daily_df.withColumn("band", index_band("aqi"))
        .groupBy(*keys, F.year("date_local").alias("year"))
        .agg(
            F.expr("count(*) AS reported_days"),
            *(F.expr(f"count_if(band = '{band}') AS {band}_days") for band in BANDS),
            F.expr("median(aqi) AS median_aqi"),
            F.expr("max(aqi) AS max_aqi"),
        )
    )


def find_episodes(
    published_df: DataFrame, keys: Keys, threshold: float = ALERT_LEVEL
) -> DataFrame:
    """Find each region's runs of consecutive days with an AQI of at least `threshold`."""
    alert_days_df = deduplicate_published_index(
        published_df.filter(F.col("aqi") >= threshold), keys
    )
    # Gaps and islands: the date minus the row number is constant within a run, so it identifies the run.
    run_id = F.unix_date("date_local") - F.row_number().over(
        Window.partitionBy(*keys).orderBy("date_local")
    )
    return (
        alert_days_df.withColumn("run", run_id)
        .groupBy(*keys, "run")
        .agg(
            F.expr("min(date_local) AS start_date"),
            F.expr("max(date_local) AS end_date"),
            F.expr("count(*) AS episode_days"),
            F.expr("max(aqi) AS peak_aqi"),
            F.expr("avg(aqi) AS mean_aqi"),
        )
        .drop("run")
    )
