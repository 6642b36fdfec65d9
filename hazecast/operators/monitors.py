"""Monitoring network metrics derived from readings: data quality, completeness, outliers and coverage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.catalog import Keys, series_key
from hazecast.functions.dates import longest_gap
from hazecast.functions.parsing import (
    calendar_date,
    finite_number,
    region_code,
    row_fingerprint,
)
from hazecast.operators.joins import find_skewed_keys
from hazecast.operators.medians import with_median_and_mad
from hazecast.operators.readings import parse_readings
from hazecast.session import get_task_count_for_rows

LATE_AFTER_DAYS = 365

SAMPLE_FRACTION = 0.001
MAX_COPIES = 100_000

# The modified z-score of Iglewicz and Hoaglin (1993) and their outlier threshold.
MAD_TO_Z_SCORE = 0.6745
OUTLIER_SCORE = 3.5
MAX_SITE_ROWS = 500_000

QUANTILES = {"p50": 0.5, "p90": 0.9, "p98": 0.98}
QUANTILE_ACCURACY = 2000

# Sketches of 2**14 hashes are exact up to that cardinality, and accurate to about 0.8% beyond it.
SKETCH_SIZE_LOG2 = 14


def compute_quality_counts(
    raw_df: DataFrame,
    sample_share: float = SAMPLE_FRACTION,
    max_copies: int = MAX_COPIES,
) -> DataFrame:
    """Count total rows, failures of each data quality check and duplicate rows per feed of a raw daily table.

    Nearly all rows are distinct, so they are shuffled into partitions of bounded size before grouping. Sampling
    only determines the partitioning; the counts cover every row and are always exact.
    """
    failure_conditions = {
        "bad_state": "state_code IS NULL",
        "bad_county": "county_code IS NULL",
        "bad_date": "date_local IS NULL",
        "missing_mean": "arithmetic_mean IS NULL",
        "negative_mean": "arithmetic_mean < 0",
        "late_rows": f"datediff(date(received_at), date_local) > {LATE_AFTER_DAYS}",
    }
    fingerprint = row_fingerprint(raw_df.columns)
    typed_df = raw_df.withColumns(fingerprint).withColumns(
        {
            "state_code": region_code("state_code"),
            "county_code": region_code("county_code"),
            "date_local": calendar_date("date_local"),
            "arithmetic_mean": finite_number("arithmetic_mean"),
        }
    )
    # Each row is shuffled once, as its fingerprint and a bitmask of failed checks.
    bitmask_sql = " + ".join(
        f"if({condition}, {1 << bit}, 0)"
        for bit, condition in enumerate(failure_conditions.values())
    )
    estimated_rows, skewed_hashes = _estimate_size_and_skewed_hashes(
        raw_df, fingerprint["fingerprint_1"], sample_share, max_copies
    )
    # Salt heavily duplicated rows by input partition ID, then merge their partial counts afterwards.
    salt = F.when(
        F.col("fingerprint_1").isin(skewed_hashes), F.spark_partition_id()
    ).alias("part")
    salted_df = typed_df.select(
        "parameter", *fingerprint, F.expr(f"{bitmask_sql} AS faults"), salt
    )
    partitioned_df = salted_df.repartition(
        get_task_count_for_rows(raw_df.sparkSession, estimated_rows),
        "fingerprint_1",
        *(["part"] if skewed_hashes else []),
    )
    distinct_df = partitioned_df.groupBy(*salted_df.columns).agg(
        F.expr("count(*) AS copies")
    )
    skewed_fingerprint = (
        F.expr(f"if(part IS NULL, NULL, {name})") for name in fingerprint
    )
    counts_df = distinct_df.groupBy("parameter", *skewed_fingerprint).agg(
        F.expr("sum(copies) AS row_count"),
        *(
            F.expr(f"sum(copies * bit_get(faults, {bit})) AS {name}")
            for bit, name in enumerate(failure_conditions)
        ),
        F.expr("sum(copies) - if(count(part) = 0, count(*), 1) AS repeated_rows"),
    )
    totals = (
        F.sum(name).alias(name)
        for name in ("row_count", *failure_conditions, "repeated_rows")
    )
    return counts_df.groupBy("parameter").agg(*totals)


def _estimate_size_and_skewed_hashes(
    df: DataFrame, row_hash: Column, fraction: float, max_copies: int
) -> tuple[int, list[int]]:
    """Use a sample to estimate the row count and which hashes occur more than `max_copies` times."""
    sample_counts_df = (
        df.sample(fraction=fraction, seed=0)
        .groupBy(row_hash.alias("hash"))
        .agg(F.expr("count(*) AS copies"))
    )
    skewed_hash = F.when(F.col("copies") > max_copies * fraction, F.col("hash"))
    counts_by_hash = dict(sample_counts_df.groupBy(skewed_hash).sum("copies").collect())
    return round(sum(counts_by_hash.values()) / fraction), [
        value for value in counts_by_hash if value is not None
    ]


def summarize_instrument_years(readings_df: DataFrame) -> DataFrame:
    """Return the days sampled, longest sampling gap and latest site name per instrument and year.

    The aggregation state holds at most 366 day numbers per group, regardless of row count.
    """
    instrument_year_key = ["parameter", "site_id", "poc", "year"]
    yearly_df = readings_df.groupBy(*instrument_year_key).agg(
        F.expr("sort_array(collect_set(dayofyear(date_local))) AS days"),
        F.expr("avg(observation_percent) AS mean_percent"),
        F.expr(
            "max(struct(date_local, site_name)) FILTER (WHERE site_name IS NOT NULL) AS latest"
        ),
    )
    return yearly_df.select(
        *instrument_year_key,
        F.expr("bigint(size(days)) AS sampled_days"),
        longest_gap("days").alias("longest_gap"),
        "mean_percent",
        "latest.site_name",
    )


def find_outliers(
    raw_df: DataFrame,
    score_threshold: float = OUTLIER_SCORE,
    max_site_rows: int = MAX_SITE_ROWS,
) -> DataFrame:
    """Find daily maxima that are outliers for their site, pollutant and calendar month by modified z-score (`score`).

    Takes raw rows so that skewed sites, which are too large for one task, can be detected without parsing.
    """
    skewed_sites_df = find_skewed_keys(raw_df, ["parameter", "site_id"], max_site_rows)
    reading_cols = ["parameter", "site_id", "poc", "date_local", "max_value"]
    readings_df = parse_readings(raw_df).selectExpr(*reading_cols, "month")
    stats_df = with_median_and_mad(
        readings_df, ["parameter", "site_id", "month"], "max_value", skewed_sites_df
    )
    score_sql = f"try_divide({MAD_TO_Z_SCORE}D * (max_value - group_median), group_mad) AS score"
    return stats_df.selectExpr(
        *reading_cols, "group_median", "group_mad", score_sql
    ).filter(F.abs("score") > score_threshold)


def estimate_concentration_percentiles(readings_df: DataFrame, keys: Keys) -> DataFrame:
    """Count daily maxima and estimate their quantiles per series and year, using a mergeable sketch."""
    yearly_df = readings_df.groupBy(*series_key(keys), "year").agg(
        F.expr("count(max_value) AS readings"),
        F.percentile_approx(
            "max_value", list(QUANTILES.values()), QUANTILE_ACCURACY
        ).alias("quantiles"),
    )
    quantile_exprs = (f"quantiles[{i}] AS {name}" for i, name in enumerate(QUANTILES))
    return yearly_df.filter("readings > 0").selectExpr(
        *series_key(keys), "year", "readings", *quantile_exprs
    )


def estimate_network_coverage(readings_df: DataFrame) -> DataFrame:
    """Count readings and estimate distinct sites and site-days per feed and year; feed totals have a null year.

    The totals merge the yearly sketches, so the readings are scanned once. Theta sketches are used because
    their estimate depends only on the set of values, not on duplicates or merge order.
    """
    sketch_inputs = {"sites": "site_id", "site_days": "xxhash64(site_id, date_local)"}
    yearly_df = readings_df.groupBy("parameter", "year").agg(
        F.expr("count(*) AS readings"),
        *(
            F.expr(f"theta_sketch_agg({expr}, {SKETCH_SIZE_LOG2}) AS {name}")
            for name, expr in sketch_inputs.items()
        ),
    )
    return yearly_df.groupingSets(
        [["parameter", "year"], ["parameter"]], "parameter", "year"
    ).agg(
        F.expr("sum(readings) AS readings"),
        *(
            F.expr(
                f"theta_sketch_estimate(theta_union_agg({name}, {SKETCH_SIZE_LOG2})) AS {name}"
            )
            for name in sketch_inputs
        ),
    )
