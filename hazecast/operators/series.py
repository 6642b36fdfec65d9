"""Time series operators for monthly data.

Each expects one row per series and month. A series therefore has at most twelve rows per year, regardless of
the number of underlying readings, so its window partition always fits in one task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazecast.catalog import Keys, series_key, series_month_key
from hazecast.functions.dates import (
    month_start_date,
    longest_gap,
    month_number,
    split_month_number,
)
from hazecast.functions.numeric import snap_to_zero

TRAINING_WINDOW = 60


def select_training_window(
    monthly: DataFrame, keys: Keys, num_months: int = TRAINING_WINDOW
) -> DataFrame:
    """Select the earliest `num_months` rows per series with a 1-based `position`. Missing months are not counted."""
    window = Window.partitionBy(*series_key(keys)).orderBy("year", "month")
    return monthly.withColumn("position", F.row_number().over(window)).filter(
        f"position <= {num_months:d}"
    )


def compute_series_spans(monthly: DataFrame, keys: Keys) -> DataFrame:
    """Return each series' first and last month, number of observed `months`, and longest gap."""
    coverage = monthly.groupBy(*series_key(keys)).agg(
        F.sort_array(F.collect_list(month_number())).alias("covered")
    )
    return coverage.select(
        *series_key(keys),
        month_start_date("array_min(covered)").alias("first_month"),
        month_start_date("array_max(covered)").alias("last_month"),
        F.expr("bigint(size(covered)) AS months"),
        longest_gap("covered").alias("longest_gap"),
    )


def interpolate_gaps(monthly: DataFrame, keys: Keys, value_col: str) -> DataFrame:
    """Fill missing months within each series by linear interpolation."""
    window = Window.partitionBy(*series_key(keys)).orderBy("number")
    segments = monthly.withColumn("number", month_number()).withColumns(
        {
            "span": F.coalesce(
                F.lead("number").over(window) - F.col("number"), F.lit(1)
            ),
            "rise": F.coalesce(
                F.lead(value_col).over(window) - F.col(value_col), F.lit(0.0)
            ),
        }
    )
    exploded = segments.selectExpr("*", "explode(sequence(0, span - 1)) AS step")
    return exploded.withColumns(split_month_number("(number + step)")).selectExpr(
        *series_month_key(keys),
        f"{value_col} + rise * step / span AS {value_col}",
        "step > 0 AS is_filled",
    )


def with_trailing_year_stats(
    monthly: DataFrame, keys: Keys, value_col: str
) -> DataFrame:
    """Add the rolling count, mean and maximum over each month and the preceding eleven calendar months."""
    window = (
        Window.partitionBy(*series_key(keys)).orderBy("number").rangeBetween(-11, 0)
    )
    agg_exprs = {
        "span_months": F.count(value_col),
        "annual_level": F.avg(value_col),
        "annual_peak": F.max(value_col),
    }
    numbered = monthly.withColumn("number", month_number())
    return numbered.withColumns(
        {name: expr.over(window) for name, expr in agg_exprs.items()}
    ).drop("number")


def with_previous_year(
    monthly: DataFrame, keys: Keys, value_col: str, output_col: str
) -> DataFrame:
    """Add the value from the same calendar month exactly one year earlier, and the year-over-year `diff`."""
    prior_year_window = (
        Window.partitionBy(*series_key(keys), "month")
        .orderBy("year")
        .rangeBetween(-1, -1)
    )
    lagged = monthly.withColumn(output_col, F.first(value_col).over(prior_year_window))
    return lagged.withColumn("diff", snap_to_zero(f"{value_col} - {output_col}"))


def compute_seasonal_slopes(
    monthly: DataFrame, keys: Keys, value_col: str
) -> DataFrame:
    """Estimate each series' annual trend as the median pairwise slope within calendar months across years.

    This is the seasonal Theil-Sen estimator (Hirsch, Slack and Smith 1982), which is robust to seasonality
    and outliers. Slopes are held in one array per series and never exploded into rows. The array size
    depends on the years covered (2,772 for 22 years), not on data volume.
    """
    series_keys = series_key(keys)
    calendar_months = (
        monthly.repartition(*series_keys)
        .groupBy(*series_keys, "month")
        .agg(
            F.expr(
                f"sort_array(collect_list(struct(year, {value_col} AS level))) AS levels"
            )
        )
    )
    histories = calendar_months.groupBy(*series_keys).agg(
        F.expr("sum(size(levels)) AS months"),
        F.expr("sum(size(levels) * (size(levels) - 1L) DIV 2) AS pairs"),
        F.expr("collect_list(levels) AS seasons"),
    )
    slopes_sql = """
        flatten(transform(seasons, levels -> flatten(transform(levels, (later, i) ->
            transform(slice(levels, 1, i), earlier -> (later.level - earlier.level) / (later.year - earlier.year))
        ))))
    """
    sorted_slopes = histories.filter("pairs > 0").withColumn(
        "slopes", F.sort_array(F.expr(slopes_sql))
    )
    median = snap_to_zero(
        "(slopes[int((pairs - 1) DIV 2)] + slopes[int(pairs DIV 2)]) / 2"
    )
    return sorted_slopes.select(
        *series_keys, "months", "pairs", median.alias("slope_per_year")
    )
