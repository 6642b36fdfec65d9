"""Yearly levels adjusted for monitoring network changes, using least squares with site and year fixed effects."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazecast.catalog import Keys, series_key


def compute_network_adjusted_levels(readings_df: DataFrame, keys: Keys) -> DataFrame:
    """Compute `sites`, `raw_level` and `adjusted_level` per series and year, with the latest year as the baseline.

    The adjusted level is null for years not connected to the latest year through shared sites.

    A region may have any number of sites, so site effects are never estimated directly. Demeaning by site
    eliminates them and leaves one equation per year. Spark sums those equations across sites;
    only the resulting year-by-year system is solved within a task, using an exact, non-iterative solver.
    """
    series_cols = series_key(keys)
    output_cols = [*series_cols, "year", "sites", "raw_level"]

    def solve_normal_equations(terms: pa.Table) -> pa.Table:
        year = terms["year"].to_numpy()
        other_year = terms["other_year"].to_numpy()
        years = terms.filter(year == other_year).sort_by("year")
        row_index, col_index = (
            np.searchsorted(years["year"].to_numpy(), values)
            for values in (year, other_year)
        )
        matrix = np.diag(years["sites"].to_numpy().astype(float))
        matrix[row_index, col_index] -= terms["overlap"].to_numpy()

        is_connected = np.arange(len(years)) == len(years) - 1
        while not is_connected[col_index[is_connected[row_index]]].all():
            is_connected[col_index[is_connected[row_index]]] = True
        unknowns = np.flatnonzero(is_connected)[:-1]
        effects = np.zeros(len(years))
        effects[unknowns] = np.linalg.solve(
            matrix[np.ix_(unknowns, unknowns)], years["excess"].to_numpy()[unknowns]
        )
        adjusted_levels = pa.array(
            years["raw_level"][-1].as_py() + effects, mask=~is_connected
        )
        return years.select(output_cols).append_column(
            "adjusted_level", adjusted_levels
        )

    terms_df = _build_normal_equations(readings_df, series_cols)
    return terms_df.groupBy(*series_cols).applyInArrow(
        solve_normal_equations,
        terms_df.selectExpr(*output_cols, "raw_level AS adjusted_level").schema,
    )


def _build_normal_equations(
    readings_df: DataFrame, series_cols: list[str]
) -> DataFrame:
    """Return the normal equation terms for each series and (`year`, `other_year`) pair that shares a site.

    Per-site terms are aggregated map-side, so only this small matrix is shuffled.
    """
    site_window = Window.partitionBy(*series_cols, "site_id")
    site_years_df = (
        readings_df.groupBy(*series_cols, "site_id", "year")
        .agg(F.expr("avg(max_value) AS level"))
        .filter("level IS NOT NULL")
        .withColumns(
            {
                "site_mean": F.avg("level").over(site_window),
                "site_years": F.collect_list("year").over(site_window),
            }
        )
    )
    terms_df = site_years_df.selectExpr(
        *series_cols,
        "year",
        "level",
        "site_mean",
        "1 / size(site_years) AS share",
        "explode(site_years) AS other_year"
    )
    return terms_df.groupBy(*series_cols, "year", "other_year").agg(
        F.expr("count(*) AS sites"),
        F.expr("avg(level) AS raw_level"),
        F.expr("sum(level - site_mean) AS excess"),
        F.expr("sum(share) AS overlap"),
    )
