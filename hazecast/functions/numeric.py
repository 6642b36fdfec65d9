"""Means and differences that are deterministic regardless of Spark partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TOLERANCE = 1e-9

# Adding and then subtracting this constant rounds a double to the nearest multiple of 2**-16.
_GRID_SHIFT = f"{1.5 * 2**36:.1f}D"
_MEAN = "try_divide({} + {}, {})"


def stable_mean(column: str) -> Column:
    """Aggregate the non-null values into a mean that is independent of row order and partitioning.

    The low-order bits of a floating-point sum depend on summation order, which can change a tree model's
    splits. To avoid this, each value is split into a coarse part, whose sum is exact up to about 1e11,
    and a remainder too small for its rounding errors to affect the total
    (pre-rounded summation, Demmel and Nguyen 2013). Larger totals are as accurate as `avg`.
    """
    return F.expr(_MEAN.format(*mean_totals(column).values()))


def mean_totals(column: str) -> dict[str, str]:
    """Return the SQL partial aggregates for `stable_mean`, keyed by name. They are additive across batches."""
    coarse = f"(({column} + {_GRID_SHIFT}) - {_GRID_SHIFT})"
    return {
        f"{column}_coarse_sum": f"sum({coarse})",
        f"{column}_fine_sum": f"sum({column} - {coarse})",
        f"{column}_count": f"count({column})",
    }


def mean_of_totals(column: str) -> Column:
    """Compute `stable_mean` from precomputed `mean_totals` columns."""
    return F.expr(_MEAN.format(*mean_totals(column)))


def all_finite(*columns: str) -> Column:
    """Check that none of the double columns is null, NaN or infinite."""
    return F.expr(" AND ".join(f"abs({column}) < double('inf')" for column in columns))


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(all_finite(column), F.col(column))


def snap_to_zero(expression: str) -> Column:
    """Evaluate a SQL expression, rounding floating-point noise within `TOLERANCE` of zero to exactly zero."""
    return F.expr(
        f"CASE WHEN abs({expression}) <= {TOLERANCE} THEN 0D ELSE {expression} END"
    )


def forecast_delta(predicted_col: str, observed_col: str) -> Column:
    """Return predicted minus observed, or null if either is null."""
    return snap_to_zero(f"{predicted_col} - {observed_col}")


def truncate_to_integer(column: str) -> Column:
    """Truncate toward zero, first rounding to six decimal places so that 55.9999999999 becomes 56."""
    return F.expr(f"round({column}, 6) - round({column}, 6) % 1")
