"""Date arithmetic for monthly time series."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def year_month(date_col: str) -> dict[str, Column]:
    """Extract `year` and `month` columns from a date, for use with `withColumns`."""
    return {"year": F.expr(f"year({date_col})"), "month": F.expr(f"month({date_col})")}


def month_number() -> Column:
    """Convert `year` and `month` to a sequential month number, where consecutive months differ by one."""
    return F.expr("year * 12 + month - 1")


def split_month_number(month_number_col: str) -> dict[str, Column]:
    """Split a month number into `year` and `month` columns, for use with `withColumns`."""
    return {
        "year": F.expr(f"int({month_number_col} DIV 12)"),
        "month": F.expr(f"{month_number_col} % 12 + 1"),
    }


def month_start_date(month_number_col: str) -> Column:
    """Return the first day of the month for a month number."""
    return F.expr(
        f"make_date({month_number_col} DIV 12, {month_number_col} % 12 + 1, 1)"
    )


def longest_gap(sorted_array: str) -> Column:
    """Return the largest count of missing integers between adjacent elements of a sorted, non-empty array."""
    return F.expr(
        f"array_max(transform({sorted_array}, (item, i) -> if(i = 0, 0, item - {sorted_array}[i - 1] - 1)))"
    )
