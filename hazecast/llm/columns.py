"""Text column expressions and helpers for adding columns to DataFrames with arbitrary column names."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def column(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots or backticks."""
    return F.col(f"`{name.replace('`', '``')}`")


def sanitize_text(name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column(name).cast("string"), F.lit("")))


def extract_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once per row.

    A named column does not guarantee this: the optimizer may inline its expression into a lambda, which then
    re-evaluates it for every array element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand an expensive struct into columns, evaluating it once per row. Columns with the same names are replaced."""
    fields = F.inline(F.array(struct))
    field_names = {name.lower() for name in df.select(fields).columns}
    return df.select(
        *(column(name) for name in df.columns if name.lower() not in field_names),
        fields,
    )


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def nest_columns(df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Nest all existing columns in a `row` struct to avoid name collisions, and add `temp_columns`."""
    return df.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in temp_columns.items()),
    )


def unnest_columns(df: DataFrame) -> DataFrame:
    """Restore the original columns nested by `nest_columns`."""
    return df.select("row.*")
