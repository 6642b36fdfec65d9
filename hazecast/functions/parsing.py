"""Strict parsing of string columns into typed values.

Spark's casts accept values that are invalid in a clean feed (`+6`, `2017-1-1`, `1d`, `NaN`) and are slow to
fail, so each cast is guarded by a regex for the expected format. Invalid values become null.

These expressions run on every reading, so a cheaper fast-path check precedes each regex. Typical values
pass that check and can be validated by the cast alone; only the rest fall back to the regex.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_CODE = r"[0-9]{1,9}"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_NUMBER_CHARACTERS = r"[-+.0-9eE]++"
_DAYS_OF_MONTH = ", ".join(f"'{day:02d}'" for day in range(1, 32))

# Matches one CSV field and its trailing comma. Group 1 is the optional opening quote; group 2 is the value.
# The regex never backtracks and stops at malformed quoting, so it runs in linear time on any line.
_CSV_FIELD = r'\G *+("?+)((?<=")(?:[^"]++|"")*+|[^,]*+)\1 *+,'


def _guarded_cast(column: str, fast_path: str, pattern: str, data_type: str) -> str:
    return rf"CASE WHEN {fast_path} OR {column} RLIKE r'^ *+{pattern} *+\z' THEN try_cast({column} AS {data_type}) END"


def _has_digits_at_both_ends(column: str) -> str:
    return f"{column} >= '0' AND {column} < ':' AND contains('0123456789', substr({column}, -1))"


def region_code(column: str) -> Column:
    """Parse a code of one to nine digits as an integer, so that `06` and `6` identify the same region."""
    fast_path = f"{_has_digits_at_both_ends(column)} AND octet_length({column}) <= 9"
    return F.expr(_guarded_cast(column, fast_path, _CODE, "INT"))


def calendar_date(column: str) -> Column:
    """Parse a valid calendar date in `yyyy-MM-dd` format."""
    fast_path = f"{column} >= '1' AND substr({column}, 5, 1) = '-' AND substr({column}, 9) IN ({_DAYS_OF_MONTH})"
    return F.expr(_guarded_cast(column, fast_path, _DATE, "DATE"))


def finite_number(column: str) -> Column:
    """Parse a decimal string, with optional sign and exponent, as a finite double."""
    is_hexadecimal = f"startswith({column}, '0x') OR startswith({column}, '0X')"
    fast_path = f"{_has_digits_at_both_ends(column)} AND NOT ({is_hexadecimal})"
    cast_expr = _guarded_cast(column, fast_path, _NUMBER_CHARACTERS, "DOUBLE")
    # Modulo infinity preserves finite values and turns an overflow into NaN, without repeating the cast.
    return F.expr(f"nanvl({cast_expr} % double('inf'), NULL)")


def csv_fields(line_col: str) -> Column:
    """Split a single-line CSV record into unquoted, untrimmed fields. Escaped quotes remain doubled."""
    quoted_fields_expr = (
        f"regexp_extract_all(concat({line_col}, ','), r'{_CSV_FIELD}', 2)"
    )
    return F.expr(
        f"""if(contains({line_col}, '"'), {quoted_fields_expr}, split({line_col}, ','))"""
    )


def row_fingerprint(columns: Sequence[str]) -> dict[str, Column]:
    """Return two named 64-bit hash columns that together form a row's deduplication key.

    Only 16 bytes per row are shuffled or stored as state, instead of long free-text fields. Among a trillion
    distinct rows, the probability of any collision is about 1e-15. Spark's hash skips nulls, so a null
    indicator for each column is hashed too.
    """
    hash_inputs = ", ".join(f"{name}, {name} IS NULL" for name in columns)
    return {
        f"fingerprint_{salt}": F.expr(f"xxhash64({salt}, {hash_inputs})")
        for salt in (1, 2)
    }
