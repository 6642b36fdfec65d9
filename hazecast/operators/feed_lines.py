"""Parse raw CSV lines using each file's header, and assign every line a validation status (`verdict`)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.catalog import COUNTY, POLLUTANT_MEASURES
from hazecast.functions.parsing import (
    calendar_date,
    csv_fields,
    finite_number,
    region_code,
)
from hazecast.operators.joins import lookup_join
from hazecast.sources.schemas import DAILY_FILE_PATTERN, CSV_HEADERS

LINE_KEY = ("file_path", "line_no")
REQUIRED_COLUMNS = (*COUNTY, "date_local")
READING_COLUMNS = (*REQUIRED_COLUMNS, *POLLUTANT_MEASURES)

# Order matters: the first matching rule determines a line's verdict.
_VERDICT_SQL = """
    CASE
        WHEN parameter IS NULL THEN 'bad_name'
        WHEN line_text IS NULL OR trim(line_text) = '' THEN 'blank'
        WHEN line_text = header_text THEN 'header'
        WHEN lacks_column THEN 'missing_column'
        WHEN field_count <> header_width THEN 'field_count'
        WHEN state_code IS NULL OR county_code IS NULL THEN 'bad_code'
        WHEN date_local IS NULL THEN 'bad_date'
        ELSE 'ok'
    END
"""


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line into its feed, typed fields and a `verdict`: `ok` or the reason it is not loaded."""
    fields_df = lookup_join(
        lines_df, _infer_file_layouts(lines_df), ["file_path"]
    ).withColumn("fields", csv_fields("line_text"))
    fields_df = fields_df.withColumns(
        {name: F.expr(f"trim(get(fields, {name}_at))") for name in READING_COLUMNS}
    )
    validation_fields = F.struct(
        F.expr("size(fields) AS field_count"),
        *(region_code(key).alias(key) for key in COUNTY),
        calendar_date("date_local").alias("date_local"),
    )
    # The generator blocks predicate pushdown, so filters on the verdict do not re-parse the line.
    typed_df = fields_df.select(
        *LINE_KEY,
        "line_text",
        "parameter",
        "header_text",
        "header_width",
        "lacks_column",
        F.inline(F.array(validation_fields)),
        *(finite_number(name).alias(name) for name in POLLUTANT_MEASURES),
    )
    return typed_df.selectExpr(
        *LINE_KEY,
        "line_text",
        "parameter",
        *READING_COLUMNS,
        f"{_VERDICT_SQL} AS verdict",
    )


def get_valid_readings(parsed_df: DataFrame) -> DataFrame:
    """Return the typed readings from lines that passed validation."""
    return parsed_df.filter("verdict = 'ok'").selectExpr(
        *LINE_KEY, "parameter", *READING_COLUMNS
    )


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the data lines that failed validation, with the rejection `reason`."""
    rejected_df = parsed_df.filter("verdict NOT IN ('ok', 'header', 'blank')")
    return rejected_df.selectExpr(*LINE_KEY, "verdict AS reason", "line_text")


def count_verdicts(parsed_df: DataFrame) -> DataFrame:
    """Return the line count and first line number per file and verdict."""
    return parsed_df.groupBy("file_path", "verdict").agg(
        F.expr("count(*) AS line_count"), F.expr("min(line_no) AS first_line_no")
    )


def _infer_file_layouts(lines_df: DataFrame) -> DataFrame:
    """Return one row per file with its feed, header and the field index of each expected column."""

    def get_field_index(name: str) -> Column:
        return F.expr(
            f"int(nullif(array_position(headings, '{CSV_HEADERS[name]}'), 0)) - 1"
        )

    # Aggregating strings would sort all lines, so find each file's first line number beforehand.
    min_line_nos_df = lines_df.groupBy("file_path").agg(
        F.min("line_no").alias("line_no")
    )
    first_lines_df = lookup_join(lines_df, min_line_nos_df, LINE_KEY)
    headers_df = first_lines_df.groupBy("file_path").agg(
        F.min("line_text").alias("header_text")
    )
    headers_df = headers_df.withColumn(
        "headings", F.transform(csv_fields("header_text"), lambda name: F.trim(name))
    )
    layouts_df = headers_df.withColumns(
        {f"{name}_at": get_field_index(name) for name in READING_COLUMNS}
    )
    return layouts_df.selectExpr(
        "* EXCEPT (headings)",
        rf"nullif(regexp_extract(file_path, r'(?:^|/){DAILY_FILE_PATTERN}\z', 1), '') AS parameter",
        "size(headings) AS header_width",
        f"{' OR '.join(f'{name}_at IS NULL' for name in REQUIRED_COLUMNS)} AS lacks_column",
    )
