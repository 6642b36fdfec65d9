"""Test data builders. All rows, including the malformed values, are synthetic."""

import csv
import math
import random
from collections import defaultdict
from datetime import datetime
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from hazecast.catalog import (
    COUNTY,
    POLLUTANT_MEASURES,
    STATE,
    WEATHER_FEEDS,
    WEATHER_QUANTITIES,
)
from hazecast.sources import schemas

SCHEMAS = {
    "daily_pollutant": schemas.DAILY_POLLUTANT,
    "daily_weather": schemas.DAILY_WEATHER,
    "daily_aqi": schemas.DAILY_AQI,
    "feed_lines": schemas.FEED_LINES,
    "state_grid": schemas.grid(STATE),
    "county_grid": schemas.grid(COUNTY),
    "state_outlooks": schemas.outlook_log(STATE),
    "county_outlooks": schemas.outlook_log(COUNTY),
}

EDGE_CASE_CODES = [
    None,
    "",
    " ",
    "CC",
    "N/A",
    "+6",
    "-6",
    "6.0",
    "6 6",
    "\t6",
    "6\n",
    "٦",
    "0000000006",
    "000000006",
    " 06 ",
]
EDGE_CASE_DATES = [
    *(
        None,
        "",
        "2016-13-01",
        "2015-02-29",
        "07/04/2016",
        "2016-7-4",
        "2016-07",
        "2016-07-04T00",
        "2016-07-4 ",
    ),
    *(
        "2016-07-04\n",
        "\t2016-07-04",
        "+2016-07-04",
        "0000-07-04",
        "12016-07-04",
        " 2016-07-04 ",
        "2016-02-29",
    ),
]
EDGE_CASE_NUMBERS = [
    *(
        None,
        "",
        " ",
        "NaN",
        "n/a",
        "Infinity",
        "-inf",
        "1e999",
        "-1e999",
        "1d",
        "2f",
        "0x1p3",
        "1_0",
        "1,5",
        "1 2",
    ),
    *(
        ".",
        "-",
        "e5",
        "1e",
        "1.2.3",
        "--1",
        "\t1",
        "1\n",
        "٣",
        " 12.5 ",
        "+.5",
        "5.",
        "-3.7",
        "1E-2",
        "-0",
        "007",
    ),
]

EARLY = datetime(2017, 6, 1)
LATE = datetime(2019, 6, 1)


def make_pollutant_row(
    parameter="44201", date="2016-07-04", value="1", state="06", county="001", **fields
) -> dict:
    """Build a daily pollutant row with every measure set to `value`."""
    location = {
        "state_code": state,
        "county_code": county,
        "site_id": 1,
        "poc": 1,
        "site_name": "Hill",
    }
    measures = dict.fromkeys(POLLUTANT_MEASURES, value)
    return {
        "parameter": parameter,
        "date_local": date,
        "received_at": EARLY,
        **location,
        **measures,
        **fields,
    }


def weather(
    parameter="TEMP", date="2016-07-04", value="1", state="06", county="001", **fields
) -> dict:
    """Build a daily weather row."""
    location = {"state_code": state, "county_code": county, "site_id": 1}
    reading = {"quantity": WEATHER_QUANTITIES.get(parameter), "arithmetic_mean": value}
    return {
        "parameter": parameter,
        "date_local": date,
        "received_at": EARLY,
        **location,
        **reading,
        **fields,
    }


def make_forecast_log_row(
    write_id,
    parameter="44201",
    predicted=1.0,
    state=6,
    county=1,
    year=2018,
    month=7,
    **fields,
) -> dict:
    """Build a forecast log row."""
    key = {
        "parameter": parameter,
        "state_code": state,
        "county_code": county,
        "year": year,
        "month": month,
    }
    metadata = {"model_name": "gbt", "issued_at": datetime(2017, 12, 5)}
    return {"write_id": write_id, "predicted": predicted, **key, **metadata, **fields}


def make_grid_row(state=6, county=1, year=2018, month=7) -> dict:
    """Build a forecast grid row."""
    return {"state_code": state, "county_code": county, "year": year, "month": month}


def write_table(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows to a single Parquet file using the schema of the given input table."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table])), path)


def write_tables(folder: Path, **rows: list[dict]) -> str:
    """Write all input tables to `folder`; unspecified tables are written empty."""
    for table in SCHEMAS:
        write_table(folder / f"{table}.parquet", table, rows.get(table, []))
    return str(folder)


def write_daily(path: Path, *readings: tuple[str, object], state: int = 6) -> Path:
    """Write a daily CSV file with one row per (date, value) pair."""
    path.parent.mkdir(parents=True, exist_ok=True)
    header = [
        "State Code",
        "County Code",
        "Date Local",
        "1st Max Value",
        "Arithmetic Mean",
    ]
    _write_csv(
        path, [header, *([state, 1, date, value, value] for date, value in readings)]
    )
    return path


def read_rows(folder: Path | str, table: str) -> list[dict]:
    """Read all rows of an input table."""
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def write_edge_case_tables(source: Path, folder: Path) -> str:
    """Copy the tables in `source`, adding edge-case values, degenerate series, and duplicate rows and keys."""
    tables = {table: read_rows(source, table) for table in SCHEMAS}
    edge_cases = [
        *({"state": code} for code in EDGE_CASE_CODES),
        *({"county": code} for code in EDGE_CASE_CODES),
        *({"date": date} for date in EDGE_CASE_DATES),
        *({"value": number} for number in EDGE_CASE_NUMBERS),
        *_make_degenerate_series(),
    ]
    tables["daily_pollutant"] += [
        make_pollutant_row(code, **overrides)
        for code, overrides in product(("44201", "88101"), edge_cases)
    ]
    tables["daily_pollutant"] += [
        make_pollutant_row(
            date="2016-07-09", site_name=name, received_at=received_at, value=value
        )
        for name, received_at, value in product(
            (None, "hill", "Ｈill", "😀"), (EARLY, LATE, LATE), ("0.201", None)
        )
    ]
    tables["daily_weather"] += [
        weather(feed, **overrides)
        for feed, overrides in product(WEATHER_FEEDS, edge_cases)
    ]
    tables["daily_pollutant"] += [
        make_pollutant_row(code, value="9") for code in ("99999", "")
    ]
    tables["daily_weather"] += [weather(feed, value="9") for feed in ("temp", "SOLAR")]
    tables["daily_weather"] += [
        weather("WIND", quantity=name) for name in (None, " WIND speed ", "Temperature")
    ]
    tables["daily_aqi"] += [
        {**row, "aqi": row["arithmetic_mean"]}
        for row in (weather(**overrides) for overrides in edge_cases)
    ]
    year_boundary_aqi = {
        "2015-12-30": "101",
        "2015-12-31": "301",
        "2016-01-01": "150",
        "2016-01-02": "100",
        "2016-01-03": "101",
    }
    tables["daily_aqi"] += [
        {**weather(date=date, state="70"), "aqi": aqi}
        for date, aqi in year_boundary_aqi.items()
    ]
    for level in ("state", "county"):
        tables[f"{level}_grid"] += [
            make_grid_row(state, month=month)
            for state in range(70, 76)
            for month in (1, 7, 7)
        ]
        tables[f"{level}_grid"] += [
            make_grid_row(state=None),
            make_grid_row(year=None),
            make_grid_row(month=None),
        ]
        tables[f"{level}_outlooks"] += _make_edge_case_forecasts()
    return write_tables(folder, **tables)


def _make_degenerate_series() -> list[dict]:
    single_month = [{"state": "70", "date": "2016-07-01", "value": "3.5"}]
    constant = [
        {"state": "71", "date": f"{year}-0{month}-01", "value": "0.1"}
        for year in (2015, 2017)
        for month in (1, 7)
    ]
    collinear = [
        {
            "state": "72",
            "date": f"{2013 + step}-0{1 + 2 * step}-01",
            "value": str(step**2),
        }
        for step in range(4)
    ]
    single_year = [
        {"state": "73", "date": f"2014-0{month}-01", "value": str(-month * 1.3)}
        for month in (2, 3, 9)
    ]
    missing_values = [
        {"state": "74", "date": f"2016-0{month}-01", "value": "n/a"} for month in (1, 7)
    ]
    outlier_dates = [
        {"state": "75", "date": date, "value": "40"}
        for date in ("0999-11-30", "1000-02-01")
    ]
    rows = [
        *single_month,
        *constant,
        *collinear,
        *single_year,
        *missing_values,
        *outlier_dates,
    ]
    return [{**row, "site_id": int(row["state"])} for row in rows]


def _make_edge_case_forecasts() -> list[dict]:
    writes = []
    for parameter in ("44201", "88502", "TEMP", "WIND", "temp", ""):
        for month, latest_value in enumerate(
            (None, math.nan, math.inf, -math.inf, -4.0, 0.201, 0.0), start=1
        ):
            writes += [
                (parameter, 0.05, 70, 1, 2018, month),
                (parameter, latest_value, 70, 1, 2018, month),
            ]
        writes += [
            (parameter, 1.0, 99, 1, 2019, 13),
            (parameter, 1.0, None, 1, 2018, 1),
            (parameter, 1.0, 6, None),
        ]
    indexed_models = enumerate(("tree", "forest", "GBT"))
    tied_rows = [
        make_forecast_log_row(-i, predicted=3.0, state=70, year=2016, model_name=name)
        for i, name in indexed_models
    ]
    return [
        *tied_rows,
        *(
            make_forecast_log_row(write_id, *write)
            for write_id, write in enumerate(writes, start=1)
        ),
    ]


def write_csv_folder(source: Path, folder: Path) -> str:
    """Export the daily tables and grids in `source` as CSV files with varying column order and quoting."""
    rng = random.Random(0)
    for table, headers in (
        ("daily_pollutant", schemas.CSV_HEADERS),
        ("daily_weather", schemas.CSV_HEADERS),
        ("daily_aqi", schemas.AQI_CSV_HEADERS),
    ):
        columns = [name for name in SCHEMAS[table].names if name in headers]
        layouts = [
            (columns, csv.QUOTE_MINIMAL),
            (rng.sample(columns, len(columns)), csv.QUOTE_ALL),
        ]
        rows_by_file = defaultdict(list)
        for row in read_rows(source, table):
            year = (row["date_local"] or "").strip()[:4]
            feed = row.get("parameter", "aqi_by_county")
            rows_by_file[f"daily_{feed}_{year if year.isdigit() else 2016}.csv"].append(
                row
            )
        (folder / f"{table} files").mkdir()
        for name, rows in rows_by_file.items():
            column_order, quoting = rng.choice(layouts)
            lines = [
                [headers[column] for column in column_order],
                *([_replace_newlines(row[c]) for c in column_order] for row in rows),
            ]
            _write_csv(folder / f"{table} files" / name, lines, quoting)
    for table in ("state_grid", "county_grid"):
        rows = [list(row.values()) for row in read_rows(source, table)]
        _write_csv(folder / f"{table}.csv", [SCHEMAS[table].names, *rows])
    return str(folder)


def _replace_newlines(field: object) -> object:
    return field.replace("\n", "?") if isinstance(field, str) else field


def _write_csv(path: Path, lines: list[list], quoting: int = csv.QUOTE_MINIMAL) -> None:
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, quoting=quoting).writerows(lines)
