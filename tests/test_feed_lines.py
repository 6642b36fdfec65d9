"""Tests for feed ingestion from a table of lines and from files, using Python's CSV reader as the reference."""

import csv
import re
from collections import defaultdict
from pathlib import Path

import pytest

from hazecast.catalog import POLLUTANT_MEASURES
from hazecast.jobs.deliveries import feed_file_ingest
from hazecast.operators.joins import BROADCAST_LIMIT_SETTING
from hazecast.reports.quality import feed_file_audit
from hazecast.sources.lines import read_lines
from hazecast.sources.schemas import CSV_HEADERS
from hazecast.storage.keyed import read_table
from tests import brute_force
from tests.compare import assert_same_rows
from tests.tables import read_rows, write_tables

# Synthetic feed files with deliberately malformed lines and file names.
HEADER = 'Local Site Name," State Code ",County Code,Date Local,Arithmetic Mean'
EDGE_CASE_FILES = {
    "odd/daily_RH_DP_2016.csv": [
        HEADER,
        '"Hill, ""north"", 2"," 06 ",1,1999-12-31,"1e1"',
        *[",6,001,2016-07-04,n/a"] * 2,
        *(
            HEADER,
            "",
            "   ",
            None,
            ",,,,",
            "a,6,1,2016-07-04",
            "a,6,1,2016-07-04,1,",
            'a,"""6""",1,2016-07-04,1',
        ),
        "a,6,1,2015-02-29,1",
    ],
    "daily_TEMP_2016.csv": ["State Code,County Code,Date Local", "1,2,2016-01-01"],
    "odd/daily_WIND_2016.csv": ["", HEADER, "a,6,1,2016-07-04,1"],
    "odd/daily_PRESS_2016.csv": [None, HEADER],
    "odd/daily_TEMP_2015.csv": ["state code,County Code,Date Local", "1,2,2016-01-01"],
    **{
        f"odd/{name}": [HEADER, "", "a,6,1,2016-07-04,1"]
        for name in (
            "Daily_TEMP_2016.csv",
            "old_daily_TEMP_2016.csv",
            "daily_2016.csv",
            "daily_a/b_2016.csv",
        )
    },
}


def classify_lines(path: str, lines: list[tuple[int, str | None]]):
    """Yield the line number, validation status and parsed values of each line."""

    def parse_fields(text: str | None) -> list[str]:
        return [field.strip(" ") for field in next(csv.reader([text or ""]))]

    name_match = re.fullmatch(r"daily_(.+)_\d{4}\.csv", path.split("/")[-1])
    header = min(lines)[1]
    for line_no, text in lines:
        record = dict(zip(parse_fields(header), parse_fields(text)))
        codes = [
            brute_force.code(record.get(column))
            for column in ("State Code", "County Code")
        ]
        day = brute_force.day(record.get("Date Local"))
        checks = {
            "bad_name": not name_match,
            "blank": not (text or "").strip(" "),
            "header": text == header,
            "missing_column": not {"State Code", "County Code", "Date Local"}
            <= set(parse_fields(header)),
            "field_count": len(parse_fields(text)) != len(parse_fields(header)),
            "bad_code": None in codes,
            "bad_date": day is None,
            "ok": True,
        }
        measures = [
            brute_force.number(record.get(CSV_HEADERS[measure]))
            for measure in POLLUTANT_MEASURES
        ]
        yield line_no, next(filter(checks.get, checks)), (
            name_match and name_match[1],
            *codes,
            day,
            *measures,
        )


@pytest.fixture(scope="module")
def files(network) -> dict[str, list[tuple[int, str | None]]]:
    file_lines = defaultdict(
        list,
        {
            path: list(enumerate(lines, start=5))
            for path, lines in EDGE_CASE_FILES.items()
        },
    )
    for row in read_rows(network, "feed_lines"):
        file_lines[row["file_path"]].append((row["line_no"], row["line_text"]))
    return file_lines


@pytest.fixture(scope="module")
def folder(files, tmp_path_factory) -> str:
    rows = [
        {"file_path": path, "line_no": num, "line_text": text}
        for path in files
        for num, text in files[path]
    ]
    return write_tables(tmp_path_factory.mktemp("lines"), feed_lines=rows[::-1])


@pytest.mark.parametrize("broadcast_limit", ["1000000", "0"])
def test_ingest_maps_fields_by_file_header(
    spark, configure, files, folder, broadcast_limit
):
    configure({BROADCAST_LIMIT_SETTING: broadcast_limit})
    classified = [
        (path, *line)
        for path, lines in files.items()
        for line in classify_lines(path, lines)
    ]
    expected = [
        (path, line_no, *values)
        for path, line_no, status, values in classified
        if status == "ok"
    ]
    assert_same_rows(feed_file_ingest(spark, folder), expected)


def test_audit_accounts_for_every_line(spark, files, folder):
    line_nos = defaultdict(list)
    for path, lines in files.items():
        for line_no, status, _ in classify_lines(path, lines):
            line_nos[path, status].append(line_no)
    assert len({status for _, status in line_nos}) == 8
    assert_same_rows(
        feed_file_audit(spark, folder),
        [(*key, len(nums), min(nums)) for key, nums in line_nos.items()],
    )


def write_feed_file(folder: Path, path: str, lines: list[str | None]) -> None:
    (folder / path).parent.mkdir(parents=True, exist_ok=True)
    (folder / path).write_text("".join(f"{line or ''}\n" for line in lines))


def test_line_numbers_continue_across_file_splits(spark, configure, tmp_path):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "10",
        }
    )
    line_counts = {"long.csv": 3000, "sub folder/short.csv": 3, "other.csv": 40}
    for path, line_count in line_counts.items():
        write_feed_file(
            tmp_path, path, [str(line_no) for line_no in range(1, line_count + 1)]
        )
    lines = read_lines(spark, [str(tmp_path)]).collect()
    assert len(lines) == sum(line_counts.values())
    assert all(line.line_no == int(line.line_text) for line in lines)


def test_ingest_stores_or_quarantines_each_line_once(spark, tmp_path):
    landing_dir = tmp_path / "drops"
    store_path = str(tmp_path / "store")
    write_feed_file(
        landing_dir,
        "first/daily_RH_DP_2016.csv",
        EDGE_CASE_FILES["odd/daily_RH_DP_2016.csv"],
    )
    assert feed_file_ingest(spark, str(landing_dir), store_path).count() == 3
    write_feed_file(
        landing_dir,
        "second/daily_TEMP_2016.csv",
        EDGE_CASE_FILES["daily_TEMP_2016.csv"],
    )
    df = feed_file_ingest(spark, str(landing_dir), store_path)

    assert_same_rows(
        df.select("parameter", "line_no"),
        [("RH_DP", 2), ("RH_DP", 3), ("RH_DP", 4), ("TEMP", 2)],
    )
    assert any("/parameter=RH_DP/year=1999/" in path for path in df.inputFiles())
    reasons = [
        (9, "bad_code"),
        (10, "field_count"),
        (11, "field_count"),
        (12, "bad_code"),
        (13, "bad_date"),
    ]
    assert_same_rows(
        read_table(spark, f"{store_path}/rejected_lines").select("line_no", "reason"),
        reasons,
    )
