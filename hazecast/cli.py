"""Command-line interface with one subcommand per job or report. Options are derived from function signatures."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from hazecast.jobs import (
    chain,
    deliveries,
    features,
    forecast_tables,
    index,
    pollutants,
    scenarios,
    streams,
    trends,
    weather,
)
from hazecast.models.regressors import MODELS
from hazecast.plans.stages import STAGES
from hazecast.reports import air_quality, change, levels, modelling, quality, sql_access
from hazecast.session import build_session
from hazecast.sources.stage_csv import write_csv

_JOB_MODULES = (
    chain,
    features,
    weather,
    pollutants,
    scenarios,
    index,
    trends,
    deliveries,
    forecast_tables,
    streams,
)
_REPORT_MODULES = (quality, levels, air_quality, change, modelling, sql_access)
_PREVIEW_ROWS = 20


class _KeyValueAction(argparse.Action):
    """Parse `KEY=VALUE` arguments into a dictionary, using `const` to convert each value."""

    def __call__(self, parser, namespace, values, option_string=None):
        if not all("=" in token for token in values):
            parser.error(f"{option_string} takes KEY=VALUE")
        pairs = (token.split("=", 1) for token in values)
        setattr(namespace, self.dest, {key: self.const(value) for key, value in pairs})


def _parse_json_or_string(value: str) -> object:
    try:
        return json.loads(value)
    except json.JSONDecodeError:
        return value


def _state(value: str) -> int | None:
    return None if value == "all" else int(value)


_YEAR_RANGE_OPTION = {"type": int, "nargs": 2, "metavar": ("FIRST", "LAST")}
_BOOLEAN_OPTION = {"action": argparse.BooleanOptionalAction}
_KEY_VALUE_OPTION = {"action": _KeyValueAction, "nargs": "+", "metavar": "KEY=VALUE"}
_PATH_OPTION = {"metavar": "PATH"}

OPTIONS = {
    "arguments": {
        **_KEY_VALUE_OPTION,
        "const": _parse_json_or_string,
        "help": "values for the query's :name markers",
    },
    "baseline_year": {"type": int, "help": "the observed year to compare with"},
    "chain": {**_PATH_OPTION, "help": "output of a finished state chain"},
    "clusters": {"type": int, "help": "number of clusters"},
    "combined": {**_PATH_OPTION, "help": "output of a combine job"},
    "coverage": {
        "type": float,
        "help": "share of outcomes that an interval should hold",
    },
    "cutoffs": {
        "nargs": "*",
        "metavar": "TIME",
        "help": "times of receipt that divide the rows into deliveries",
    },
    "depths": {"type": int, "nargs": "+", "help": "tree depths to try"},
    "features": {**_PATH_OPTION, "help": "output of a features job"},
    "feeds": {"nargs": "+", "help": "weather feeds to use"},
    "files_per_batch": {"type": int, "help": "most files in one micro-batch"},
    "first_year": {"type": int, "help": "first year to report"},
    "folds": {"type": int, "help": "number of cross-validation folds"},
    "forecast_year": {"type": int, "help": "the year to forecast"},
    "grid": {
        **_PATH_OPTION,
        "help": "CSV file of the region-months to forecast, instead of the folder's own",
    },
    "grid_header": {
        **_BOOLEAN_OPTION,
        "help": "whether the grid's CSV file starts with a header",
    },
    "header": {**_BOOLEAN_OPTION, "help": "whether to write a header"},
    "history_years": {"type": int, "help": "years to learn from in each replay"},
    "index": {**_PATH_OPTION, "help": "output of an index job"},
    "interval": {
        "help": "keep running, and look for new files this often, as in '10 minutes'"
    },
    "level": {"type": int, "help": "the index value from which a day counts"},
    "model": {"choices": list(MODELS), "help": "kind of regression"},
    "models": {**_PATH_OPTION, "help": "output of a model training job"},
    "months": {
        "type": int,
        "help": "keep only this many of each series' earliest months",
    },
    "places": {"type": int, "help": "length of each ranking"},
    "pollutant_forecasts": {
        **_PATH_OPTION,
        "help": "output of a pollutant forecast job",
    },
    "pollutants": {"nargs": "+", "metavar": "CODE", "help": "pollutants to use"},
    "query": {"help": "the SQL text"},
    "reissued": {
        **_BOOLEAN_OPTION,
        "help": "let files replace their namesakes from other folders",
    },
    "restart": {
        **_BOOLEAN_OPTION,
        "help": "start a new run even if the last one is unfinished",
    },
    "score_limit": {
        "type": float,
        "help": "the modified z-score beyond which a reading is flagged",
    },
    "seed": {"type": int, "help": "seed of the random split"},
    "shard_size": {"type": int, "help": "regions per shard"},
    "single_file": {**_BOOLEAN_OPTION, "help": "write each table as one file"},
    "stage": {"choices": STAGES, "help": "run only this stage"},
    "state": {"type": _state, "help": "a state code, or 'all'"},
    "state_forecasts": {
        **_PATH_OPTION,
        "help": "output of the state pollutant forecast job",
    },
    "steps": {"type": float, "nargs": "+", "help": "boosting steps to try"},
    "store_format": {
        "help": "a file format, or the Spark connector of a keyed database"
    },
    "store_options": {
        **_KEY_VALUE_OPTION,
        "const": str,
        "help": "options of that format",
    },
    "test_share": {"type": float, "help": "share of months to hold out"},
    "tree_counts": {"type": int, "nargs": "+", "help": "numbers of trees to try"},
    "warmings": {
        "type": int,
        "nargs": "+",
        "help": "degrees Fahrenheit to add to the forecast temperature",
    },
    "weather_forecasts": {
        **_PATH_OPTION,
        "help": "forecast tables of a weather forecast job",
    },
    "weather_years": {
        **_YEAR_RANGE_OPTION,
        "help": "years that the weather models learn from",
    },
    "whole_labels": {
        **_BOOLEAN_OPTION,
        "help": "cut the monthly means to whole numbers before fitting",
    },
    "years": {**_YEAR_RANGE_OPTION, "help": "years of readings to use"},
}


def discover_commands() -> dict[str, Callable[..., DataFrame]]:
    """Return the public job and report functions whose first two parameters are `spark` and `folder`."""
    return {
        name: function
        for module in (*_JOB_MODULES, *_REPORT_MODULES)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="hazecast", description="Weather and air-quality forecasting on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, function in discover_commands().items():
        description = inspect.getdoc(function)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        subparser.add_argument(
            "folder", nargs="+", help="folders of daily CSV files or Parquet tables"
        )
        subparser.add_argument(
            "--output",
            metavar="PATH",
            help="where to write; without it, the first rows are shown",
        )
        for param in inspect.signature(function).parameters.values():
            if param.kind is param.KEYWORD_ONLY:
                option_kwargs = (
                    {"required": True}
                    if param.default is param.empty
                    else {"default": param.default}
                )
                subparser.add_argument(
                    f"--{param.name.replace('_', '-')}",
                    **option_kwargs,
                    **OPTIONS[param.name],
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. If its function has no `output` parameter, `--output` writes CSV with a header."""
    arguments = vars(build_parser().parse_args(argv))
    function = discover_commands()[arguments.pop("command")]
    output = arguments.pop("output")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session()
    if output is None:
        function(spark, **arguments).show(_PREVIEW_ROWS, truncate=False)
    elif "output" in inspect.signature(function).parameters:
        function(spark, output=output, **arguments)
    else:
        write_csv(function(spark, **arguments), output)
