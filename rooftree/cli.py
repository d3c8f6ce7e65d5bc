"""Command-line interface: ``python -m rooftree JOB --source FOLDER [--target FOLDER]``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from rooftree.forest.settings import Grid, Settings
from rooftree.plans import (
    diagnostics,
    evaluation,
    exploration,
    ingest,
    intake,
    lifecycle,
    markets,
    preparation,
    serving,
    splitting,
    training,
    valuation,
)
from rooftree.session import build_session
from rooftree.streaming import listings as streaming_listings
from rooftree.streaming import monitors as streaming_monitors
from rooftree.streaming import serving as streaming_serving

_JOB_MODULES = (
    ingest,
    preparation,
    exploration,
    splitting,
    training,
    lifecycle,
    markets,
    evaluation,
    intake,
    serving,
    valuation,
    diagnostics,
    streaming_serving,
    streaming_listings,
    streaming_monitors,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in _JOB_MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def settings(text: str) -> Settings:
    return Settings(**json.loads(text)).validated()


def grid(text: str) -> Grid:
    return Grid(**json.loads(text)).validated()


# Maps each job parameter to its argparse options.
OPTIONS = {
    "source": {"required": True, "help": "folder that holds the input tables"},
    "target": {
        "help": "folder for the stored tables (default: a new one in the shared folder)"
    },
    "models": {"help": "folder that holds the stored forests"},
    "town_models": {"help": "folder that holds the stored forests of the towns"},
    "changes": {"help": "folder that holds the listing changes"},
    "home": {"help": 'price only this home, such as "beds=3&baths=2&sqft=1800"'},
    "town": {"type": int, "help": "the market_id of that home"},
    "enforce_limits": {
        "action": "store_true",
        "help": "refuse requests beyond the form's limits",
    },
    "saved_state": {
        "action": "store_true",
        "help": "use the figures saved with the forest",
    },
    "key": {"help": "the source's unique integer column (default: listing_id)"},
    "state": {"help": "folder that holds the figures stored by feature_state"},
    "leak_free": {
        "action": "store_true",
        "help": "train without the price-derived luxury flag",
    },
    "tune": {"action": "store_true", "help": "choose the settings by grid search"},
    "settings": {
        "type": settings,
        "help": 'forest settings as JSON, such as {"max_depth": 10}',
    },
    "grid": {
        "type": grid,
        "help": 'tuning choices as JSON, such as {"max_depth": [10, 15]}',
    },
    "per_town": {"type": int, "help": "listings to report for each town"},
    "every": {
        "help": 'keep running, with a batch at this interval, such as "10 seconds"'
    },
    "files_per_batch": {
        "type": int,
        "help": "most input files in one batch of the stream",
    },
}


def build_parser(
    jobs: Mapping[str, Callable] = JOBS,
    options: Mapping[str, dict] = OPTIONS,
    program: str = "rooftree",
    description: str = "Analyse and price home listings.",
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(program, description=description)
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=docstring)
        for parameter in list(inspect.signature(job).parameters)[1:]:
            option = f"--{parameter.replace('_', '-')}"
            subparser.add_argument(
                option, default=argparse.SUPPRESS, **options[parameter]
            )
        subparser.add_argument(
            "--output", help="write the result to this new Parquet folder"
        )
        subparser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    run_job(**vars(build_parser().parse_args(argv)))


def run_job(job: Callable[..., DataFrame], output: str | None, **job_kwargs) -> None:
    logging.basicConfig(format="%(message)s")
    logging.getLogger("rooftree").setLevel(logging.INFO)

    result = job(build_session(), **job_kwargs)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=40)
