"""Command-line interface: `python -m airtally <job> --data-dir <folder> [options]`.

Each query function is exposed as a job, and its parameters become command-line options.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from pkgutil import resolve_name
from types import ModuleType
from typing import get_args

from pyspark.sql import DataFrame

from airtally.features import queries as features
from airtally.ingest import queries as ingest
from airtally.models import queries as models
from airtally.plans import maintenance, refresh
from airtally.reports import queries as reports
from airtally.rooms import queries as rooms
from airtally.session import build_session
from airtally.sources.inputs import DataDir
from airtally.sources.scratch import tidy_staging
from airtally.sources.tables import Table
from airtally.streaming import queries as streaming
from airtally.vision import queries as vision

Job = Callable[..., DataFrame]

_MODULES = (
    ingest,
    rooms,
    features,
    models,
    reports,
    vision,
    streaming,
    refresh,
    maintenance,
)
_OPTION_HELP = {
    "as_of": "the time at which devices and rows are judged, in ISO 8601",
    "at_least": "the share of the largest distance that is good enough",
    "centre_x": "where the camera's axis meets the picture, as a share of its width",
    "centre_y": "where the camera's axis meets the picture, as a share of its height",
    "closes_below": "the ppm below which an episode ends",
    "components": "the most principal axes to keep",
    "data_dir": "folders of input tables, searched in order",
    "decode": "module:function that turns a file's bytes into rows x columns x RGB bytes, or None",
    "depth_scale": "the length of one unit of depth",
    "detector": "the ONNX file of an object detector, instead of the one in image_networks",
    "device_id": "restrict the job to this device",
    "dump_dir": "the folder of JSON lines",
    "epochs": "passes over the train rows",
    "epochs_per_average": "the most epochs between two averagings of a model's shards",
    "every": "keep running, and look for new files at this interval in seconds",
    "files_per_batch": "the most files to take at a time",
    "first_rows": "how many of each room's first rows to keep",
    "focal_length": "the camera's focal length",
    "min_share": "the share of all rows from which a device is reported",
    "network": "the ONNX file of a depth network",
    "opens_above": "the ppm above which an episode begins",
    "output": "the folder for the job's tables; use it again to resume",
    "path": "the folder of an output table",
    "pattern": "the names of the photo files",
    "per_room": "how many readings to show for each room",
    "photo_dir": "the folder below which the photos lie",
    "retention": "how many seconds a picture or a measurement is kept",
    "room_id": "restrict the job to this room",
    "seed": "the seed of the job's random choices",
    "seeded_as_of": "archive a new store as of this time before it takes messages, in ISO 8601",
    "shard_rows": "how many train rows one task learns from",
    "single_topic": "publish on the display's topic instead of each sensor's own",
    "spike_ppm": "how far from the local median a reading must be to be a spike",
    "store_dir": "the folder of the measurement store and its archive",
    "stride": "keep every n-th row and column",
    "stuck_readings": "how many equal readings in a row mean that a sensor is stuck",
    "tokenizer_dir": "the folder of vocabulary files, instead of $TOKENIZER_DIR",
    "tolerance": "how many seconds a head count may be from its reading",
}


def jobs(modules: Sequence[ModuleType] = _MODULES) -> dict[str, Job]:
    """Return the public functions defined in `modules`, keyed by job name."""
    return {
        name: func
        for module in modules
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and name[0] != "_"
    }


def seconds(text: str) -> timedelta:
    """Parse a duration given in seconds."""
    return timedelta(seconds=float(text))


def timestamp(text: str) -> datetime:
    """Parse an ISO 8601 timestamp into a naive UTC datetime, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed


_OPTION_PARSERS = {timedelta: seconds, datetime: timestamp}


def build_parser(modules: Sequence[ModuleType] = _MODULES) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="airtally", description="Room occupancy from CO2, on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs(modules).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name != "spark":
                _add_option(subparser, parameter)
        subparser.add_argument(
            "--save", help="write the result to this table instead of showing its start"
        )
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = _MODULES
) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser(modules).parse_args(argv))
    job = jobs(modules)[options.pop("job")]
    save_path = options.pop("save")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("airtally").setLevel(logging.INFO)
    spark = build_session()
    with tidy_staging():
        result = job(spark, **options)
        if save_path:
            Table(spark, save_path).replace(result)
        else:
            result.show(truncate=40)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    arg_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
    default = parameter.default
    if parameter.name == "as_of":
        # The library never reads the system clock for `as_of`, but scheduled jobs should default to now.
        default = datetime.now(UTC).replace(tzinfo=None, microsecond=0)
    if parameter.name == "decode":
        arg_type = resolve_name
        default = f"{default.__module__}:{default.__name__}"
    if arg_type is bool:
        kwargs = {"action": "store_true"}
    elif default is parameter.empty:
        kwargs = {"type": _OPTION_PARSERS.get(arg_type, arg_type), "required": True}
    else:
        kwargs = {"type": _OPTION_PARSERS.get(arg_type, arg_type), "default": default}
    if parameter.annotation == DataDir:
        kwargs["nargs"] = "+"
    help_suffix = "" if kwargs.get("default") is None else " (default: %(default)s)"
    parser.add_argument(flag, help=_OPTION_HELP[parameter.name] + help_suffix, **kwargs)
