"""Command-line interface: `python -m tillwise JOB DATA_DIR [options]`, with one option per job parameter."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from types import UnionType
from typing import Any, get_args, get_origin, get_type_hints

from tillwise.jobs.catalog import JOBS, Job
from tillwise.session import build_session

_VALUES_HELP = (
    "Numbers, booleans and lists are written as JSON. For a group of parameters, give a JSON object with "
    """the fields to change, as in --reward '{"churn_limit": 2}'. Dates in it are "YYYY-MM-DD"."""
)


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Run one job, and save or show its result."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    output_path = options.pop("save")
    result_df = job(build_session(options.pop("local_cores")), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=False)


def build_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="tillwise",
        description="Run one job on Spark, and save or show its result.",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(
            name, help=summary, description=description, epilog=_VALUES_HELP
        )
        subparser.add_argument("data_dir", help="the folder with the input")
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new Parquet folder"
        )
        subparser.add_argument(
            "--local-cores",
            type=int,
            metavar="N",
            help="run on N cores of this machine",
        )
        _add_parameters(subparser, job)
    return parser


def _add_parameters(subparser: argparse.ArgumentParser, job: Job) -> None:
    hints = get_type_hints(job)
    for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
        required = parameter.default is parameter.empty
        subparser.add_argument(
            f"--{name.replace('_', '-')}",
            type=_make_argument_converter(hints[name], parameter.default),
            default=argparse.SUPPRESS,
            required=required,
            help=None if required else f"default: {parameter.default!r}",
        )


def _make_argument_converter(hint: Any, default: Any) -> Callable[[str], Any]:
    def parameter(text: str) -> Any:
        if hint is datetime:
            return datetime.fromisoformat(text)
        return (
            text
            if hint in (str, str | None)
            else _convert_json_value(json.loads(text), hint, default)
        )

    return parameter


def _convert_json_value(value: Any, hint: Any, default: Any = None) -> Any:
    """Convert a JSON value to the annotated type. Omitted object fields take their values from `default`."""
    if value is None:
        return None
    if get_origin(hint) is UnionType:
        return _convert_json_value(value, get_args(hint)[0], default)
    if get_origin(hint) is Sequence and isinstance(value, list):
        return [_convert_json_value(item, get_args(hint)[0]) for item in value]
    if hint is date:
        return date.fromisoformat(value)
    if hasattr(hint, "_fields") and isinstance(value, dict):
        hints = get_type_hints(hint)
        fields = {
            name: _convert_json_value(
                item, hints.get(name), getattr(default, name, None)
            )
            for name, item in value.items()
        }
        return default._replace(**fields) if default else hint(**fields)
    if not isinstance(value, int | float if hint is float else hint):
        raise TypeError(f"expected {hint}, got {value!r}")
    return value
