"""Command-line interface with one subcommand per job and options derived from the job's parameters."""

import argparse
import dataclasses
import importlib
import inspect
import json
import logging
import pkgutil
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from pathlib import Path
from types import NoneType, UnionType

from pyspark.sql import DataFrame

from tillhouse.operators.search import Search
from tillhouse.session import build_session
from tillhouse.sources.store import Store

JOB_PACKAGES = (
    "tillhouse.jobs",
    "tillhouse.analytics",
    "tillhouse.models",
    "tillhouse.streaming",
)
PREVIEW_ROWS = 20

# Parser and metavar by parameter type. Mappings are read from a JSON file to keep passwords off the command line.
_ARGUMENT_PARSERS = {
    date: (date.fromisoformat, "YYYY-MM-DD"),
    datetime: (datetime.fromisoformat, "YYYY-MM-DDTHH:MM:SS"),
    Mapping[str, str]: (
        lambda path: json.loads(Path(path).read_text(encoding="utf-8")),
        "JSON_FILE",
    ),
    Sequence[str]: (lambda text: text.split(","), "A,B,..."),
    Sequence[Search]: (
        lambda text: [Search(*filters) for filters in json.loads(text)],
        "JSON_PAIRS",
    ),
    int: (int, "N"),
    str: (str, "TEXT"),
}


def discover_jobs(
    packages: Sequence[str] = JOB_PACKAGES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name. A job is a public function whose first parameters are ``spark`` and ``data_dir``."""
    jobs = {}
    for package in map(importlib.import_module, packages):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                is_job = list(inspect.signature(function).parameters)[:2] == [
                    "spark",
                    "data_dir",
                ]
                if (
                    is_job
                    and function.__module__ == module_info.name
                    and not name.startswith("_")
                ):
                    jobs[name] = function
    return jobs


def main(
    argv: Sequence[str] | None = None, packages: Sequence[str] = JOB_PACKAGES
) -> None:
    """Run a job and print a preview of its result, saving the result if the job does not write its own output."""
    jobs = discover_jobs(packages)
    options = vars(_build_parser(jobs).parse_args(argv))
    name = options["job"]
    parameters = {
        parameter: _resolve_argument(parameter, kind, options)
        for parameter, kind in _get_parameter_types(jobs[name]).items()
    }
    job_kwargs = {
        parameter: value for parameter, value in parameters.items() if value is not None
    }

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    spark = build_session(f"tillhouse {name}")
    result = jobs[name](spark, **{"data_dir": None, **job_kwargs})
    if "store_dir" not in parameters:
        result = Store(spark, options["store_dir"]).publish(name, result)
    result.show(PREVIEW_ROWS)
    if options["store_dir"]:
        store = Store(spark, options["store_dir"])
        if options["compact"]:
            store.compact()
        _print_store_tables(store)
    else:
        print("This was a trial run. Pass --store-dir to keep the output.")


def _print_store_tables(store: Store) -> None:
    print(f"Commit {store.version} of {store.root}:")
    for name, listing in sorted(store.listings.items()):
        print(
            f"  {name}",
            *listing.folders,
            *[f"{folder} (changes)" for folder in listing.changes],
            sep="\n    ",
        )


def _build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="Data jobs for an online shop."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        requires_data_dir = typing.get_type_hints(job)["data_dir"] is str
        subparser.add_argument(
            "--data-dir",
            required=requires_data_dir,
            help="a folder of <table>.parquet, or a store",
        )
        subparser.add_argument("--store-dir", help="the store that receives the output")
        subparser.add_argument(
            "--compact",
            action="store_true",
            help="then rewrite changed tables as plain Parquet",
        )
        for parameter, kind in _get_parameter_types(job).items():
            is_required = (
                inspect.signature(job).parameters[parameter].default
                is inspect.Parameter.empty
            )
            if dataclasses.is_dataclass(kind):
                for field in dataclasses.fields(kind):
                    is_field_required = (
                        is_required and field.default is dataclasses.MISSING
                    )
                    _add_option(
                        subparser,
                        f"{parameter}_{field.name}",
                        _unwrap_optional(field.type),
                        is_field_required,
                    )
            elif parameter not in ("data_dir", "store_dir"):
                _add_option(subparser, parameter, kind, is_required)
    return parser


def _add_option(
    parser: argparse.ArgumentParser, name: str, kind: type, required: bool
) -> None:
    parse_value, metavar = _ARGUMENT_PARSERS[kind]
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        type=parse_value,
        metavar=metavar,
        required=required,
    )


def _get_parameter_types(job: Callable) -> dict[str, type]:
    hints = typing.get_type_hints(job)
    return {
        name: _unwrap_optional(hint)
        for name, hint in hints.items()
        if name not in ("spark", "return")
    }


def _unwrap_optional(hint: type) -> type:
    return (
        next(kind for kind in typing.get_args(hint) if kind is not NoneType)
        if isinstance(hint, UnionType)
        else hint
    )


def _resolve_argument(
    parameter: str, kind: type, options: Mapping[str, object]
) -> object:
    """Return a parameter's value, building dataclasses from their ``--<parameter>-<field>`` options."""
    if not dataclasses.is_dataclass(kind):
        return options[parameter]
    field_values = {
        field.name: options[f"{parameter}_{field.name}"]
        for field in dataclasses.fields(kind)
    }
    kwargs = {name: value for name, value in field_values.items() if value is not None}
    return kind(**kwargs) if kwargs else None
