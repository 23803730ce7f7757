"""Command-line interface: ``python -m wardlight <job> --data-dir <folder> [options]``.

Each job's options come from its function signature, and its help text from its docstring.
"""

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlight.operators.quality import DataQualityError
from wardlight.plans import (
    associations,
    data_quality,
    distributions,
    end_to_end,
    evaluation,
    exploration,
    feature_tables,
    features,
    ingestion,
    model_selection,
    monitoring,
    preprocessing,
    retraining,
    risk_tables,
    sampling,
    scoring,
    training,
)
from wardlight.session import build_session
from wardlight.streaming import deliveries, discharges, monitors

JOB_MODULES = (
    ingestion,
    data_quality,
    features,
    sampling,
    preprocessing,
    risk_tables,
    distributions,
    associations,
    exploration,
    feature_tables,
    training,
    model_selection,
    evaluation,
    monitoring,
    scoring,
    retraining,
    end_to_end,
    deliveries,
    discharges,
    monitors,
)


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the modules' public functions whose first parameters are ``spark`` and ``data_dir``."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def _add_job_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    arg_type = (typing.get_args(parameter.annotation) or [parameter.annotation])[0]
    options = (
        {"action": argparse.BooleanOptionalAction}
        if arg_type is bool
        else {"type": arg_type}
    )
    if typing.get_origin(parameter.annotation) is tuple:
        options["nargs"] = "*"
    if parameter.default is parameter.empty:
        options["required"] = True
    else:
        options.update(default=parameter.default, help="default: %(default)s")
    parser.add_argument("--" + parameter.name.replace("_", "-"), **options)


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "wardlight", description="Run a job on a data folder."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in discover_jobs(modules).items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_job_argument(subparser, parameter)
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
        subparser.add_argument(
            "--export", help="a new folder to write the whole result to instead"
        )
        subparser.add_argument(
            "--format", choices=["csv", "json", "parquet"], default="csv"
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
    return parser


def export(df: DataFrame, path: str, file_format: str) -> None:
    """Write a DataFrame to a path that must not exist yet. For CSV, arrays are serialised as JSON."""
    if file_format == "csv":
        array_columns = [
            name for name, data_type in df.dtypes if data_type.startswith("array")
        ]
        serialised_df = df.withColumns(
            {name: F.to_json(name) for name in array_columns}
        )
        whitespace_options = {
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }
        serialised_df.write.csv(path, header=True, escape='"', **whitespace_options)
    else:
        df.write.save(path, format=file_format)


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run the job named on the command line, then print or export its result."""
    args = vars(build_parser(modules).parse_args(argv))
    job, num_rows, export_path, file_format = map(
        args.pop, ("job", "show", "export", "format")
    )
    spark_conf = dict(pair.split("=", 1) for pair in args.pop("conf"))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("wardlight").setLevel(logging.INFO)
    try:
        result_df = job(build_session(settings=spark_conf), **args)
    except (DataQualityError, FileExistsError) as error:
        raise SystemExit(f"wardlight: {error}") from error
    if export_path:
        export(result_df, export_path, file_format)
    else:
        result_df.show(num_rows, truncate=40)
