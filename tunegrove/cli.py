"""Run one job from the command line: ``python -m tunegrove JOB FOLDER [options]``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import asdict, is_dataclass, replace

from pyspark.sql import SparkSession

from tunegrove.jobs import JOB_MODULES, all_jobs


def _get_job_defaults(job: Callable) -> dict:
    return job.__kwdefaults__ or {}


def _add_options(parser: argparse.ArgumentParser, defaults: dict) -> None:
    """Add a flag for each scalar or None default, expanding dataclasses into their fields."""
    for name, default in defaults.items():
        flag = "--" + name.replace("_", "-")
        if is_dataclass(default):
            _add_options(parser, asdict(default))
        elif isinstance(default, bool):
            parser.add_argument(flag, action="store_true")
        elif isinstance(default, int | float | str):
            arg_type = type(default)
            parser.add_argument(
                flag, type=arg_type, default=default, help=f"default: {default}"
            )
        elif default is None:
            parser.add_argument(flag)


def build_parser(modules: Sequence[str] = JOB_MODULES) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tunegrove", description="Run one Spark job.")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in all_jobs(modules).items():
        docstring = inspect.getdoc(job)
        summary = docstring.partition("\n")[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=docstring)
        subparser.set_defaults(job=job)
        subparser.add_argument("folder", help="the folder of input files and tables")
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result as a new table"
        )
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="rows to print"
        )
        _add_options(subparser, _get_job_defaults(job))
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[str] = JOB_MODULES
) -> None:
    """Run the job and show the first rows of its result. The launcher sets the Spark master."""
    options = vars(build_parser(modules).parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save")
    num_rows = options.pop("show")
    for name, default in _get_job_defaults(job).items():
        if is_dataclass(default):
            options[name] = replace(
                default, **{key: options.pop(key) for key in asdict(default)}
            )
    spark = SparkSession.builder.appName(f"tunegrove {job.__name__}").getOrCreate()
    result_df = job(spark, **options)
    if output_path:
        result_df.write.parquet(output_path)
        result_df = spark.read.parquet(output_path)
    result_df.show(num_rows, truncate=60)
