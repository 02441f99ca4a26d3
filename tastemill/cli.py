"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from pathlib import Path

from tastemill.config import DatasetConfig, RecommenderConfig, RunParams
from tastemill.jobs.catalog import all_jobs
from tastemill.session import build_session
from tastemill.sources.storage import write_table

# Maps each job argument that is passed as a JSON file to the parser for its contents.
_JSON_PARSERS = {
    "config": RecommenderConfig.from_dict,
    "datasets": DatasetConfig.from_dict,
    "params": RunParams.from_logged,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, write its result if an output directory is set, and print the first rows."""
    options = vars(build_parser().parse_args(argv))
    job = all_jobs()[options["job"]]
    job_params = inspect.signature(job).parameters
    job_kwargs = {
        name: options[name] for name in job_params if options.get(name) is not None
    }
    result_df = job(build_session(options["master"]), **job_kwargs)
    if options["out_dir"]:
        result_df = write_table(
            result_df, f"{options['out_dir']}/results", options["job"]
        )
    result_df.show(options["show"], truncate=40)


def build_parser() -> argparse.ArgumentParser:
    """Build a parser that exposes each job's keyword arguments as options of its subcommand."""
    parser = argparse.ArgumentParser(
        "tastemill", description="Run a recommender job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in all_jobs().items():
        summary = inspect.getdoc(job).splitlines()[0]
        subparser = subparsers.add_parser(
            name, help=summary, description=inspect.getdoc(job)
        )
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument(
            "--out-dir", help="where to keep the result and what the job stores"
        )
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="how many rows to print"
        )
        for param in inspect.signature(job).parameters.values():
            flag = "--" + param.name.replace("_", "-")
            default = param.default
            if param.name in _JSON_PARSERS:
                arg_type = _json_file_type(_JSON_PARSERS[param.name])
                subparser.add_argument(
                    flag, type=arg_type, metavar="FILE", help="a JSON file"
                )
            elif isinstance(default, bool):
                subparser.add_argument(flag, action=argparse.BooleanOptionalAction)
            elif isinstance(default, int | float | str):
                subparser.add_argument(
                    flag, type=type(default), help=f"default: {default}"
                )
    return parser


def _json_file_type(parse: Callable[[dict], object]) -> Callable[[str], object]:
    def load_json_file(path: str) -> object:
        try:
            return parse(json.loads(Path(path).read_text()))
        except (OSError, KeyError, TypeError, ValueError) as error:
            raise argparse.ArgumentTypeError(f"{path}: {error}") from error

    return load_json_file
