"""Command-line interface that exposes each job as a subcommand and its keyword arguments as options."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser
from collections.abc import Mapping, Sequence
from datetime import date, datetime

from tillhouse.jobs import JOBS, Job
from tillhouse.session import build_session, build_local_session

# Maps a job parameter's type annotation to the argparse settings used to parse it.
_ARGPARSE_KWARGS_BY_TYPE = {
    "bool": {"action": "store_true"},
    "date": {"type": date.fromisoformat},
    "datetime": {"type": datetime.fromisoformat},
    "float": {"type": float},
    "int": {"type": int},
    "str": {"type": str},
    "Sequence[str]": {"nargs": "*"},
}
_HELP = {
    "target": "the warehouse folder to write to; without it the job is a trial run in the checkpoint folder",
    "raw_folder": "a folder of raw CSV files to read instead of the table landing_files",
    "poll_seconds": "keep running, and look for new files this often",
}
# These options timestamp a job's output, so runs with --target must not fall back on their defaults.
_BATCH_DATE_OPTIONS = ("run_time", "batch_day")


def build_parser(jobs: Mapping[str, Job] = JOBS) -> ArgumentParser:
    """Build a parser with one subcommand per job, using the job's docstring as help text."""
    parser = ArgumentParser(
        prog="tillhouse", description="Run one job on the tables in a folder."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("source", help="the folder of the tables to read")
        subparser.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        subparser.add_argument(
            "--local", type=int, metavar="CORES", help="run on this machine"
        )
        for param in list(inspect.signature(job).parameters.values())[2:]:
            flag = _to_flag(param.name)
            help_text = _HELP.get(param.name, f"default: {param.default}")
            subparser.add_argument(
                flag,
                help=help_text,
                **_ARGPARSE_KWARGS_BY_TYPE[param.annotation.removesuffix(" | None")],
            )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Run the selected job and show its first rows, or write the full result to Parquet if ``--output`` is set."""
    parser = build_parser(jobs)
    options = {
        name: value
        for name, value in vars(parser.parse_args(argv)).items()
        if value is not None
    }
    job = jobs[options.pop("job")]
    output_path = options.pop("output", None)
    cores = options.pop("local", None)
    for name in _BATCH_DATE_OPTIONS:
        if (
            "target" in options
            and name in inspect.signature(job).parameters
            and name not in options
        ):
            parser.error(f"--target needs {_to_flag(name)}")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    result_df = job(build_local_session(cores) if cores else build_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=60)


def _to_flag(name: str) -> str:
    return "--" + name.replace("_", "-")
