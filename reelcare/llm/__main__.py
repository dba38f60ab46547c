"""Apply a training-data operator to a whole table, and store the result."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from reelcare.cli import parse_job_arguments
from reelcare.llm import jobs
from reelcare.session import build_session
from reelcare.sources.tables import replace_table


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(prog="reelcare.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in inspect.getmembers(jobs, inspect.isfunction):
        if job.__module__ == jobs.__name__:
            subparser = subparsers.add_parser(
                name, help=inspect.getdoc(job).splitlines()[0]
            )
            subparser.set_defaults(job=job)
            subparser.add_argument(
                "--input", required=True, help="folder of the input tables"
            )
            subparser.add_argument(
                "--output", required=True, help="folder for the result table"
            )
            subparser.add_argument(
                "--set", action="append", default=[], metavar="NAME=VALUE"
            )
    options = parser.parse_args(argv)
    name = options.job.__name__
    kwargs = parse_job_arguments(options.job, options.set)
    result_df = options.job(build_session(name), options.input, **kwargs)
    replace_table(result_df, options.output, name).show(truncate=40)


if __name__ == "__main__":
    main()
