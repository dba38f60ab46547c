"""Run the film catalog and health-claims jobs."""

from __future__ import annotations

import argparse
import ast
import dataclasses
import datetime as dt
import inspect
import logging
import re
from collections.abc import Callable, Sequence
from contextlib import suppress
from typing import Any

from reelcare.jobs import JOBS, SUBJECTS
from reelcare.plans.claims.cohort_sql import FUNCTION_NAME, setup_cohort_function
from reelcare.plans.claims.validated import DamagedFeedError
from reelcare.plans.films.nested import UnreadableInputError
from reelcare.plans.films.recommend import DEFAULT_WEIGHTS, Weights, similar_films
from reelcare.plans.loading import load_csv
from reelcare.session import build_session
from reelcare.sources.csv_records import (
    DEFAULT_DIALECT,
    DELIMITERS,
    ENCODINGS,
    LINE_ENDS,
    UTF_8,
    Dialect,
    MalformedCsvError,
)
from reelcare.sources.releases import Published, restore_release
from reelcare.sources.schemas import SCHEMAS, MissingColumnsError
from reelcare.sources.tables import read_table, replace_table

logger = logging.getLogger(__name__)

_INPUT_ERRORS = (
    MissingColumnsError,
    UnreadableInputError,
    MalformedCsvError,
    DamagedFeedError,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("reelcare").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    try:
        options.command(options)
    except (FileNotFoundError, FileExistsError, *_INPUT_ERRORS) as error:
        raise SystemExit(f"error: {error}") from None


def parse_job_arguments(
    job: Callable[..., Any], settings: Sequence[str]
) -> dict[str, Any]:
    """Parse ``name=value`` strings into keyword arguments for a job.

    Each name must be a job parameter or a field of its ``rules``, ``study`` or ``weights``.
    """
    parameters = inspect.signature(job).parameters.values()
    kwargs = {p.name: p.default for p in parameters if p.default is not p.empty}
    field_to_param = {
        field.name: name
        for name, default in kwargs.items()
        if dataclasses.is_dataclass(default)
        for field in dataclasses.fields(default)
    }
    for setting in settings:
        name, _, raw_value = setting.partition("=")
        if name in kwargs:
            kwargs[name] = _parse_setting_value(kwargs[name], raw_value)
        elif name in field_to_param:
            config = kwargs[field_to_param[name]]
            value = _parse_setting_value(getattr(config, name), raw_value)
            kwargs[field_to_param[name]] = dataclasses.replace(config, **{name: value})
        else:
            valid_names = ", ".join([*kwargs, *field_to_param]) or "none"
            raise SystemExit(
                f"{job.__name__} has no setting {name!r}; it has: {valid_names}"
            )
    return kwargs


def _parse_setting_value(default: Any, raw_value: str) -> Any:
    if isinstance(default, str):
        return raw_value
    if isinstance(default, dt.date):
        return dt.date.fromisoformat(raw_value)
    try:
        return ast.literal_eval(raw_value)
    except (ValueError, SyntaxError):
        if default is None:
            return raw_value
        raise SystemExit(
            f"expected a value like {default!r}, not: {raw_value}"
        ) from None


def _list(_: argparse.Namespace) -> None:
    for subject, jobs in SUBJECTS.items():
        print(subject)
        for job in jobs:
            print(f"  {job.__name__:<30}{inspect.getdoc(job).splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    job = JOBS[options.job]
    kwargs = parse_job_arguments(job, options.set)
    if options.save and not options.output:
        raise SystemExit("--save needs --output")
    writes_own_tables = "output_dir" in kwargs
    if writes_own_tables:
        kwargs["output_dir"] = options.output
    result_df = job(build_session(options.job), options.input, **kwargs)
    if options.save or (options.output and not writes_own_tables):
        result_df = replace_table(result_df, options.output, f"{options.job}_rows")
    result_df.show(options.show, truncate=40)


def _recommend(options: argparse.Namespace) -> None:
    weights = Weights(
        options.features_weight, options.year_weight, options.rating_weight
    )
    titles = [title.lower() for title in options.titles]
    spark = build_session("recommend")
    result_df = similar_films(
        spark, options.input, titles, options.count, weights, options.catalog
    )
    result_df.orderBy("seed_title", "place").show(
        len(titles) * options.count, truncate=False
    )


def _load(options: argparse.Namespace) -> None:
    delimiter = DELIMITERS[options.delimiter]
    line_end = LINE_ENDS[options.line_end]
    load_csv(
        build_session("load"),
        options.path,
        options.table,
        options.output,
        strict=options.strict,
        encoding=options.encoding,
        dialect=Dialect(delimiter, line_end, options.longest_record),
        mend=options.mend,
    )


def _sql(options: argparse.Namespace) -> None:
    spark = build_session("sql")
    tokens = set(re.findall(r"\w+", options.statement.lower()))
    for name in tokens & SCHEMAS.keys():
        with suppress(FileNotFoundError):
            read_table(spark, options.input, name).createOrReplaceTempView(name)
    if FUNCTION_NAME in tokens:
        setup_cohort_function(spark, options.input)
    result_df = spark.sql(options.statement)
    if options.output:
        result_df = replace_table(result_df, options.output, "sql_rows")
    result_df.show(options.show, truncate=40)


def _tables(options: argparse.Namespace) -> None:
    published = Published(build_session("tables"), options.output, options.release)
    logger.info("the tables as of release %d", published.number)
    for name in sorted(published.tables):
        print(f"{name:<30}{published.path(name)}")


def _restore(options: argparse.Namespace) -> None:
    print(
        *restore_release(build_session("restore"), options.output, options.release),
        sep="\n",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelcare", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list)

    run = subparsers.add_parser("run", help="run one job")
    run.set_defaults(command=_run)
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument("--input", required=True, help="folder of the input tables")
    run.add_argument(
        "--output", help="folder for the job's tables; without it none is kept"
    )
    run.add_argument("--save", action="store_true", help="store the returned rows too")
    run.add_argument("--show", type=int, default=20, metavar="N", help="rows to print")
    run.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")

    recommend = subparsers.add_parser(
        "recommend", help="print films like the given titles"
    )
    recommend.set_defaults(command=_recommend)
    recommend.add_argument("titles", nargs="+", metavar="TITLE")
    recommend.add_argument("--input", required=True, help="folder of the input tables")
    recommend.add_argument("--catalog", help="a published catalog_snapshot to use")
    recommend.add_argument("--count", type=int, default=10, help="films per title")
    for name, default in dataclasses.asdict(DEFAULT_WEIGHTS).items():
        recommend.add_argument(f"--{name}-weight", type=float, default=default)

    load = subparsers.add_parser(
        "load", help="load a CSV delivery, setting damaged records aside"
    )
    load.set_defaults(command=_load)
    load.add_argument("table", choices=SCHEMAS, metavar="TABLE")
    load.add_argument("path", metavar="PATH", help="a CSV file, or a folder of them")
    load.add_argument(
        "--output", required=True, help="folder for the table and its quarantine"
    )
    parse_mode = load.add_mutually_exclusive_group()
    parse_mode.add_argument(
        "--strict", action="store_true", help="fail on the first damaged record"
    )
    parse_mode.add_argument(
        "--mend", action="store_true", help="rejoin fields that fell apart"
    )
    load.add_argument("--delimiter", choices=DELIMITERS, default="comma")
    load.add_argument(
        "--line-end", choices=LINE_ENDS, default="lf", help="lf covers CRLF too"
    )
    load.add_argument(
        "--longest-record",
        type=int,
        default=DEFAULT_DIALECT.longest_record,
        metavar="BYTES",
    )
    load.add_argument(
        "--encoding", choices=ENCODINGS, default=UTF_8, help="that of the files"
    )

    sql = subparsers.add_parser(
        "sql", help=f"query the input tables and {FUNCTION_NAME}(...)"
    )
    sql.set_defaults(command=_sql)
    sql.add_argument("statement", metavar="STATEMENT")
    sql.add_argument("--input", required=True, help="folder of the input tables")
    sql.add_argument("--output", help="folder in which to store the result as sql_rows")
    sql.add_argument("--show", type=int, default=20, metavar="N", help="rows to print")

    tables = subparsers.add_parser(
        "tables", help="say where the released tables of a folder lie"
    )
    tables.set_defaults(command=_tables)
    tables.add_argument("output", metavar="FOLDER")
    tables.add_argument(
        "--release", type=int, metavar="N", help="as they were after that release"
    )

    restore = subparsers.add_parser(
        "restore", help="make an earlier release's tables current again"
    )
    restore.set_defaults(command=_restore)
    restore.add_argument("output", metavar="FOLDER")
    restore.add_argument("release", type=int, metavar="N")
    return parser
