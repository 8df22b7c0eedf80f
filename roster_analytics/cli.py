"""Command-line interface: `python -m roster_analytics JOB DATA_DIR [--output DIR] [options]`.

Each job's keyword-only parameters are exposed as CLI options.
"""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from roster_analytics.catalog import JOBS_BY_AREA, Job
from roster_analytics.session import build_session, tune_shuffle_partitions
from roster_analytics.sources.publishing import Publisher
from roster_analytics.sources.sites import LiveSite, Site

Areas = Mapping[str, Sequence[Job]]

# Option value converters, keyed by parameter annotation. Other options are parsed as strings.
_CONVERTERS = {int: int, int | None: int, float: float, Site | None: LiveSite}


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _add_option(command: argparse.ArgumentParser, option: inspect.Parameter) -> None:
    flag = "--" + option.name.replace("_", "-")
    converter = _CONVERTERS.get(option.annotation, str)
    if option.annotation is bool:
        command.add_argument(flag, action="store_true")
    elif converter is LiveSite:
        command.add_argument(
            flag, type=converter, metavar="BASE_URL", help="ask this live site"
        )
    else:
        help_text = "default: %(default)s" if option.default else None
        command.add_argument(
            flag, type=converter, default=option.default, help=help_text
        )


def _format_job_list(areas: Areas) -> str:
    lines = []
    for area, jobs in areas.items():
        lines.append(f"\n{area}:")
        lines += [
            f"  {job.__name__:30}{inspect.getdoc(job).splitlines()[0]}" for job in jobs
        ]
    return "\n".join(lines)


def build_parser(areas: Areas = JOBS_BY_AREA) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    formatter = argparse.RawDescriptionHelpFormatter
    parser = argparse.ArgumentParser(
        prog="roster_analytics",
        epilog=_format_job_list(areas),
        formatter_class=formatter,
    )
    commands = parser.add_subparsers(
        dest="job", required=True, metavar="JOB", help="see below"
    )
    for job in chain.from_iterable(areas.values()):
        job_doc = inspect.getdoc(job)
        command = commands.add_parser(
            job.__name__, description=job_doc, formatter_class=formatter
        )
        command.set_defaults(function=job)
        command.add_argument("data_dir", help="the folder with the input tables")
        command.add_argument("--output", help="the folder to keep the results in")
        command.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        command.add_argument(
            "--show", type=int, default=20, help="how many result rows to print"
        )
        for option in _get_job_options(job):
            _add_option(command, option)
    return parser


def run_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the selected job and return its result.

    If `--output` is set and the job does not write its own output, publish the result under the
    job's name.
    """
    job = args.function
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(job)
    }
    if "output_dir" in inspect.signature(job).parameters:
        return job(spark, args.data_dir, args.output, **options)
    result = job(spark, args.data_dir, **options)
    if args.output:
        return Publisher(spark, args.output).publish(args.job, result)
    return result


def main(argv: Sequence[str] | None = None, areas: Areas = JOBS_BY_AREA) -> None:
    """Run one job and print the first rows of its result."""
    args = build_parser(areas).parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("roster_analytics").setLevel(logging.INFO)
    with build_session(args.master) as spark:
        tune_shuffle_partitions(spark, args.data_dir)
        run_job(spark, args).show(args.show, truncate=40)
