"""Run a job from the command line: ``python -m tallyworks JOB DATA_DIR OUTPUT_DIR``."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import date

from tallyworks.jobs import EXPORT_JOBS, INCREMENTAL_JOBS, JOBS
from tallyworks.period import Period
from tallyworks.session import build_session
from tallyworks.sources.tables import write_table

COMMANDS = JOBS | EXPORT_JOBS
PERIOD_OPTIONS = {
    "period": "the report period",
    "comparison": "the comparison period",
    "fee_period": "the period for which the landed acceptance fees were requested",
}
DATE_OPTIONS = {
    "since": "the first day of an open-ended extract",
    "as_of": "the day of the stock count",
    "week_of": "rebuild only the week that holds this day",
    "baseline_before": "the first day after the baseline of a drift report",
    "refreshed_on": "the date recorded on published rows; today by default",
}
BOOLEAN_OPTIONS = {
    "line_breaks": "whether quoted CSV text has line breaks; by default a scan finds out",
    "with_costs": "whether the WB report takes unit prices from the cost sheet",
    "stored_fits": "whether the ARIMA fits in OUTPUT_DIR are used instead of a new search",
}
VERSION_OPTIONS = {
    "old_version": "the published version to compare with; by default the one before the newer",
    "new_version": "the newer published version; by default the current one",
}
DIRECTORY_OPTIONS = {
    "provisional_dir": "the input tables as they stood before late rows arrived"
}


def main(arguments: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(arguments)
    job = COMMANDS[args.job]
    job_params = inspect.signature(job).parameters

    try:
        options = {
            name: Period(*dates)
            for name in PERIOD_OPTIONS
            if (dates := getattr(args, name))
        }
    except ValueError as exc:
        parser.error(str(exc))
    scalar_options = (
        DATE_OPTIONS | BOOLEAN_OPTIONS | VERSION_OPTIONS | DIRECTORY_OPTIONS
    )
    options |= {
        name: value
        for name in scalar_options
        if (value := getattr(args, name)) is not None
    }
    if unsupported := sorted(options.keys() - job_params.keys()):
        parser.error(f"{args.job} does not take {_to_cli_flag(unsupported[0])}")
    defaults = {"output_dir": args.output_dir, "refreshed_on": date.today()}
    options = {
        name: value for name, value in defaults.items() if name in job_params
    } | options

    spark = build_session(args.master, dict(args.conf))
    result = job(spark, args.data_dir, **options)
    if args.job not in INCREMENTAL_JOBS:
        write_table(result, f"{args.output_dir}/results", args.job).show()


def _build_parser() -> argparse.ArgumentParser:
    jobs_help = "\n".join(
        f"  {name}\n      {inspect.getdoc(job).splitlines()[0]}"
        for name, job in COMMANDS.items()
    )
    parser = argparse.ArgumentParser(
        prog="tallyworks",
        description="Run one job and store its result as OUTPUT_DIR/results/JOB.\n"
        "Streams, merges and publishing only update their own tables in OUTPUT_DIR.",
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=COMMANDS, metavar="JOB")
    parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="the folder of input tables"
    )
    parser.add_argument(
        "output_dir", metavar="OUTPUT_DIR", help="where tables are stored"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--conf",
        nargs=2,
        action="append",
        default=[],
        metavar=("KEY", "VALUE"),
        help="a Spark setting; may be repeated",
    )
    for name, help_text in PERIOD_OPTIONS.items():
        parser.add_argument(
            _to_cli_flag(name),
            nargs=2,
            type=date.fromisoformat,
            metavar=("FIRST", "LAST"),
            help=help_text,
        )
    for options, arg_type, metavar in (
        (DATE_OPTIONS, date.fromisoformat, "DAY"),
        (VERSION_OPTIONS, int, "NUMBER"),
        (DIRECTORY_OPTIONS, str, "DIR"),
    ):
        for name, help_text in options.items():
            parser.add_argument(
                _to_cli_flag(name), type=arg_type, metavar=metavar, help=help_text
            )
    for name, help_text in BOOLEAN_OPTIONS.items():
        parser.add_argument(
            _to_cli_flag(name), action=argparse.BooleanOptionalAction, help=help_text
        )
    return parser


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")
