"""The commands' options."""

import argparse
from collections.abc import Callable

import idlewatt
from idlewatt.cli import commands
from idlewatt.plans.serving.inspection import DEFAULT_PREVIEW_ROWS, MAX_PREVIEW_ROWS
from idlewatt.plans.serving.paging import DEFAULT_LIMIT
from idlewatt.schemas import REPORT_KEY
from idlewatt.sources.feed import DEFAULT_SETTINGS
from idlewatt.sources.http import DEFAULT_ENDPOINT

FILES_PER_BATCH = 1000


def _preview_length(text: str) -> int:
    if not (text.isdecimal() and 1 <= int(text) <= MAX_PREVIEW_ROWS):
        raise argparse.ArgumentTypeError(f"must be from 1 to {MAX_PREVIEW_ROWS}")
    return int(text)


def _period_options(add: Callable) -> None:
    about = "patterns such as MM/dd/yyyy, for periods that aren't in ISO 8601"
    add("--period-formats", nargs="+", default=(), metavar="PATTERN", help=about)


def _record_options(add: Callable) -> None:
    fields = {"nargs": "+", "default": REPORT_KEY, "metavar": "FIELD"}
    add(
        "--required-fields",
        **fields,
        help="further fields without which a record is dropped",
    )
    add(
        "--key-fields",
        **fields,
        help="fields by which one of several new records is picked",
    )


def _input_options(add: Callable) -> None:
    add(
        "--raw",
        required=True,
        help="the raw table, or any Parquet file or folder of reports",
    )
    _period_options(add)


def _stream_options(add: Callable) -> None:
    add(
        "--every",
        metavar="INTERVAL",
        help='keep running, for example every "10 minutes"',
    )
    about = "files to take at once; a longer backlog is worked off in several batches"
    add(
        "--files-per-batch",
        type=int,
        default=FILES_PER_BATCH,
        metavar="FILES",
        help=about,
    )


def _raw_options(add: Callable) -> None:
    add("--raw", required=True, help="folder of the raw table")
    add(
        "--start-from",
        metavar="PARQUET",
        help="existing rows that a new raw table starts with",
    )
    _period_options(add)


def _star_options(add: Callable) -> None:
    add("--star", required=True, help="folder from which the star is served")


def _preview_options(add: Callable) -> None:
    add(
        "--preview",
        type=_preview_length,
        metavar="ROWS",
        help="show 1 to 100 rows of each table",
    )


def _feed_options(add: Callable) -> None:
    defaults = DEFAULT_SETTINGS
    add("--runs", help="Parquet table of the settings of the runs in --answers")
    add("--endpoint", default=DEFAULT_ENDPOINT, help="address of the feed")
    add("--parallel", type=int, default=8, help="requests in flight at once")
    add(
        "--resume-run",
        type=int,
        metavar="ID",
        help="finish a stopped or broken-off run",
    )
    add("--max-limit", type=int, default=defaults.max_limit, help="records per page")
    add(
        "--max-records",
        type=int,
        default=defaults.max_records,
        help="record cap; 0 for none",
    )
    add(
        "--max-retries",
        type=int,
        default=defaults.max_retries,
        help="attempts per page",
    )
    add(
        "--retry-delay",
        type=int,
        default=defaults.retry_delay,
        help="first wait in seconds",
    )
    add(
        "--incremental",
        action="store_true",
        help="add unseen keys instead of replacing all rows",
    )
    add(
        "--no-early-stop",
        dest="early_stop",
        action="store_false",
        help="read past old pages",
    )
    add(
        "--keep-partial",
        action="store_true",
        help="load what was read even if a run broke off",
    )
    _record_options(add)


def _filter_options(add: Callable) -> None:
    add("--facility-id")
    add("--generator")
    add("--plant-key", type=int)
    add("--plant-name", help="text that the name contains, in any case")
    add(
        "--name-is-regex",
        action="store_true",
        help="read --plant-name as a regular expression",
    )
    add(
        "--start-date", metavar="YYYY-MM-DD", help="first day on which events may start"
    )
    add("--end-date", metavar="YYYY-MM-DD", help="last day on which events may start")


def _add_load_commands(command: Callable) -> None:
    for loading in (
        command(commands.ingest, _raw_options, _feed_options),
        command(
            commands.refresh,
            _raw_options,
            _star_options,
            _preview_options,
            _feed_options,
        ),
    ):
        add = loading.add_mutually_exclusive_group(required=True).add_argument
        add(
            "--landing",
            help="fetch the remote feed, keeping its answers in this folder",
        )
        add(
            "--answers",
            help="read a landing folder or a table of answers instead of fetching",
        )

    add = command(commands.backfill, _raw_options, _record_options).add_argument
    add(
        "--answers",
        required=True,
        help="a landing folder, or a Parquet table of answers",
    )
    add(
        "--runs",
        help="Parquet table of the runs' settings; a landing folder has its own",
    )

    add = command(commands.merge, _raw_options).add_argument
    add(
        "--arrivals",
        required=True,
        help="Parquet table of reports with batch and record ids",
    )
    add(
        "--compact",
        action="store_true",
        help="keep only each key's last row, even over stored",
    )

    add = command(commands.validate, _input_options).add_argument
    add("--output", required=True, help="folder for the clean and the quarantined rows")

    add = command(
        commands.model, _input_options, _star_options, _preview_options
    ).add_argument
    add("--strict", action="store_true", help="fail if a unit has several names")

    add = command(commands.follow, _raw_options, _stream_options).add_argument
    add(
        "--arrivals",
        required=True,
        help="folder in which Parquet files of reports land",
    )
    add("--star", help="folder in which to republish the star after each batch")

    add = command(commands.watch, _stream_options).add_argument
    add("table", choices=commands.LIVE_TABLES)
    add(
        "--landing",
        required=True,
        help="folder in which Parquet files or a fetch's answers land",
    )
    add("--output", required=True, help="folder of the live table")


def _add_read_commands(command: Callable) -> None:
    previewing = command(commands.preview, _period_options)
    previewing.add_argument(
        "--rows", type=_preview_length, default=DEFAULT_PREVIEW_ROWS
    )
    copying = command(commands.copy, _period_options)
    copying.add_argument("--output", required=True, help="folder for the new tables")
    for reading in (previewing, copying):
        add = reading.add_mutually_exclusive_group(required=True).add_argument
        add("--raw", help="a raw table")
        add("--star", help="folder from which a star is served")

    add = command(commands.query, _star_options, _filter_options).add_argument
    add("--page", type=int, default=1)
    add(
        "--limit",
        type=int,
        default=DEFAULT_LIMIT,
        help="events per page, from 1 to 1000",
    )
    add(
        "--warehouse-names",
        action="store_true",
        help="name fields PlantKey, DateKey and so on",
    )

    add = command(commands.export, _star_options, _filter_options).add_argument
    add("--output", required=True, help="folder of the export")
    add("--format", choices=["json", "pages"], default="json")

    command(commands.report, _star_options)

    add = command(commands.run).add_argument
    add("name", nargs="?")
    add("--data", help="the dataset folder")
    add("--output", help="write the whole result to this new Parquet folder")
    add(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print without --output",
    )

    add = command(commands.superseded).add_argument
    add("folder")
    add(
        "--keep",
        type=int,
        default=2,
        metavar="VERSIONS",
        help="versions to keep readable",
    )


def build_parser() -> argparse.ArgumentParser:
    """Describe the commands and their options."""
    parser = argparse.ArgumentParser(prog="idlewatt", description=idlewatt.__doc__)
    parser.add_argument("--log-file", help="also append the log to this file")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(job: Callable, *option_groups: Callable) -> argparse.ArgumentParser:
        added = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        added.set_defaults(job=job)
        for add_options in option_groups:
            add_options(added.add_argument)
        return added

    _add_load_commands(command)
    _add_read_commands(command)
    return parser
