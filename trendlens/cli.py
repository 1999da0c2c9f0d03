"""Run the trending-video reports, analyses and streams from the command line."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from trendlens.catalog import QUERIES
from trendlens.plans.archive_checks import audit_folder, load_with_quarantine
from trendlens.plans.archive_run import ResumableRun, run_reports
from trendlens.session import build_session
from trendlens.sources.categories import read_category_folder
from trendlens.sources.csv_export import BACKSLASH_ESCAPE
from trendlens.streaming.alerts import CrossRegionMatches, ViewMilestoneAlerts
from trendlens.streaming.deduplication import RecordDeduplicator
from trendlens.streaming.ingest import ArchiveIngest, LateRowRouter
from trendlens.streaming.job import StreamJob, read_parquet_stream
from trendlens.streaming.rankings import BestRatedVideos, MonthlyTopTags, TopVideos
from trendlens.streaming.spells import ChannelSpells
from trendlens.streaming.totals import ChannelViews, WeeklyTopCategory

STREAMS: dict[str, Callable[..., StreamJob]] = {
    "top-videos": TopVideos,
    "weekly-top-category": WeeklyTopCategory,
    "monthly-top-tags": MonthlyTopTags,
    "channel-views": ChannelViews,
    "best-rated-videos": BestRatedVideos,
    "channel-spells": ChannelSpells,
    "view-milestones": ViewMilestoneAlerts,
    "cross-region-matches": CrossRegionMatches,
    "distinct-records": RecordDeduplicator,
    "late-row-routing": LateRowRouter,
}

_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the process arguments by default) and run the selected command."""
    arguments = _build_parser().parse_args(argv)
    arguments.run(arguments)


def _run_reports(arguments: argparse.Namespace) -> None:
    """Write the six reports of every dataset in a folder of CSV files, as <dataset>-<report>.json."""
    job_args = (
        build_session(),
        arguments.input_dir,
        arguments.output_dir,
        arguments.escape,
    )
    if arguments.resume:
        ResumableRun(*job_args).run()
    else:
        run_reports(*job_args)


def _run_audit(arguments: argparse.Namespace) -> None:
    """Validate the files in a folder and report the reason for each failure."""
    _write_or_show(
        audit_folder(build_session(), arguments.input_dir, arguments.escape),
        arguments.save,
    )


def _run_load(arguments: argparse.Namespace) -> None:
    """Load a folder of CSV files into a clean table and a quarantine."""
    counts = load_with_quarantine(
        build_session(), arguments.input_dir, arguments.output_dir, arguments.escape
    )
    _write_or_show(counts, arguments.save)


def _run_ingest(arguments: argparse.Namespace) -> None:
    """Append the CSV files that arrive in a folder to a snapshot table."""
    job = ArchiveIngest(
        build_session(), arguments.output_dir, arguments.input_dir, arguments.escape
    )
    _run_stream(job, job.watch(), arguments.every)


def _stream(arguments: argparse.Namespace) -> None:
    """Run a streaming job on the Parquet deliveries that arrive in a folder."""
    job_type = STREAMS[arguments.name]
    needs_categories = "categories" in inspect.signature(job_type).parameters
    if needs_categories and not arguments.categories:
        raise SystemExit(f"{arguments.name} needs --categories")
    spark = build_session()
    lookups = (
        [read_category_folder(spark, arguments.categories)] if needs_categories else []
    )
    job = job_type(spark, arguments.output_dir, *lookups)
    _run_stream(job, read_parquet_stream(spark, arguments.input_dir), arguments.every)


def _run_query(arguments: argparse.Namespace) -> None:
    """Run a query on a folder of Parquet tables."""
    query = QUERIES[arguments.name]
    options = _get_query_options(query)
    query_kwargs = {}
    for name, _, raw_value in (setting.partition("=") for setting in arguments.set):
        if name not in options:
            raise SystemExit(
                f"{arguments.name} has no option {name}; it has: {', '.join(options) or 'none'}"
            )
        query_kwargs[name] = (
            date.fromisoformat(raw_value) if options[name] is date else raw_value
        )
    _write_or_show(
        query(build_session(), arguments.input_dir, **query_kwargs), arguments.save
    )


def _list_queries(_: argparse.Namespace) -> None:
    """List the queries and their options."""
    for name, query in QUERIES.items():
        print(name, *(f"[{option}]" for option in _get_query_options(query)))
        print("   ", inspect.getdoc(query))


def _get_query_options(query: Callable[..., DataFrame]) -> dict[str, type]:
    parameters = inspect.signature(query).parameters.values()
    return {
        option.name: option.annotation
        for option in parameters
        if option.default is not option.empty
    }


def _write_or_show(result: DataFrame, path: str | None) -> None:
    if path:
        result.write.parquet(path)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=40)


def _run_stream(job: StreamJob, stream: DataFrame, interval: str | None) -> None:
    if interval:
        job.start(stream, processingTime=interval)
        job.spark.streams.awaitAnyTermination()
    else:
        job.catch_up(stream)
        _write_or_show(job.result(), None)


def _build_parser() -> argparse.ArgumentParser:
    argument_specs = {
        "input_dir": {"help": "the folder to read"},
        "output_dir": {"help": "the folder to write to"},
        "--escape": {
            "default": BACKSLASH_ESCAPE,
            "help": "the character before a quote in a quoted field",
        },
        "--resume": {
            "action": "store_true",
            "help": "record finished files, and skip those on record",
        },
        "--save": {
            "metavar": "PATH",
            "help": "write the whole result as Parquet instead of showing its start",
        },
        "--set": {
            "action": "append",
            "default": [],
            "metavar": "OPTION=VALUE",
            "help": "set a query option",
        },
        "--every": {
            "metavar": "INTERVAL",
            "help": "keep running, with a batch per interval such as '1 minute'",
        },
        "--categories": {
            "metavar": "FOLDER",
            "help": "the folder of the category JSON files",
        },
    }
    parser = argparse.ArgumentParser(prog="trendlens", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        handler: Callable[[argparse.Namespace], None],
        *arguments: str,
        names: Sequence[str] = (),
    ):
        command = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        if names:
            command.add_argument(
                "name", choices=names, metavar="name", help=", ".join(names)
            )
        for argument in arguments:
            command.add_argument(argument, **argument_specs[argument])

    add_command(
        "reports", _run_reports, "input_dir", "output_dir", "--escape", "--resume"
    )
    add_command("audit", _run_audit, "input_dir", "--escape", "--save")
    add_command("load", _run_load, "input_dir", "output_dir", "--escape", "--save")
    add_command("ingest", _run_ingest, "input_dir", "output_dir", "--escape", "--every")
    add_command(
        "stream",
        _stream,
        "input_dir",
        "output_dir",
        "--categories",
        "--every",
        names=list(STREAMS),
    )
    add_command(
        "query", _run_query, "input_dir", "--set", "--save", names=list(QUERIES)
    )
    add_command("list", _list_queries)
    return parser
