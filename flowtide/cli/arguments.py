"""Argument parsing for the CLI subcommands."""

from argparse import ArgumentParser
from collections.abc import Callable
from pathlib import Path

from flowtide.cli import commands
from flowtide.functions.epoch import date_to_millis, parse_date
from flowtide.history.forecasts import CHART_DATES
from flowtide.plans.catalog import REPORTS
from flowtide.queries import discover_queries


def build_parser() -> ArgumentParser:
    """Build the CLI parser; the parsed namespace exposes the subcommand's handler as ``action``."""
    parser = ArgumentParser(
        prog="flowtide", description="Forecast and analyse network flows."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action: Callable, *argument_groups: Callable
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for add_group in argument_groups:
            add_group(subparser)
        return subparser

    add_command(
        "import",
        commands.import_tables,
        _add_upstream_arguments,
        _add_warehouse_arguments,
    )

    load_parser = add_command("load", commands.load, _add_warehouse_arguments)
    load_parser.add_argument("kind", choices=["flows", "attributes"])
    load_parser.add_argument("files", help="a file, folder or pattern")

    ingest_parser = add_command(
        "ingest",
        commands.ingest,
        _add_upstream_arguments,
        _add_warehouse_arguments,
        _add_retention_argument,
    )
    ingest_parser.add_argument(
        "--late-rows", action="store_true", help="also merge flows below the mark"
    )

    run_parser = add_command(
        "run",
        commands.run,
        _add_upstream_arguments,
        _add_warehouse_arguments,
        _add_retention_argument,
        _add_fit_arguments,
        _add_publish_arguments,
    )
    run_parser.add_argument("run", choices=["hourly", *commands.CONFIGURABLE_RUNS])

    report_parser = add_command(
        "report",
        commands.report,
        _add_upstream_arguments,
        _add_warehouse_arguments,
        _add_fit_arguments,
        _add_publish_arguments,
    )
    report_parser.add_argument("names", nargs="+", choices=REPORTS, metavar="name")

    series_parser = add_command(
        "series", commands.series, _add_warehouse_arguments, _add_fit_arguments
    )
    series_parser.add_argument("name", choices=REPORTS, metavar="name")
    series_parser.add_argument(
        "keys", nargs="+", type=_parse_key_value, metavar="key=value"
    )
    series_parser.add_argument(
        "--output", required=True, help="new folder for the four outputs"
    )

    summary_parser = add_command(
        "summary", commands.summary, _add_warehouse_arguments, _add_output_arguments
    )
    summary_parser.add_argument(
        "mode", choices=sorted({spec.mode.name for spec in REPORTS.values()})
    )
    summary_parser.add_argument("start", help="first run date, as year-month-day")
    summary_parser.add_argument("end", help="the date after the last")

    add_command(
        "combinations",
        commands.combinations,
        _add_warehouse_arguments,
        _add_output_arguments,
    )
    add_command(
        "trend",
        commands.trend,
        _add_warehouse_arguments,
        _add_series_arguments,
        _add_output_arguments,
    )
    charts_parser = add_command(
        "charts",
        commands.charts,
        _add_warehouse_arguments,
        _add_series_arguments,
        _add_output_arguments,
    )
    charts_parser.add_argument(
        "--dates", type=int, default=CHART_DATES, help="dates of history, 1 to 30"
    )

    stream_parser = add_command(
        "stream", commands.stream, _add_data_argument, _add_warehouse_arguments
    )
    stream_parser.add_argument("into", choices=["store", *commands.LIVE_TABLES])
    stream_parser.add_argument(
        "--interval", help='such as "10 minutes"; by default, stop when caught up'
    )

    query_parser = add_command(
        "query", commands.query, _add_data_argument, _add_output_arguments
    )
    query_parser.add_argument("name", choices=discover_queries(), metavar="name")

    add_command("list", commands.list_queries)
    add_command("unused", commands.unused, _add_warehouse_arguments)
    return parser


def _add_data_argument(parser: ArgumentParser) -> None:
    parser.add_argument("--data", required=True, help="folder of the input tables")


def _add_upstream_arguments(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add("--data", required=True, help="folder or JDBC address of the input tables")
    add(
        "--database-settings",
        type=Path,
        help="JSON file with options, quote and connections",
    )


def _add_warehouse_arguments(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add("--warehouse", required=True, help="folder of the stores and outputs")
    add(
        "--days-per-segment",
        type=int,
        default=1,
        help="days in each new folder of a store",
    )


def _add_series_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("name", choices=REPORTS, metavar="name")
    parser.add_argument("keys", nargs="*", type=_parse_key_value, metavar="key=value")


def _add_retention_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--retention-days", type=int, help="history that the flow store keeps"
    )


def _add_fit_arguments(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "--cut-off",
        type=_parse_date_to_millis,
        metavar="DATE",
        help="see only the flows of earlier days",
    )
    add(
        "--tracked-applications",
        type=lambda text: tuple(text.split(",")),
        metavar="A,B",
    )
    add("--horizon", type=int, help="points to forecast and to hold out")
    add("--length-gate", type=int, help="a series needs more points than this")


def _add_publish_arguments(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "--run-date",
        type=parse_date,
        help="year-month-day that outputs carry; default today",
    )
    add(
        "--override-forecast", action="store_true", help="replace even a newer forecast"
    )
    add("--override-scores", action="store_true", help="replace the score history")
    add(
        "--scores-only",
        dest="write_outputs",
        action="store_false",
        help="write no other outputs",
    )
    add(
        "--resume",
        action="store_true",
        help="skip reports that finished under this date",
    )
    add(
        "--publish",
        metavar="ADDRESS",
        help="JDBC address to which finished reports are copied",
    )


def _add_output_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", help="new folder for the result; by default it is shown"
    )
    parser.add_argument("--format", choices=commands.FORMATS, default="parquet")


def _parse_date_to_millis(text: str) -> int:
    return date_to_millis(parse_date(text))


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value
