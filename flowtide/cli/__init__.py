"""Command-line interface: ``python -m flowtide <command>``. Uses standard Spark configuration."""

import logging
from collections.abc import Sequence
from contextlib import nullcontext

from flowtide.cli import commands
from flowtide.cli.arguments import build_parser
from flowtide.history.dashboard import DataUnavailableError
from flowtide.runtime import scratch_scope


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, clean up its intermediate data, and return its exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("flowtide").setLevel(logging.INFO)
    needs_spark = args.action is not commands.list_queries
    try:
        with scratch_scope(commands.session()) if needs_spark else nullcontext():
            return args.action(args) or 0
    except DataUnavailableError as exc:
        raise SystemExit(str(exc)) from exc
