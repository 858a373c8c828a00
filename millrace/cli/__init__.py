"""Command-line interface: ``python -m millrace <job> [options]``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from millrace.cli.commands import COMMANDS
from millrace.session import build_session

log = logging.getLogger("millrace")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="millrace",
        description="Run a job. An argument @FILE stands for the lines of that file.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, (command, *option_groups) in COMMANDS.items():
        job_parser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        job_parser.set_defaults(command=command)
        for add_options in option_groups:
            add_options(job_parser)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job to completion. Return 0 on success, or 1 on invalid arguments or job failure."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        args = build_parser().parse_args(argv)
    except SystemExit as exc:
        return 1 if exc.code else 0
    try:
        query = args.command(build_session(f"millrace {args.job}"), args)
        if query is not None:
            query.awaitTermination()
    except Exception:
        log.exception("%s failed", args.job)
        return 1
    return 0
