"""Command-line interface: ``python -m monthcast <job> --input DIR --output DIR ...``."""

from __future__ import annotations

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from monthcast.cli import batch, streams, transfers
from monthcast.session import build_session


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="monthcast", description="Month-end sales forecasting jobs."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for command in (*batch.commands, *transfers.commands, *streams.commands):
        subparser = subparsers.add_parser(
            command.name, help=command.help, description=command.help
        )
        command.configure(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("monthcast").setLevel(logging.INFO)
    args.job(build_session(), args)
