"""Shared CLI option definitions, so that each option is consistent across commands."""

from __future__ import annotations

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from monthcast.codes import NET_SALES
from monthcast.jobs.daily import Stage
from monthcast.operators.smoothing import Search
from monthcast.periods import checked_month
from monthcast.queries.catalog import QUERIES
from monthcast.schemas import INPUT_SCHEMAS
from monthcast.sources.csv_dialect import LINE_ENDS, Dialect
from monthcast.sources.csv_pieces import SPLIT_BYTES

Job = Callable[[SparkSession, Namespace], None]


def json_file(path: str) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))


_DATE_OPTION = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_MONTH_OPTION = {"type": checked_month, "metavar": "YYYYMM"}
_FLAG_OPTION = {"action": "store_true", "default": False}

# Options without a default are required.
OPTIONS = {
    "--input": {"help": "folder to read"},
    "--output": {"help": "folder to write under"},
    "--name": {
        "choices": list(QUERIES),
        "metavar": "QUERY",
        "help": "one of %(choices)s",
    },
    "--deliveries": {
        "nargs": "+",
        "metavar": "NAME",
        "help": "files or folders under --input",
    },
    "--incremental": {
        **_FLAG_OPTION,
        "help": "read only the fact files that no earlier run has read",
    },
    # CSV files
    "--piece-bytes": {
        "type": int,
        "default": SPLIT_BYTES,
        "help": "most bytes of CSV per task",
    },
    "--encoding": {
        "default": "utf-8",
        "help": "%(default)s, or a one-byte code such as cp1252",
    },
    "--line-end": {
        "choices": list(LINE_ENDS),
        "default": "lf",
        "help": "lf also reads CR LF",
    },
    "--stray-quotes": {
        **_FLAG_OPTION,
        "help": "take a quote in the middle of a field for text",
    },
    "--rejected": {
        "default": None,
        "metavar": "PATH",
        "help": "set faulty records aside here",
    },
    # Periods
    "--run-date": {
        **_DATE_OPTION,
        "default": date.today(),
        "help": "today unless given",
    },
    "--run-dates": {**_DATE_OPTION, "nargs": 2, "help": "first and last run date"},
    "--history-start": {
        **_DATE_OPTION,
        "help": "first day that the forecasts train on",
    },
    "--cutoff": {**_DATE_OPTION, "help": "first held-out day"},
    "--month": {**_MONTH_OPTION, "help": "booking month"},
    "--months": {**_MONTH_OPTION, "nargs": 2, "help": "first and last booking month"},
    "--open-months": {
        **_MONTH_OPTION,
        "nargs": "+",
        "help": "booking months to rebuild",
    },
    "--deflator-months": {
        **_MONTH_OPTION,
        "nargs": "+",
        "help": "booking months to pool",
    },
    # Models
    "--indicator": {"default": NET_SALES, "help": "%(default)s unless given"},
    "--horizon": {
        "type": int,
        "default": 7,
        "help": "days to forecast; %(default)s unless given",
    },
    "--method": {
        "choices": [method.value for method in Search],
        "default": Search.GRID.value,
        "help": "how to choose the smoothing weights; %(default)s unless given",
    },
    "--train-on-proforma": {
        **_FLAG_OPTION,
        "help": "train on the adjusted history, not on the facts",
    },
    # Reruns
    "--batch-id": {"help": "name under which the batch counts once"},
    "--resume": {
        **_FLAG_OPTION,
        "help": "reuse the scan of the facts from a run that stopped",
    },
    "--last-stage": {
        "choices": [stage.value for stage in Stage],
        "default": Stage.LEGACY_SYNC.value,
        "help": "stop after this stage",
    },
    # Databases
    "--url": {"help": "JDBC URL of the database"},
    "--jdbc-options": {
        "type": json_file,
        "default": {},
        "metavar": "FILE",
        "help": "JSON file of further JDBC options, such as the user and password",
    },
    "--sql": {"help": "query that gives the table's rows, in the database's dialect"},
    "--into": {"choices": list(INPUT_SCHEMAS), "help": "input table to replace"},
    "--table": {"help": "database table to refill"},
    "--split": {
        "nargs": 3,
        "default": None,
        "metavar": ("COLUMN", "LOWER", "UPPER"),
        "help": "read in parallel, by ranges of a numeric or date column",
    },
    # Streams
    "--landing": {"help": "folder in which new Parquet files arrive"},
    "--every": {
        "default": None,
        "metavar": "INTERVAL",
        "help": "keep running and look for files this often, such as '1 minute'",
    },
}
CSV_FLAGS = (
    "--piece-bytes",
    "--encoding",
    "--line-end",
    "--stray-quotes",
    "--rejected",
)


def csv_options(args: Namespace) -> dict:
    """Convert the parsed ``CSV_FLAGS`` to keyword arguments for the CSV loaders."""
    dialect = Dialect(args.encoding, LINE_ENDS[args.line_end], args.stray_quotes)
    return {
        "piece_bytes": args.piece_bytes,
        "dialect": dialect,
        "rejected_path": args.rejected,
    }


@dataclass(frozen=True)
class Command:
    """A job and its options. The function's name and docstring become the command name and help."""

    job: Job
    flags: Sequence[str]

    @property
    def name(self) -> str:
        return self.job.__name__.replace("_", "-")

    @property
    def help(self) -> str | None:
        return self.job.__doc__

    def configure(self, parser: ArgumentParser) -> None:
        parser.set_defaults(job=self.job)
        for flag in self.flags:
            parser.add_argument(
                flag, required="default" not in OPTIONS[flag], **OPTIONS[flag]
            )


class CommandGroup(list[Command]):
    """A group of commands and their shared options."""

    def __init__(self, *shared_flags: str) -> None:
        super().__init__()
        self._shared_flags = shared_flags

    def add(self, *flags: str) -> Callable[[Job], Job]:
        """Return a decorator that registers a job as a command with these additional options."""

        def register(job: Job) -> Job:
            self.append(Command(job, (*self._shared_flags, *flags)))
            return job

        return register
