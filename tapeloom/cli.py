"""Command-line interface for running routine jobs on a store, or any plan by name.

A store is a directory containing the tables, topics, quarantine and streaming checkpoints.
"""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tapeloom.config import (
    BOOK_DEPTH,
    CHANNELS,
    DATATYPES,
    EXCHANGES,
    INSTRUMENT,
    Subscription,
)
from tapeloom.jobs.backfill import backfill_factors, backfill_levels
from tapeloom.jobs.closing_books import ClosingBooks
from tapeloom.jobs.maintenance import (
    archive_days,
    compact,
    import_history,
    merge_missing,
)
from tapeloom.jobs.quality_run import run_checks
from tapeloom.plans import (
    EXPORTED_DATATYPES,
    books,
    ingestion,
    learning,
    live,
    quality,
    research,
    tables,
)
from tapeloom.runtime import build_session, new_scratch_dir
from tapeloom.sources.dataset import Dataset
from tapeloom.sources.quarantine import Quarantine
from tapeloom.sources.warehouse import Warehouse
from tapeloom.streaming.catalog import LIVE_TABLES, start_live_table
from tapeloom.streaming.ingest import Locations, ingest_feed

MAX_DISPLAY_ROWS = 200


def get_all_plans() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all plan functions, keyed by name."""
    return {
        name: plan
        for module in (ingestion, tables, quality, books, research, live, learning)
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and not name.startswith("_")
    }


class Commands:
    """Subcommand handlers that share the parsed arguments. The Spark session is created lazily."""

    def __init__(self, args: argparse.Namespace) -> None:
        self.args = args

    def provision(self) -> None:
        """Create any missing tables and optionally load exported history."""
        self._warehouse.provision()
        if self.args.input:
            import_history(self._input, self._warehouse, EXPORTED_DATATYPES)

    def ingest(self) -> None:
        """Stream the landed feed through topics into the tables, resuming from the last checkpoint."""
        args = self.args
        subscription = Subscription(args.exchanges, args.symbols, args.channels)
        ingest_feed(self._feed, self._store, subscription, args.depth, args.every)

    def watch(self) -> None:
        """Keep a live table up to date, resuming from the last checkpoint."""
        args = self.args
        _show(start_live_table(args.table, self._feed, args.store, args.every).result())

    def check(self) -> None:
        """Report latency, sequence gaps and stream alignment."""
        output = self.args.output or new_scratch_dir(self._spark, "checks")
        _show(run_checks(self._warehouse, output, self.args.as_of).orderBy(*INSTRUMENT))
        print(f"The full reports are in {output}")

    def backfill(self) -> None:
        """Backfill level and factor rows from recorded book messages, overwriting the affected days."""
        backfill_levels(self._input, self._warehouse, self._quarantine, self.args.depth)
        backfill_factors(self._input, self._warehouse)

    def close(self) -> None:
        """Update the daily closing books table from recorded book messages."""
        ClosingBooks(self._spark, f"{self.args.store}/closing_books").update(
            self._input.raw("book")
        )

    def merge(self) -> None:
        """Insert missing trades from replayed message bus deliveries."""
        merge_missing(self._input.deliveries(), self._warehouse, self._quarantine)

    def compact(self) -> None:
        """Deduplicate deliveries and compact daily partitions into fewer, clustered files."""
        compact(self._warehouse, DATATYPES, self.args.days)

    def archive(self) -> None:
        """Move daily partitions before a cutoff date to the store's archive."""
        archive = Warehouse(
            self._spark, f"{self.args.store}/archive", self.args.exchanges
        )
        archive_days(self._warehouse, archive, self.args.keep_from)

    def clear(self) -> None:
        """Remove all rows from all tables."""
        self._warehouse.clear()

    def sql(self) -> None:
        """Run a Spark SQL statement on the tables."""
        self._warehouse.register()
        self._deliver(self._spark.sql(self.args.statement))

    def run(self) -> None:
        """Run a plan on an input folder."""
        self._deliver(get_all_plans()[self.args.plan](self._spark, self.args.input))

    def plans(self) -> None:
        """List the plans."""
        for name, plan in get_all_plans().items():
            print(f"{name:30}{inspect.getdoc(plan)}")

    @cached_property
    def _spark(self) -> SparkSession:
        return SparkSession.getActiveSession() or build_session()

    @property
    def _store(self) -> Locations:
        return Locations.under(self.args.store)

    @property
    def _warehouse(self) -> Warehouse:
        return Warehouse(self._spark, self._store.tables, self.args.exchanges)

    @property
    def _quarantine(self) -> Quarantine:
        return Quarantine(self._spark, self._store.quarantine)

    @property
    def _input(self) -> Dataset:
        return Dataset(self._spark, self.args.input, self.args.exchanges)

    @property
    def _feed(self) -> Dataset:
        stream_options = (
            {"maxBytesPerTrigger": self.args.batch_bytes}
            if self.args.batch_bytes
            else {}
        )
        return self._input.streaming(**stream_options)

    def _deliver(self, df: DataFrame) -> None:
        if self.args.output:
            df.write.parquet(self.args.output)
        else:
            _show(df)


_OPTIONS = {
    "store": {"help": "folder of the tables, topics, quarantine and checkpoints"},
    "input": {"help": "folder of Parquet input"},
    "plan": {
        "choices": sorted(get_all_plans()),
        "metavar": "plan",
        "help": "see the command plans",
    },
    "table": {"choices": list(LIVE_TABLES)},
    "statement": {"help": "tables are named like alder_trades"},
    "keep_from": {"type": date.fromisoformat, "help": "the first day that stays"},
    "--input": {"help": "folder of exported tables"},
    "--exchanges": {"nargs": "+", "help": f"default: {' '.join(EXCHANGES)}"},
    "--symbols": {"nargs": "+", "help": "default: all"},
    "--channels": {"nargs": "+", "choices": CHANNELS, "default": CHANNELS},
    "--depth": {
        "type": int,
        "default": BOOK_DEPTH,
        "help": "levels per side that are stored",
    },
    "--every": {"help": "keep running, at an interval such as '10 seconds'"},
    "--batch-bytes": {"help": "most input to take at once"},
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "ISO time, UTC unless it says; default: now",
    },
    "--days": {"nargs": "+", "type": date.fromisoformat, "help": "default: all"},
    "--output": {"help": "new folder to write Parquet to"},
    "--yes": {
        "action": "store_true",
        "required": True,
        "help": "confirm that all rows are to go",
    },
}

_COMMANDS = {
    Commands.provision: "store --input --exchanges",
    Commands.ingest: "store input --exchanges --symbols --channels --depth --every --batch-bytes",
    Commands.watch: "store input table --every --batch-bytes",
    Commands.check: "store --exchanges --as-of --output",
    Commands.backfill: "store input --exchanges --depth",
    Commands.close: "store input",
    Commands.merge: "store input --exchanges",
    Commands.compact: "store --exchanges --days",
    Commands.archive: "store keep_from --exchanges",
    Commands.clear: "store --exchanges --yes",
    Commands.sql: "store statement --exchanges --output",
    Commands.run: "plan input --output",
    Commands.plans: "",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = argparse.ArgumentParser(prog="tapeloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command, exchanges=EXCHANGES)
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)
    args.command(Commands(args))


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=False)
