"""Shared CLI options and the command context built from them."""

import re
from argparse import SUPPRESS, ArgumentParser, ArgumentTypeError, Namespace
from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from footing import schemas
from footing.operators.risk_join import JoinLanes, MatchWindow
from footing.operators.skew import Lanes
from footing.sources.feeds import Feed, create_feed
from footing.sources.scratch import new_scratch_path
from footing.sources.sinks import Sink, sink_at
from footing.streaming.console import TRUNCATING_PRINTER, PREVIEW_PRINTER, Console
from footing.streaming.lanes import AdaptiveSalting
from footing.streaming.runner import RunSettings

_DURATION_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}
_ADDRESS_HELP = "a path or kafka://host:port/topic"
_ACCOUNT_WILDCARD = "*"


class Option:
    """A reusable set of arguments for ``ArgumentParser.add_argument``."""

    def __init__(self, name: str, help_text: str, **kwargs: Any):
        default = kwargs.get("default")
        default_suffix = (
            " (default: %(default)s)" if default and default != SUPPRESS else ""
        )
        self._name = name
        self._details = {"help": help_text + default_suffix, **kwargs}

    def add_to(self, parser: ArgumentParser) -> None:
        parser.add_argument(self._name, **self._details)


def duration(text: str) -> timedelta:
    match = re.fullmatch(r"(\d+(?:\.\d+)?)([smhd])", text)
    if match is None:
        raise ArgumentTypeError(
            f"expected a duration such as 30s, 10m, 720h or 21d, got {text!r}"
        )
    return timedelta(**{_DURATION_UNITS[match[2]]: float(match[1])})


def assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def number_or_all(text: str) -> int | None:
    return None if text == "all" else int(text)


def lane_count(text: str) -> tuple[str, int]:
    email, _, num_buckets = text.rpartition("=")
    return email, int(num_buckets)


def duration_option(name: str, help_text: str, default: timedelta) -> Option:
    return Option(name, help_text, type=duration, default=default, metavar="DURATION")


def window_options(default: MatchWindow) -> tuple[Option, Option]:
    return (
        duration_option(
            "--before", "how long before a score a profile matches", default.before
        ),
        duration_option(
            "--after", "how long after a score a profile matches", default.after
        ),
    )


SCORES_OPTION = Option("--scores", f"the score feed: {_ADDRESS_HELP}", required=True)
CHANGES_OPTION = Option("--changes", f"the change feed: {_ADDRESS_HELP}", required=True)
SNAPSHOT_OPTION = Option(
    "--snapshot", "the path of the store's snapshot", required=True
)

OUTPUT_OPTION = Option(
    "--output", f"where rows are appended: {_ADDRESS_HELP}", required=True
)
OPTIONAL_OUTPUT_OPTION = Option(
    "--output", f"where rows are appended as well: {_ADDRESS_HELP}"
)
OUTPUT_DIR_OPTION = Option("--output", "the folder that the job keeps", required=True)

KAFKA_OPTION = Option(
    "--kafka-option",
    "passed to the Kafka connector, as for credentials; may be repeated",
    type=assignment,
    action="append",
    default=[],
    metavar="NAME=VALUE",
)
SALT_BUCKETS_OPTION = Option(
    "--lanes",
    f"spread an account's scores over N tasks, {_ACCOUNT_WILDCARD} for every other account;"
    " may be repeated. Accounts that turn out busy get more lanes in any case",
    type=lane_count,
    action="append",
    metavar="EMAIL=N",
)

_TRIGGER_OPTIONS = (
    Option("--once", "take what the feeds hold now and stop", action="store_true"),
    duration_option("--interval", "the least time between batches", timedelta(0)),
    Option("--batch-limit", "the most records (Kafka) or files in one batch", type=int),
    Option(
        "--state-partitions",
        "the tasks that hold state; fixed at the first start",
        type=int,
    ),
    Option(
        "--state-in-memory",
        "keep state on the heap, not in RocksDB",
        action="store_true",
    ),
)
STREAM_OPTIONS = (
    Option("--checkpoint", "a restart continues from this folder", required=True),
    *_TRIGGER_OPTIONS,
)
MONITOR_OPTIONS = (
    Option("--checkpoint", "without it, every start reads from the beginning"),
    *_TRIGGER_OPTIONS,
)
_CONSOLE_ROWS_OPTION = Option(
    "--console-rows",
    f"print only this many rows of each batch, or 'all' (default: all, or {PREVIEW_PRINTER.rows} if"
    " --output keeps them)",
    type=number_or_all,
    default=SUPPRESS,
)
_CONSOLE_WIDTH_HELP = "cut cells to this many characters, or 'all'"
CONSOLE_OPTIONS = (
    _CONSOLE_ROWS_OPTION,
    Option("--console-width", _CONSOLE_WIDTH_HELP, type=number_or_all),
)
NARROW_CONSOLE_OPTIONS = (
    _CONSOLE_ROWS_OPTION,
    Option(
        "--console-width",
        _CONSOLE_WIDTH_HELP,
        type=number_or_all,
        default=TRUNCATING_PRINTER.width,
    ),
)


@dataclass(frozen=True)
class Invocation:
    """The Spark session and parsed options for a command.

    A command should only access the properties backed by options it declares.
    """

    spark: SparkSession
    options: Namespace

    @property
    def scores(self) -> Feed:
        return self._feed_at(self.options.scores)

    @property
    def changes(self) -> Feed:
        return self._feed_at(self.options.changes)

    @property
    def feeds(self) -> tuple[Feed, Feed]:
        return self.scores, self.changes

    @property
    def score_records(self) -> DataFrame:
        return self.scores.batch(self.spark)

    @property
    def change_records(self) -> DataFrame:
        return self.changes.batch(self.spark)

    @property
    def snapshot(self) -> DataFrame:
        return self.spark.read.schema(schemas.SET_SNAPSHOT_SCHEMA).parquet(
            self.options.snapshot
        )

    @property
    def sink(self) -> Sink:
        return self.sink_at(self.options.output)

    @property
    def folder(self) -> str:
        return self.options.output

    @property
    def window(self) -> MatchWindow:
        return MatchWindow(self.options.before, self.options.after)

    @property
    def lanes(self) -> JoinLanes | None:
        hot_key_buckets = dict(getattr(self.options, "lanes", None) or [])
        if not hot_key_buckets:
            return None
        default_buckets = hot_key_buckets.pop(_ACCOUNT_WILDCARD, 1)
        return JoinLanes(scores=Lanes(hot_key_buckets, default_buckets))

    @property
    def growing_lanes(self) -> AdaptiveSalting:
        return AdaptiveSalting(self.spark, *self.feeds, self.settings)

    @property
    def console(self) -> Console:
        default_max_rows = None if self.options.output is None else PREVIEW_PRINTER.rows
        max_rows = getattr(self.options, "console_rows", default_max_rows)
        return Console(max_rows, getattr(self.options, "console_width", None))

    @cached_property
    def settings(self) -> RunSettings:
        return RunSettings(
            checkpoint=self.options.checkpoint
            or new_scratch_path(self.spark, "checkpoint"),
            interval=None if self.options.once else self.options.interval,
            state_partitions=self.options.state_partitions,
            state_on_disk=not self.options.state_in_memory,
            console=self.console,
        )

    def sink_at(self, address: str | None) -> Sink:
        return sink_at(address, dict(self.options.kafka_option))

    def _feed_at(self, address: str) -> Feed:
        batch_limit = getattr(self.options, "batch_limit", None)
        return create_feed(address, batch_limit, dict(self.options.kafka_option))
