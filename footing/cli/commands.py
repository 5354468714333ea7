"""CLI subcommands. Each takes its name from its handler and its help text from the docstring."""

from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from footing import schemas
from footing.catalog import QUERIES
from footing.cli.options import (
    CHANGES_OPTION,
    CONSOLE_OPTIONS,
    OUTPUT_DIR_OPTION,
    KAFKA_OPTION,
    SALT_BUCKETS_OPTION,
    MONITOR_OPTIONS,
    NARROW_CONSOLE_OPTIONS,
    OPTIONAL_OUTPUT_OPTION,
    OUTPUT_OPTION,
    SCORES_OPTION,
    SNAPSHOT_OPTION,
    STREAM_OPTIONS,
    Invocation,
    Option,
    duration_option,
    window_options,
)
from footing.operators.scores import parse_customer_scores
from footing.plans.matching.backfill import backfill_points
from footing.plans.matching.resume import resume_risk_job
from footing.plans.monitoring.accounts import write_daily_sketches
from footing.plans.quality.quarantine import quarantine_changes, quarantine_scores
from footing.plans.upkeep.compaction import compact_archive
from footing.plans.upkeep.daily_summary import apply_incremental_load
from footing.plans.upkeep.history import write_profile_history
from footing.plans.upkeep.sorted_sets import write_sorted_sets
from footing.session import build_session
from footing.sources.keyed_table import KeyedTable
from footing.sources.sinks import Sink
from footing.sources.tables import union_feeds
from footing.streaming.console import Console
from footing.streaming.customers.jumps import JUMP_ALERT_THRESHOLD, start_jump_alerts
from footing.streaming.customers.silences import (
    INACTIVITY_THRESHOLD,
    start_inactivity_job,
)
from footing.streaming.customers.visits import SESSION_GAP, start_visit_job
from footing.streaming.feeds.archive import start_archive_job
from footing.streaming.feeds.dedupe import start_dedupe_job
from footing.streaming.feeds.monitors import start_profile_job, start_score_job
from footing.streaming.feeds.routing import start_routing_job
from footing.streaming.joins.bounded import (
    DEFAULT_LATENESS,
    HOUR_WAIT_MATCH_WINDOW,
    MONTH_MATCH_WINDOW,
    mark_end_of_input,
    start_bounded_join,
    start_outer_join,
)
from footing.streaming.joins.late_records import (
    ALLOWED_LATENESS,
    LatenessGate,
    start_filtered_join,
)
from footing.streaming.joins.risk import (
    start_join_job,
    start_recoverable_risk_job,
    start_risk_job,
)
from footing.streaming.joins.views import start_sql_job, uses_salted_views
from footing.streaming.lanes import run_with_resalting
from footing.streaming.runner import await_termination
from footing.streaming.tables.latest_risk import start_latest_risk_upsert
from footing.streaming.tables.profiles import start_profile_upsert
from footing.streaming.tables.scores import start_score_upsert
from footing.streaming.tables.windows import start_risk_windows

CommandHandler = Callable[[Invocation], None]

PARSER = ArgumentParser(
    prog="footing", description="Spark jobs over the score and change feeds."
)
_SUBPARSERS = PARSER.add_subparsers(dest="command", required=True, metavar="COMMAND")

_DISTINCT_PROFILES_OPTION = Option(
    "--distinct-profiles",
    "ignore saves that repeat a known birth year",
    action="store_true",
)
_POSITIONS_OPTION = Option(
    "--positions",
    "a folder for the read positions; a new checkpoint goes on from those there",
)
_LATENESS_OPTION = duration_option(
    "--lateness", "how late a record may be", DEFAULT_LATENESS
)
_VALIDATION_OPTIONS = (
    OUTPUT_OPTION,
    Option("--quarantine", "where rejected records are appended", required=True),
    Option(
        "--load",
        "names this input; a rerun with the name replaces its rows",
        required=True,
    ),
)
_EXPORT_OPTION = Option(
    "--output", "a new folder for the rows as Parquet; without it they are printed"
)


def main(argv: Sequence[str] | None = None) -> None:
    args = PARSER.parse_args(argv)
    ctx = Invocation(build_session(f"footing {args.command}"), args)
    if ctx.lanes is not None:
        ctx.growing_lanes.pin(ctx.lanes)
    args.action(ctx)


def command(*options: Option) -> Callable[[CommandHandler], CommandHandler]:
    def register(handler: CommandHandler) -> CommandHandler:
        name = handler.__name__.replace("_", "-")
        summary = handler.__doc__
        parser = _SUBPARSERS.add_parser(name, help=summary, description=summary)
        parser.set_defaults(action=handler)
        for option in (*options, KAFKA_OPTION):
            option.add_to(parser)
        return handler

    return register


@command(CHANGES_OPTION, OPTIONAL_OUTPUT_OPTION, *MONITOR_OPTIONS, *CONSOLE_OPTIONS)
def profile_job(ctx: Invocation) -> None:
    """Show the email and birth year of every saved customer."""
    await_termination(start_profile_job(ctx.spark, ctx.changes, ctx.sink, ctx.settings))


@command(SCORES_OPTION, OPTIONAL_OUTPUT_OPTION, *MONITOR_OPTIONS, *CONSOLE_OPTIONS)
def score_job(ctx: Invocation) -> None:
    """Show the customer and score of every event."""
    await_termination(start_score_job(ctx.spark, ctx.scores, ctx.sink, ctx.settings))


@command(
    SCORES_OPTION,
    CHANGES_OPTION,
    OUTPUT_OPTION,
    *STREAM_OPTIONS,
    *CONSOLE_OPTIONS,
    SALT_BUCKETS_OPTION,
    _DISTINCT_PROFILES_OPTION,
    _POSITIONS_OPTION,
)
def risk_job(ctx: Invocation) -> None:
    """Publish a JSON record for the live graph whenever a score and a profile match."""
    distinct_profiles = ctx.options.distinct_profiles
    offsets_dir = ctx.options.positions
    if offsets_dir is None:
        _run_salted_stream(ctx, start_risk_job, ctx.sink, distinct_profiles)
    elif distinct_profiles:
        PARSER.error(
            "--positions cannot tell which saves --distinct-profiles has passed on"
        )
    else:
        _run_salted_stream(ctx, start_recoverable_risk_job, ctx.sink, offsets_dir)


@command(
    SCORES_OPTION,
    CHANGES_OPTION,
    OUTPUT_OPTION,
    *STREAM_OPTIONS,
    SALT_BUCKETS_OPTION,
    _DISTINCT_PROFILES_OPTION,
)
def join(ctx: Invocation) -> None:
    """Join scores to profiles and append the matches as typed rows."""
    _run_salted_stream(ctx, start_join_job, ctx.sink, ctx.options.distinct_profiles)


@command(
    SCORES_OPTION,
    CHANGES_OPTION,
    OUTPUT_OPTION,
    *STREAM_OPTIONS,
    SALT_BUCKETS_OPTION,
    *window_options(MONTH_MATCH_WINDOW),
    _LATENESS_OPTION,
)
def bounded_join(ctx: Invocation) -> None:
    """Append the matches within a time bound, evicting state that can no longer match."""
    _run_salted_stream(
        ctx, start_bounded_join, ctx.sink, ctx.window, ctx.options.lateness
    )


@command(
    SCORES_OPTION,
    CHANGES_OPTION,
    OUTPUT_OPTION,
    *STREAM_OPTIONS,
    SALT_BUCKETS_OPTION,
    *window_options(HOUR_WAIT_MATCH_WINDOW),
    _LATENESS_OPTION,
    Option(
        "--final",
        "like --once, and then release all waiting scores",
        action="store_true",
    ),
)
def outer_join(ctx: Invocation) -> None:
    """Append every score, with the birth year if a profile matches within the time bound."""
    time_bounds = ctx.window, ctx.options.lateness
    if not ctx.options.final:
        _run_salted_stream(ctx, start_outer_join, ctx.sink, *time_bounds)
        return
    settings = replace(ctx.settings, interval=None)
    await_termination(
        start_outer_join(ctx.spark, *ctx.feeds, ctx.sink, settings, *time_bounds)
    )
    mark_end_of_input(ctx.spark, settings)
    await_termination(
        start_outer_join(ctx.spark, *ctx.feeds, ctx.sink, settings, *time_bounds)
    )


@command(
    SCORES_OPTION,
    CHANGES_OPTION,
    OUTPUT_OPTION,
    *STREAM_OPTIONS,
    SALT_BUCKETS_OPTION,
    *window_options(MONTH_MATCH_WINDOW),
    Option(
        "--gate", "the folder for the admitted and the dropped records", required=True
    ),
    duration_option("--lateness", "how late a record may be", ALLOWED_LATENESS),
)
def gated_join(ctx: Invocation) -> None:
    """Run the bounded join on on-time records and store late records separately."""
    late_filter = LatenessGate(ctx.options.gate, ctx.options.lateness)
    job_args = (ctx.spark, *ctx.feeds, late_filter, ctx.sink, ctx.settings, ctx.window)
    run_with_resalting(lambda: start_filtered_join(*job_args), ctx.growing_lanes)


@command(
    Option("statement", "a query over envelopes, saves, profiles and scores"),
    SCORES_OPTION,
    CHANGES_OPTION,
    OPTIONAL_OUTPUT_OPTION,
    *MONITOR_OPTIONS,
    *NARROW_CONSOLE_OPTIONS,
    SALT_BUCKETS_OPTION,
    Option(
        "--mode",
        "aggregates need update",
        choices=["append", "update"],
        default="append",
    ),
)
def sql(ctx: Invocation) -> None:
    """Run a streaming SQL query over the decoded feeds."""
    statement = ctx.options.statement
    mode = ctx.options.mode
    if uses_salted_views(statement):
        _run_salted_stream(ctx, start_sql_job, ctx.sink, statement, mode)
    else:
        await_termination(
            start_sql_job(
                ctx.spark, *ctx.feeds, ctx.sink, ctx.settings, statement, mode
            )
        )


@command(SCORES_OPTION, CHANGES_OPTION, OUTPUT_DIR_OPTION, *STREAM_OPTIONS)
def archive(ctx: Invocation) -> None:
    """Archive every record of both feeds, partitioned by feed and day."""
    await_termination(
        start_archive_job(ctx.spark, *ctx.feeds, ctx.folder, ctx.settings)
    )


@command(CHANGES_OPTION, OUTPUT_DIR_OPTION, *STREAM_OPTIONS)
def route(ctx: Invocation) -> None:
    """Split the change feed into one directory per sorted set."""
    await_termination(
        start_routing_job(ctx.spark, ctx.changes, ctx.folder, ctx.settings)
    )


@command(SCORES_OPTION, OUTPUT_OPTION, *STREAM_OPTIONS)
def dedupe(ctx: Invocation) -> None:
    """Deduplicate score events."""
    await_termination(start_dedupe_job(ctx.spark, ctx.scores, ctx.sink, ctx.settings))


@command(SNAPSHOT_OPTION, CHANGES_OPTION, OUTPUT_DIR_OPTION, *STREAM_OPTIONS)
def profile_table(ctx: Invocation) -> None:
    """Upsert changes into the table of current profiles."""
    await_termination(
        start_profile_upsert(
            ctx.spark, ctx.snapshot, ctx.changes, ctx.folder, ctx.settings
        )
    )


@command(SCORES_OPTION, OUTPUT_DIR_OPTION, *STREAM_OPTIONS)
def score_table(ctx: Invocation) -> None:
    """Upsert score events into the table of current scores."""
    await_termination(
        start_score_upsert(ctx.spark, ctx.scores, ctx.folder, ctx.settings)
    )


@command(SCORES_OPTION, CHANGES_OPTION, OUTPUT_DIR_OPTION, *STREAM_OPTIONS)
def latest_risk(ctx: Invocation) -> None:
    """Maintain a table of each customer's latest score and birth year."""
    await_termination(
        start_latest_risk_upsert(ctx.spark, *ctx.feeds, ctx.folder, ctx.settings)
    )


@command(
    SCORES_OPTION,
    CHANGES_OPTION,
    OUTPUT_DIR_OPTION,
    *STREAM_OPTIONS,
    SALT_BUCKETS_OPTION,
)
def risk_windows(ctx: Invocation) -> None:
    """Aggregate risk by birth year over sliding 24-hour windows."""
    _run_salted_stream(ctx, start_risk_windows, ctx.folder)


@command(
    SCORES_OPTION,
    OUTPUT_DIR_OPTION,
    *STREAM_OPTIONS,
    duration_option("--pause", "more ends a visit", SESSION_GAP),
)
def visits(ctx: Invocation) -> None:
    """Sessionize score events into a table of customer visits."""
    await_termination(
        start_visit_job(
            ctx.spark, ctx.scores, ctx.folder, ctx.settings, ctx.options.pause
        )
    )


@command(
    SCORES_OPTION,
    OUTPUT_DIR_OPTION,
    *STREAM_OPTIONS,
    Option(
        "--jump", "the least rise that alerts", type=float, default=JUMP_ALERT_THRESHOLD
    ),
)
def jump_alerts(ctx: Invocation) -> None:
    """Maintain a table of alerts for sharp increases over a customer's previous score."""
    await_termination(
        start_jump_alerts(
            ctx.spark, ctx.scores, ctx.folder, ctx.settings, ctx.options.jump
        )
    )


@command(
    SCORES_OPTION,
    OUTPUT_DIR_OPTION,
    *STREAM_OPTIONS,
    duration_option("--quiet", "more is a silence", INACTIVITY_THRESHOLD),
)
def silences(ctx: Invocation) -> None:
    """Maintain a table of customer inactivity periods and when they ended."""
    threshold = ctx.options.quiet
    await_termination(
        start_inactivity_job(ctx.spark, ctx.scores, ctx.folder, ctx.settings, threshold)
    )


@command(SCORES_OPTION, CHANGES_OPTION, OUTPUT_DIR_OPTION)
def backfill(ctx: Invocation) -> None:
    """Backfill the graph points for the full history, partitioned by day."""
    backfill_points(ctx.score_records, ctx.change_records, ctx.folder)


@command(
    SCORES_OPTION,
    CHANGES_OPTION,
    OUTPUT_OPTION,
    Option(
        "--saved-positions",
        "the path of the positions that the jobs saved",
        required=True,
    ),
    Option(
        "--new-positions",
        "the folder for the positions that recovery reaches",
        required=True,
    ),
)
def resume(ctx: Invocation) -> None:
    """Recover the risk job from saved offsets after checkpoint loss, appending missed matches."""
    saved_offsets = ctx.spark.read.schema(schemas.READER_OFFSETS_SCHEMA).parquet(
        ctx.options.saved_positions
    )
    records = ctx.score_records, ctx.change_records
    resume_risk_job(*records, saved_offsets, ctx.sink, ctx.options.new_positions)


@command(CHANGES_OPTION, *_VALIDATION_OPTIONS)
def validate_changes(ctx: Invocation) -> None:
    """Split the change feed into valid profiles and quarantined records."""
    quarantine_sink = ctx.sink_at(ctx.options.quarantine)
    quarantine_changes(ctx.change_records, ctx.sink, quarantine_sink, ctx.options.load)


@command(SCORES_OPTION, *_VALIDATION_OPTIONS)
def validate_scores(ctx: Invocation) -> None:
    """Split the score feed into complete scores and quarantined records."""
    quarantine_sink = ctx.sink_at(ctx.options.quarantine)
    quarantine_scores(ctx.score_records, ctx.sink, quarantine_sink, ctx.options.load)


@command(SCORES_OPTION, CHANGES_OPTION, OUTPUT_DIR_OPTION)
def compact(ctx: Invocation) -> None:
    """Compact the feeds into an archive without redeliveries, verify it and print its manifest."""
    manifest = compact_archive(
        union_feeds(ctx.score_records, ctx.change_records), ctx.folder
    )
    Console().show(manifest)


@command(CHANGES_OPTION, OUTPUT_DIR_OPTION)
def profile_history(ctx: Invocation) -> None:
    """Write the version history of each profile."""
    write_profile_history(ctx.change_records, ctx.folder)


@command(SNAPSHOT_OPTION, CHANGES_OPTION, OUTPUT_DIR_OPTION)
def sorted_sets(ctx: Invocation) -> None:
    """Apply the change feed to the snapshot and write the resulting sorted sets."""
    write_sorted_sets(ctx.snapshot, ctx.change_records, ctx.folder)


@command(
    SCORES_OPTION,
    OUTPUT_DIR_OPTION,
    Option("--load", "names this input, for a rerun", required=True),
)
def daily_summary(ctx: Invocation) -> None:
    """Apply an incremental load of scores to the daily summary."""
    apply_incremental_load(ctx.score_records, ctx.options.load, ctx.folder)


@command(SCORES_OPTION, OUTPUT_DIR_OPTION)
def customer_sketches(ctx: Invocation) -> None:
    """Write daily sketches for estimating distinct customers over any date range."""
    write_daily_sketches(parse_customer_scores(ctx.score_records), ctx.folder)


@command(
    Option("name", "one of: %(choices)s", choices=sorted(QUERIES), metavar="NAME"),
    Option("--data", "the folder that holds the tables", required=True),
    _EXPORT_OPTION,
    *CONSOLE_OPTIONS,
)
def query(ctx: Invocation) -> None:
    """Run a named query against a data directory."""
    _show_or_write(ctx, QUERIES[ctx.options.name](ctx.spark, ctx.options.data))


@command(Option("path", "the folder of the table"), _EXPORT_OPTION, *CONSOLE_OPTIONS)
def read_table(ctx: Invocation) -> None:
    """Print or export the current rows of a keyed table maintained by a job."""
    _show_or_write(ctx, KeyedTable.open(ctx.spark, ctx.options.path).read())


@command(Option("path", "the folder of the table"))
def unused_folders(ctx: Invocation) -> None:
    """List a keyed table's unused directories from earlier runs, which are safe to delete."""
    for directory in KeyedTable.open(ctx.spark, ctx.options.path).unused_folders():
        print(directory)


def _run_salted_stream(
    ctx: Invocation,
    start_job: Callable[..., StreamingQuery],
    output: Sink | str,
    *extra_args: object,
) -> None:
    job_args = (ctx.spark, *ctx.feeds, output, ctx.settings, *extra_args)
    run_with_resalting(lambda: [start_job(*job_args)], ctx.growing_lanes)


def _show_or_write(ctx: Invocation, df: DataFrame) -> None:
    if ctx.options.output is None:
        ctx.console.show(df)
    else:
        df.write.parquet(ctx.options.output)
