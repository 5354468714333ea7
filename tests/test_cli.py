import shlex

import pytest

from footing.cli.commands import main
from footing.sources.keyed_table import KeyedTable
from tests.compare import collect_sorted_rows
from tests.records import (
    utc_time,
    make_profile_save,
    make_record,
    make_score_event,
    write_data_dir,
)

ADA, BEN = "ada@home.test", "ben@home.test"

SCORES_ARG = "--scores {data}/score_feed.parquet"
CHANGES_ARG = "--changes {data}/change_feed.parquet"
SNAPSHOT_ARG = "--snapshot {data}/set_snapshot.parquet"
FEED_ARGS = f"{SCORES_ARG} {CHANGES_ARG}"
RUN_ONCE_ARGS = "--once --checkpoint {work}/checkpoint --state-partitions 1"

# Map each command line to its expected output row count.
APPEND_COMMANDS = {
    f"risk-job {FEED_ARGS} {RUN_ONCE_ARGS} --lanes {ADA}=3 --lanes *=2": 4,
    f"join {FEED_ARGS} {RUN_ONCE_ARGS} --distinct-profiles": 2,
    f"bounded-join {FEED_ARGS} {RUN_ONCE_ARGS} --before 10m --after 0s --lateness 1d": 2,
    f"outer-join {FEED_ARGS} {RUN_ONCE_ARGS} --final": 5,
    f"gated-join {FEED_ARGS} {RUN_ONCE_ARGS} --gate {{work}}/gate": 4,
    f"sql 'SELECT * FROM scores WHERE score > 10' {FEED_ARGS} {RUN_ONCE_ARGS}": 1,
    f"sql 'SELECT customer, max(score) FROM scores GROUP BY 1' {FEED_ARGS} {RUN_ONCE_ARGS} --mode update": 2,
    f"archive {FEED_ARGS} {RUN_ONCE_ARGS}": 5,
    f"route {CHANGES_ARG} {RUN_ONCE_ARGS}": 2,
    f"dedupe {SCORES_ARG} {RUN_ONCE_ARGS} --batch-limit 1": 3,
    f"backfill {FEED_ARGS}": 4,
    f"resume {FEED_ARGS} --saved-positions {{data}}/reader_offsets.parquet"
    " --new-positions {work}/positions": 4,
    f"validate-changes {CHANGES_ARG} --quarantine {{work}}/rejected --load march": 2,
    f"validate-scores {SCORES_ARG} --quarantine {{work}}/rejected --load march": 3,
    f"compact {FEED_ARGS}": 5,
    f"profile-history {CHANGES_ARG}": 1,
    f"sorted-sets {SNAPSHOT_ARG} {CHANGES_ARG}": 1,
    "query risk_wire --data {data}": 4,
}
UPSERT_COMMANDS = {
    f"profile-table {SNAPSHOT_ARG} {CHANGES_ARG} {RUN_ONCE_ARGS}": 1,
    f"score-table {SCORES_ARG} {RUN_ONCE_ARGS}": 3,
    f"latest-risk {FEED_ARGS} {RUN_ONCE_ARGS}": 1,
    f"risk-windows {FEED_ARGS} {RUN_ONCE_ARGS}": 4,
    f"visits {SCORES_ARG} {RUN_ONCE_ARGS} --pause 10m": 3,
    f"jump-alerts {SCORES_ARG} {RUN_ONCE_ARGS} --jump 20": 1,
    f"silences {SCORES_ARG} {RUN_ONCE_ARGS} --quiet 2d": 1,
    f"daily-summary {SCORES_ARG} --load march": 2,
    f"customer-sketches {SCORES_ARG}": 2,
}


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    events = [
        (ADA, 7.0, utc_time()),
        (ADA, 28.5, utc_time(minutes=20)),
        (BEN, 1.0, utc_time(days=3)),
    ]
    tables = {
        "score_feed": [
            make_record(make_score_event(*event), offset, event[2])
            for offset, event in enumerate(events)
        ],
        "change_feed": [
            make_record(make_profile_save(ADA, "1941-06-02"), offset)
            for offset in range(2)
        ],
    }
    return write_data_dir(tmp_path_factory.mktemp("cli"), tables)


@pytest.fixture
def run(spark, data, tmp_path):
    return lambda line: main(shlex.split(line.format(data=data, work=tmp_path)))


def command_of(line: str) -> str:
    return line.split()[0]


@pytest.mark.parametrize("line", APPEND_COMMANDS, ids=command_of)
def test_append_commands_write_expected_row_count(spark, run, output, line):
    run(f"{line} --output {output}")
    assert spark.read.parquet(output).count() == APPEND_COMMANDS[line]


@pytest.mark.parametrize("line", UPSERT_COMMANDS, ids=command_of)
def test_upsert_commands_write_expected_row_count(spark, run, output, line):
    run(f"{line} --output {output}")
    assert KeyedTable.open(spark, output).read().count() == UPSERT_COMMANDS[line]


def test_monitor_jobs_require_only_their_feed(run, capsys):
    run(f"profile-job {CHANGES_ARG} --once")
    assert f"|{ADA}|1941" in capsys.readouterr().out
    run(f"score-job {SCORES_ARG} --once")
    assert f"|{ADA}|28.5" in capsys.readouterr().out


def test_read_table_exports_keyed_table(spark, run, output):
    run(f"daily-summary {SCORES_ARG} --load march --output {{work}}/summary")
    run(f"read-table {{work}}/summary --output {output}")
    assert collect_sorted_rows(spark.read.parquet(output).select("max_score")) == [
        (1.0,),
        (28.5,),
    ]


def test_rejects_malformed_duration(run, capsys):
    with pytest.raises(SystemExit):
        run(f"score-job {SCORES_ARG} --interval soon")
    assert "expected a duration" in capsys.readouterr().err
