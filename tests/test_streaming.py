"""Tests for streaming jobs with late events, restarts and replayed micro-batches."""

import os
import time
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from statefold.cli import main
from statefold.queries.streams import STREAM_CONSUMER_SESSIONS_SQL
from statefold.schema import EVENT_LOG_SCHEMA
from statefold.sources.arrivals import stream_event_log, stream_lines
from statefold.streaming.consumers import (
    ConsumerSessions,
    SuppressionFeed,
    VerificationReminders,
)
from statefold.streaming.ingest import ChangeIngest, EventDeduplication, StateUpsert
from statefold.streaming.job import StreamJob
from statefold.streaming.monitors import HourlyStatusCounts
from tests.compare import assert_same, to_records, count_rows_read, run_sql, to_tuples
from tests.samples import (
    FEBRUARY,
    JUNE,
    MARCH,
    make_arrow_table,
    make_consumer,
    make_consumer_df,
    make_event,
    to_json_line,
    make_verification,
    write_dataset,
)

MINUTE = timedelta(minutes=1)


@pytest.fixture
def location(tmp_path) -> str:
    return str(tmp_path / "job")


@pytest.fixture
def inbox(tmp_path) -> Path:
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def deliver(spark, inbox):
    """Return a helper that writes any given events to a new file and runs a job until caught up."""

    def write_and_process(job: StreamJob, *events: dict) -> None:
        if events:
            file_index = len(list(inbox.iterdir()))
            pq.write_table(
                make_arrow_table(events, EVENT_LOG_SCHEMA),
                inbox / f"{file_index}.parquet",
            )
        job.catch_up(stream_event_log(spark, str(inbox)))

    return write_and_process


def simulate_crash_before_commit(job: StreamJob, batch_id: int) -> None:
    """Delete a batch's checkpoint commit to simulate a crash between its write and its commit."""
    commits_dir = Path(job.location, "progress", "commits")
    (commits_dir / str(batch_id)).unlink()
    (commits_dir / f".{batch_id}.crc").unlink(missing_ok=True)


def deliver_recent_then_old_file(inbox: Path, write_event, run_job) -> None:
    """Write c1 to a new file, then c2 to a file backdated a year, restarting the job in between."""
    for id, age in (("c1", timedelta(0)), ("c2", timedelta(days=365))):
        write_event(inbox / id, make_event(id, "Disabled"))
        os.utime(inbox / id, (time.time() - age.total_seconds(),) * 2)
        run_job()
    run_job()


def test_backdated_json_lines_file_is_processed_once(spark, location, inbox):
    job = ChangeIngest(spark, location)
    deliver_recent_then_old_file(
        inbox,
        lambda path, event: path.write_text(to_json_line(event)),
        lambda: job.catch_up(stream_lines(spark, str(inbox))),
    )
    assert to_tuples(job.result().select("id")) == [("c1",), ("c2",)]


def test_backdated_event_log_file_is_processed_once(spark, location, inbox, deliver):
    job = HourlyStatusCounts(spark, location)
    deliver_recent_then_old_file(
        inbox,
        lambda path, event: pq.write_table(
            make_arrow_table([event], EVENT_LOG_SCHEMA), path
        ),
        lambda: deliver(job),
    )
    assert to_tuples(job.result()) == [(FEBRUARY, "disabled", 2, 0)]


def test_cli_follow_processes_backdated_file(spark, location, inbox):
    table_args = ["--table", "followed_consumers", "--location", f"{location}-table"]
    deliver_recent_then_old_file(
        inbox,
        lambda path, event: path.write_text(to_json_line(event)),
        lambda: main(
            ["follow", *table_args, "--events", str(inbox), "--progress", location]
        ),
    )
    assert to_tuples(spark.table("followed_consumers").select("id")) == [
        ("c1",),
        ("c2",),
    ]


def test_each_line_is_ingested_exactly_once(spark, location, inbox):
    line = to_json_line(make_event("c1", "Enabled"))
    # The truncated line is intentionally corrupt.
    for name, lines in {"a": [line, line, "", "{}"], "b": [line, line[:9]]}.items():
        (inbox / name).write_text("\n".join(lines))
        ChangeIngest(spark, location).catch_up(stream_lines(spark, str(inbox)))

    job = ChangeIngest(spark, location)
    simulate_crash_before_commit(job, 1)
    job.catch_up(stream_lines(spark, str(inbox)))
    assert to_tuples(job.result().select("id", "status")) == [("c1", "enabled")] * 3
    assert to_tuples(job.unusable_lines()) == [
        (line[:9], "corrupt", 1),
        ("{}", "untimed", 0),
    ]


def test_late_and_replayed_events_do_not_revert_status(new_table, location, deliver):
    job = StateUpsert(new_table(), location)
    deliver(
        job, make_event("c1", "Enabled", MARCH), make_event("c2", "Enabled", FEBRUARY)
    )
    deliver(
        job,
        make_event("c1", "Updated"),
        make_event("c2", "Updated"),
        make_event("c3", "Enabled", email=""),
    )
    records = to_records(job.result())
    assert [(row["id"], row["status"]) for row in records] == [
        ("c1", "enabled"),
        ("c2", "closed"),
    ]

    simulate_crash_before_commit(job, 1)
    deliver(job)
    assert to_records(job.result()) == records
    assert to_tuples(job.rejected_events().select("id", "faults")) == [
        ("c3", "bad_email")
    ]


def test_duplicates_are_dropped_after_restart(spark, location, deliver):
    old_event = make_event("c1", None, JUNE)
    new_event = make_event("c1", "", JUNE)
    deliver(
        EventDeduplication(spark, location),
        old_event,
        old_event,
        make_event("c1", None, MARCH),
    )
    job = EventDeduplication(spark, location)
    deliver(
        job,
        old_event | {"timestamp": "2023-06-01T09:00:00+09:00", "received_at": MARCH},
        new_event,
    )
    assert to_tuples(job.result().select("reason", "event_time")) == [
        ("", JUNE),
        (None, JUNE),
        (None, MARCH),
    ]


def test_hot_key_is_deduplicated_without_sending_payloads_to_python(spark, tmp_path):
    skewed_events = [make_event("c1", "Enabled")] * 5000 + [make_event("c2", "Enabled")]
    (tmp_path / "flood").mkdir()
    pq.write_table(
        make_arrow_table(skewed_events, EVENT_LOG_SCHEMA),
        tmp_path / "flood" / "events.parquet",
    )
    job = EventDeduplication(spark, str(tmp_path / "job"))
    query = job.start(
        stream_event_log(spark, str(tmp_path / "flood")), availableNow=True
    )
    query.awaitTermination()

    assert to_tuples(job.result().select("id")) == [("c1",), ("c2",)]
    _, before_shuffle = query._jsq.explainInternal(False).split("Exchange")
    assert "ArrowEvalPython [is_repeated(digest#" in before_shuffle


def test_hourly_counts_are_correct_after_compaction_and_replay(
    spark, location, deliver
):
    job = HourlyStatusCounts(spark, location)
    job.condense_every = 2
    assert job.result().isEmpty()

    deliver(job, make_event("c1", "Enabled"), make_event("c1", "Viewed", MARCH))
    for _ in range(2):
        deliver(
            job,
            make_event(None, "Enabled", FEBRUARY + 59 * MINUTE)
            | {"received_at": MARCH},
        )
    simulate_crash_before_commit(job, 2)
    deliver(job)
    assert to_tuples(job.result()) == [
        (FEBRUARY, "enabled", 3, 2),
        (MARCH, "unmapped", 1, 0),
    ]


def test_late_event_merges_two_sessions(spark, location, deliver):
    job = ConsumerSessions(spark, location)
    end = FEBRUARY + 60 * MINUTE
    deliver(job, make_event("c1", "Enabled"), make_event("c1", "Viewed", end))
    assert to_tuples(job.result()) == [
        ("c1", FEBRUARY, FEBRUARY, 1, "enabled"),
        ("c1", end, end, 1, None),
    ]
    deliver(job, make_event("c1", "Disabled", FEBRUARY + 30 * MINUTE))
    assert to_tuples(job.result()) == [("c1", FEBRUARY, end, 3, "disabled")]
    changes_df = job.output.changes(1).select("event_count", "sign")
    assert to_tuples(changes_df) == [(1, -1), (1, -1), (3, 1)]
    assert all("/output/" in file for file in job.result().inputFiles())


def test_sessionizing_hot_key_does_not_rescan_other_consumers(
    large_scale_spark, location, deliver, tmp_path
):
    job = ConsumerSessions(large_scale_spark, location)
    normal_events = [
        make_event(f"c{n % 200}", "Enabled", JUNE + n * MINUTE) for n in range(4000)
    ]
    bot_events = [
        make_event("bot", "Viewed", JUNE + 20 * n * MINUTE)
        for n in range(500)
        if n % 100
    ]
    assert count_rows_read(
        job.spark, lambda: deliver(job, *normal_events, *bot_events)
    ) < 6 * len(normal_events + bot_events)

    # The hot key has few events in this batch. The timestamp "soon" is intentionally invalid.
    late_events = [make_event("bot", "Disabled", JUNE + 2000 * MINUTE)] * 2 + [
        make_event(None, "Enabled"),
        make_event("", None),
        make_event("c1", "Updated") | {"timestamp": "soon"},
    ]
    assert count_rows_read(job.spark, lambda: deliver(job, *late_events)) < 4 * len(
        normal_events + bot_events
    )
    changes_df = job.output.changes(1).select("id", "event_count", "sign")
    assert to_tuples(changes_df) == [
        ("", 1, 1),
        ("bot", 200, 1),
        ("bot", 99, -1),
        ("bot", 99, -1),
    ]

    deliver(job, make_event(None, "Enabled"))
    data_dir = write_dataset(
        tmp_path, consumer_events=normal_events + bot_events + late_events
    )
    assert_same(job.result(), run_sql(STREAM_CONSUMER_SESSIONS_SQL, data_dir))


def test_suppression_feed_emits_only_affected_addresses(spark, location, deliver):
    consumers_df = make_consumer_df(
        spark, make_consumer("c1", email="A@x"), make_consumer("c2", email="b@x")
    )
    job = SuppressionFeed(consumers_df, location)
    deliver(
        job, make_event("c1", "Disabled", email="a@x"), make_event("c2", "Disabled")
    )
    deliver(job, make_event("c3", "Updated", MARCH, email="a@x"))
    simulate_crash_before_commit(job, 1)
    deliver(job)
    assert to_tuples(job.output.changes(1).select("mail_to", "sign")) == [
        ("a@x", -1),
        ("a@x", 1),
    ]
    assert to_tuples(job.result()) == [
        ("a@x", FEBRUARY, MARCH, 2, True),
        ("b@x", FEBRUARY, FEBRUARY, 1, False),
    ]


def test_late_arriving_verification_retracts_reminder(spark, location, deliver):
    job = VerificationReminders(spark, location)
    due_at = FEBRUARY + timedelta(hours=72)
    deliver(
        job,
        *[
            make_event(id, "Viewed", **make_verification("pending"))
            for id in ("c1", "c2")
        ],
    )
    assert job.result(now=due_at - MINUTE).isEmpty()
    assert job.result(now=due_at).count() == 2

    verified = make_verification("verified")
    deliver(
        job,
        make_event("c1", None, due_at, **verified),
        make_event("c2", None, due_at + MINUTE, **verified),
    )
    assert to_tuples(job.result(now=MARCH)) == [("c2", FEBRUARY, due_at)]
