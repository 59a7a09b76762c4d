"""Tests for report jobs, using small synthetic datasets and hand-computed results."""

from datetime import date, datetime, timedelta

import pytest

from statefold.queries.catalog import JOBS
from tests.compare import to_tuples
from tests.samples import (
    FEBRUARY,
    JUNE,
    MARCH,
    make_consumer,
    make_event,
    to_json_line,
    make_verification,
    write_dataset,
)

HOUR = timedelta(hours=1)
TICK = timedelta(microseconds=1)


@pytest.fixture
def report(spark, tmp_path):
    def run_report(job: str, events: list[dict], consumers: list[dict] = ()):
        data_dir = write_dataset(tmp_path, consumer_events=events, consumers=consumers)
        return JOBS[job](spark, data_dir)

    return run_report


def test_cohort_retention_counts_reactivated_consumer_in_original_cohort(report):
    october, november, december = (datetime(2024, month, 1) for month in (10, 11, 12))
    events = [
        *[make_event("stays", "Enabled", november - TICK)] * 2,
        make_event("returns", "Enabled", october),
        make_event("returns", "Disabled", november),
        make_event("returns", "Enabled", december),
        make_event("closes", "Enabled", december),
        make_event("closes", "Updated", december + HOUR),
        make_event("never", "Disabled", october),
    ]
    assert to_tuples(report("cohort_retention", events)) == [
        (date(2024, 10, 1), 0, 2, 2, 1.0),
        (date(2024, 10, 1), 1, 2, 1, 0.5),
        (date(2024, 10, 1), 2, 2, 2, 1.0),
        (date(2024, 12, 1), 0, 1, 0, 0.0),
    ]


def test_verification_funnel_requires_steps_in_order(report):
    pending = make_verification("pending")
    verified = make_verification("verified")
    events = [
        *[
            make_event(id, "Viewed", FEBRUARY, **pending)
            for id in ("all", "too early", "at once")
        ],
        make_event("all", "Enabled", FEBRUARY + HOUR, **verified),
        make_event("too early", "Enabled", FEBRUARY + HOUR),
        make_event("too early", "Viewed", FEBRUARY + 2 * HOUR, **verified),
        make_event("at once", "Enabled", FEBRUARY, **verified),
        make_event("waiting", "Viewed", MARCH, **pending),
    ]
    assert to_tuples(report("verification_funnel", events)) == [
        (FEBRUARY.date(), 3, 2, 1, 1.5),
        (MARCH.date(), 1, 0, 0, None),
    ]


def test_delivery_gap_exceeds_twelve_hours_and_backlog_excludes_boundaries(report):
    start = FEBRUARY + 12 * HOUR
    end = start + 12 * HOUR + TICK
    late_events = [
        make_event("c1", "Viewed", time)
        for time in (start, start + HOUR, start + HOUR, end)
    ]
    events = [make_event("c1", "Viewed", FEBRUARY), make_event("c1", "Viewed", start)]
    events += [event | {"received_at": end} for event in late_events]
    assert to_tuples(report("delivery_gaps", events)) == [(start, end, 43_200, 2)]


def test_winback_excludes_recently_disabled_malformed_and_in_use_emails(report):
    cutoff = datetime(2024, 10, 3)

    def make_disabled_consumer(id: str, email: str, disabled_at: datetime) -> dict:
        return make_consumer(
            id, status="disabled", email=email, disabled_at=disabled_at
        )

    consumers = [
        make_disabled_consumer("older", "twice@x", JUNE),
        make_disabled_consumer("newer", "Twice@x", cutoff),
        make_disabled_consumer("recent", "recent@x", cutoff + TICK),
        make_disabled_consumer("malformed", "no address", JUNE),
        make_disabled_consumer("shared", "shared@x", JUNE),
        make_consumer("holder", email=" SHARED@x"),
        make_consumer("by event", email="event@x"),
    ]
    assert to_tuples(
        report("winback_audience", [make_event("by event", "Disabled")], consumers)
    ) == [
        ("event@x", "by event", "Test One", FEBRUARY),
        ("twice@x", "newer", "Test One", cutoff),
    ]


def test_timestamp_ties_are_broken_by_payload_bytes_not_parsed_values(report):
    events = [
        make_event("c1", "Enabled", agent="z", phone="9"),
        make_event("c1", "Enabled", name1="n", phone="1"),
        make_event("c1", "Enabled", source="s"),
    ]
    merged_df = report("fold_partial_events", events).select(
        "agent", "name1", "phone", "source"
    )
    assert to_tuples(merged_df) == [("z", "n", "1", "s")]
    dropped_df = report("dropped_attribute_audit", events).select(
        "attribute_name", "event_value"
    )
    assert to_tuples(dropped_df) == [("name1", "n"), ("phone", "1")]


def test_purge_retains_consumers_recently_closed_or_reopened_in_either_feed(
    spark, tmp_path
):
    cutoff = datetime(2024, 1, 1)
    closed_at_by_id = {
        "due": cutoff - TICK,
        "recent": cutoff,
        "in log": JUNE,
        "in lines": JUNE,
    }
    # The last line is intentionally corrupt.
    lines = [
        to_json_line(make_event(id, "Disabled")) for id in ("in lines", "other")
    ] + ['{"id": "due"']
    data_dir = write_dataset(
        tmp_path,
        consumers=[
            make_consumer(id, status="closed", closed_at=time)
            for id, time in closed_at_by_id.items()
        ],
        consumer_events=[
            make_event("due", "Enabled", cutoff - TICK),
            make_event("due", "Viewed"),
            make_event("in log", "Enabled"),
        ],
        event_lines=[{"line_text": line} for line in lines],
    )
    counts = to_tuples(JOBS["purge_closed_consumers"](spark, data_dir))
    assert [row for row in counts if row[2] != row[3]] == [
        ("events", "due", 2, 0),
        ("table", "due", 1, 0),
    ]
    assert ("lines", None, 1, 1) in counts
