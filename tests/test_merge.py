"""Tests for the merge rules, using explicit cases and a Python reference implementation."""

from datetime import timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from statefold.operators.merge import MergePolicy, UpdateRule, compact_changes, upsert
from statefold.plans.events import get_latest_changes
from statefold.plans.rebuild import replay_events, build_row_history
from statefold.plans.state import LATEST_EVENT_WINS, apply_events
from statefold.schema import CONSUMER_SCHEMA
from tests.compare import index_by_key, to_records, to_tuples
from tests.samples import (
    FEBRUARY,
    JUNE,
    MARCH,
    make_consumer,
    make_consumer_df,
    make_event,
    make_event_df,
    frame,
)

STORED_CONSUMER = make_consumer("c1")
MAY = JUNE - timedelta(days=31)


def make_minimal_row(**overrides) -> dict:
    """Build a c1 row created and updated in February, with other columns null unless overridden."""
    audit_columns = {
        "created_at": FEBRUARY,
        "updated_at": FEBRUARY,
        "created_at_year": 2024,
    }
    return (
        dict.fromkeys(CONSUMER_SCHEMA.names) | {"id": "c1"} | audit_columns | overrides
    )


def with_status(row: dict, status: str, updated_at) -> dict:
    null_columns = dict.fromkeys(["source", "agent", "enabled_at", "disabled_at"])
    return (
        row
        | null_columns
        | {"status": status, "updated_at": updated_at, f"{status}_at": updated_at}
    )


CLOSED_CONSUMER = make_minimal_row(
    status="closed",
    email="new@example.com",
    created_at=JUNE,
    enabled_at=JUNE,
    closed_at=FEBRUARY,
    created_at_year=2023,
)

CASES = {
    "a new consumer is inserted": (
        [],
        [make_event("c1", "Enabled", phone="5")],
        [make_minimal_row(status="enabled", phone="5", enabled_at=FEBRUARY)],
    ),
    "a new consumer may be closed at once": (
        [],
        [make_event("c1", "Updated")],
        [make_minimal_row(status="closed", closed_at=FEBRUARY)],
    ),
    "disabling keeps the profile": (
        [STORED_CONSUMER],
        [make_event("c1", "Disabled", email="new@example.com")],
        [with_status(STORED_CONSUMER, "disabled", FEBRUARY)],
    ),
    "closing erases what it leaves out": (
        [STORED_CONSUMER],
        [make_event("c1", "Updated", email="new@example.com")],
        [CLOSED_CONSUMER],
    ),
    "reopening keeps the closing time": (
        [CLOSED_CONSUMER],
        [make_event("c1", "Enabled", MARCH)],
        [with_status(CLOSED_CONSUMER, "enabled", MARCH)],
    ),
    "an older event overwrites": (
        [STORED_CONSUMER],
        [make_event("c1", "Disabled", MAY)],
        [with_status(STORED_CONSUMER, "disabled", MAY)],
    ),
    "a later event without status hides a change": (
        [STORED_CONSUMER],
        [
            make_event(id, *args)
            for id in ("c1", "c2")
            for args in [("Updated",), ("Viewed", MARCH)]
        ],
        [STORED_CONSUMER],
    ),
    "earlier events of a batch fill nothing in": (
        [],
        [make_event("c1", "Enabled", JUNE, phone="5"), make_event("c1", "Disabled")],
        [make_minimal_row(status="disabled", disabled_at=FEBRUARY)],
    ),
    "an event without id does nothing": (
        [STORED_CONSUMER],
        [make_event(None, "Enabled")],
        [STORED_CONSUMER],
    ),
    "an empty batch does nothing": ([STORED_CONSUMER], [], [STORED_CONSUMER]),
}


@pytest.mark.parametrize("case", CASES)
def test_merge_applies_rules_idempotently(spark, case):
    stored, events, expected = CASES[case]
    for target_rows in (stored, expected):
        merged_df = apply_events(
            make_consumer_df(spark, *target_rows), make_event_df(spark, *events)
        )
        assert to_records(merged_df) == expected


def test_guarded_upsert_skips_stale_changes(spark):
    event_times = {
        "older": JUNE - timedelta(microseconds=1),
        "same": JUNE,
        "newer": MARCH,
        "new": MAY,
    }
    target_df = make_consumer_df(spark, *map(make_consumer, ["older", "same", "newer"]))
    events_df = make_event_df(
        spark, *[make_event(id, "Disabled", ts) for id, ts in event_times.items()]
    )
    merged_df = upsert(
        target_df, get_latest_changes(events_df), LATEST_EVENT_WINS
    ).where("status = 'disabled'")
    assert index_by_key(merged_df, "id").keys() == {"same", "newer", "new"}


def test_row_history_breaks_timestamp_ties_by_payload(any_spark):
    tied_events = [
        make_event("c1", "Enabled", JUNE, phone=text, agent=text) for text in "aBbaC"
    ]
    events_df = make_event_df(
        any_spark, *tied_events, make_event("c1", "Disabled", MARCH, agent="later")
    )
    history_df = build_row_history(events_df)
    assert to_tuples(history_df.select("status", "phone", "agent", "valid_to")) == [
        ("disabled", "B", "later", None),
        ("enabled", "B", "b", MARCH),
    ]
    assert to_records(
        history_df.where("valid_to IS NULL").drop("valid_to")
    ) == to_records(replay_events(events_df))


ROW_SCHEMA = "key int, kind string, x int, y int, z int"
UPDATED_COLUMNS_BY_KIND = {"a": ("kind", "x", "y"), "b": ("kind", "y")}
POLICY = MergePolicy(
    "key",
    tuple(
        UpdateRule(kind, f"kind = '{kind}'", columns)
        for kind, columns in UPDATED_COLUMNS_BY_KIND.items()
    ),
)
values = st.none() | st.integers(0, 5)
kinds = st.sampled_from(["a", "b", "other", None])
rows = st.fixed_dictionaries(
    {"key": values, "kind": kinds, "x": values, "y": values, "z": values}
)


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    stored=st.lists(rows, max_size=4), changes=st.lists(rows, min_size=12, max_size=30)
)
def test_compacted_changes_match_sequential_upserts(spark, stored, changes):
    expected = {row["key"]: row for row in stored if row["key"] is not None}
    target_df = frame(spark, expected.values(), ROW_SCHEMA)
    for change in changes:
        key, kind = change["key"], change["kind"]
        if key is not None and kind in UPDATED_COLUMNS_BY_KIND:
            expected[key] = expected.get(key, change) | {
                name: change[name] for name in UPDATED_COLUMNS_BY_KIND[kind]
            }

    sequenced_changes = [change | {"turn": seq} for seq, change in enumerate(changes)]
    compacted_df = compact_changes(
        frame(spark, sequenced_changes, f"{ROW_SCHEMA}, turn int"), POLICY, ["turn"]
    )
    assert index_by_key(upsert(target_df, compacted_df, POLICY), "key") == expected


def test_compact_changes_rejects_guarded_policy(spark):
    with pytest.raises(ValueError, match="Guarded"):
        compact_changes(make_consumer_df(spark), LATEST_EVENT_WINS, ["updated_at"])
