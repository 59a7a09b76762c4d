"""Tests for parsing timestamps, payloads and event files. The malformed inputs are synthetic."""

import json
from datetime import UTC, date, datetime, timedelta
from itertools import product

import pytest
from pyspark.sql.functions import col

from statefold.functions.times import parse_date, parse_timestamp
from statefold.interval import DEFAULT_START, ArgumentError, Interval
from statefold.plans.events import (
    to_change_rows,
    filter_by_interval,
    get_latest_changes,
    with_payload,
)
from statefold.sources.json_lines import read_json_events
from tests.compare import index_by_key, to_records, to_tuples
from tests.samples import (
    FEBRUARY,
    JUNE,
    MARCH,
    make_consumer,
    make_event,
    make_event_df,
    frame,
    make_verification,
)

ONE_MICROSECOND = timedelta(microseconds=1)


def evaluate_on_texts(spark, column_fn, texts) -> dict:
    df = frame(spark, [(text,) for text in texts], "text string")
    return dict(to_tuples(df.select("text", column_fn(col("text")))))


def test_parse_timestamp_normalizes_to_utc(any_spark):
    unparseable = [
        None,
        "",
        "now",
        "2024",
        "1706745600",
        "12:30:00",
        "2024/02/01",
        "2023-02-29",
    ]
    expected = dict.fromkeys(
        [*unparseable, "2024-02-01T24:00:00Z", "2024-02-01 noon"]
    ) | {
        "2024-02-01": FEBRUARY,
        "2024-02-01 00:00:00": FEBRUARY,
        "2024-02-01T00:00:00.000001Z": FEBRUARY + ONE_MICROSECOND,
        "2024-02-01T09:00:00+09:00": FEBRUARY,
        "2024-01-31 18:30:00.0000009-05:30": FEBRUARY,
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
    }
    assert evaluate_on_texts(any_spark, parse_timestamp, expected) == expected


def test_parse_date_accepts_partial_dates_and_timestamps(any_spark):
    expected = dict.fromkeys(
        ["", "unknown", "1990/05/06", "1990-02-30", "19900506"]
    ) | {
        "1990": date(1990, 1, 1),
        "1990-05": date(1990, 5, 1),
        "1990-05-06": date(1990, 5, 6),
        "1990-05-06T23:30:00-08:00": date(1990, 5, 6),
    }
    assert evaluate_on_texts(any_spark, parse_date, expected) == expected


def test_interval_arguments_default_to_full_history():
    start = FEBRUARY.replace(tzinfo=UTC)
    now = MARCH.replace(tzinfo=UTC)
    assert Interval.from_arguments([], now) == Interval(DEFAULT_START, now)
    assert Interval.from_arguments([str(FEBRUARY)], now) == Interval(start, now)
    assert Interval.from_arguments([str(MARCH), str(FEBRUARY)]) == Interval(now, start)


@pytest.mark.parametrize(
    "arguments",
    [["2024-02-01"], ["2024-02-30 00:00:00"], ["last week"], [str(MARCH)] * 3],
)
def test_interval_rejects_invalid_arguments(arguments):
    with pytest.raises(ArgumentError):
        Interval.from_arguments(arguments)


def test_interval_bounds_are_inclusive_in_any_timezone(spark):
    events_df = make_event_df(
        spark,
        make_event("before", "Enabled", FEBRUARY - ONE_MICROSECOND),
        make_event("start", "Enabled") | {"timestamp": "2024-01-31T12:00:00-12:00"},
        make_event("end", "Enabled") | {"timestamp": "2024-03-02T02:00:00+14:00"},
        make_event("after", "Enabled", MARCH.replace(hour=12) + ONE_MICROSECOND),
        make_event("unreadable", "Enabled") | {"timestamp": "2024-02-31"},
    )
    filtered_df = filter_by_interval(
        events_df, Interval(FEBRUARY, MARCH.replace(hour=12))
    )
    assert index_by_key(filtered_df, "id").keys() == {"start", "end"}
    assert filter_by_interval(events_df, Interval(MARCH, FEBRUARY)).isEmpty()
    assert (
        filter_by_interval(events_df, Interval(datetime.min, datetime.max)).count() == 4
    )


@pytest.mark.parametrize("names", [(), ("phone", "address_zip")])
def test_with_payload_handles_irregular_and_malformed_json(spark, names):
    all_null = (None, None)
    expected = {
        '{"phone": " 5 ", "address": ["tag", {"zip": "001"}, {"zip": "2"}]}': (
            " 5 ",
            "001",
        ),
        '{"phone": 12, "address": [{"zip": "tag"}, {"zip": 100}]}': ("12", "100"),
        '{"phone": {"b": [1, true], "a": null}}': ('{"b":[1,true],"a":null}', None),
        json.dumps({"address": json.dumps(["tag", {"zip": "001"}])}): (None, "001"),
        r'{"phone": "a\"é"}': ('a"é', None),
        '{"phone": "5", "address": {"zip": "001"}}': ("5", None),
        '{"phone": "5", "address": ["tag", 7]}': ("5", None),
        '{"phone": null, "address": [{"zip": "001"}]}': all_null,
        '{"Phone": "5", "other": {"phone": "5"}}': all_null,
        '{"phone": "5", "address": ["tag", {"zip": "0': all_null,
        '{"phone": "5"} and more': all_null,
        '{"phone": "5"},{"phone": "6"}': all_null,
        "{'phone': '5'}": all_null,
        '[{"phone": "5"}]': all_null,
        "": all_null,
        None: all_null,
    }
    parsed_df = with_payload(
        frame(spark, [(text,) for text in expected], "event string"), *names
    )
    assert {
        row["event"]: (row["phone"], row["address_zip"])
        for row in to_records(parsed_df)
    } == expected


def test_mutated_payload_yields_attributes_only_if_valid_json(spark):
    def parse_phone(text: str) -> str | None:
        try:
            return json.loads(text).get("phone")
        except ValueError:
            return None

    payload = '{"phone":"5","name1":{"a":true},"address":["x",{"zip":1.5,"city":"c"},null],"z":[0]}'
    mutations = {payload[:index] for index in range(len(payload))} | {
        payload[:index] + char + payload[index + num_deleted :]
        for index, char, num_deleted in product(
            range(len(payload) + 1), ["", *'{}[]",:\\\tx'], (0, 1)
        )
    }
    mutations |= {
        payload + suffix
        for suffix in (",null]} x", ",{}]}", ',{}],"x":[1', ",{}", "]}")
    }
    parsed_df = with_payload(
        frame(spark, [(text,) for text in mutations], "event string")
    )
    actual = to_tuples(parsed_df.select("event", "phone"))
    assert [text for text, phone in actual if phone != parse_phone(text)] == []


def test_to_change_rows_maps_all_payload_fields(spark):
    address = {
        "line1": "1 Main St",
        "line2": "Unit 2",
        "city": "Town",
        "state": "North",
    }
    payload = {
        "email": "old@example.com",
        "phone": "555-0100",
        "name1": "Test One",
        "name2": "テスト",
        "dateOfBirth": "1990-05-06",
        "source": "web",
        "agent": "self",
        "reason": "Disabled",
        "address": ["Address", address | {"zip": "00100"}],
        **make_verification("verified", "2023-06-01T00:00:00Z"),
    }
    events_df = make_event_df(spark, make_event("c1", "Enabled", JUNE, **payload))
    assert to_records(to_change_rows(events_df)) == [make_consumer("c1")]


def test_reason_sets_status_and_status_timestamp(spark):
    reasons = ["Enabled", "Disabled", "Updated", "Closed", "enabled", None]
    changes_df = to_change_rows(
        make_event_df(spark, *[make_event(reason, reason) for reason in reasons])
    )
    lifecycle_df = changes_df.select(
        "id", "status", "enabled_at", "disabled_at", "closed_at"
    )
    assert set(to_tuples(lifecycle_df)) == {
        ("Enabled", "enabled", FEBRUARY, None, None),
        ("Disabled", "disabled", None, FEBRUARY, None),
        ("Updated", "closed", None, None, FEBRUARY),
        *[(reason, None, None, None, None) for reason in reasons[3:]],
    }


def test_reason_to_status_mapping_is_configurable(spark):
    events_df = make_event_df(
        spark, make_event("c1", "Closed"), make_event("c2", "Updated")
    )
    changes_df = to_change_rows(events_df, statuses={"Closed": "closed"})
    assert to_tuples(changes_df.select("id", "status")) == [
        ("c1", "closed"),
        ("c2", None),
    ]


def test_created_at_year_uses_utc(any_spark):
    expected_years = {"2024-01-01T08:00:00+09:00": 2023, "2024-01-01T00:00:00Z": 2024}
    events = [make_event(ts, "Enabled") | {"timestamp": ts} for ts in expected_years]
    changes_df = to_change_rows(make_event_df(any_spark, *events))
    assert dict(to_tuples(changes_df.select("id", "created_at_year"))) == expected_years


@pytest.mark.parametrize("direction", [1, -1])
def test_get_latest_changes_keeps_entire_row_and_breaks_ties_deterministically(
    spark, direction
):
    events = [
        make_event("by time", "Updated", FEBRUARY, agent="lost"),
        make_event("by time", "Viewed", MARCH),
        make_event("by reason", "Disabled", agent="lost"),
        make_event("by reason", "Enabled", agent="kept"),
        make_event("by reason", None, agent="lost"),
        make_event(None, "Enabled", agent="a"),
        make_event(None, "Enabled", agent="b"),
    ]
    latest_df = get_latest_changes(make_event_df(spark, *events[::direction]))
    assert set(to_tuples(latest_df.select("id", "status", "agent"))) == {
        ("by time", None, None),
        ("by reason", "enabled", "kept"),
        (None, "enabled", "b"),
    }


def test_read_json_events_preserves_corrupt_records(spark, tmp_path):
    lines = [
        r'{"timestamp": "t", "id": " c1", "reason": "r", "event": "{\"a\": 1}", "extra": 0}',
        '{"id": 7, "event": {"z": 1, "a": [2]}, "Reason": "wrong case"}\r',
        " ",
        "{}",
        '{"id": "cut',
        "plain text",
        '{"id": "c2"},null]} x',
    ]
    (tmp_path / "events.json").write_text("\n".join(lines))
    assert set(to_tuples(read_json_events(spark, str(tmp_path)))) == {
        (" c1", "r", "t", '{"a": 1}', None),
        ("7", None, None, '{"z":1,"a":[2]}', None),
        (None, None, None, None, None),
        (None, None, None, None, '{"id": "cut'),
        (None, None, None, None, "plain text"),
        (None, None, None, None, '{"id": "c2"},null]} x'),
    }
