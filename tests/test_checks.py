"""Tests for data quality checks, standalone and as a load's quality gate. Invalid values are synthetic."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import col, lit

from statefold.functions.contacts import is_valid_email
from statefold.operators.checks import (
    completeness,
    is_fresh,
    run_checks,
    schema_report,
    uniqueness,
)
from statefold.plans.gate import (
    get_valid_events,
    build_quality_gate_report,
    get_invalid_events,
)
from statefold.plans.quality import count_payload_keys_by_month
from statefold.schema import CONSUMER_SCHEMA
from tests.compare import index_by_key, to_records, to_tuples
from tests.samples import (
    FEBRUARY,
    MARCH,
    make_consumer,
    make_consumer_df,
    make_event,
    make_event_df,
    frame,
    make_verification,
)


def test_email_validation_is_permissive(spark):
    valid_emails = ["a@b", "a@@", "a@b c", "A.b+c_d-1@example.com", "a@b\n"]
    invalid_emails = ["", "@c", "a@", " a@c", "a b@c", "o'x@c.d", "é@c", "a@b\nc"]
    expected = (
        dict.fromkeys(valid_emails, True)
        | dict.fromkeys(invalid_emails, False)
        | {None: None}
    )
    emails_df = frame(spark, [(email,) for email in expected], "email string")
    assert (
        dict(to_tuples(emails_df.select("email", is_valid_email(col("email")))))
        == expected
    )


def test_uniqueness_counts_keys_and_completeness_counts_rows(spark):
    ids_df = frame(
        spark, [("a",), ("a",), ("a",), ("",), (None,), (None,), (None,)], "id string"
    )
    results = (
        run_checks(ids_df, "id", [uniqueness("id"), completeness("id")]).first().checks
    )
    assert results == [("uniqueness", "id", 2), ("completeness", "id", 3)]


def test_uniqueness_rejects_non_key_column(spark):
    with pytest.raises(ValueError, match="key"):
        run_checks(make_consumer_df(spark), "id", [uniqueness("email")])


def test_freshness_check_fails_at_max_age_and_on_null(spark):
    expected = {
        FEBRUARY: False,
        FEBRUARY + timedelta(microseconds=1): True,
        None: False,
    }
    timestamps_df = frame(
        spark, [(timestamp,) for timestamp in expected], "at timestamp"
    )
    is_fresh_col = is_fresh(col("at"), MARCH, max_age=MARCH - FEBRUARY)
    assert dict(to_tuples(timestamps_df.select("at", is_fresh_col))) == expected


def test_schema_violations_are_reported_without_raising(spark):
    consumers_df = make_consumer_df(
        spark,
        make_consumer("c1", email="", phone=None, name1=None),
        make_consumer("c2"),
    )
    invalid_df = consumers_df.drop("agent").withColumn("created_at_year", lit(2023))
    failures_df = schema_report(invalid_df, CONSUMER_SCHEMA).where("NOT passed")
    assert to_tuples(
        failures_df.select("column_name", "type_matches", "null_count")
    ) == [
        ("agent", False, 2),
        ("created_at_year", False, 0),
        ("phone", True, 1),
    ]


@pytest.mark.parametrize(
    "events, violations",
    [
        (
            [
                make_event("c1", "Enabled", email="bad"),
                make_event("c1", "Viewed", MARCH),
            ],
            {},
        ),
        ([make_event("c1", "Enabled", **make_verification("Verified"))], {}),
        ([make_event("c1", "Viewed", email="bad")], {5: 1}),
        (
            [
                make_event(
                    "c1", "Enabled", email="", **make_verification("verified", "never")
                )
            ],
            {5: 1, 7: 1},
        ),
        (
            [
                make_event("c1", None),
                make_event("c1", None),
                make_event("c1", "Enabled", MARCH),
            ],
            {3: 2},
        ),
        (
            [
                make_event(None, "Enabled"),
                make_event(None, "Enabled") | {"event": None},
            ],
            {1: 2, 2: 1, 6: 1},
        ),
    ],
)
def test_quality_gate_stops_load_at_first_failed_check(spark, events, violations):
    report = to_records(build_quality_gate_report(make_event_df(spark, *events)))
    assert len(report) == 8
    assert {
        row["check_no"]: row["violations"] for row in report if not row["passed"]
    } == violations
    assert [row["check_no"] for row in report if row["stops_load"]] == list(violations)[
        :1
    ]


def test_every_event_is_either_rejected_or_accepted(spark):
    events_df = make_event_df(
        spark,
        make_event("", "Unknown") | {"event": "not JSON"},
        make_event("c1", None, email="bad", **make_verification("verified")),
        make_event(None, "Enabled") | {"event": None, "timestamp": "soon"},
    )
    assert index_by_key(get_valid_events(events_df), "id").keys() == {""}
    assert dict(to_tuples(get_invalid_events(events_df).select("id", "faults"))) == {
        "c1": "null_reason,bad_email,missing_verified_at",
        None: "null_id,null_event,bad_time",
    }


def test_payload_keys_are_counted_once_with_their_json_type(spark):
    payload = r"""{
        "email": "a", "email": "b", "address" :"[1]", "": "", "a:": "true", "say: \"x\"": -1e3,
        "nested": {"k": 1, "k": 2}, "list": ["x:"], "flag": false, "none": null
    }"""
    counts_df = count_payload_keys_by_month(
        make_event_df(spark, make_event("c1", None) | {"event": payload})
    )
    assert set(to_tuples(counts_df.drop("received_month"))) == {
        ("email", "string", 1, True),
        ("address", "string", 1, True),
        ("", "string", 1, False),
        ("a:", "string", 1, False),
        ('say: "x"', "number", 1, False),
        ("nested", "object", 1, False),
        ("list", "array", 1, False),
        ("flag", "boolean", 1, False),
        ("none", "null", 1, False),
    }
