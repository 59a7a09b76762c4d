"""Invariant tests for jobs whose results depend on sampling, training or batch boundaries."""

import math
from collections import defaultdict

import numpy as np
import pytest

from statefold.queries.sql_views import CONSUMER_COLUMNS
from tests.compare import index_by_key, to_records, to_tuples


@pytest.mark.parametrize("job", ["campaign_holdout_sample"])
def test_holdout_is_unbiased_ten_percent_sample_per_state(result, exact):
    addresses = exact(r"""
        SELECT DISTINCT lower(trim(email, ' ')) FROM stored
        WHERE status = 'enabled' AND email_verification_status = 'verified'
            AND regexp_matches(email, '^[\w+.-]+@.')""")
    assert index_by_key(result, "mail_to").keys() == {
        address for (address,) in to_tuples(addresses)
    }

    strata = defaultdict(list)
    for row in to_records(result):
        strata[row["address_state"]].append(row)
    for rows in strata.values():
        assert sum(row["holdout"] for row in rows) == len(rows) // 10

    holdout_count = sum(len(rows) // 10 for rows in strata.values())
    for sort_col in ("id", "mail_to"):
        first_halves = [
            sorted(s, key=lambda row: row[sort_col])[: len(s) // 2]
            for s in strata.values()
        ]
        first_half_count = sum(row["holdout"] for half in first_halves for row in half)
        assert (
            abs(first_half_count - holdout_count / 2)
            <= 2 * math.sqrt(holdout_count) + 5
        )


@pytest.mark.parametrize("job", ["stream_upsert_state"])
def test_stream_upsert_keeps_highest_precedence_record_per_consumer(result, exact):
    def precedence_key(row: dict) -> tuple:
        rank = {"disabled": 1, "enabled": 2, "closed": 3}.get(row["status"], 0)
        tiebreakers = [
            (row[name] is not None, row[name]) for name in ("source", "agent")
        ]
        return row["updated_at"], rank, *tiebreakers

    stored_by_id = index_by_key(exact("FROM stored"), "id")
    valid_changes = exact(
        f"SELECT {CONSUMER_COLUMNS} FROM log WHERE faults = '' AND status IS NOT NULL"
    )
    candidates_by_id = defaultdict(list)
    for row in [*stored_by_id.values(), *to_records(valid_changes)]:
        candidates_by_id[row["id"]].append(row)

    actual_by_id = index_by_key(result, "id")
    assert actual_by_id.keys() == candidates_by_id.keys()
    for consumer_id, row in actual_by_id.items():
        assert precedence_key(row) == max(
            map(precedence_key, candidates_by_id[consumer_id])
        )
        for name, value in row.items():
            assert value in [
                candidate[name] for candidate in candidates_by_id[consumer_id]
            ]
        for name in ("created_at", "created_at_year"):
            assert row[name] == stored_by_id.get(consumer_id, row)[name]
