"""Tests that evaluate the ML models against unseen outcomes. All personal data is synthetic."""

from datetime import date, timedelta
from itertools import product
from random import Random
from string import ascii_lowercase

import pytest
from statefold.models.anomalies import rank_unusual_activity
from statefold.models.forecast import forecast_volumes
from statefold.models.matching import match_probabilities
from statefold.models.segments import behaviour_segments
from statefold.plans.audience import with_holdout
from statefold.plans.identity import find_near_duplicates
from statefold.sources.dataset import read_consumers
from tests.compare import index_by_key, to_tuples
from tests.samples import (
    FEBRUARY,
    make_consumer,
    make_consumer_df,
    make_event,
    make_event_df,
    frame,
)

DAY = timedelta(days=1)


def test_consumers_with_identical_behaviour_share_a_segment(spark):
    events_df = make_event_df(
        spark,
        make_event("c1", "Enabled"),
        make_event("c2", "Enabled"),
        make_event(None, None),
    )
    assert to_tuples(behaviour_segments(events_df)) == [
        (id, 1, 0, 0, 0, 0) for id in ("c1", "c2")
    ]


def test_forecast_extrapolates_trend_with_weekly_seasonality(spark):
    def get_volume(offset: int) -> int:
        return offset + (10 if offset % 7 == 3 else 0)

    start_date = FEBRUARY.date()
    event_times = [
        FEBRUARY + offset * DAY
        for offset in range(18)
        for _ in range(get_volume(offset))
    ]
    events = [make_event("c1", "Enabled", ts) for ts in event_times]
    forecast_df = forecast_volumes(
        make_event_df(spark, *events), start_date, start_date + 17 * DAY, weeks_ahead=1
    )
    assert {(status, day): value for status, day, value in to_tuples(forecast_df)} == {
        (status, start_date + offset * DAY): pytest.approx(
            get_volume(offset) * (status == "enabled")
        )
        for offset in range(18, 25)
        for status in ("enabled", "disabled", "closed")
    }


def generate_population() -> tuple[list[dict], set[tuple[str, str]]]:
    """Generate duplicate, same-household and unrelated accounts, plus the true-match ID pairs."""
    rng = Random(3)

    def generate_profile() -> dict:
        name, street, local_part = (
            "".join(rng.choices(ascii_lowercase, k=9)) for _ in range(3)
        )
        return {
            "name1": name,
            "date_of_birth": date(1960, 1, 1) + DAY * rng.randrange(15_000),
            "address_line1": street,
            "email": f"{local_part}@example.com",
            "phone": f"555-{rng.randrange(10**8)}",
        }

    accounts, true_matches = [], set()
    for i in range(600):
        profile_a, profile_b = generate_profile(), generate_profile()
        if i % 4 == 0:
            shared_fields = rng.sample(
                ["address_line1", "email", "phone"], rng.randint(1, 3)
            )
            profile_b |= {field: profile_a[field].upper() for field in shared_fields}
            profile_b["name1"] = profile_a["name1"] + rng.choice(["", "", "x"])
            profile_b["date_of_birth"] = rng.choice(
                [profile_a["date_of_birth"]] * 5 + [None]
            )
            true_matches.add((f"{i}a", f"{i}b"))
        elif i % 4 == 1:
            profile_b |= {
                field: profile_a[field]
                for field in ["address_line1", "phone"][: 1 + i % 3]
            }
        elif i % 4 == 2:
            profile_b["email"] = "shop@example.com"
        accounts += [
            make_consumer(f"{i}a", **profile_a),
            make_consumer(f"{i}b", **profile_b),
        ]
    return accounts, true_matches


def test_match_model_distinguishes_duplicates_from_household_and_unrelated_accounts(
    spark,
):
    accounts, true_matches = generate_population()
    scored_df = match_probabilities(make_consumer_df(spark, *accounts))
    predicted_matches = index_by_key(
        scored_df.where("match_probability > 0.5"), "id_a", "id_b"
    ).keys()
    assert len(predicted_matches & true_matches) >= 0.95 * max(
        len(predicted_matches), len(true_matches)
    )


def test_match_model_scores_household_pairs_regardless_of_id_order(spark):
    accounts, _ = generate_population()
    household = {
        "date_of_birth": None,
        "email": None,
        "address_line1": "9 Elm",
        "phone": "555-0199",
    }
    names = {
        "a": "Hanako Sato",
        "b": "Taro Yamada",
        "c": "Taro Yamado",
        "d": "Taro Yamado",
    }
    accounts += [
        make_consumer(id, name1=name, **household) for id, name in names.items()
    ]
    reversed_ids = {row["id"]: f"{9999 - i}" for i, row in enumerate(accounts)}

    def score_pairs(rows: list[dict]) -> dict[frozenset, float]:
        scored_rows = to_tuples(match_probabilities(make_consumer_df(spark, *rows)))
        return {frozenset(row[:2]): row[-1] for row in scored_rows}

    scores = score_pairs(accounts)
    remapped_scores = score_pairs([a | {"id": reversed_ids[a["id"]]} for a in accounts])
    assert (
        min(scores[frozenset(pair)] for pair in ("bc", "bd", "cd"))
        > 0.5
        > scores[frozenset("ab")]
    )
    assert remapped_scores == {
        frozenset(map(reversed_ids.get, pair)): p for pair, p in scores.items()
    }
    # Pairing all 150 accounts that share the shop email would produce 11,175 candidate pairs.
    assert len(scores) < 400


def test_match_model_scores_every_near_duplicate(spark, test_data):
    consumers_df = read_consumers(spark, str(test_data / "sf0.1"))
    near_duplicate_pairs, scored_pairs = (
        set(to_tuples(find_pairs(consumers_df).select("id_a", "id_b")))
        for find_pairs in (find_near_duplicates, match_probabilities)
    )
    assert near_duplicate_pairs and near_duplicate_pairs <= scored_pairs


def test_account_takeover_ranks_above_high_volume_account(spark):
    rng = Random(5)

    def make_normal_events(id: str, count: int) -> list[dict]:
        reasons = rng.choices(["Enabled", "Viewed", "Disabled"], [6, 3, 1], k=count)
        return [
            make_event(id, reason, FEBRUARY + 2 * i * DAY, email=f"{id}@example.com")
            for i, reason in enumerate(reasons)
        ]

    takeover_events = [
        make_event(
            "taken",
            reason,
            FEBRUARY + timedelta(seconds=n),
            email=f"thief{n}@example.com",
        )
        for n, reason in enumerate(["Enabled", "Disabled"] * 3)
    ]
    baseline_events = [
        row for i in range(200) for row in make_normal_events(f"c{i}", 6)
    ]
    events_df = make_event_df(
        spark,
        *baseline_events,
        *make_normal_events("busy", 600),
        *takeover_events,
        *takeover_events,
    )
    anomaly = index_by_key(rank_unusual_activity(events_df), "id")["taken"]
    assert (anomaly["rank"], anomaly["status_flips"], anomaly["email_changes"]) == (
        1,
        5,
        5,
    )
    assert anomaly["main_pattern"].endswith("status flip, new contact, within a minute")


def test_holdout_depends_on_campaign_but_not_row_order(spark):
    def get_holdout(addresses: list[tuple], campaign: str) -> list[tuple]:
        audience_df = frame(spark, addresses, "mail_to string, address_state string")
        return to_tuples(with_holdout(audience_df, campaign=campaign).where("holdout"))

    addresses = [(f"{i}@example.com", None) for i in range(109)]
    spring_holdout = get_holdout(addresses, "spring")
    assert len(spring_holdout) == 10
    assert (
        get_holdout(addresses[::-1], "spring")
        == spring_holdout
        != get_holdout(addresses, "autumn")
    )
