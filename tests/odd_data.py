"""A small dataset of ties, boundary values and bad records, skewed so one id has a third of the events.

All data is synthetic, including the intentionally corrupt payloads and lines.
"""

import json
from datetime import UTC, date, datetime, timedelta, timezone
from itertools import pairwise
from random import Random

from tests.samples import make_consumer, to_json_line, make_verification

ONE_MICROSECOND = timedelta(microseconds=1)

# The last two ids sort in opposite orders in UTF-8 and UTF-16.
IDS = [f"c{i}" for i in range(50)] + ["", " c1", "C1", "é", "～", "😀"]
REASONS = (
    ["Enabled"] * 4
    + ["Disabled"] * 3
    + ["Updated"] * 2
    + ["Viewed", "enabled", "", "Zap"]
)
MONTHS = [datetime(2023 + month // 12, month % 12 + 1, 1) for month in range(10, 25)]
BOUNDARY_TIMES = [
    datetime(1970, 1, 1),
    datetime(2020, 1, 1),
    *MONTHS,
    datetime(2031, 5, 5),
]
TIME_OFFSETS = [
    timedelta(minutes=minutes) for minutes in (0, 0, 0, 30, 60, 24 * 60, 72 * 60)
]
INVALID_TIMESTAMPS = [
    None,
    "",
    "soon",
    "2024/02/01",
    "1706745600",
    "2024-02-30",
    "2024-02-01T25:00:00Z",
]
INVALID_PAYLOADS = [
    "",
    "null",
    "7",
    '"text"',
    '[{"agent":"x"}]',
    '{"agent":"x","pho',
    '{"agent":"x"} y',
]
NAMES = [
    "Ann Lee",
    "ann lee",
    "Anne Lee",
    "An Lee",
    "Ann Le",
    "Ann Lea",
    "Nan Lee",
    "ÉVA",
    "éva",
]
NAMES += ["eva", "éva", "😀va", "a" * 300, "a" * 301, "a", "b", " ", "", None]

ADDRESS = [
    "Address",
    {"line1": "1 Main St", "city": "Town", "state": "North", "zip": 100},
]
ATTRIBUTES = {
    "email": [
        "a@example.com",
        "A@Example.com ",
        "b@example.org",
        "c@@",
        "d@example.com\n",
        None,
    ],
    "phone": ["555-0100", 5550101, "", None],
    "name1": ["Ann Lee", 'Quote " Backslash \\', "", {"b": 1, "a": [True]}],
    "name2": ["アン", False],
    "dateOfBirth": [
        "1990-05-06",
        "1990",
        "1990-05",
        "1990-05-06T23:00:00Z",
        "1990-02-30",
        "",
    ],
    "source": ["web", "Web", "app", "", None],
    "agent": [f"agent-{i}" for i in range(14)] + ["", None],
    "reason": ["Disabled"],
    "Email": ["wrong case"],
    "score": [1.5, 2],
    "address": [
        ADDRESS,
        json.dumps(ADDRESS),
        ADDRESS[:1],
        ADDRESS[1],
        [0, {"line2": ""}, 2],
        "x",
    ],
    "emailVerificationInfo": [
        ["Info", {"status": "pending"}],
        json.dumps(["Info", {"status": "pending"}]),
        ["Info", {"status": "verified", "verifiedAt": "2024-01-01T09:00:00+09:00"}],
        ["Info", {"status": "verified", "verifiedAt": "2024-01-02"}],
        ["Info", {"status": "Verified"}],
    ],
}


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    rng = Random(seed)
    return {
        "consumer_events": _generate_events(rng, 1500) + _generate_invalid_events(rng),
        "event_lines": _generate_lines(rng),
        "consumers": _generate_consumers(rng),
        "load_runs": _generate_load_runs(),
    }


def _generate_events(rng: Random, count: int) -> list[dict]:
    """Generate events that do not fail a load, with some redeliveries and 100 copies of one event."""
    events = []
    for _ in range(count):
        base_time = rng.choice(
            [*BOUNDARY_TIMES, *[MONTHS[0] + timedelta(hours=rng.randrange(10**4))] * 9]
        )
        event_time = (
            base_time
            + rng.choice(TIME_OFFSETS)
            + ONE_MICROSECOND * rng.choice([-1, 0, 0, 1])
        )
        events.append(
            _generate_event(rng, rng.choice(["flood", *rng.sample(IDS, 2)]), event_time)
        )
    for row in rng.sample(events, count // 30):
        row["timestamp"] = rng.choice(INVALID_TIMESTAMPS)
    redelivered_events = [
        row | {"received_at": row["received_at"] + timedelta(days=rng.choice([0, 200]))}
        for row in rng.sample(events, count // 10)
    ]
    return events + redelivered_events + events[:1] * 100


def _generate_event(rng: Random, consumer_id: str, event_time: datetime) -> dict:
    keys = rng.sample(list(ATTRIBUTES), rng.randrange(len(ATTRIBUTES)))
    payload = {key: rng.choice(ATTRIBUTES[key]) for key in keys}
    payload_json = json.dumps(
        payload, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )
    escaped_json = payload_json.replace('"email', '"\\u0065mail').replace(
        '"agent"', '"\\u0061gent"'
    )
    delay = timedelta(hours=rng.choice([0, 0, 0, 1, -2, 30, 900]))
    return {
        "id": consumer_id,
        "reason": rng.choice(REASONS),
        "timestamp": _format_timestamp_randomly(rng, event_time),
        "event": rng.choice(
            [payload_json] * 12 + [escaped_json, rng.choice(INVALID_PAYLOADS)]
        ),
        "received_at": min(
            max(event_time + delay, MONTHS[0]), MONTHS[-1] - ONE_MICROSECOND
        ),
    }


def _format_timestamp_randomly(rng: Random, timestamp: datetime) -> str:
    tz = timezone(timedelta(hours=rng.choice([9, -8, 5.5])))
    variants = [
        f"{timestamp.isoformat()}Z",
        str(timestamp).removesuffix(" 00:00:00"),
        timestamp.isoformat(),
    ]
    return rng.choice(
        [*variants, timestamp.replace(tzinfo=UTC).astimezone(tz).isoformat()]
    )


def _generate_invalid_events(rng: Random) -> list[dict]:
    """Generate one violation type per month for August-December 2024, plus an all-null envelope."""
    invalid_overrides = [
        {"event": json.dumps({"email": " padded@example.com"})},
        {"event": json.dumps(make_verification("verified", "never"))},
        {"id": None},
        {"event": None},
        {"reason": None},
    ]
    invalid_events = [
        _generate_event(rng, consumer_id, month + timedelta(days=20)) | override
        for month, override in zip(MONTHS[9:14], invalid_overrides)
        for consumer_id in ("c1", "c1", "flood", f"only-{month:%b}")
    ]
    return [
        *invalid_events,
        invalid_events[0] | dict.fromkeys(["id", "reason", "timestamp", "event"]),
    ]


def _generate_lines(rng: Random) -> list[dict]:
    lines = [to_json_line(row) for row in _generate_events(rng, 400)]
    lines += [
        "",
        " \t",
        "{}",
        "plain\rtext",
        lines[0][:40],
        f"{lines[1]} x",
        f" {lines[2]}\r",
    ]
    lines.append(
        '{"event": {"z": 1, "agent": "x"}, "x": 0, "id": 7, "reason": "Enabled",'
    )
    lines[-1] += ' "timestamp": "2024-01-05"}'
    rng.shuffle(lines)
    return [
        {
            "file_name": f"part-{file_index}.json",
            "line_no": line_no,
            "received_at": MONTHS[file_index],
            "line_text": line,
        }
        for line_no, line in enumerate(lines, 1)
        for file_index in rng.choices(range(5), weights=[40, 20, 10, 5, 1])
    ]


def _generate_consumers(rng: Random) -> list[dict]:
    def generate_nullable_timestamp() -> datetime | None:
        return rng.choice([None, rng.choice(BOUNDARY_TIMES)])

    def generate_consumer(
        consumer_id: str, email: str | None, phone: str | None
    ) -> dict:
        birth_dates = [date(1970, 1, 1)] * 4 + [
            date(1995, 1, 2),
            date(1992, 2, 29),
            date(2030, 1, 1),
        ]
        return make_consumer(
            consumer_id,
            status=rng.choice(
                ["enabled"] * 6 + ["disabled"] * 2 + ["closed", "Enabled"]
            ),
            email=email,
            phone=phone,
            name1=rng.choice(NAMES),
            date_of_birth=rng.choice([*birth_dates, None]),
            address_state=rng.choice(["North"] * 4 + ["north", None, None]),
            address_zip=rng.choice(["00100", "00200", None]),
            source=rng.choice(["web", "app", None]),
            email_verification_status=rng.choice(["verified"] * 6 + ["failed", None]),
            created_at=rng.choice(BOUNDARY_TIMES),
            updated_at=rng.choice(BOUNDARY_TIMES),
            created_at_year=rng.choice([2020, 2023, 2024]),
            email_verified_at=generate_nullable_timestamp(),
            **{
                f"{status}_at": generate_nullable_timestamp()
                for status in ("enabled", "disabled", "closed")
            },
        )

    def generate_email(index: int) -> str | None:
        shared_emails = [
            "shop@example.com",
            "SHOP@example.com ",
            "shop@example.com",
            "no at",
            " ",
            None,
        ]
        return rng.choice([*shared_emails, *[f"own{index}@example.org"] * 3])

    phones = ["000-0000", "n/a", "", None, None, "(555) 0199", "555-0199"]
    consumers_with_events = [
        generate_consumer(consumer_id, generate_email(n), rng.choice(phones))
        for n, consumer_id in enumerate(IDS[12:])
    ]
    linked_consumers = [
        generate_consumer(f"link{n}", f"l{n // 2}@example.net", f"7-{(n + 1) // 2}")
        for n in range(40)
    ]
    isolated_consumers = [
        generate_consumer(f"loner{n}", f"loner{n}@example.com", f"8-{n}")
        for n in range(80)
    ]
    return [
        *consumers_with_events,
        *linked_consumers,
        *isolated_consumers,
        generate_consumer("flood", "a@example.com", None),
    ]


def _generate_load_runs() -> list[dict]:
    """Generate a run for every month except March, plus reruns, backfills and invalid requests."""
    monthly_windows = [
        (start, end) for start, end in pairwise(MONTHS) if start.month != 3
    ]
    requests = [
        (end + timedelta(hours=1), [str(start), str(end)])
        for start, end in monthly_windows
    ]
    requests += [
        (MONTHS[0], []),
        (MONTHS[3], [str(MONTHS[1])]),
        (MONTHS[8], [str(MONTHS[0]), str(MONTHS[2])]),
        (MONTHS[8], [str(MONTHS[5]), str(MONTHS[5])]),
        (MONTHS[8], [str(MONTHS[6]), str(MONTHS[5])]),
        (MONTHS[9], ["2024-02-30 00:00:00"]),
        (MONTHS[9], ["2024-02-01"]),
        (MONTHS[9], [None]),
        (MONTHS[9], [str(MONTHS[0])] * 3),
    ]
    return [
        {"run_id": 100 - i, "started_at": started_at, "args": args}
        for i, (started_at, args) in enumerate(requests)
    ]
