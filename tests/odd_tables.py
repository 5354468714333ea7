"""Small tables of edge-case rows, skewed so that one hot key has a third of the traffic.

All customers are fictional and the payloads are deliberately corrupted. Timestamps are
coarse-grained, so ties and intervals that exactly equal a threshold are common.
"""

import json
from datetime import datetime, timedelta
from random import Random

from tests.records import (
    Payload,
    utc_time,
    b64,
    make_set_entry,
    make_profile,
    make_profile_save,
    make_record,
    make_score_event,
    make_set_write,
    to_json,
)

HOT_KEY_EMAIL = "desk@home.test"
EMAILS = [f"guest{number}@home.test" for number in range(8)] + [
    "Guest1@Home.test",
    " guest2@home.test ",
    "ren\u00e9@home.test",
    "rene\u0301@home.test",
    "\U0001f600@home.test",
    "\uff21@home.test",
    'quo"te\\@home.test',
    "",
]
BIRTH_DAYS = ["1950-01-03", "1950-07-07", "1938-12-31", "1944-02-29", "1961-05-05"]
INVALID_BIRTH_DAYS = [
    "",
    "1963",
    "03/01/1951",
    " 1950-01-03",
    "1951-02-29",
    "1800-01-01",
    "2031-01-01",
]

MALFORMED_PAYLOADS: list[Payload] = [
    None,
    "",
    " ",
    "not json",
    "null",
    "17",
    '"text"',
    "[]",
    b"\xff\xfe{}",
    b'{"customer":"\xc3","key":"\xc3"}',
    make_score_event(HOT_KEY_EMAIL, 1.0)[:-1],
    make_score_event(HOT_KEY_EMAIL, 1.0) + "}",
    make_score_event(HOT_KEY_EMAIL, 1.0) * 2,
    f"[{make_score_event(HOT_KEY_EMAIL, 1.0)}]",
    make_profile_save(HOT_KEY_EMAIL)[:-2],
    make_profile_save(HOT_KEY_EMAIL) + " and more",
    '{"customer":"a","score":1,"_end":true} junk',
    '{"customer":"a","score":1},"_end"] junk',
]

EDGE_CASE_SCORES: list[Payload] = [
    "{}",
    f" {make_score_event(HOT_KEY_EMAIL, 2.5, utc_time(days=2))}\n",
    '{"riskDate":"2024-03-04T00:00:00Z",\n "score":1e1, "customer":"d\\u0065sk@home.test"}',
    to_json(
        {
            "customer": HOT_KEY_EMAIL,
            "Score": 3.0,
            "device": {"score": 9.0, "on": True},
            "tags": [],
        }
    ),
    make_score_event(None, 1.0),
    *(
        make_score_event(unmatched_email, 1.0)
        for unmatched_email in ["new@home.test", "GUEST3@home.test", "old@home"]
    ),
    *(
        make_score_event(HOT_KEY_EMAIL, score, utc_time(days=3))
        for score in [None, "7.0", "NaN", True, [1], {"a": 1}]
    ),
    *(
        make_score_event("guest0@home.test", score, utc_time(days=4))
        for score in [7, 7.0, 0.0, 0.1]
    ),
    make_score_event(HOT_KEY_EMAIL, 1234.5, utc_time(days=5)),
    *(
        make_score_event("hasty@home.test", step, utc_time(microseconds=step**2))
        for step in range(3)
    ),
    *(
        make_score_event("guest4@home.test", 20.5, risk_date)
        for risk_date in [
            "",
            "yesterday",
            "2024-03-05",
            "2024-03-05T10:15:30",
            "2024-03-05 10:15:30Z",
            "2024-02-30T10:15:30Z",
            "2024-03-05T24:00:00Z",
            "2024-03-05T10:15:30.1234567Z",
            "2024-03-05T10:15:30Z\n",
            "2024-03-05T10:15:30.25Z",
            "2024-03-05T12:15:30.250+02:00",
            "1969-12-31T23:59:59.999999Z",
            "1970-01-01T00:00:00Z",
            "1500-06-01T00:00:00Z",
        ]
    ),
]

EDGE_CASE_CHANGES: list[Payload] = [
    "{}",
    make_set_write("Customer"),
    make_set_write("Customer", None),
    make_set_write(
        "Customer",
        make_set_entry(make_profile("listed@home.test")),
        7,
        "text",
        [],
        make_set_entry("x", True),
    ),
    make_set_write("Customer", 7, make_set_entry(make_profile("behind@home.test"))),
    to_json(
        {
            "zSetEntries": [make_set_entry("x", 2), 7],
            "key": b64("VisitCount"),
            "incr": True,
        }
    ),
    make_set_write(
        "Customer", {"element": None}, make_set_entry(make_profile("second@home.test"))
    ),
    make_set_write(
        "Customer", {"element": b64(make_profile(HOT_KEY_EMAIL)), "Score": 1.0}
    ),
    make_set_write(
        "Customer",
        make_set_entry(make_profile(HOT_KEY_EMAIL), score="high"),
        make_set_entry(make_profile("guest0@home.test")),
    ),
    make_set_write(
        "Customer", make_set_entry(make_profile("spare@home.test")), zSetEntries=None
    ),
    make_set_write(
        "Customer", make_set_entry(make_profile("spare@home.test")), zSetEntries=[]
    ),
    *(
        make_set_write("Customer", {"element": text, "score": 0.0})
        for text in ["a", "!!!!", "e30"]
    ),
    *(
        make_set_write("Customer", make_set_entry(member))
        for member in ["", "{}", "[]", '{"email"', b"\xff"]
    ),
    *(
        make_set_write("Customer", make_set_entry(make_profile(HOT_KEY_EMAIL)), key=key)
        for key in [None, "a", b64(b"\xff")]
    ),
    *(
        make_set_write(name, make_set_entry(make_profile(HOT_KEY_EMAIL)))
        for name in ["customer", "", "a/b=c", "é" * 200]
    ),
    to_json(
        {
            "key": b64("session:1"),
            "value": b64("x"),
            "expiredType": "S",
            "expiredValue": 9,
        }
    ),
    make_profile_save(None),
    make_profile_save("undated@home.test", None),
    make_profile_save("numeric@home.test", phone=5550101),
    *(
        make_profile_save("guest5@home.test", birth_day)
        for birth_day in INVALID_BIRTH_DAYS
    ),
]

EDGE_CASE_POINTS: list[Payload] = [
    to_json(
        {"customer": HOT_KEY_EMAIL, "birthYear": "1950", "origin": {"score": "1.0"}}
    ),
    to_json({"customer": HOT_KEY_EMAIL, "score": "1.0"}),
    to_json({"email": HOT_KEY_EMAIL, "score": "1.0", "birthYear": "1950"}),
    *(
        to_json({"customer": HOT_KEY_EMAIL, "score": score, "birthYear": "1950"})
        for score in [
            None,
            "",
            "high",
            "null",
            "NaN",
            " 1.0",
            "+1",
            "01",
            "1.",
            "1e1",
            True,
            [1],
        ]
    ),
]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    rng = Random(7)
    step_tests = [_make_step_test(rng, test_id) for test_id in range(150)]
    scores = [
        _make_score(rng, _random_email(rng), _random_timestamp(rng)) for _ in range(450)
    ] + [
        _make_score(
            rng,
            customer,
            stopped_at + timedelta(seconds=rng.choice([-1, 0, 5, 60, 61])),
        )
        for _, customer, _, _, stopped_at, _ in step_tests
        if stopped_at is not None
    ]
    changes = [(_make_change(rng), _random_timestamp(rng)) for _ in range(200)]
    tables = {
        "score_feed": _make_feed(rng, "scores", scores, EDGE_CASE_SCORES),
        "change_feed": _make_feed(rng, "changes", changes, EDGE_CASE_CHANGES),
        "step_tests": step_tests + step_tests[:10],
        "set_snapshot": [
            ("Customer", make_profile("old@home", "1931-01-01"), 0.0),
            ("Customer", make_profile("old@home", "1932-01-01"), 0.0),
            ("Customer", make_profile("new@home.test", None), 0.0),
            ("Customer", make_profile(HOT_KEY_EMAIL, "1999-01-01"), 0.0),
            ("Customer", make_profile("cut@home.test")[:-1], 0.0),
            ("Reminder", make_profile("staff@home.test"), 1.0),
            ("VisitCount", "guest0@home.test", 4.0),
        ],
        "reader_offsets": [
            (job, topic, partition, rng.randrange(90, 300), utc_time(days=day))
            for job in ["risk_job", "score_job"]
            for topic in ["scores", "changes"]
            for partition in [0, 0, 1, 9]
            for day in [-5, 7, 30]
        ],
    }
    points = [
        (_make_point(rng, event), _random_timestamp(rng)) for event, _ in scores * 3
    ]
    return tables | {
        "graph_feed": _make_feed(rng, "graph", points, EDGE_CASE_POINTS),
        "score_arrivals": _make_arrivals(rng, tables["score_feed"]),
        "change_arrivals": _make_arrivals(rng, tables["change_feed"]),
    }


def _make_point(rng: Random, event: str) -> str:
    customer, score, _ = json.loads(event).values()
    formatted_score = rng.choice([f"{score}", f"{score}", f"{score}0", score])
    birth_year = rng.choice(BIRTH_DAYS)[:4]
    return to_json(
        {"customer": customer, "score": formatted_score, "birthYear": birth_year}
    )


def _make_arrivals(rng: Random, records: list[tuple]) -> list[tuple]:
    """Generate up to two arrival log rows per record, some with null or clock-skewed timestamps."""
    return [
        (
            partition,
            offset,
            rng.choice([None, record_time + timedelta(hours=rng.uniform(-9, 40))]),
        )
        for *_, partition, offset, record_time, _ in records
        for _ in range(rng.randrange(3))
    ]


def _random_email(rng: Random) -> str:
    return HOT_KEY_EMAIL if rng.random() < 1 / 3 else rng.choice(EMAILS)


def _random_timestamp(rng: Random) -> datetime:
    day = rng.choice([0, 1, 7, 14, 28, 30, 31, 44, 60, 90, 92, 110])
    return utc_time(days=day, minutes=rng.choice([0, 0, 30, 60, 91, 1439]))


def _make_score(
    rng: Random, customer: str | None, risk_time: datetime
) -> tuple[str, datetime]:
    delay = timedelta(seconds=rng.choice([0, 0, 0, 0, 60, 61, 3600, 86400, -3600]))
    return (
        make_score_event(customer, rng.randrange(-60, 120) / 10, risk_time),
        risk_time + delay,
    )


def _make_change(rng: Random) -> str:
    if rng.random() < 0.3:
        phone = rng.choice([None, "", "none", "555-0101", f"555{rng.randrange(30)}"])
        return make_profile_save(
            _random_email(rng), rng.choice(BIRTH_DAYS), phone=phone
        )
    entries = [
        make_set_entry(_random_email(rng), rng.randrange(9) / 2)
        for _ in range(rng.randrange(3))
    ]
    exist_type = rng.choice(["NONE", "NX", "XX", "XX"])
    is_increment = rng.random() < 0.8
    return make_set_write(
        "VisitCount", *entries, existType=exist_type, incr=is_increment
    )


def _make_step_test(rng: Random, test_id: int) -> tuple:
    step_ms = [rng.randrange(600, 1400) for _ in range(30)]
    step_ms = rng.choice(
        [step_ms] * 12 + [None, [], [5], [None] * 30, [None, 0, -3, *step_ms]]
    )
    started_at = _random_timestamp(rng)
    stopped_at = started_at + timedelta(milliseconds=rng.randrange(20_000, 70_000))

    def maybe_null(value: object) -> object:
        return None if rng.random() < 0.05 else value

    customer = maybe_null(_random_email(rng))
    assessor_id = maybe_null(rng.randrange(4))
    return test_id, customer, assessor_id, started_at, maybe_null(stopped_at), step_ms


def _make_feed(
    rng: Random,
    topic: str,
    messages: list[tuple[str, datetime]],
    edge_cases: list[Payload],
) -> list[tuple]:
    """Build records in approximate time order, with late arrivals, offset gaps and redeliveries."""
    messages = messages + [
        (payload, _random_timestamp(rng)) for payload in edge_cases + MALFORMED_PAYLOADS
    ]
    messages.sort(
        key=lambda message: message[1] + timedelta(days=20 * (rng.random() < 0.05))
    )
    offsets, records = [100, 100, 100], []
    for payload, record_time in messages:
        partition = rng.randrange(len(offsets))
        offsets[partition] += rng.choice([1] * 20 + [2, 70])
        records.append(
            make_record(payload, offsets[partition], record_time, partition, topic)
        )
    return records + rng.sample(records, 20) + [records[len(records) // 2]] * 40
