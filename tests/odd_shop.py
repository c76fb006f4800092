"""A small shop in which everything that can be odd is. All of it is made up for the tests.

Values come from short lists, so that ties, repeats, nulls and exact boundaries are the rule.
"""

import json
from collections.abc import Iterator
from datetime import datetime, timedelta
from random import Random

from footfall.functions.events import FUNNEL_STEPS
from tests.shop import Record, event, make_parameter

# The last two sort in opposite orders by UTF-8 bytes and by UTF-16 code units.
TEXTS = [None, "", "(not set)", "a", "A", "a ", "é", "～", "\U0001f600"]
VISITORS = [*TEXTS, *["shared"] * 8, *(f"{i}.0" for i in range(8))]
ACCOUNTS = [*[None] * 300, "", "a", "b", "c", "shared"]
EVENT_NAMES = [
    *FUNNEL_STEPS,
    *["page_view"] * 5,
    *["purchase", "refund", "remove_from_cart", "view_search_results"] * 2,
    *[None, "", "Purchase", "purchase "],
]
INVALID_DATES = [
    None,
    "",
    "202403",
    "2024-03-01",
    "20240230",
    "20240301\n",
    "+2024030",
    "../..",
]
DAYS = [
    *(datetime(2024, 1, day) for day in (15, 30, 31)),
    *(datetime(2024, 2, 25) + timedelta(days=offset) for offset in range(8)),
]
START_TIMES = [timedelta(hours=hours) for hours in (0, 6, 6, 12.5, 23.5, 23.99)]
ONE_MICROSECOND = timedelta(microseconds=1)
EVENT_GAPS = [
    *(timedelta(seconds=seconds) for seconds in (0, 0, 0, 1, 1, 60, 300, 1800, 3600)),
    *(timedelta(minutes=minutes) + ONE_MICROSECOND for minutes in (0, 30, 60)),
]
ARRIVAL_DELAYS = [timedelta(hours=hours) for hours in (0, 0, 0, 0, -1, 18, 72, 200)]
PARAMETER_VALUES = {
    "ga_session_id": [1, 2, "3", None],
    "ga_session_number": [0, 1, 1, 2, "1"],
    "engagement_time_msec": [0, 5, 900, -1, None],
    "session_engaged": ["0", "1", 0, 1, "true", None],
    "page_location": [
        "/",
        "/a",
        "/A",
        "/a?x=1#top",
        "/a#top?x",
        "?",
        "",
        "/é\n",
        None,
        404,
    ],
    "page_title": TEXTS,
    "search_term": ["pan", " PAN\t", "Crème  BRÛLÉE", "crème\nbrûlée", " ", " ", None],
    "payment_type": ["card", "invoice", "", None],
    "experiment": ["old", "new", "", None],
    "GA_SESSION_ID": [9],
    None: ["keyless"],
}
ORDER_IDS = [None, "", "(not set)", *(f"T{i}" for i in range(40))]
AMOUNTS = [None, 0.0, -4.5, 0.125, 10.0, 10.0, 19.25, 250.0]
QUANTITIES = [None, 0, 1, 1, 2, -1]


def generate_edge_case_tables(seed: int) -> dict[str, list[Record]]:
    """Generate rows for all input tables, keyed by table name."""
    rng = Random(seed)
    events = [
        row for _ in range(150) for row in _generate_session_events(rng)
    ] + _generate_bot_traffic()
    events += [_make_redelivered_event(rng, row) for row in rng.sample(events, 100)]
    retained = [row for row in events if rng.random() < 0.9]
    updated = [
        {**row, "ecommerce": _generate_order_totals(rng)} for row in retained[::10]
    ]
    inserted = [row for _ in range(20) for row in _generate_session_events(rng)]
    return {
        "event_export": events,
        "event_reexport": [row for i, row in enumerate(retained) if i % 10]
        + updated
        + inserted,
        "event_lines": [
            _generate_json_line(rng, line_id, row)
            for line_id, row in enumerate(events[:300])
        ],
        "erasure_requests": [
            {
                "request_id": request_id,
                "user_pseudo_id": visitor,
                "requested_at": DAYS[0],
            }
            for request_id, visitor in enumerate(
                [None, "", "a", "a", " A", "shared", "unknown"]
            )
        ],
        "job_runs": [_generate_job_run(rng, run_id) for run_id in range(16)],
    }


def _generate_session_events(rng: Random) -> Iterator[Record]:
    event_time = rng.choice(DAYS) + rng.choice(START_TIMES)
    visitor = rng.choice(VISITORS)
    session = rng.choice([None, 1, 2, 3, 4, 5, -6])
    event_names = [
        *FUNNEL_STEPS[: rng.randint(0, 7)],
        *rng.choices(EVENT_NAMES, k=rng.randint(0, 9)),
    ]
    dimensions = _origin(rng)
    for name in event_names:
        event_time += rng.choice(EVENT_GAPS)
        row = event(
            name,
            event_time,
            visitor,
            session,
            **dimensions,
            user_id=rng.choice(ACCOUNTS),
        )
        row["received_at"] = event_time + rng.choice(ARRIVAL_DELAYS)
        row["event_params"] = _generate_parameters(rng, row["event_params"])
        row["ecommerce"] = _maybe_null(rng, _generate_order_totals(rng))
        row["items"] = _maybe_null(
            rng, [_generate_item(rng) for _ in range(rng.randint(0, 4))]
        )
        if rng.random() < 0.05:
            row["event_date"] = rng.choice(INVALID_DATES)
        yield {**row, **_origin(rng)} if rng.random() < 0.1 else row


def _generate_bot_traffic() -> list[Record]:
    """Generate daily traffic at and just below the burst and session count thresholds."""
    start = DAYS[-1] + timedelta(seconds=45)
    rows = [
        event(at=start, visitor=f"{n} ids", session=s)
        for n in (19, 20, 30)
        for s in range(n)
    ]
    minute = timedelta(minutes=1)
    for visitor, duration in {"fast": minute - ONE_MICROSECOND, "slow": minute}.items():
        rows += [
            event(at=start + duration * step / 29, visitor=visitor)
            for step in range(30)
        ]
    return rows


def _origin(rng: Random) -> Record:
    def generate_struct(*field_names: str) -> Record | None:
        return _maybe_null(rng, {name: rng.choice(TEXTS) for name in field_names})

    device = {"category": rng.choice(TEXTS), "web_info": generate_struct("browser")}
    return {
        "device": _maybe_null(rng, device),
        "geo": generate_struct("country", "city"),
        "traffic_source": generate_struct("source", "medium", "name"),
    }


def _generate_parameters(
    rng: Random, entries: list[Record]
) -> list[Record | None] | None:
    keys = ["page_location", "search_term", *rng.choices(list(PARAMETER_VALUES), k=4)]
    entries = entries + [
        make_parameter(key, rng.choice(PARAMETER_VALUES[key])) for key in keys
    ]
    entries.append(rng.choice([None, {"key": "page_title", "value": None}]))
    rng.shuffle(entries)
    return _maybe_null(rng, entries if rng.random() < 0.98 else [])


def _generate_order_totals(rng: Random) -> Record:
    return {
        "transaction_id": rng.choice(ORDER_IDS),
        "purchase_revenue_in_usd": rng.choice(AMOUNTS),
        "total_item_quantity": rng.choice(QUANTITIES),
    }


def _generate_item(rng: Random) -> Record | None:
    line_item = {
        "item_id": rng.choice([*TEXTS, *"bcdefghijk"]),
        "item_name": rng.choice([*TEXTS, *"bcdefg"]),
        "item_category": rng.choice([None, "", "toys"]),
        "price_in_usd": rng.choice(AMOUNTS),
        "quantity": rng.choice(QUANTITIES),
        "item_revenue_in_usd": rng.choice(AMOUNTS),
    }
    return _maybe_null(rng, line_item)


def _make_redelivered_event(rng: Random, row: Record) -> Record:
    return {**row, "received_at": row["received_at"] + rng.choice(ARRIVAL_DELAYS)}


def _generate_json_line(rng: Random, line_id: int, row: Record) -> Record:
    fields = {name: value for name, value in row.items() if name != "received_at"}
    payload = json.dumps(fields, ensure_ascii=rng.random() < 0.5)
    if rng.random() < 0.1:
        payload = payload[: rng.randrange(len(payload))]
    return {
        "line_id": line_id,
        "file_name": f"events-{line_id % 3}.json",
        "payload": payload,
    }


def _generate_job_run(rng: Random, run_id: int) -> Record:
    return {
        "run_id": run_id,
        "started_at": rng.choice(DAYS[1:]) + timedelta(hours=rng.choice([6, 6, 18])),
        "full_refresh": rng.choice([None, None, None, None, False, True]),
        "outcome": rng.choice(
            ["success", "success", "success", "Success", "failure", None]
        ),
    }


def _maybe_null(rng: Random, value: Record | list) -> Record | list | None:
    return None if rng.random() < 0.04 else value
