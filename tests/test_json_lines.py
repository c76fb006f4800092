"""Loading JSON lines. The broken lines are made up for the tests."""

import json
import re
from datetime import date, datetime, timedelta

from footfall.sources.export import read_export
from footfall.sources.inputs import read_input
from footfall.sources.json_lines import LineLoader, parse_lines, read_lines
from footfall.sources.queries import ingest_event_lines
from footfall.sources.schema import RAW_EVENT
from tests.compare import assert_rows_equal, assert_frames_equal, make_df, settings
from tests.shop import event, create_export_df, purchase


def line(**fields):
    return json.dumps(
        {"event_date": "20240301", "event_timestamp": 1, "event_name": "a", **fields}
    )


LINES_BY_STATUS = {
    "loaded": [
        line(),
        f" \t{line()} \r",
        line(event_timestamp="-17", items=[None, {"quantity": "2", "price_in_usd": 3}]),
        line(device=None, geo={}, user_id=None, platform={"unknown": [1]}),
    ],
    "not_object": [
        *[
            "",
            " ",
            "17",
            "null",
            '"text"',
            "[]",
            "{",
            "{'event_name': 'a'}",
            '{}],"x":[1',
        ],
        *[f"[{line()}]", line()[:-1], f"{line()} x", f"{line()},{line()}", line() * 2],
        line(event_timestamp="soon")[:-1],
        line(device=[1])[:-1],
    ],
    "bad_type": [
        *(line(event_timestamp=value) for value in ("soon", "", 1.5, True, 2**63)),
        line(event_name={"a": 1}),
        line(user_pseudo_id=12.50),
        line(event_params="none"),
        line(event_params=[{"key": "k", "value": {"int_value": "x"}}]),
        line(device=["mobile"]),
        line(device=[]),
        line(items={"item_id": "pan"}),
        line(event_date=None, ecommerce={"purchase_revenue_in_usd": "12,50"}),
    ],
    "bad_date": ["{}", line(event_date="20240230", event_name=None)],
    "incomplete": [line(event_name=None), line(event_timestamp=None)],
}


def test_parse_lines_assigns_first_matching_status(spark):
    expected = [
        (payload, status)
        for status, payloads in LINES_BY_STATUS.items()
        for payload in payloads
    ]
    lines_df = make_df(spark, [[payload] for payload, _ in expected], "payload STRING")
    assert_rows_equal(parse_lines(lines_df).select("payload", "status"), expected)


def test_ingestion_matches_reference_parser(spark, any_data):
    lines = read_input(spark, any_data, "event_lines").collect()
    expected = [(row.line_id, *outcome(row.payload), *[None] * 8)[:10] for row in lines]
    assert_rows_equal(ingest_event_lines(spark, any_data), expected)


def test_events_round_trip_and_are_loaded_exactly_once(spark, tmp_path, target):
    events = [
        purchase("T1"),
        *[event(parameters={"page_title": 'Crème "brûlée"\n'})] * 2,
    ]
    payloads = [json.dumps({**row, "received_at": None}) for row in events]
    loader = LineLoader(spark, target)
    (tmp_path / "first.json").write_text("\n".join([*payloads[:2], "broken"]))
    loader.load(read_lines(spark, f"{tmp_path}/*.json"))
    (tmp_path / "second.json").write_text(payloads[2])
    loader.load(read_lines(spark, f"{tmp_path}/*.json"))

    loaded_df = read_export(spark, loader.events_path).select(RAW_EVENT.names)
    assert_frames_equal(
        loaded_df, create_export_df(spark, events).select(RAW_EVENT.names)
    )
    assert_rows_equal(
        loader.quarantined(),
        [(3, f"file:{tmp_path}/first.json", "broken", "not_object")],
    )


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    for name in ("a.json", "b.json"):
        (tmp_path / name).write_text("\n".join(map(str, range(1, 301))))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        actual_df = read_lines(spark, str(tmp_path)).select("line_id", "payload")
        assert_rows_equal(
            actual_df, [(number, str(number)) for number in range(1, 301)] * 2
        )


def outcome(payload):
    """Return a line's expected status, followed by its main fields if the line is valid."""
    try:
        parsed = json.loads(payload)
    except ValueError:
        parsed = None
    if not isinstance(parsed, dict):
        return ["not_object"]
    try:
        fields = cast_value(parsed, RAW_EVENT)
    except TypeError:
        return ["bad_type"]
    try:
        event_date = date.fromisoformat(
            re.fullmatch("[0-9]{8}", fields["event_date"])[0]
        )
    except (TypeError, ValueError):
        return ["bad_date"]
    if None in (fields["event_timestamp"], fields["event_name"]):
        return ["incomplete"]

    entries = filter(None, reversed(fields["event_params"] or []))
    event_params = {entry["key"]: entry["value"] or {} for entry in entries}
    return [
        "loaded",
        event_date,
        datetime(1970, 1, 1) + timedelta(microseconds=fields["event_timestamp"]),
        fields["event_name"],
        fields["user_pseudo_id"],
        event_params.get("ga_session_id", {}).get("int_value"),
        event_params.get("page_title", {}).get("string_value"),
        (fields["ecommerce"] or {}).get("purchase_revenue_in_usd"),
        len(fields["items"] or []),
    ]


def cast_value(value, data_type):
    match data_type.typeName(), value:
        case (_, None) | ("string", str()):
            return value
        case "struct", dict():
            return {
                field.name: cast_value(value.get(field.name), field.dataType)
                for field in data_type
            }
        case "array", list():
            return [cast_value(element, data_type.elementType) for element in value]
        case "long", int() | str() if re.fullmatch("-?[0-9]+", str(value)):
            return int(value)
        case "double", int() | float():
            return float(value)
    raise TypeError(value)
