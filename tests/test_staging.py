from datetime import date

import pytest
from pyspark.errors import PySparkException

from footfall.marts.queries import stage_events
from footfall.marts.staging import STAGING_VIEW, flatten_events, parse_event_dates
from tests.compare import assert_rows_equal
from tests.odd_shop import INVALID_DATES
from tests.shop import event, create_export_df, make_parameter, create_staged_df


def test_parameter_lookup_uses_first_exact_key_match(spark):
    session_7 = make_parameter("ga_session_id", 7)
    session_8 = make_parameter("ga_session_id", 8)
    cases = {
        "no list": (None, None),
        "empty list": ([], None),
        "twice": ([session_7, session_8], 7),
        "after nulls": ([None, make_parameter(None, 1), session_7], 7),
        "first without value": (
            [{"key": "ga_session_id", "value": None}, session_7],
            None,
        ),
        "as text": ([make_parameter("ga_session_id", "7")], None),
        "in other case": ([make_parameter("GA_SESSION_ID", 7)], None),
    }
    events = [event(name, event_params=params) for name, (params, _) in cases.items()]
    actual_df = create_staged_df(spark, events).select("event_name", "ga_session_id")
    assert_rows_equal(
        actual_df, [(name, expected) for name, (_, expected) in cases.items()]
    )


def test_session_engaged_accepts_string_or_int(spark):
    events = [event(parameters={"session_engaged": value}) for value in ("1", 1, 0)]
    assert_rows_equal(
        create_staged_df(spark, events).select("session_engaged"), [["1"], ["1"], ["0"]]
    )


def test_strict_staging_rejects_duplicate_key_despite_column_pruning(spark):
    export_df = create_export_df(
        spark, [event(event_params=[make_parameter("page_title", "Home")] * 2)]
    )
    with pytest.raises(PySparkException, match="occurs twice"):
        flatten_events(export_df, strict=True).select("event_name").collect()


def test_strict_staging_allows_duplicates_of_unused_keys(spark):
    params = [make_parameter("experiment", "old"), make_parameter(None, 1), None] * 2
    export_df = create_export_df(
        spark, [event(event_params=params), event(event_params=None)]
    )
    assert len(flatten_events(export_df, strict=True).collect()) == 2


def test_parses_only_valid_yyyymmdd_dates(spark):
    valid_dates = {
        "20240229": date(2024, 2, 29),
        "00010101": date.min,
        "99991231": date.max,
    }
    invalid_dates = [
        *INVALID_DATES,
        "20230229",
        "00000101",
        " 2024031",
        "２０２４０３０１",
    ]
    events = [event(text, event_date=text) for text in [*valid_dates, *invalid_dates]]
    actual_df = parse_event_dates(create_staged_df(spark, events)).select(
        "event_name", "event_date"
    )
    assert_rows_equal(
        actual_df, [*valid_dates.items(), *((text, None) for text in invalid_dates)]
    )


def test_stage_events_registers_temp_view(spark, odd_data):
    staged_df = stage_events(spark, odd_data)
    assert spark.catalog.getTable(STAGING_VIEW).isTemporary
    assert (
        spark.sql(f"SELECT count(*) FROM {STAGING_VIEW}").first()[0]
        == staged_df.count()
        > 0
    )
