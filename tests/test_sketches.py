"""Tests that sketch estimates stay within their error bounds of the exact results."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import pytest

from footfall.analytics import queries
from tests.compare import to_records, run_reference_sql
from tests.shop import after, event, write_input_tables


@pytest.fixture(scope="module")
def crowded_data(tmp_path_factory):
    """Write more distinct visitors, values and URLs than the sketches can track exactly."""

    def get_page_location(index):
        for page, upper_bound in {
            "/home": 300,
            "/at-the-limit": 310,
            "/too-rare": 317,
        }.items():
            if index % 1000 < upper_bound:
                return page
        return f"/search?q={index}"

    events = [
        event(
            at=after(days=i % 3),
            visitor=str(i // 2 if i < 20_000 else i),
            parameters={
                "page_location": get_page_location(i),
                "engagement_time_msec": i**2 % 99991,
            },
            traffic_source={"medium": "organic" if i % 5 else "email"},
        )
        for i in range(120_000)
    ]
    return write_input_tables(tmp_path_factory.mktemp("crowded"), event_export=events)


@pytest.fixture(
    scope="module", params=["sample_data", "odd_data", "empty_data", "crowded_data"]
)
def data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def events(data):
    columns = "event_date, event_name, user_pseudo_id, page_location, traffic_medium"
    return run_reference_sql(data, "delivered_events", columns)


def get_week_start(day):
    return day - timedelta(days=day.weekday())


def test_visitor_rollups(spark, data, events):
    visitors_by_period = defaultdict(list)
    for row in events:
        if (day := row["event_date"]) and row["user_pseudo_id"] is not None:
            periods = {
                "day": day,
                "week": get_week_start(day),
                "month": day.replace(day=1),
                "all": None,
            }
            for period in periods.items():
                visitors_by_period[period].append(row["user_pseudo_id"])

    actual_rows = queries.approx_visitor_rollups(spark, data).collect()
    assert Counter(row[:2] for row in actual_rows) == Counter(list(visitors_by_period))
    for row in actual_rows:
        exact_count = len(set(visitors_by_period[row[:2]]))
        assert row.events == len(visitors_by_period[row[:2]])
        assert row.visitors_estimate == pytest.approx(exact_count, rel=0.05, abs=2)


def test_engagement_quantiles(spark, data):
    values_by_group = defaultdict(list)
    for row in run_reference_sql(data, "sessions") + run_reference_sql(
        data, "transactions"
    ):
        for metric in ("max_engagement_time_msec", "total_events", "revenue_usd"):
            if row.get(metric) is not None:
                values_by_group[metric, row["device_category"]].append(row[metric])

    actual_rows = queries.approx_engagement_quantiles(spark, data).collect()
    assert Counter(row[:2] for row in actual_rows) == Counter(list(values_by_group))
    for row in actual_rows:
        group = values_by_group[row[:2]]
        assert row.value_count == len(group)
        for quantile, estimate in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            assert estimate in group
            assert (
                sum(value < estimate for value in group)
                <= (quantile + 0.005) * len(group) + 1
            )
            assert (
                sum(value <= estimate for value in group)
                >= (quantile - 0.005) * len(group) - 1
            )


def test_frequent_pages(spark, data, events):
    views_by_week = defaultdict(Counter)
    for row in events:
        is_view = row["event_name"] == "page_view" and row["page_location"] is not None
        if is_view and row["event_date"]:
            views_by_week[get_week_start(row["event_date"])][row["page_location"]] += 1

    actual_rows = queries.approx_frequent_pages(spark, data).collect()
    frequent_pages = {
        (week, page)
        for week, views in views_by_week.items()
        for page, count in views.most_common(100)
        if 100 * count >= views.total()
    }
    assert frequent_pages <= {row[:2] for row in actual_rows}
    for row in actual_rows:
        exact_count = views_by_week[row.week_start][row.page_location]
        assert row.week_views == views_by_week[row.week_start].total()
        assert exact_count >= 0.008 * row.week_views
        assert row.views_estimate == pytest.approx(
            exact_count, abs=0.002 * row.week_views
        )


def test_audience_overlap(spark, data, events):
    audiences = defaultdict(set)
    for row in events:
        if None not in (row["user_pseudo_id"], row["traffic_medium"]):
            audiences[row["traffic_medium"]].add(row["user_pseudo_id"])

    actual_rows = to_records(queries.approx_audience_overlap(spark, data))
    pairs = sorted((row["medium_a"], row["medium_b"]) for row in actual_rows)
    assert pairs == list(combinations(sorted(audiences), 2))
    for row in actual_rows:
        a = audiences[row["medium_a"]]
        b = audiences[row["medium_b"]]
        tolerance = max(0.03 * len(a | b), 2)
        assert row["either_estimate"] == pytest.approx(len(a | b), abs=tolerance)
        assert row["both_estimate"] == pytest.approx(len(a & b), abs=tolerance)
