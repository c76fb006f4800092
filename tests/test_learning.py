"""Tests that evaluate the models on held-out dates or against reference implementations."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import islice

import numpy as np
import pandas as pd
import pytest

from footfall.learning import queries
from footfall.learning.anomalies import SessionNorms, compute_session_signals
from footfall.learning.propensity import predict_purchase_probabilities
from footfall.learning.queries import DEFAULT_CUTOFF
from footfall.learning.segments import COUNT_COLUMNS
from footfall.marts.staging import read_staged
from tests.compare import (
    assert_rows_equal,
    assert_frames_equal,
    to_records,
    run_reference_sql,
)
from tests.shop import (
    after,
    event,
    item,
    purchase,
    create_staged_df,
    write_input_tables,
)

INTERACTIONS = ("view_item", "add_to_cart", "purchase")


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].mean() - (positives + 1) / 2) / negatives


@pytest.mark.parametrize("first_date", ["00000000", "20240203"])
def test_propensity_beats_event_count_baseline_and_is_calibrated(
    spark, large_data, first_date
):
    staged_df = read_staged(spark, large_data).where(f"event_date >= '{first_date}'")
    scored_pdf = (
        predict_purchase_probabilities(staged_df, DEFAULT_CUTOFF).toArrow().to_pandas()
    )
    assert scored_pdf.purchased.sum() >= 100 and scored_pdf.score.between(0, 1).all()
    baseline_auc = compute_roc_auc(scored_pdf.prior_events, scored_pdf.purchased)
    assert compute_roc_auc(scored_pdf.score, scored_pdf.purchased) > baseline_auc
    assert 0.5 < scored_pdf.score.mean() / scored_pdf.purchased.mean() < 2


def test_propensity_has_no_leakage_from_future_events(spark, odd_data):
    staged_df = read_staged(spark, odd_data)
    cutoff = date(2024, 3, 1)
    history_df = staged_df.where(f"event_date < '{cutoff:%Y%m%d}'")
    full_scores_df = predict_purchase_probabilities(
        staged_df, cutoff, horizon_days=2
    ).drop("purchased")
    history_scores_df = predict_purchase_probabilities(
        history_df, cutoff, horizon_days=2
    ).drop("purchased")
    assert full_scores_df.select("score").distinct().count() > 1
    assert_frames_equal(full_scores_df, history_scores_df)


def test_segments_have_lower_inertia_than_activity_quintiles(spark, large_data):
    visitors_pdf = queries.visitor_segments(spark, large_data).toArrow().to_pandas()
    visitors_pdf = visitors_pdf.sort_values(
        ["events", "user_pseudo_id"], ignore_index=True
    )
    features = np.log1p(visitors_pdf[list(COUNT_COLUMNS)])

    def compute_inertia(labels):
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = features.groupby(visitors_pdf.segment).mean()
    distances = centroids.apply(
        lambda centroid: ((features - centroid) ** 2).sum(axis=1), axis=1
    ).T
    assert (
        list(centroids.index) == [1, 2, 3, 4, 5]
        and centroids.events.is_monotonic_increasing
    )
    assert (distances.idxmin(axis=1) == visitors_pdf.segment).mean() >= 0.9
    assert compute_inertia(visitors_pdf.segment) < compute_inertia(
        visitors_pdf.index * 5 // len(visitors_pdf)
    )


def split_visitor_items_at_cutoff(data_dir):
    """Return the items each visitor interacted with before the cutoff, and on or after it."""
    history = defaultdict(set)
    holdout = defaultdict(set)
    for row in run_reference_sql(
        data_dir, "item_events", "user_pseudo_id, event_date, event_name, item_id"
    ):
        if row["event_date"] and row["event_name"] in INTERACTIONS:
            split = history if row["event_date"] < DEFAULT_CUTOFF else holdout
            split[row["user_pseudo_id"]].add(row["item_id"])
    return history, holdout


def collect_recommendations(spark, data_dir):
    recommendations = defaultdict(list)
    for row in to_records(
        queries.item_recommendations(spark, data_dir).orderBy("item_rank")
    ):
        recommendations[row["user_pseudo_id"]].append(row)
    return recommendations


def test_recommends_up_to_ten_unseen_items_per_visitor(spark, any_data):
    history, _ = split_visitor_items_at_cutoff(any_data)
    all_items = set().union(*history.values())
    recommendations = collect_recommendations(spark, any_data)
    assert set(recommendations) <= set(history)
    for visitor, seen_items in history.items():
        rows, expected_count = recommendations[visitor], min(
            10, len(all_items - seen_items)
        )
        assert [row["item_rank"] for row in rows] == list(range(1, expected_count + 1))
        assert (
            len({row["item_id"] for row in rows} & (all_items - seen_items))
            == expected_count
        )
        scores = [row["score"] for row in rows]
        assert scores == sorted(filter(math.isfinite, scores), reverse=True)


def test_recommendation_hit_rate_beats_popularity_baseline(spark, large_data):
    history, holdout = split_visitor_items_at_cutoff(large_data)
    visitor_counts = Counter(
        item_id for seen_items in history.values() for item_id in seen_items
    )
    popular = sorted(
        visitor_counts, key=lambda item_id: (-visitor_counts[item_id], item_id)
    )
    recommendations = collect_recommendations(spark, large_data)
    hits = baseline_hits = 0
    for visitor, seen_items in history.items():
        hits += any(
            row["item_id"] in holdout[visitor] for row in recommendations[visitor]
        )
        baseline_hits += not holdout[visitor].isdisjoint(
            islice((i for i in popular if i not in seen_items), 10)
        )
    assert hits > baseline_hits > 0


def test_forecasts_match_least_squares_fit(spark, any_data):
    visits, revenue = Counter(), Counter()
    for row in run_reference_sql(any_data, "sessions"):
        if row["event_date"]:
            visits[row["country"], row["event_date"]] += 1
    for row in run_reference_sql(any_data, "transactions"):
        revenue[row["country"], row["event_date"]] += row["revenue_usd"]
    dates = sorted({day for _, day in visits})
    forecast_dates = [
        last + timedelta(days=n) for last in dates[-1:] for n in range(1, 8)
    ]

    def build_design_matrix(days):
        return np.array(
            [[(day - dates[0]).days, *np.eye(7)[day.weekday()]] for day in days]
        )

    def fit_predict(values, country):
        weights = np.linalg.lstsq(
            build_design_matrix(dates), [values[country, day] for day in dates]
        )[0]
        return [
            float(value) if value >= 1e-6 else 0.0
            for value in build_design_matrix(forecast_dates) @ weights
        ]

    expected = [
        (country, *row)
        for country in {country for country, _ in visits}
        for row in zip(
            forecast_dates, fit_predict(visits, country), fit_predict(revenue, country)
        )
    ]
    assert_rows_equal(queries.forecast_daily_metrics(spark, any_data), expected)


def test_unseen_abuse_patterns_score_above_98th_percentile(spark, large_data):
    train_df = compute_session_signals(read_staged(spark, large_data)).checkpoint()
    model = SessionNorms.learn(train_df)
    (threshold,) = model.score(train_df).approxQuantile("score", [0.98], 0)
    abuse_events = [
        *(event(at=after(seconds=n / 10), visitor="scraper") for n in range(900)),
        *(
            event("add_payment_info", after(seconds=n), "card tester")
            for n in range(40)
        ),
        *(purchase(None, at=after(minutes=n), visitor="broken tag") for n in range(3)),
    ]
    normal_events = [
        event("session_start"),
        event(parameters={"engagement_time_msec": 900}),
    ]
    scored_df = model.score(
        compute_session_signals(create_staged_df(spark, abuse_events + normal_events))
    )
    assert_rows_equal(
        scored_df.select("user_pseudo_id", scored_df.score > threshold),
        [("scraper", True), ("card tester", True), ("broken tag", True), ("v", False)],
    )


def test_every_session_gets_an_anomaly_score(spark, any_data):
    scored_df = queries.unusual_sessions(spark, any_data).where(
        "score BETWEEN 0 AND 1000"
    )
    key_columns = "event_date, user_pseudo_id, ga_session_id"
    expected = (
        row.values() for row in run_reference_sql(any_data, "sessions", key_columns)
    )
    assert_rows_equal(scored_df.select(key_columns.split(", ")), expected)


@pytest.fixture(scope="module")
def lone_visit(tmp_path_factory):
    visit = event("view_item", after(days=-30), items=[item("pan")])
    return write_input_tables(tmp_path_factory.mktemp("lone"), event_export=[visit])


def test_forecasts_are_null_with_insufficient_history(spark, lone_visit):
    actual_df = queries.forecast_daily_metrics(spark, lone_visit)
    assert_rows_equal(
        actual_df, [(None, date(2024, 2, day), None, None) for day in range(1, 8)]
    )
