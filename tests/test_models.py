"""Tests for model accuracy on held-out data, future data leakage, and fallbacks when training data is scarce."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_millis

from clickrank import ITEM_VIEWS
from clickrank.functions.epoch import to_epoch_ms
from clickrank.jobs import scoring
from clickrank.models.carts import predict_purchases
from clickrank.models.forecast import forecast_views
from clickrank.models.gaming import score_entries
from clickrank.models.logistic import fit_probability
from clickrank.models.recommend import recommend
from clickrank.models.rhythms import cluster_hourly_profiles
from clickrank.plans import learning
from clickrank.plans import sql_parts as sql
from clickrank.sources.tables import BEHAVIOR_EVENTS
from tests.support import (
    ts_at,
    make_event,
    make_df,
    epoch_ms_at,
    connect_duckdb,
    collect_sorted,
)

CUTOFF = learning.DEFAULT_CUTOFF
CUTOFF_MS = to_epoch_ms(CUTOFF)
NOON_MS = CUTOFF_MS + 12 * sql.ONE_HOUR_MS


@pytest.fixture(scope="module")
def events(spark, shop_data):
    return BEHAVIOR_EVENTS.read(spark, shop_data)


def make_events_df(spark, rows):
    return make_df(spark, "behavior_events", rows)


def test_forecast_beats_both_baselines_without_data_leakage(events, shop_data, output):
    forecasts, metrics = scoring.run_view_forecast(events, output, CUTOFF)
    rows = collect_sorted(forecasts)
    hourly_views_sql = (
        f"SELECT item_id, {sql.floor_to('ts_ms', sql.ONE_HOUR_MS)} FROM {sql.VIEWS}"
    )
    counts = Counter(connect_duckdb(shop_data).sql(hourly_views_sql).fetchall())
    holdout_hours = {hour for _, hour in counts if hour >= CUTOFF_MS}
    lagged_counts = sorted(
        (item, hour + sql.ONE_HOUR_MS, count) for (item, hour), count in counts.items()
    )
    assert [row[:4] for row in rows] == [
        (*row, counts[row[:2]]) for row in lagged_counts if row[1] in holdout_hours
    ]

    previous, actual, forecast = np.array([row[2:] for row in rows]).T
    squared_errors = [
        ((prediction - actual) ** 2).sum() for prediction in (forecast, previous, 0)
    ]
    assert forecast.min() >= 0 and squared_errors[0] < min(squared_errors[1:])
    assert list(metrics.values()) == pytest.approx([len(rows), *squared_errors])

    morning_forecasts = forecast_views(
        ITEM_VIEWS.of(events).filter(unix_millis("ts") < NOON_MS + 600_000), CUTOFF
    )
    expected = [row[4] for row in rows if row[1] <= NOON_MS]
    assert [row[4] for row in collect_sorted(morning_forecasts)] == pytest.approx(
        expected
    )


@pytest.mark.parametrize("items", [[1], [1, 2, 3]])
def test_forecast_fits_small_training_set(spark, items):
    first_hour_views = [
        make_event(item, 0, user=user) for item in items for user in range(item)
    ]
    tripled_views = [
        make_event(item, 3600, user=user) for item in items for user in range(3 * item)
    ]
    holdout_views = [make_event(9, 5 * 86_400), make_event(8, 5 * 86_400 + 3600)]
    [forecast] = forecast_views(
        make_events_df(spark, first_hour_views + tripled_views + holdout_views),
        ts_at(7200),
    ).collect()
    assert (forecast.item_id, forecast.prev_cnt, forecast.forecast_cnt) == (
        9,
        1,
        pytest.approx(3, abs=0.05),
    )


def test_forecast_falls_back_to_previous_hour_without_training_data(spark):
    views = make_events_df(
        spark, [make_event(1, 0), make_event(1, 1, user=None), make_event(2, 3600)]
    )
    assert collect_sorted(forecast_views(views, ts_at(0))) == [
        (1, epoch_ms_at(3600), 2, 0, 2.0)
    ]


def test_forecast_handles_zero_variance_training_data(spark):
    views = make_events_df(
        spark,
        [
            *(make_event(item, -7200) for item in range(20)),
            make_event(1, 0),
            make_event(2, 3600),
        ],
    )
    assert collect_sorted(forecast_views(views, ts_at(0))) == [
        (1, epoch_ms_at(3600), 1, 0, 0.0)
    ]


CART_OUTCOMES = f"""
    SELECT DISTINCT user_id, item_id, ts_ms,
           EXISTS (SELECT 1 FROM {sql.BEHAVIOR} buy WHERE buy.behavior = 'buy' AND buy.user_id = cart.user_id
                   AND buy.item_id = cart.item_id AND buy.ts_ms - cart.ts_ms BETWEEN 0 AND {sql.ONE_HOUR_MS - 1})
    FROM {sql.BEHAVIOR} cart WHERE behavior = 'cart' AND user_id IS NOT NULL AND item_id IS NOT NULL
    AND ts_ms >= {CUTOFF_MS} ORDER BY ALL"""


def test_fit_probability_works_after_session_uses_observation(spark):
    session = spark.newSession()
    session.range(1).observe(Observation(), F.count("*")).collect()
    training_df = session.range(200).selectExpr(
        "double(id % 2) AS odd", "id < if(id % 2 = 1, 160, 40) AS outcome"
    )
    scores = training_df.select(
        "odd", fit_probability(training_df, ["odd"], "outcome")
    ).distinct()
    assert dict(scores.collect()) == pytest.approx({0: 0.2, 1: 0.8}, abs=0.01)


def test_cart_predictions_meet_auc_threshold_without_data_leakage(
    events, shop_data, output
):
    predictions, metrics = scoring.run_cart_prediction(events, output, CUTOFF)
    rows = collect_sorted(predictions)
    assert [row[:4] for row in rows] == connect_duckdb(shop_data).sql(
        CART_OUTCOMES
    ).fetchall()

    positive_scores, negative_scores = (
        np.array([row[4] for row in rows if row[3] == label]) for label in (True, False)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert auc >= 0.6 and metrics["auc"] == pytest.approx(auc, abs=1e-3)
    assert all(0 <= row[4] <= 1 for row in rows)

    morning_predictions = predict_purchases(
        events.filter(unix_millis("ts") < NOON_MS), CUTOFF
    )
    assert [row[4] for row in collect_sorted(morning_predictions)] == pytest.approx(
        [row[4] for row in rows if row[2] < NOON_MS]
    )


def test_purchase_probability_defaults_to_half_without_training_data(
    spark, awkward_data
):
    expected = [
        (*row, 0.5)
        for row in connect_duckdb(awkward_data).sql(CART_OUTCOMES).fetchall()
    ]
    assert (
        collect_sorted(learning.predict_cart_purchases(spark, awkward_data)) == expected
    )


def test_recommendations_exclude_seen_items_and_meet_popularity_baseline(
    events, shop_data, output
):
    recommendations, metrics = scoring.run_recommender(events, output, CUTOFF)
    seen_items = defaultdict(set)
    holdout_items = defaultdict(set)
    recs_by_user = defaultdict(list)
    user_views_sql = (
        f"SELECT user_id, item_id, ts_ms FROM {sql.VIEWS} WHERE user_id IS NOT NULL"
    )
    for user, item, ts_ms in connect_duckdb(shop_data).sql(user_views_sql).fetchall():
        (seen_items if ts_ms < CUTOFF_MS else holdout_items)[user].add(item)
    for user, _, item, score in collect_sorted(
        recommendations, "user_id", "row_num", "item_id", "score"
    ):
        recs_by_user[user].append((-score, item))
    viewer_counts = Counter(item for items in seen_items.values() for item in items)
    popular_items = sorted(viewer_counts, key=lambda item: (-viewer_counts[item], item))

    assert recs_by_user.keys() == seen_items.keys()
    hits = popular_hits = 0
    for user, recs in recs_by_user.items():
        items = {item for _, item in recs}
        assert (
            recs == sorted(recs)
            and len(items) == 5
            and items <= viewer_counts.keys()
            and not items & seen_items[user]
        )
        hits += len(items & holdout_items[user])
        popular_hits += len(
            set([item for item in popular_items if item not in seen_items[user]][:5])
            & holdout_items[user]
        )
    assert hits >= popular_hits
    assert metrics == {"hit_cnt": hits, "popular_hit_cnt": popular_hits}


def test_recommendations_match_brute_force_scoring(spark):
    rng = random.Random(8)
    category_by_item = {item: rng.choice([None, 1, 2, 3]) for item in range(30)}
    seen_items = {
        user: rng.sample(range(30), size)
        for user, size in enumerate([30, 28, 20, 9, 9, 4, 2, 1, 1])
    }
    rows = [
        make_event(item, 0, user=user, category=category_by_item[item])
        for user, items in seen_items.items()
        for item in items
    ]
    item_weights = Counter(item for items in seen_items.values() for item in items)
    category_weights = Counter(
        category_by_item[item] for item in item_weights.elements()
    )

    expected = []
    for user, items in seen_items.items():
        user_category_counts = Counter(category_by_item[item] for item in items)
        affinity = {
            category: user_category_counts[category] / total + 10 / item_weights.total()
            for category, total in category_weights.items()
        }
        ranked_items = sorted(
            item_weights.keys() - items,
            key=lambda item: (
                -item_weights[item] * affinity[category_by_item[item]],
                item,
            ),
        )
        expected += [
            (user, rank, item) for rank, item in enumerate(ranked_items[:5], start=1)
        ]
    views = make_events_df(
        spark,
        [
            *rows,
            *rows[:9],
            make_event(99, 0, user=None),
            make_event(98, 60, user=1),
            make_event(1, 60, user=77),
        ],
    )
    assert (
        collect_sorted(recommend(views, ts_at(60)), "user_id", "row_num", "item_id")
        == expected
    )


@pytest.mark.parametrize("data", ["shop_data", "awkward_data"])
def test_each_category_is_assigned_to_nearest_centroid(request, spark, data):
    data_dir = request.getfixturevalue(data)
    counts = defaultdict(lambda: np.zeros(24))
    hourly_views_sql = f"SELECT category_id, ts_ms // {sql.ONE_HOUR_MS} % 24 FROM {sql.VIEWS} WHERE category_id IS NOT NULL"
    for category, hour in connect_duckdb(data_dir).sql(hourly_views_sql).fetchall():
        counts[category][hour] += 1
    rows = collect_sorted(learning.cluster_category_rhythms(spark, data_dir))
    expected = sorted(
        (category, hourly_counts.sum(), hourly_counts.argmax())
        for category, hourly_counts in counts.items()
        if hourly_counts.sum() >= 50
    )
    assert [row[:3] for row in rows] == expected

    profiles = np.array([counts[row[0]] / row[1] for row in rows])
    labels = np.array([row[3] for row in rows])
    assert list(dict.fromkeys(labels)) == [0, 1, 2, 3]
    centroids = np.array([profiles[labels == label].mean(axis=0) for label in range(4)])
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(rows)), labels]
    assert [row[4] for row in rows] == pytest.approx(assigned_distances) and (
        assigned_distances <= 1.01 * distances.min(axis=1)
    ).all()


@pytest.mark.parametrize(
    "peaks, clusters", [([3, 3], [0, 0]), ([5, 2, 5, 2], [0, 1, 0, 1])]
)
def test_fewer_than_k_distinct_profiles_get_one_cluster_each(spark, peaks, clusters):
    rows = [
        make_event(1, 3600 * hour, category=category)
        for category, hour in enumerate(peaks)
    ]
    result = cluster_hourly_profiles(make_events_df(spark, rows), min_views=1)
    assert [row[3:] for row in collect_sorted(result)] == [
        (cluster, 0) for cluster in clusters
    ]


def test_classifies_each_manipulation_type_without_flagging_organic_entries(spark):
    """All accounts and attacks in this test are synthetic."""
    rng = random.Random(4)
    offsets_s = range(0, 24 * 3600, 7)
    organic_views = [
        make_event(int(rng.paretovariate(0.7)), seconds, user=rng.randrange(600))
        for seconds in offsets_s
    ]
    trending_views = [make_event(-1, 20_000 + user, user=user) for user in range(200)]
    reload_views = [make_event(-2, 30_000 + seconds, user=3) for seconds in range(200)]
    single_purpose_views = [
        make_event(-3, 40_000 + user, user=1000 + user) for user in range(200)
    ]
    lockstep_views = [
        make_event(item, seconds + user, user=2000 + user)
        for user in range(200)
        for item, seconds in [
            (-4, 50_000),
            (-5, 60_000),
            (-6, 70_000),
            (10**12 + user, 100),
            (10**13 + user, 9000),
        ]
    ]
    anonymous_views = [
        make_event(-7, 80_000 + seconds, user=None) for seconds in range(200)
    ]
    entries = score_entries(
        make_events_df(
            spark,
            organic_views
            + trending_views
            + reload_views
            + single_purpose_views
            + lockstep_views
            + anonymous_views,
        )
    )

    causes = defaultdict(set)
    for item, count, score, cause in collect_sorted(
        entries, "item_id", "cnt", "score", "suspected_cause"
    ):
        assert (score > 0.5) == (cause is not None)
        if item > 0 or count == 200:
            causes[min(item, 0)].add(cause)
    assert causes == {
        0: {None},
        -1: {None},
        -2: {"reloading"},
        -3: {"single_purpose_accounts"},
        **dict.fromkeys([-4, -5, -6], {"lockstep_accounts"}),
        -7: {"anonymous_views"},
    }


def test_flags_reloaded_entries_in_shop_data_with_few_false_positives(spark, shop_data):
    entries = learning.detect_leaderboard_gaming(spark, shop_data).collect()
    reloaded_entries = [
        entry
        for entry in entries
        if entry.cnt >= 50 and entry.cnt >= 20 * entry.viewer_cnt
    ]
    organic_entries = [entry for entry in entries if entry.cnt <= 2 * entry.viewer_cnt]
    assert reloaded_entries and all(
        entry.suspected_cause == "reloading" for entry in reloaded_entries
    )
    assert (
        sum(entry.score > 0.5 for entry in organic_entries)
        <= len(organic_entries) / 100
    )


def test_recommender_leaves_no_unused_intermediate_data(
    own_shared_folder, awkward_data
):
    spark, shared_dir = own_shared_folder
    recommendations = learning.recommend_items(spark, awkward_data)
    [result_dir] = shared_dir.iterdir()
    assert all(str(result_dir) in path for path in recommendations.inputFiles())
