"""Analysis tests that use hand-computed results or need denser input than the shared tables provide."""

import random
from collections import Counter

from clickrank import ITEM_VIEWS, SlidingWindow, leaderboard
from clickrank.analyses.lateness import CANDIDATE_DELAYS, compute_watermark_losses
from clickrank.analyses.navigation import count_page_transitions
from clickrank.analyses.shoppers import build_purchase_funnel, find_coviewed_items
from clickrank.analyses.trends import (
    rank_by_gain,
    compute_rank_changes,
    compute_rank_streaks,
)
from clickrank.functions.epoch import MINUTE
from tests.support import (
    ts_at,
    make_event,
    make_df,
    epoch_ms_at,
    make_request,
    collect_sorted,
    window_ends,
)

ONE_MINUTE_WINDOW = SlidingWindow(MINUTE, MINUTE)


def make_events_df(spark, rows):
    return make_df(spark, "behavior_events", rows)


def test_rank_changes_and_streaks_account_for_empty_windows(spark):
    views_df = make_events_df(
        spark,
        [
            make_event(1, 0),
            make_event(2, 0),
            make_event(1, 60),
            make_event(2, 60),
            make_event(2, 61),
            make_event(1, 180),
        ],
    )
    leaderboard_df = leaderboard(views_df, "item_id", ONE_MINUTE_WINDOW)
    rank_changes_df = compute_rank_changes(
        leaderboard_df, "item_id", ONE_MINUTE_WINDOW
    ).filter("item_id = 1")
    assert collect_sorted(rank_changes_df, "window_end_ms", "movement") == [
        (epoch_ms_at(60), "entered"),
        (epoch_ms_at(120), "down"),
        (epoch_ms_at(180), "left"),
        (epoch_ms_at(240), "entered"),
        (epoch_ms_at(300), "left"),
    ]
    assert collect_sorted(
        compute_rank_streaks(leaderboard_df, "item_id", ONE_MINUTE_WINDOW)
    ) == [
        (1, epoch_ms_at(60), epoch_ms_at(120), 2, 1, 1),
        (1, epoch_ms_at(240), epoch_ms_at(240), 1, 1, 1),
        (2, epoch_ms_at(60), epoch_ms_at(120), 2, 1, 2),
    ]


def test_rank_by_gain_favors_new_item_over_popular_item_with_no_growth(spark):
    views_df = make_events_df(
        spark, [make_event(1, 0)] * 9 + [make_event(1, 60)] * 9 + [make_event(2, 60)]
    )
    assert collect_sorted(rank_by_gain(views_df, "item_id", ONE_MINUTE_WINDOW)) == [
        (epoch_ms_at(60), 1, 9, 0, 9, 1),
        (epoch_ms_at(120), 2, 1, 0, 1, 1),
    ]


def test_funnel_requires_steps_in_order(spark):
    steps_by_item = {
        1: [("pv", 0), ("fav", 0), ("buy", 0)],
        2: [("cart", 0), ("pv", 1), ("buy", 2), ("cart", 3)],
        3: [("cart", 0), ("pv", 1), ("buy", 2)],
        4: [("cart", 0), ("buy", 1)],
    }
    rows = [
        make_event(item, seconds, behavior)
        for item, steps in steps_by_item.items()
        for behavior, seconds in steps
    ]
    assert collect_sorted(build_purchase_funnel(make_events_df(spark, rows))) == [
        (1, 1, 1, 1),
        (2, 1, 1, 0),
        (3, 1, 0, 0),
    ]


def test_oversized_baskets_are_excluded_entirely(spark):
    baskets = {1: [1, 2], 2: [1, 2, 2, 3], 3: range(1, 5), 4: range(1, 500)}
    views_df = make_events_df(
        spark,
        [
            make_event(item, 0, user=user)
            for user, items in baskets.items()
            for item in items
        ],
    )
    assert collect_sorted(find_coviewed_items(views_df, max_basket=3)) == [
        (1, 2, 2, 1),
        (2, 1, 2, 1),
    ]


def test_page_transitions_exclude_reloads_and_long_gaps(spark):
    hits = [("/a", 0), ("/a", 5), ("/b", 1805), ("/c", 3606), ("/b", 3606)]
    transitions_df = count_page_transitions(
        make_df(spark, "access_events", [make_request(*hit) for hit in hits])
    )
    assert collect_sorted(transitions_df) == [("/a", "/b", 1), ("/b", "/c", 1)]


def test_watermark_losses_match_brute_force_on_dense_traffic(spark):
    rng = random.Random(6)
    arrivals = [rng.randrange(280, 380) for _ in range(600)]
    rows = [
        (
            arrival,
            arrival - rng.choice([0, 0, 1, 3, 70, 4000]),
            rng.choice(["pv", "buy"]),
        )
        for arrival in arrivals
    ]

    def expected_losses(delay):
        views_by_missed_windows = Counter()
        for arrival, ts, behavior in rows:
            watermarks = [
                epoch_ms_at(other_ts - delay)
                for other_arrival, other_ts, _ in rows
                if other_arrival < arrival
            ]
            views_by_missed_windows[
                sum(
                    end <= max(watermarks, default=0)
                    for end in window_ends(epoch_ms_at(ts))
                )
            ] += (behavior == "pv")
        return (
            "shop",
            delay,
            views_by_missed_windows.total(),
            views_by_missed_windows.total() - views_by_missed_windows[0],
            views_by_missed_windows[12],
            sum(views_by_missed_windows.elements()),
        )

    events_df = make_events_df(
        spark,
        [
            make_event(1, ts, behavior, arrived=arrival)
            for arrival, ts, behavior in rows
        ],
    )
    assert collect_sorted(
        compute_watermark_losses({"shop": (events_df, ITEM_VIEWS)})
    ) == [expected_losses(d.seconds) for d in CANDIDATE_DELAYS]
