"""Tests for detecting manipulated bursts using bans as training labels. Accounts, attacks and bans here are synthetic."""

import pytest

from clickrank.jobs.scoring import run_burst_review
from clickrank.models.bursts import score_bursts
from clickrank.plans.learning import DEFAULT_CUTOFF
from clickrank.sources.tables import ACCOUNT_BANS, MARKET_EVENTS
from tests.support import ts_at, make_event, make_df, collect_sorted

DAY_S = 24 * 3600
SALES = range(10, 16)
RING_ITEMS = range(20, 23)
RELOADED = 30


def make_daily_traffic(day):
    """Return one day's views (six sales, three fraud ring bursts, one reload spammer) and the fraudulent user IDs."""
    day_start, base_id = day * DAY_S, day * 1000
    ring_users = range(base_id + 500, base_id + 510)
    reload_user = base_id + 600
    views = [
        (item, item - 10, base_id + 10 * item + user)
        for item in SALES
        for user in range(10)
    ]
    views += [
        (item, 2 * (item - 20), user) for item in RING_ITEMS for user in ring_users
    ]
    views += [(RELOADED, 3, reload_user)] * 40 + [(40, 3, None)] * 40
    return [
        make_event(base_id + item, day_start + 3600 * hour, user=user)
        for item, hour, user in views
    ], [*ring_users, reload_user]


def collect_burst_scores(spark, bans):
    views_df = make_df(
        spark, "market_events", make_daily_traffic(0)[0] + make_daily_traffic(1)[0]
    )
    bans_df = make_df(
        spark,
        "account_bans",
        [(ban_id, user, ts_at(seconds)) for ban_id, (user, seconds) in enumerate(bans)],
    )
    return collect_sorted(
        score_bursts(views_df, bans_df, ts_at(DAY_S)), "item_id", "score", "banned"
    )


def test_detects_new_fraud_rings_and_reload_spam_before_bans(spark):
    bans = [
        (user, 40_000)
        for user in [*make_daily_traffic(0)[1], *make_daily_traffic(0)[1], 100, None]
    ]
    bursts = collect_burst_scores(spark, bans)
    assert [item - 1000 for item, _, _ in bursts] == [*SALES, *RING_ITEMS, RELOADED]
    assert [item - 1000 for item, score, _ in bursts if score > 0.5] == [
        *RING_ITEMS,
        RELOADED,
    ]
    assert not any(banned for _, _, banned in bursts)


def test_bans_at_or_after_cutoff_label_outcomes_without_leaking_into_training(spark):
    bursts = collect_burst_scores(
        spark, [(user, DAY_S) for day in (0, 1) for user in make_daily_traffic(day)[1]]
    )
    assert [score for _, score, _ in bursts] == pytest.approx([1 / 12] * 10)
    assert [item - 1000 for item, _, banned in bursts if banned] == [
        *RING_ITEMS,
        RELOADED,
    ]


def test_flagged_marketplace_bursts_meet_precision_and_recall_thresholds(
    spark, data_root, output
):
    events_df, bans_df = (
        table.read(spark, f"{data_root}/sf0.1")
        for table in (MARKET_EVENTS, ACCOUNT_BANS)
    )
    metrics = run_burst_review(events_df, bans_df, output, DEFAULT_CUTOFF).quality
    assert metrics["precision"] >= 0.8 and metrics["recall"] >= 0.8, metrics
