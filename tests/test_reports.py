"""Edge-case tests for reports and data quality checks, with hand-computed expected values."""

from collections import Counter
from datetime import date

from spinlake.analytics import accounts, audience, charts, sessions, traffic
from spinlake.maintenance.level_history import level_history
from spinlake.quality import audits, near_matches
from tests.builders import (
    DAY,
    at,
    make_event,
    make_events_df,
    record,
    make_song_records_df,
)
from tests.comparison import collect_row_counts

MONDAY = at("2018-01-01")


def test_play_is_skipped_if_next_play_starts_before_midpoint(spark):
    start_times = [
        ("a", 0),
        ("a", 0),
        ("tied", 0),
        ("b", 99_999),
        ("c", 199_999),
        (None, 200_000),
    ]
    plays_df = make_events_df(
        spark, *(make_event(song=song, ts=ts) for song, ts in start_times)
    )
    actual = collect_row_counts(
        sessions.compute_skip_rates(plays_df), "song", "judged", "skipped"
    )
    assert actual == Counter([("a", 1, 1), ("tied", 1, 1), ("b", 1, 0), ("c", 1, 1)])


def test_concurrent_plays_span_midnight_and_exclude_end_time(spark):
    midnight = MONDAY + DAY
    intervals = [
        (midnight - 1000, 1.2),
        (midnight, 1.0),
        (midnight + 1000, 5.0),
        (midnight, -1.0),
    ]
    plays_df = make_events_df(
        spark, *(make_event(ts=ts, length=length) for ts, length in intervals)
    )
    peaks = collect_row_counts(
        traffic.compute_peak_concurrent_plays(plays_df),
        "plays",
        "peak",
        "unix_millis(peak_at)",
    )
    assert peaks == Counter([(1, 1, midnight - 1000), (2, 2, midnight)])


def test_rolling_active_users_use_7_and_28_day_windows(spark):
    other_user_plays = [
        make_event(user_id="2", ts=MONDAY + day * DAY) for day in (6, 7, 27, 28)
    ]
    active_df = audience.count_rolling_active_users(
        make_events_df(spark, make_event(ts=MONDAY), *other_user_plays)
    )
    counts = [
        (row.weekly_users, row.monthly_users) for row in sorted(active_df.collect())
    ]
    assert counts == [(1, 1), (2, 2), (1, 2), (1, 2), (1, 1)]


def test_longest_streak_breaks_ties_by_earliest_start(spark):
    plays_df = make_events_df(
        spark, *(make_event(ts=MONDAY + day * DAY) for day in (0, 2, 3, 3, 9, 10))
    )
    assert audience.compute_listening_streaks(plays_df).collect() == [
        ("1", 5, 3, 2, date(2018, 1, 3), 5)
    ]


def test_funnel_counts_only_steps_completed_in_order(spark):
    steps = {
        "f": dict(level="free"),
        "u": dict(page="Upgrade"),
        "c": dict(page="ConfirmUpgrade"),
        "p": dict(level="paid"),
    }
    events = [
        make_event(user_id=journey, ts=MONDAY + day * DAY, **steps[step])
        for journey in ("fucp", "fpcuuc", "ufcp", "ucp")
        for day, step in enumerate(journey)
    ]
    funnel_df = audience.build_upgrade_funnel(make_events_df(spark, *events))
    assert funnel_df.collect() == [(2018, 1, 3, 2, 2, 1, 3.5)]


def test_previous_chart_position_uses_preceding_calendar_month(spark):
    songs_by_month = {"2017-12": "aab", "2018-01": "abb", "2018-03": "b"}
    plays = [
        make_event(ts=at(f"{month}-09"), song=song)
        for month in songs_by_month
        for song in songs_by_month[month]
    ]
    catalogue_df = make_song_records_df(
        spark, *(record(song_id=song, title=song) for song in "ab")
    )
    chart = sorted(
        charts.build_monthly_song_chart(
            make_events_df(spark, *plays), catalogue_df
        ).collect()
    )
    previous_positions = [(row.song_id, row.previous_position) for row in chart]
    assert previous_positions == [
        ("a", None),
        ("b", None),
        ("b", 2),
        ("a", 1),
        ("b", None),
    ]


def test_subscription_movement_reconciles_across_months(spark):
    levels = {"1": ["free", "paid", "free"], "2": ["paid", "paid", "paid"]}
    events = [
        make_event(user_id=user, level=level, ts=at(f"2018-{month:02}-09"))
        for user in levels
        for month, level in enumerate(levels[user], start=1)
    ]
    movement_df = accounts.compute_subscription_movement(
        level_history(make_events_df(spark, *events))
    )
    monthly_counts = [row[1:] for row in sorted(movement_df.collect())]
    assert monthly_counts == [(1, 0, 0, 1), (0, 1, 0, 2), (0, 0, 1, 1)]


def test_tolerant_match_selects_nearest_duration_within_half_a_second(spark):
    durations = [
        ("far", 200.5),
        ("near", 199.875),
        ("other", 200.25),
        ("other", 199.75),
    ]
    catalogue_df = make_song_records_df(
        spark, *(record(song_id=song_id, duration=d) for song_id, d in durations)
    )
    plays_df = make_events_df(spark, make_event(song=" TUNE "), make_event(song="Tüne"))
    matches_df = near_matches.tolerant_match(plays_df, catalogue_df)
    expected = [(" TUNE ", "near", 2), ("Tüne", None, 0)]
    assert collect_row_counts(matches_df, "song", "song_id", "candidates") == Counter(
        expected
    )


def test_fuzzy_match_limits_edit_distance_to_two_code_points(spark):
    plays_df = make_events_df(
        spark, *(make_event(song=song) for song in ("Tune", "T😀ne", "Tnue", "T"))
    )
    matches_df = near_matches.fuzzy_match(
        plays_df, make_song_records_df(spark, record())
    )
    assert dict(matches_df.select("song", "edits").collect()) == {"T😀ne": 1, "Tnue": 2}


def test_volume_check_flags_missing_and_anomalous_deliveries(spark):
    daily_counts = [5] * 7 + [0, 2, 11, 10, 3]
    events = [
        make_event(ts=MONDAY + day * DAY)
        for day, count in enumerate(daily_counts)
        for _ in range(count)
    ]
    daily_results = sorted(
        audits.check_delivery_volumes(make_events_df(spark, *events)).collect()
    )
    assert [row.verdict for row in daily_results[7:]] == [
        "missing",
        "low",
        "high",
        "normal",
        "normal",
    ]
