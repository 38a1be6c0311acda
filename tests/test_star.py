"""Tests for star schema and usage metric semantics, using small, hand-verifiable datasets."""

from collections import Counter

import pytest

from spinlake.analytics import legacy, usage
from spinlake.model import dimensions, facts
from tests.builders import at, make_event, make_events_df, record, make_song_records_df
from tests.comparison import collect_row_counts


def test_songplays_require_exact_track_match_and_keep_unmatched_plays(spark):
    mismatches = [
        dict(song="tune"),
        dict(artist="Band "),
        dict(length=200.00001),
        dict(song=None),
    ]
    plays_df = make_events_df(
        spark, make_event(), *(make_event(**overrides) for overrides in mismatches)
    )
    catalogue_df = make_song_records_df(
        spark, record(), record(title=None, song_id="S2")
    )
    actual = collect_row_counts(
        facts.songplays(plays_df, catalogue_df), "song_id", "artist_id"
    )
    assert actual == {("S1", "A1"): 1, (None, None): 4}


def test_songplays_emit_one_row_per_match_including_null_song_ids(spark):
    plays_df = make_events_df(spark, make_event(), make_event())
    catalogue_df = make_song_records_df(spark, record(), record(), record(song_id=None))
    actual = collect_row_counts(
        facts.songplays(plays_df, catalogue_df), "song_id", "artist_id"
    )
    assert actual == {("S1", "A1"): 4, (None, "A1"): 2}
    assert facts.unmatched_songplays(plays_df, catalogue_df).isEmpty()


@pytest.mark.parametrize("copies", [1, 200], ids=["few copies", "hot copies"])
def test_keyed_songplays_deduplicate_and_assign_surrogate_keys_in_time_order(
    spark, dense_samples, copies
):
    timestamped_plays = [make_event(ts=ts) for ts in range(300, 0, -1)]
    plays_df = make_events_df(
        spark, make_event(ts=None), *timestamped_plays, *[make_event(ts=7)] * copies
    )
    keyed_df = facts.keyed_songplays(
        plays_df, make_song_records_df(spark, record(song_id="S2"), record())
    )
    assert sorted(
        collect_row_counts(
            keyed_df, "songplay_id", "unix_millis(start_time)", "song_id"
        )
    ) == [
        *((ts, ts, "S1") for ts in range(1, 301)),
        (301, None, "S1"),
    ]


def test_time_dim_uses_iso_weeks_calendar_years_and_sunday_as_day_one(spark):
    timestamps = ["2017-12-31T23:59:59.999", "2018-12-31T05:00", "2021-01-02T00:00"]
    plays_df = make_events_df(
        spark, make_event(ts=None), *[make_event(ts=at(ts)) for ts in timestamps] * 2
    )
    assert collect_row_counts(
        dimensions.time(plays_df), "year", "month", "day", "hour", "week", "weekday"
    ) == {
        (2017, 12, 31, 23, 52, 1): 1,
        (2018, 12, 31, 5, 1, 2): 1,
        (2021, 1, 2, 0, 53, 7): 1,
        (None,) * 6: 1,
    }
    assert collect_row_counts(
        legacy.build_time_dim_with_zero_hour(plays_df), "hour"
    ) == {(0,): 3, (None,): 1}


def test_users_keeps_all_profiles_and_latest_users_keeps_most_recent(spark):
    plays_df = make_events_df(
        spark,
        make_event(ts=2, level="paid"),
        make_event(ts=1),
        make_event(ts=None),
        make_event(user_id="", ts=None),
        make_event(user_id=None),
    )
    profiles = collect_row_counts(dimensions.users(plays_df), "user_id", "level")
    assert profiles == {("1", "paid"): 1, ("1", "free"): 1, ("", "free"): 1}
    latest_profiles = collect_row_counts(
        dimensions.latest_users(plays_df), "user_id", "level", "last_ts"
    )
    assert latest_profiles == {("1", "paid", 2): 1, ("", "free", None): 1}


def test_enriched_plays_fan_out_on_duplicate_song_ids_but_not_artist_ids(spark):
    catalogue_df = make_song_records_df(
        spark, record(), record(title="Live", artist_name="Band feat. Z")
    )
    enriched_df = facts.enriched_plays(
        make_events_df(spark, make_event()), catalogue_df
    )
    assert collect_row_counts(enriched_df, "title", "artist_name") == {
        ("Tune", "Band"): 1,
        ("Live", "Band"): 1,
    }


def test_user_rankings_are_sorted_and_ties_share_a_rank(spark):
    plays_df = make_events_df(
        spark, *(make_event(user_id=user) for user in [*"3332211", None])
    )
    counts_df = usage.count_fact_rows_per_user(plays_df, make_song_records_df(spark))
    expected_ranks = [("3", 3, 1), ("1", 2, 2), ("2", 2, 2), (None, 1, 4)]
    assert usage.rank_users(counts_df).collect() == expected_ranks
    assert usage.get_top_users(counts_df, 2).collect() == [("3", 3), ("1", 2)]


@pytest.mark.parametrize("artist_ids", [["A1", "A1", "", None], [None], []])
def test_legacy_counts_match_cross_join_of_plays_and_artists(spark, artist_ids):
    records = [
        record(artist_id=artist_id, artist_name=f"Band{artist_id or ''}")
        for artist_id in artist_ids
    ]
    catalogue_df = make_song_records_df(spark, *records)
    plays_df = make_events_df(
        spark, make_event(), make_event(song="Other"), make_event(user_id=None)
    )
    enriched_rows = (
        facts.enriched_plays(plays_df, catalogue_df).select("user_id").collect()
    )
    artist_names = [
        row["artist_name"] for row in records if row["artist_id"] is not None
    ] or [None]
    users, artists = zip(
        *((user, name) for (user,) in enriched_rows for name in artist_names)
    )

    user_counts = dict(
        legacy.compute_user_cross_join_counts(plays_df, catalogue_df).collect()
    )
    artist_counts = dict(
        legacy.compute_artist_cross_join_counts(plays_df, catalogue_df).collect()
    )
    assert (user_counts, artist_counts) == (Counter(users), Counter(artists))
