"""Tests that compare reports on a small archive with hand-calculated results."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime

import pytest

from spinlake.registry import named_queries
from tests.builders import MINUTE, at, make_event, record, write_archive

# NOON falls on a Friday and JULY on a Sunday.
NOON = at("2018-06-15T12:00")
JULY = at("2018-07-01T00:00")
BEA_USER_FIELDS = {
    "user_id": "2",
    "first_name": "Bea",
    "level": "paid",
    "location": "Port",
    "user_agent": "",
}
SOLO_SONG_FIELDS = {"song": "Air", "artist": "Solo", "length": 100.0}

CATALOGUE = [
    record(),
    record(artist_name="Band feat. Z", year=1999, artist_latitude=-0.5),
    *[
        record(
            song_id="S2",
            title="Air",
            artist_id="A2",
            artist_name="Solo",
            duration=100.0,
            year=1991,
        )
    ]
    * 2,
    record(
        song_id="S3",
        title="Idle",
        artist_id="A3",
        artist_name="Mute",
        year=0,
        artist_latitude=None,
    ),
]
LOG_EVENTS = [
    make_event(ts=NOON - MINUTE, page="Home", song=None, artist=None, length=None),
    make_event(ts=NOON),
    make_event(ts=NOON, file_date=date(2018, 6, 17)),
    make_event(ts=NOON + MINUTE, **SOLO_SONG_FIELDS),
    make_event(ts=NOON + 2 * MINUTE, session_id=2, length=201.0),
    make_event(ts=NOON, **BEA_USER_FIELDS),
    make_event(ts=JULY, **BEA_USER_FIELDS),
    make_event(ts=None, artist="Nobody", **BEA_USER_FIELDS),
]
DELTA_EVENTS = [make_event(ts=NOON, file_date=date(2018, 7, 1))]


def instant(ts: int) -> datetime:
    return datetime.fromtimestamp(ts / 1000, UTC)


# Tune matches one catalogue record and Air matches two. Each has two rows in the songs table, so
# enrichment fans a Tune play out to 2 rows and an Air play to 4: 9 rows for user 1, 5 for user 2.
EXPECTED_RESULTS = {
    "artists_in_year": [("Band", 8), ("Solo", 4), (None, 1)],
    "top_user_profiles": [("1", "Ada", "Ash", 45), ("2", "Bea", "Ash", 25)],
    "top_user_profiles_by_level": [
        ("1", 45, "Ada", "Ash", "F", "free"),
        ("2", 25, "Bea", "Ash", "F", "paid"),
    ],
    "feed_sql_views": [("free", 4, 4, 0), ("paid", 3, 2, 1)],
    "session_summary": [
        (
            "1",
            1,
            instant(NOON - MINUTE),
            instant(NOON + MINUTE),
            3,
            2,
            2,
            "Home",
            "NextSong",
        ),
        ("1", 2, *[instant(NOON + 2 * MINUTE)] * 2, 1, 1, 1, "NextSong", "NextSong"),
        ("2", 1, instant(NOON), instant(JULY), 2, 2, 1, "NextSong", "NextSong"),
    ],
    "song_transitions": [("S1", "S2", 1, 0.5), ("S1", "S1", 1, 0.5)],
    "page_flow": [
        ("Home", "NextSong", 1, 1.0),
        ("NextSong", "NextSong", 2, 0.4),
        ("NextSong", None, 3, 0.6),
    ],
    "shared_accounts": [("1", 1, 1, 2)],
    "user_year_in_review": [
        ("1", 2018, 4, 701 / 60, 1, 2, 2, "Band", "Tune", "Band"),
        ("2", 2018, 2, 400 / 60, 2, 1, 1, "Band", "Tune", "Band"),
    ],
    "cohort_retention": [
        (date(2018, 6, 1), 0, 2, 2, 1.0),
        (date(2018, 6, 1), 1, 2, 1, 0.5),
    ],
    "usage_by_client": [
        ("App", "Phone", "Sys", 5, 4, 0, 1),
        (None, None, None, 3, 3, 0, 1),
    ],
    "top_artists_by_location": [
        ("Town, TT", 1, "Band", 3, 3 / 4, 21 / 20),
        ("Town, TT", 2, "Solo", 1, 1 / 4, 7 / 4),
        ("Port", 1, "Band", 2, 2 / 3, 14 / 15),
        ("Port", 2, "Nobody", 1, 1 / 3, 7 / 3),
    ],
    "artist_listening_share": [
        (2018, 6, "A1", 2, 400.0, 200.0, 400 / 701),
        (2018, 6, "A2", 1, 100.0, 0.0, 100 / 701),
        (2018, 6, None, 1, 201.0, 0.0, 201 / 701),
        (2018, 7, "A1", 1, 200.0, 200.0, 1.0),
    ],
    "artist_origin_grid": [(-5, 20, 1, 4), (10, 20, 1, 1), (None, None, 1, 0)],
    "catalog_use_by_decade": [(1990, 2, 0, 5, 0.8), (None, 1, 1, 0, None)],
    "catalog_key_conflicts": [
        ("song_id", "S1", None, None, None, 2, 2, 1),
        ("song_id", "S2", None, None, None, 2, 1, 1),
        ("track", None, "Air", "Solo", 100.0, 2, 1, 1),
    ],
    "star_reconciliation": [
        (2018, 6, 5, 1, 1, 0, 6, 0, 0.8),
        (2018, 7, 1, 0, 0, 0, 1, 0, 1.0),
        (None, None, 1, 1, 0, 0, 1, 0, 0.0),
    ],
    "delivery_audit": [
        (date(2018, 6, 15), 6, 1, 0, 5, 0, 0, 0),
        (date(2018, 6, 17), 1, 0, 0, 0, 1, 2, 1),
        (date(2018, 7, 1), 2, 0, 0, 1, 1, 16, 1),
    ],
    "unmatched_play_reasons": [
        ("Tune", "Band", 201.0, "length_differs", 1, 1),
        ("Tune", "Nobody", 200.0, "unknown_artist", 1, 1),
    ],
}

# For larger results: the expected row count and a subset of the expected rows.
EXPECTED_PARTIAL_RESULTS = {
    "listening_by_weekday_hour": (
        168,
        [(6, 12, 6, 1, 2), (1, 0, 1, 1, 1), (6, 11, 0, 0, 0)],
    ),
    "plays_cube": (
        30,
        [
            ("all", False, False, None, None, None, None, 7, 2, 1301.0),
            ("year", False, False, None, None, None, None, 1, 1, 200.0),
            ("year", True, False, 2018, None, "paid", None, 2, 1, 400.0),
            ("month", True, True, 2018, 6, "free", "F", 4, 1, 701.0),
        ],
    ),
    "event_log_profile": (
        13,
        [
            ("artist", 1, 0, 3, 5, 6),
            ("ts", 1, 0, 5, 3, None),
            ("userAgent", 0, 3, 2, 5, 30),
        ],
    ),
}


def round_rows(rows) -> Counter:
    return Counter(
        tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in rows
    )


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict[str, Counter]:
    archive_dir = tmp_path_factory.mktemp("example")
    archive = write_archive(
        archive_dir,
        song_feed=CATALOGUE,
        event_log=LOG_EVENTS,
        event_log_delta=DELTA_EVENTS,
    )

    def run_query(name: str) -> Counter:
        rows = named_queries()[name](spark, archive).toArrow().to_pylist()
        return round_rows(row.values() for row in rows)

    with ThreadPoolExecutor(max_workers=4) as pool:
        return dict(
            zip(
                EXPECTED_RESULTS | EXPECTED_PARTIAL_RESULTS,
                pool.map(run_query, EXPECTED_RESULTS | EXPECTED_PARTIAL_RESULTS),
            )
        )


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_result_matches_expected_rows(results, name):
    assert results[name] == round_rows(EXPECTED_RESULTS[name])


@pytest.mark.parametrize("name", EXPECTED_PARTIAL_RESULTS)
def test_large_result_matches_expected_count_and_subset(results, name):
    expected_count, expected_subset = EXPECTED_PARTIAL_RESULTS[name]
    assert (
        results[name].total() == expected_count
        and round_rows(expected_subset) <= results[name]
    )
