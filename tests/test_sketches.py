"""Tests that sketch-based estimates stay within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from spinlake.analytics import queries, sketches
from tests.builders import make_event, make_events_df
from tests.comparison import run_reference_query


@pytest.fixture(params=["large_archive", "awkward_archive"])
def archive(request) -> str:
    return request.getfixturevalue(request.param)


def assert_close(
    estimates: list[tuple], exact: list[tuple], usually: float, always: float
) -> None:
    """Assert that the last column is within tolerance and all other columns match exactly."""
    actual, expected = (
        {row[:-1]: row[-1] for row in rows} for rows in (estimates, exact)
    )
    assert len(estimates) == len(exact) and actual.keys() == expected.keys()
    errors = [
        (abs(actual[key] - exact_value), exact_value)
        for key, exact_value in expected.items()
    ]
    assert all(error <= max(always * exact_value, 3) for error, exact_value in errors)
    assert sum(
        error <= max(usually * exact_value, 1) for error, exact_value in errors
    ) >= 0.95 * len(errors)


def test_listeners_per_artist(spark, archive):
    reference_sql = """
        SELECT artist, count(*), count(DISTINCT user_id) FROM plays
        WHERE artist IS NOT NULL AND user_id <> '' GROUP BY ALL
    """
    estimates = queries.approx_artist_listeners(spark, archive).collect()
    assert_close(
        estimates,
        run_reference_query(archive, reference_sql),
        usually=0.05,
        always=0.15,
    )


def test_listeners_per_period_from_daily_sketches(spark, archive):
    reference_sql = """
        SELECT period, date_trunc(period, play_date)::DATE, count(*), count(DISTINCT user_id)
        FROM (SELECT *, unnest(['day', 'week', 'month', 'year']) AS period FROM listener_plays)
        GROUP BY ALL
    """
    estimates = queries.approx_active_users_rollup(spark, archive).collect()
    assert_close(
        estimates,
        run_reference_query(archive, reference_sql),
        usually=0.04,
        always=0.10,
    )


def test_length_quantiles(spark, archive):
    reference_sql = """
        SELECT year, month, level, list(length ORDER BY length) FROM plays
        WHERE ts IS NOT NULL AND length > 0 GROUP BY ALL
    """
    lengths_by_group = {
        row[:3]: row[3] for row in run_reference_query(archive, reference_sql)
    }
    for row in queries.approx_play_length_quantiles(spark, archive).collect():
        lengths = lengths_by_group.pop(row[:3])
        assert row.plays == len(lengths)
        for quantile, estimate in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            assert estimate in lengths
            assert bisect_left(lengths, estimate) / row.plays <= quantile + 0.005
            assert bisect_right(lengths, estimate) / row.plays >= quantile - 0.005
    assert not lengths_by_group


def test_heavy_hitter_tracks(spark, archive):
    reference_sql = """
        SELECT *, count(*) FROM (SELECT song, artist, length FROM plays)
        WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
    """
    play_counts = {
        row[:3]: row[3] for row in run_reference_query(archive, reference_sql)
    }
    total = sum(play_counts.values())
    estimates = queries.approx_heavy_tracks(spark, archive).collect()
    heavy_hitters = {
        track for track, count in play_counts.items() if count >= total / 1000
    }
    assert heavy_hitters and heavy_hitters <= {row[:3] for row in estimates}
    for row in estimates:
        assert row.total_plays == total
        assert (
            play_counts[row[:3]]
            >= total / 2000
            >= abs(row.plays - play_counts[row[:3]])
        )


def test_frequent_tracks_treat_negative_zero_length_as_zero(spark):
    plays_df = make_events_df(spark, make_event(length=0.0), make_event(length=-0.0))
    assert [row.plays for row in sketches.find_frequent_tracks(plays_df).collect()] == [
        2
    ]
