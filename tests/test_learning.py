"""Tests for the ML models, including holdout evaluation and comparisons with simple baselines."""

import math
import random
from collections import Counter, defaultdict
from datetime import date
from itertools import islice

import numpy as np
import pytest

from spinlake.functions.calendar import epoch_ms
from spinlake.learning import queries
from spinlake.learning.churn import predict_churn
from spinlake.learning.embeddings import find_similar_songs, train_song_embeddings
from spinlake.learning.recommendations import recommend_songs
from spinlake.learning.release_years import estimate_release_years
from spinlake.learning.segments import segment_listeners
from spinlake.sources import archive
from tests.builders import (
    DAY,
    HOUR,
    at,
    make_event,
    make_events_df,
    record,
    make_song_records_df,
)
from tests.comparison import run_reference_query, collect_row_counts

# Plays with a missing user ID or timestamp, which every user-level model must exclude.
EDGE_CASE_PLAYS = [
    make_event(user_id=None),
    make_event(user_id=""),
    make_event(user_id="undated", ts=None),
] * 25


def test_recommendations_beat_popularity_baseline_on_holdout(spark, large_archive):
    interactions_sql = """
        SELECT DISTINCT user_id, song_id, play_date >= DATE '2018-11-01' FROM identified_plays
        WHERE user_id <> '' AND ts IS NOT NULL AND song_id IS NOT NULL
    """
    train_songs = defaultdict(set)
    holdout_songs = defaultdict(set)
    for user, song, is_holdout in run_reference_query(large_archive, interactions_sql):
        (holdout_songs if is_holdout else train_songs)[user].add(song)
    listener_counts = Counter(song for songs in train_songs.values() for song in songs)
    popular_songs = sorted(
        listener_counts, key=lambda song: (-listener_counts[song], song)
    )

    recommendations = defaultdict(list)
    for user, *entry in sorted(
        queries.song_recommendations(spark, large_archive).collect()
    ):
        recommendations[user].append(entry)
    assert recommendations.keys() == train_songs.keys()

    hits = baseline_hits = 0
    for user, entries in recommendations.items():
        positions, songs, scores = zip(*entries)
        assert positions == tuple(range(1, 11))
        assert (
            len(
                {
                    song
                    for song in songs
                    if song in listener_counts and song not in train_songs[user]
                }
            )
            == 10
        )
        assert list(scores) == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )
        hits += len(holdout_songs[user].intersection(songs))
        unplayed_songs = (
            song for song in popular_songs if song not in train_songs[user]
        )
        baseline_hits += len(
            holdout_songs[user].intersection(islice(unplayed_songs, 10))
        )
    assert hits > baseline_hits


def test_recommendations_match_brute_force_scoring(large_spark):
    rng = random.Random(0)
    songs = [f"{artist}{i}" for artist in "ABCDEF" for i in range(6)]
    popularity = [rng.random() ** 3 for _ in songs]
    interactions = [
        (str(rng.randrange(25)), song) for song in rng.choices(songs, popularity, k=300)
    ]
    weights = {
        pair: math.log1p(play_count)
        for pair, play_count in Counter(interactions).items()
    }
    listener_counts = Counter(song for _, song in weights)

    def compute_score(user: str, song: str) -> float:
        artist_total = sum(
            count for song_id, count in listener_counts.items() if song_id[0] == song[0]
        )
        user_weights = {
            song_id: weight
            for (user_id, song_id), weight in weights.items()
            if user_id == user
        }
        affinity = sum(user_weights[s] for s in user_weights if s[0] == song[0]) / sum(
            user_weights.values()
        )
        return (
            (affinity + artist_total / len(weights))
            / 2
            * listener_counts[song]
            / artist_total
        )

    records = [record(song_id=song, title=song, artist_name=song[0]) for song in songs]
    plays = [
        make_event(user_id=user, song=song, artist=song[0])
        for user, song in interactions
    ]
    input_dfs = make_events_df(
        large_spark, *plays, *EDGE_CASE_PLAYS
    ), make_song_records_df(large_spark, *records)
    actual = sorted(recommend_songs(*input_dfs, size=4, exploration=0.5).collect())
    assert [row.score for row in actual] == pytest.approx(
        [compute_score(row[0], row[2]) for row in actual]
    )
    for user in {user for user, _ in interactions}:
        candidate_scores = [
            compute_score(user, song)
            for song in listener_counts
            if (user, song) not in weights
        ]
        top_scores = sorted(candidate_scores, reverse=True)[:4]
        assert [row.score for row in actual if row.user_id == user] == pytest.approx(
            top_scores
        )


def test_recommends_remaining_songs_when_few_are_unplayed(spark):
    catalogue_df = make_song_records_df(
        spark, *(record(song_id=song, title=song) for song in "abc")
    )
    histories = {"all": "abc", "some": "a", "": "b"}
    plays = [
        make_event(user_id=user, song=song)
        for user, songs in histories.items()
        for song in songs
    ]
    recommendations_df = recommend_songs(make_events_df(spark, *plays), catalogue_df)
    assert collect_row_counts(recommendations_df, "user_id", "song_id") == Counter(
        [("some", "b"), ("some", "c")]
    )


def test_churn_meets_auc_and_calibration_thresholds_without_leakage(
    spark, large_archive
):
    month = date(2018, 12, 1)
    events_df = archive.events(spark, large_archive)
    predictions_pdf = predict_churn(events_df, month).toPandas().set_index("user_id")
    labels_sql = """
        SELECT user_id, NOT bool_or(month = 12) FROM listener_plays WHERE year = 2018
        GROUP BY ALL HAVING bool_or(month IN (10, 11))
    """
    assert predictions_pdf.churned.to_dict() == dict(
        run_reference_query(large_archive, labels_sql)
    )

    probability = predictions_pdf.churn_probability
    churned = predictions_pdf.churned
    area_under_roc = (
        probability.rank()[churned].mean() - (churned.sum() + 1) / 2
    ) / sum(~churned)
    assert area_under_roc >= 0.66
    assert abs(probability.mean() - churned.mean()) <= 0.1

    cutoff_predictions_df = predict_churn(
        events_df.where(events_df.ts < epoch_ms(month)), month
    ).drop("churned")
    assert dict(cutoff_predictions_df.collect()) == pytest.approx(
        probability.to_dict(), abs=1e-9
    )


def test_churn_is_predicted_from_declining_activity(spark):
    # Each user plays every third day. Churned users stop early in a month; retained users continue.
    last_play_times = {
        f"left in {month}": at(f"2018-{month:02}-05") for month in range(4, 12)
    }
    last_play_times |= {f"loyal {i}": at("2018-12-31") for i in range(4)}
    plays = [
        make_event(user_id=user, ts=ts)
        for user, last_ts in last_play_times.items()
        for ts in range(last_ts, at("2018-01-01"), -3 * DAY)
    ]
    predictions_df = predict_churn(
        make_events_df(spark, *plays, *EDGE_CASE_PLAYS), date(2018, 12, 1)
    )
    assert sorted(
        collect_row_counts(
            predictions_df, "user_id", "churn_probability > 0.5", "churned"
        )
    ) == [
        ("left in 10", True, True),
        ("left in 11", True, True),
        *((f"loyal {i}", False, False) for i in range(4)),
    ]


def test_segmentation_recovers_four_synthetic_clusters(spark):
    rng = random.Random(0)
    plays = [
        make_event(user_id=f"{cluster}-{i}", ts=(6 * cluster + rng.randrange(3)) * HOUR)
        for cluster in range(4)
        for i in range(8)
        for _ in range(20)
    ]
    below_threshold_plays = [make_event(user_id="rare")] * 19
    segments_df = segment_listeners(
        make_events_df(spark, *plays, *below_threshold_plays, *EDGE_CASE_PLAYS)
    )
    assignment_counts = collect_row_counts(segments_df, "left(user_id, 1)", "segment")
    assert list(assignment_counts.values()) == [8] * 4
    assert {segment for _, segment in assignment_counts} == {0, 1, 2, 3}


def test_segmentation_reduces_variance_and_assigns_nearest_centroid(
    spark, large_archive
):
    hourly_counts = defaultdict(lambda: np.zeros(24))
    counts_sql = (
        "SELECT user_id, hour(start_time), count(*) FROM listener_plays GROUP BY ALL"
    )
    for user, hour, play_count in run_reference_query(large_archive, counts_sql):
        hourly_counts[user][hour] = play_count
    eligible_counts = {
        user: counts for user, counts in hourly_counts.items() if counts.sum() >= 20
    }

    actual = queries.listener_segments(spark, large_archive).collect()
    expected = [
        (user, counts.sum(), counts.argmax())
        for user, counts in eligible_counts.items()
    ]
    assert sorted(row[:3] for row in actual) == sorted(expected)

    features = np.array([eligible_counts[row.user_id] / row.plays for row in actual])
    segments = np.array([row.segment for row in actual])
    assert set(segments) == {0, 1, 2, 3}
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(4)]
    )
    nearest_segments = ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert np.mean(nearest_segments == segments) >= 0.95
    total_sum_of_squares = ((features - features.mean(axis=0)) ** 2).sum()
    assert ((features - centroids[segments]) ** 2).sum() <= 0.8 * total_sum_of_squares


def test_forecast_matches_numpy_least_squares(spark, large_archive):
    daily_counts_sql = """
        SELECT play_date - DATE '2018-01-01', count(*) FROM plays WHERE level = 'paid' GROUP BY ALL
    """
    counts = dict(run_reference_query(large_archive, daily_counts_sql))
    days = np.arange(365 + 14)
    design_matrix = np.column_stack(
        [days, *(days % 7 == weekday for weekday in range(7))]
    )
    weights, *_ = np.linalg.lstsq(
        design_matrix[:365], [counts.get(day, 0) for day in range(365)]
    )
    paid_df = queries.daily_plays_forecast(spark, large_archive).where("level = 'paid'")
    assert [row.forecast for row in sorted(paid_df.collect())] == pytest.approx(
        design_matrix[365:] @ weights
    )


def test_year_imputation_halves_mae_of_median_baseline(spark, large_archive):
    [(median,)] = run_reference_query(
        large_archive, "SELECT median(year) FROM song_feed WHERE year > 0"
    )
    labelled_pdf = (
        queries.release_year_imputation(spark, large_archive).toPandas().dropna()
    )
    assert len(labelled_pdf) >= 30
    mae = (labelled_pdf.estimated_year - labelled_pdf.later_year).abs().mean()
    assert mae <= (median - labelled_pdf.later_year).abs().mean() / 2


def test_year_imputation_falls_back_from_artist_id_to_name_to_catalogue(spark):
    catalogue_df = make_song_records_df(
        spark,
        record(song_id="dated", year=1970),
        record(song_id="dated", year=0),
        *[record(artist_id="A2", artist_name="Duo", year=2010)] * 2,
        record(song_id="by id", artist_name="Duo", year=0),
        record(song_id="by name", artist_id="", year=None),
        record(song_id="by neither", artist_id=None, artist_name="Solo", year=-1),
    )
    estimates = dict(estimate_release_years(catalogue_df).collect())
    assert estimates == {"by id": 1970, "by name": 1970, "by neither": 2010}


def test_embeddings_rank_holdout_next_songs_above_popularity_matched_negatives(
    spark, large_archive
):
    plays_df = archive.plays(spark, large_archive)
    train_df = plays_df.where(plays_df.ts < epoch_ms(date(2018, 11, 1)))
    embeddings = train_song_embeddings(
        train_df, archive.catalogue(spark, large_archive)
    ).collect()
    vectors = {song: np.array(vector) for song, vector in embeddings}
    assert np.linalg.norm(list(vectors.values()), axis=1) == pytest.approx(1, abs=1e-5)

    holdout_transitions_sql = """
        SELECT song_id, lead(song_id) OVER (PARTITION BY user_id, session_id ORDER BY ts, song_id)
        FROM identified_plays WHERE play_date >= DATE '2018-11-01' ORDER BY ALL
    """
    transitions = run_reference_query(large_archive, holdout_transitions_sql)
    pairs = [(a, b) for a, b in transitions if a != b and a in vectors and b in vectors]
    negatives = random.Random(0).sample([b for _, b in pairs], len(pairs))
    ranked_correctly = [
        vectors[a] @ (vectors[b] - vectors[c]) > 0
        for (a, b), c in zip(pairs, negatives)
    ]
    assert np.mean(ranked_correctly) >= 0.75


def test_embeddings_separate_clusters_that_share_a_popular_song(spark):
    rng = random.Random(0)
    clusters = [[f"{prefix}{i}" for i in range(8)] for prefix in "ab"]
    plays = [
        make_event(
            session_id=session, ts=ts, song=rng.choice([*clusters[session % 2], "hit"])
        )
        for session in range(40)
        for ts in range(10)
    ]
    plays += [
        make_event(session_id=99, song="alone"),
        make_event(session_id=None, song="a0"),
        *EDGE_CASE_PLAYS,
    ]
    titles = [*clusters[0], *clusters[1], "hit", "alone"]
    catalogue_df = make_song_records_df(
        spark, *(record(song_id=title, title=title) for title in titles)
    )
    embeddings_df = train_song_embeddings(make_events_df(spark, *plays), catalogue_df)
    vectors = dict(embeddings_df.collect())
    assert vectors.keys() == set(titles) - {"alone"}
    a, b = (np.array([vectors[song] for song in cluster]) for cluster in clusters)
    assert min((a @ a.T).min(), (b @ b.T).min()) > (a @ b.T).max()
    assert {
        row.song_id for row in find_similar_songs(embeddings_df, "a0", 7).collect()
    } == {*clusters[0][1:]}
    assert find_similar_songs(embeddings_df, "alone").isEmpty()
