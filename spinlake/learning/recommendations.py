"""Recommendations of songs that a listener has not played.

A listener is modelled as first picking an artist and then one of that artist's songs:

    score(user, song) = P(artist | user) * P(song | artist)

The first factor is learned from the user's play counts and blended with global popularity; the
second is the song's share of its artist's audience. An artist's songs rank the same for every user,
so the best unplayed songs are near the top of either the rankings of the user's known artists or
the global ranking. Scoring only those candidates gives the exact top-k without a cross join of
users and songs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinlake.functions.events import TRACK_COLUMNS, is_listener
from spinlake.model.matching import with_song_id
from spinlake.operators.joins import lookup_join
from spinlake.operators.windows import number_rows, top_per_group
from spinlake.sources.scratch import materialize

_RANKS_PER_PAGE = 1000


def recommend_songs(
    plays: DataFrame, catalogue: DataFrame, size: int = 10, exploration: float = 0.6
) -> DataFrame:
    """Return each listener's top ``size`` songs by score, among those only others have played.

    ``exploration`` is the weight, from 0 to 1, of global popularity versus personal preference.
    """
    history = _build_listening_history(plays, catalogue)
    num_interactions = history.select(F.count("*")).scalar()
    songs = materialize(
        history.groupBy("song_id")
        .agg(F.min("act").alias("act"), F.count("*").alias("listeners"))
        .withColumn("share", F.col("listeners") / num_interactions)
    )
    artist_candidates = _get_known_artist_candidates(history, songs, size, exploration)
    candidates = artist_candidates.unionByName(
        _get_global_candidates(history, songs, size, exploration)
    )
    unplayed = (
        candidates.groupBy("user_id", "song_id")
        .agg(F.max("score").alias("score"))
        .join(history, ["user_id", "song_id"], "anti")
    )
    top_songs = top_per_group(unplayed, ["user_id"], [F.desc("score"), "song_id"], size)
    return top_songs.select("user_id", "position", "song_id", "score")


def _build_listening_history(plays: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Aggregate to one row per listener and song, log-scaling counts to dampen repeat plays."""
    listener_plays = plays.filter(is_listener()).select(
        "user_id", F.col("artist").alias("act"), *TRACK_COLUMNS
    )
    return materialize(
        with_song_id(listener_plays, catalogue)
        .groupBy("user_id", "song_id")
        .agg(F.min("act").alias("act"), F.log1p(F.count("*")).alias("liking"))
    )


def _get_known_artist_candidates(
    history: DataFrame, songs: DataFrame, size: int, exploration: float
) -> DataFrame:
    ranked_songs = number_rows(
        songs, ["act", F.desc("listeners"), "song_id"], "place", songs.columns
    )
    artist_stats = ranked_songs.groupBy("act").agg(
        F.min("place").alias("first"),
        F.max("place").alias("end"),
        F.sum("share").alias("act_share"),
    )
    affinities = materialize(
        lookup_join(history.drop("act"), songs.select("song_id", "act"), ["song_id"])
        .groupBy("user_id", "act")
        .agg(F.sum("liking").alias("liking"), F.count("*").alias("heard"))
    )
    user_totals = affinities.groupBy("user_id").agg(F.sum("liking").alias("all_liking"))
    affinity_share = F.col("liking") / F.col("all_liking")
    rank_ranges = lookup_join(
        lookup_join(affinities, user_totals, ["user_id"]), artist_stats, ["act"]
    ).select(
        "user_id",
        "first",
        F.least("end", F.col("first") + F.col("heard") + (size - 1)).alias("last"),
        ((1 - exploration) * affinity_share / F.col("act_share") + exploration).alias(
            "boost"
        ),
    )
    return _score_rank_ranges(rank_ranges, ranked_songs)


def _get_global_candidates(
    history: DataFrame, songs: DataFrame, size: int, exploration: float
) -> DataFrame:
    ranked_songs = number_rows(
        songs, [F.desc("listeners"), "song_id"], "place", ["song_id", "share"]
    )
    rank_ranges = history.groupBy("user_id").agg(
        F.lit(1).alias("first"),
        (F.count("*") + size).alias("last"),
        F.lit(exploration).alias("boost"),
    )
    return _score_rank_ranges(rank_ranges, ranked_songs)


def _score_rank_ranges(rank_ranges: DataFrame, ranked_songs: DataFrame) -> DataFrame:
    """Score the songs in each ``[first, last]`` rank range, exploding one page at a time."""
    page_starts = F.sequence("first", "last", F.lit(_RANKS_PER_PAGE))
    page_ranks = F.sequence(
        "page", F.least("last", F.col("page") + (_RANKS_PER_PAGE - 1))
    )
    candidate_ranks = rank_ranges.withColumn("page", F.explode(page_starts)).select(
        "user_id", "boost", F.explode(page_ranks).alias("place")
    )
    candidates = lookup_join(
        candidate_ranks, ranked_songs.select("place", "song_id", "share"), ["place"]
    )
    return candidates.select(
        "user_id", "song_id", (F.col("boost") * F.col("share")).alias("score")
    )
