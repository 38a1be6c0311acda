"""Session-level analytics. None of these jobs assumes that a session fits in a single task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinlake.functions.calendar import HOUR_MS, SECOND_MS, period_number
from spinlake.functions.events import SESSION_KEY, TRACK_COLUMNS, fingerprint, is_play
from spinlake.functions.nulls import all_not_null
from spinlake.functions.ordering import first_row
from spinlake.model.matching import with_song_id
from spinlake.operators.joins import lookup_join
from spinlake.operators.spreading import repartition_unless_skewed, has_hot_key
from spinlake.operators.windows import with_next
from spinlake.sources.scratch import materialize

_SESSION_TS_KEY = [*SESSION_KEY, "ts"]


def session_summary(events: DataFrame) -> DataFrame:
    """Return one row per session with its time range, counts, and entry and exit pages.

    Redelivered events are deduplicated. Selecting the entry and exit pages forces a sort, so events
    are pre-aggregated to one row per session and page.
    """
    played_artist = F.when(is_play(), F.col("artist")).alias("artist")
    page_stats = (
        repartition_unless_skewed(
            _select_session_events(events, "page", played_artist, *fingerprint()),
            SESSION_KEY,
        )
        .distinct()
        .groupBy(*SESSION_KEY, "page")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("events"),
            F.count_distinct("artist").alias("artists"),
        )
    )
    return page_stats.groupBy(*SESSION_KEY).agg(
        F.timestamp_millis(F.min("first_ts")).alias("started_at"),
        F.timestamp_millis(F.max("last_ts")).alias("ended_at"),
        F.sum("events").alias("events"),
        F.sum(F.when(is_play(), F.col("events")).otherwise(0)).alias("plays"),
        F.sum("artists").alias("artists"),
        first_row("first_ts", "page")["page"].alias("entry_page"),
        first_row("page", greatest=F.col("last_ts"))["page"].alias("exit_page"),
    )


def compute_skip_rates(plays: DataFrame) -> DataFrame:
    """Compute per-song skip rates. A play is skipped if the next one starts before its midpoint.

    The last play of a session has no next play and is excluded from both counts.
    """
    session_plays = _select_session_events(plays, *TRACK_COLUMNS)
    is_skipped = F.col("next.ts") - F.col("ts") < F.col("length") * (SECOND_MS / 2)
    return (
        with_next(
            session_plays, SESSION_KEY, ["ts"], _choose_time_bucket(session_plays)
        )
        .filter(all_not_null("next", "song", "artist") & (F.col("length") > 0))
        .groupBy("song", "artist")
        .agg(F.count("*").alias("judged"), F.count_if(is_skipped).alias("skipped"))
        .withColumn("skip_rate", F.col("skipped") / F.col("judged"))
    )


def count_song_transitions(plays: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Count song transitions between consecutive catalogue-matched plays within a session."""
    session_plays = _select_session_events(plays, *TRACK_COLUMNS)
    return (
        with_next(
            with_song_id(session_plays, catalogue),
            SESSION_KEY,
            ["ts", "song_id"],
            _choose_time_bucket(session_plays),
        )
        .filter(F.col("next").isNotNull())
        .groupBy(
            F.col("song_id").alias("from_song_id"),
            F.col("next.song_id").alias("to_song_id"),
        )
        .agg(F.count("*").alias("transitions"))
    )


def song_transitions(plays: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return :func:`count_song_transitions` with each transition's ``probability``, for autoplay."""
    return _with_transition_probability(
        count_song_transitions(plays, catalogue), "from_song_id"
    )


def page_flow(events: DataFrame) -> DataFrame:
    """Compute page transition counts and probabilities. A null ``to_page`` marks a session exit."""
    page_events = _select_session_events(events, "page").filter(
        F.col("page").isNotNull()
    )
    transition_counts = (
        with_next(
            page_events, SESSION_KEY, ["ts", "page"], _choose_time_bucket(page_events)
        )
        .groupBy(F.col("page").alias("from_page"), F.col("next.page").alias("to_page"))
        .agg(F.count("*").alias("transitions"))
    )
    return _with_transition_probability(transition_counts, "from_page")


def _with_transition_probability(
    transition_counts: DataFrame, source_col: str
) -> DataFrame:
    transition_counts = materialize(transition_counts)
    outgoing_totals = transition_counts.groupBy(source_col).agg(
        F.sum("transitions").alias("leaving")
    )
    probability = (F.col("transitions") / F.col("leaving")).alias("probability")
    return lookup_join(transition_counts, outgoing_totals, [source_col]).select(
        *transition_counts.columns, probability
    )


def _select_session_events(events: DataFrame, *columns: Column | str) -> DataFrame:
    return events.filter(all_not_null(*_SESSION_TS_KEY)).select(
        *_SESSION_TS_KEY, *columns
    )


def _choose_time_bucket(events: DataFrame) -> Column | None:
    """Return an hourly bucket column, or None if every session is small enough to sort whole."""
    return period_number(HOUR_MS) if has_hot_key(events, SESSION_KEY) else None
