"""Keys and column expressions for the event log: plays, listeners, sessions and tracks."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spinlake.functions.nulls import all_not_null
from spinlake.sources.schemas import EVENT_COLUMNS

# The page that the app logs when a song starts.
PLAY_PAGE = "NextSong"

# Session ids are reused, so only this composite key identifies a session.
SESSION_KEY = ["user_id", "session_id"]

# The log has no catalogue ids, so only these three fields identify the track played.
TRACK_COLUMNS = ["song", "artist", "length"]

# The two 64-bit halves of a :func:`track_key`.
TRACK_KEY = ["track_high", "track_low"]

# The two 64-bit halves of an event's :func:`fingerprint`.
FINGERPRINT_COLUMNS = ["fingerprint_high", "fingerprint_low"]


def is_play() -> Column:
    """Check whether an event is a song play. The page name must match exactly."""
    return F.col("page") == PLAY_PAGE


def is_listener() -> Column:
    """Check whether an event is from a logged-in user, whose id is neither null nor empty."""
    return F.col("user_id").isNotNull() & (F.col("user_id") != "")


def count_listeners() -> Column:
    """Return an aggregate for the exact number of distinct logged-in users."""
    return F.count_distinct(F.when(is_listener(), F.col("user_id")))


def listening_seconds() -> Column:
    """Return a play's length, or 0 if the client sent null or a placeholder such as -1."""
    return F.greatest(F.col("length"), F.lit(0.0))


def track_key() -> list[Column]:
    """Return a 128-bit track hash, or nulls if any track field is null.

    The collision risk is the same as for :func:`fingerprint`.
    """
    fields = ["song", "artist", F.col("length").cast("double")]
    hashes = {name: F.xxhash64(F.lit(name), *fields) for name in TRACK_KEY}
    return [
        F.when(all_not_null(*TRACK_COLUMNS), hash_col).alias(name)
        for name, hash_col in hashes.items()
    ]


def fingerprint() -> list[Column]:
    """Return a 128-bit event hash to use as a surrogate key, since the log has no event id.

    A re-sent event equals the original in all log fields, including nulls. Finding duplicates by
    fingerprint shuffles 16 bytes instead of about 300. Among a trillion distinct events, the
    probability of any collision is about one in 10**15.
    """
    # Spark's hash functions skip nulls, so prefix each field with a null flag.
    fields = [part for name in EVENT_COLUMNS for part in (F.isnull(name), F.col(name))]
    return [
        F.xxhash64(F.lit(name), *fields).alias(name) for name in FINGERPRINT_COLUMNS
    ]
