"""Find similar listeners."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinlake.functions.events import is_listener
from spinlake.operators.overlap import find_overlapping_sets
from spinlake.sources.scratch import materialize


def find_similar_listeners(
    plays: DataFrame, min_jaccard: float = 0.4, min_artists: int = 10
) -> DataFrame:
    """Return all pairs of listeners whose artist sets meet the Jaccard similarity threshold.

    The search is exact. MinHash would miss pairs, and since nearly everyone plays the same few
    popular artists, it would also create skewed buckets holding a fixed share of all listeners.
    """
    user_artists = plays.filter(is_listener() & F.col("artist").isNotNull()).select(
        "user_id", "artist"
    )
    members = materialize(user_artists.distinct().toDF("set", "element"))
    return find_overlapping_sets(
        members, min_jaccard=min_jaccard, min_size=min_artists
    ).select(
        F.least("set_a", "set_b").alias("user_a"),
        F.greatest("set_a", "set_b").alias("user_b"),
        F.col("shared").alias("shared_artists"),
        "jaccard",
    )
