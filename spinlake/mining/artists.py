"""Find related artists by shared catalogue names and by session co-occurrence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spinlake.functions.events import SESSION_KEY
from spinlake.functions.nulls import all_not_null, empty_to_null
from spinlake.operators.graphs import connected_components, propagate_labels
from spinlake.operators.itemsets import frequent_itemsets
from spinlake.operators.joins import lookup_join
from spinlake.operators.neighbours import nearest_sets
from spinlake.operators.overlap import find_overlapping_sets
from spinlake.operators.spreading import materialize_if_needed
from spinlake.sources.scratch import materialize


def rank_co_listened_artists(
    plays: DataFrame, size: int = 10, min_sessions: int = 3
) -> DataFrame:
    """Return each artist's top ``size`` neighbours by Jaccard similarity of their sessions."""
    members = _session_artists(plays).toDF("set", "element")
    return nearest_sets(members, size, min_sessions).select(
        F.col("source").alias("artist"),
        "position",
        F.col("target").alias("other_artist"),
        F.col("shared").alias("shared_sessions"),
        "jaccard",
    )


def find_frequent_artist_sets(plays: DataFrame, min_sessions: int = 20) -> DataFrame:
    """Find all sets of two or more artists in at least ``min_sessions`` sessions, to seed mixes."""
    basket_items = _session_artists(plays).toDF("item", "basket")
    return frequent_itemsets(basket_items, min_sessions).select(
        F.col("items").alias("artists"),
        F.size("items").alias("set_size"),
        F.col("support").alias("sessions"),
    )


def detect_communities(
    plays: DataFrame,
    iterations: int = 10,
    min_sessions: int = 3,
    min_jaccard: float = 0.1,
) -> DataFrame:
    """Cluster co-listened artists by label propagation, naming each community after a member."""
    labels = propagate_labels(
        _find_co_listened_pairs(plays, min_sessions, min_jaccard), iterations
    )
    with_sizes = lookup_join(labels, labels.groupBy("label").count(), ["label"])
    return with_sizes.select("node", "label", "count").toDF(
        "artist", "community", "community_size"
    )


def find_identity_groups(catalogue: DataFrame) -> DataFrame:
    """Group the artist ids that share a name, directly or transitively.

    Each id is linked to the smallest id for each of its names, which gives the same connected
    components as linking all pairs.
    """
    artist_names = materialize_if_needed(
        catalogue.filter(F.col("artist_id") != "")
        .select("artist_id", empty_to_null("artist_name").alias("name"))
        .distinct()
    )
    min_ids = artist_names.groupBy("name").agg(F.min("artist_id").alias("target"))
    edges = lookup_join(artist_names, min_ids, ["name"]).withColumnRenamed(
        "artist_id", "source"
    )
    components = connected_components(edges).withColumnRenamed("node", "artist_id")
    grouped = materialize_if_needed(
        lookup_join(artist_names, components, ["artist_id"], "left").select(
            "artist_id", "name", F.coalesce("root", "artist_id").alias("group_id")
        )
    )
    sizes = grouped.groupBy("group_id").agg(
        F.count_distinct("artist_id").alias("group_ids"),
        F.count_distinct("name").alias("group_names"),
    )
    members = lookup_join(
        grouped.select("artist_id", "group_id").distinct(), sizes, ["group_id"]
    )
    return members.select("artist_id", "group_id", "group_ids", "group_names")


def _session_artists(plays: DataFrame) -> DataFrame:
    # Strings sort and hash faster than structs. Session ids have no colon, so keys cannot collide.
    session_key = F.concat_ws(":", "session_id", "user_id").alias("session")
    valid_plays = plays.filter(all_not_null("artist", *SESSION_KEY))
    return materialize(valid_plays.select("artist", session_key).distinct())


def _find_co_listened_pairs(
    plays: DataFrame, min_sessions: int, min_jaccard: float
) -> DataFrame:
    members = _session_artists(plays).toDF("set", "element")
    pairs = find_overlapping_sets(members, min_sessions, min_jaccard)
    return pairs.withColumnsRenamed({"set_a": "source", "set_b": "target"})
