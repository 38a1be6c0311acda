"""Data quality queries over a feed archive."""

from pyspark.sql import DataFrame, SparkSession

from spinlake.quality import audits, near_matches, raw_lines
from spinlake.sources.archive import catalogue, events, lines, new_events, plays
from spinlake.sources.feeds import LOG_FEED, SONG_FEED
from spinlake.sources.scratch import new_folder

_FEEDS = (SONG_FEED, LOG_FEED)


def infer_feed_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schemas of both feeds from all records, including undeclared fields."""
    song_schema, log_schema = (
        raw_lines.infer_schema(lines(spark, data_dir, feed), feed) for feed in _FEEDS
    )
    return song_schema.unionByName(log_schema)


def feed_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw lines that a load would silently drop or corrupt, with the rejection reason."""
    validated_dfs = [
        raw_lines.with_rejection_reason(lines(spark, data_dir, feed), feed)
        for feed in _FEEDS
    ]
    return raw_lines.quarantine(new_folder(spark, "lines"), *validated_dfs).read()


def unmatched_play_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the played tracks that have no exact catalogue match, with the reason."""
    return near_matches.unmatched_reasons(
        plays(spark, data_dir), catalogue(spark, data_dir)
    )


def tolerant_play_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match played tracks, ignoring case, spacing, accent encoding and small length differences."""
    return near_matches.tolerant_match(
        plays(spark, data_dir), catalogue(spark, data_dir)
    )


def fuzzy_title_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match misspelled played titles to catalogue songs by edit distance."""
    return near_matches.fuzzy_match(plays(spark, data_dir), catalogue(spark, data_dir))


def catalog_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate catalogue keys, which cause fan-out in joins."""
    return audits.find_key_conflicts(catalogue(spark, data_dir))


def star_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile fact table rows with logged plays by month, reporting extra rows and matches."""
    return audits.reconcile_star(plays(spark, data_dir), catalogue(spark, data_dir))


def event_log_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing values, cardinality and skew of each log field ahead of a load."""
    return audits.profile_events(events(spark, data_dir))


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the late, undated and redelivered events in each daily delivery."""
    return audits.audit_deliveries(
        events(spark, data_dir).unionByName(new_events(spark, data_dir))
    )


def delivery_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each daily delivery arrived and that its volume was in the usual range."""
    all_events = events(spark, data_dir).unionByName(new_events(spark, data_dir))
    return audits.check_delivery_volumes(all_events)
