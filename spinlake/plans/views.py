"""SQL access for analysts: the feeds and lake tables as temporary views."""

from pyspark.sql import DataFrame, SparkSession

from spinlake.model.layouts import STAR_LAYOUTS
from spinlake.sources.schemas import FEED_NAMES
from spinlake.sources.tables import Table

# View names that analysts' SQL uses for the two feeds.
SONG_VIEW = "song_data_table"
LOG_VIEW = "log_data_table"

# Catalogue coverage of played artists, by subscription level. Plays are pre-aggregated per
# artist so that popular artists do not skew the join.
ARTIST_COVERAGE_SQL = f"""
WITH played AS (SELECT level, artist, count(*) AS plays FROM {LOG_VIEW} GROUP BY level, artist),
     listed AS (SELECT DISTINCT artist_name FROM {SONG_VIEW})
SELECT level,
       sum(plays) AS plays,
       sum(if(artist_name IS NULL, 0, plays)) AS known_artist_plays,
       count_if(artist IS NOT NULL AND artist_name IS NULL) AS unknown_artists
FROM played LEFT JOIN listed ON artist = artist_name
GROUP BY level
"""


def register_feed_views(plays: DataFrame, catalogue: DataFrame) -> None:
    """Register the catalogue and plays as temporary views with the original feed column names."""
    catalogue.createOrReplaceTempView(SONG_VIEW)
    plays.withColumnsRenamed(FEED_NAMES).createOrReplaceTempView(LOG_VIEW)


def register_lake_views(spark: SparkSession, lake_root: str) -> None:
    """Register each published table as a temporary view with the same name."""
    for layout in STAR_LAYOUTS:
        Table(spark, lake_root, layout).read().createOrReplaceTempView(layout.name)
