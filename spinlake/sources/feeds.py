"""Readers for the two raw feeds, stored as JSON Lines files in nested directories."""

import re
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from spinlake.functions.calendar import utc_date
from spinlake.functions.json_lines import STRICT_JSON_OPTIONS, is_blank, is_json_object
from spinlake.operators.spreading import coalesce_small_files
from spinlake.sources.filesystem import Location
from spinlake.sources.schemas import EVENT_NAMES, LOG_FIELDS, SONG_FIELDS, to_ddl

# File and directory names that Spark skips during file listing.
_HIDDEN_NAME = re.compile(r"(?!_(?:common_)?metadata)(?:\..*|_[^=]*)", re.DOTALL)
_LISTING_THREADS = 16


class HiddenFilesError(ValueError):
    """Raised when a feed contains files that Spark treats as hidden and cannot read."""


@dataclass(frozen=True)
class Feed:
    """A feed's file glob pattern, relative to the input root, and its record schema."""

    name: str
    pattern: str
    fields: Mapping[str, str]

    @property
    def folder(self) -> str:
        return self.pattern.split("/")[0]

    def takes(self, file_path: Column) -> Column:
        """Return whether a path relative to the input root matches the feed's glob pattern."""
        path_regex = "[^/]*".join(re.escape(part) for part in self.pattern.split("*"))
        return file_path.rlike(rf"\A{path_regex}\z")

    def refuse_hidden_files(self, root: Location) -> None:
        """Raise if the name of a feed file or a parent directory starts with ``_`` or ``.``.

        Spark silently skips such files, even when their paths are passed explicitly.
        """
        segments = self.pattern.split("/")[2:]
        hidden_patterns = [
            "/".join([*segments[:depth], f"[_.]{segment}", *segments[depth + 1 :]])
            for depth, segment in enumerate(segments)
        ]
        hidden_patterns.append(
            "/".join([*segments[:-1], segments[-1].removeprefix("*")])
        )

        def list_candidates(subdir: Location) -> list[str]:
            patterns = (
                ["/".join(segments)]
                if _HIDDEN_NAME.fullmatch(subdir.name)
                else hidden_patterns
            )
            return [path for pattern in patterns for path in subdir.glob(pattern)]

        with ThreadPoolExecutor(_LISTING_THREADS) as pool:
            listings = pool.map(list_candidates, (root / self.folder).children())
            paths = {
                tuple(path.split("/")[-len(segments) - 2 :])
                for listing in listings
                for path in listing
            }
        if hidden := sorted(
            "/".join(p) for p in paths if any(map(_HIDDEN_NAME.fullmatch, p))
        ):
            raise HiddenFilesError(
                f"Spark cannot read names that begin with _ or . below {root}. "
                f"Rename these files or take them out of the feed: {', '.join(hidden)}"
            )


# The directory layouts in which the two feeds are delivered.
SONG_FEED = Feed("song", "song_data/*/*/*/*.json", SONG_FIELDS)
LOG_FEED = Feed("log", "log-data/*/*/*.json", LOG_FIELDS)


def read_song_feed(
    spark: SparkSession, input_root: str, dated: bool = False
) -> DataFrame:
    """Read one catalogue record per non-blank line. Malformed lines produce all-null records.

    ``dated`` adds the ``file_date`` of each record's source file.
    """
    return _read_records(spark, input_root, SONG_FEED, dated)


def read_event_log(
    spark: SparkSession, input_root: str, dated: bool = False
) -> DataFrame:
    """Read the log events for all pages, with the same semantics as :func:`read_song_feed`."""
    return _read_records(spark, input_root, LOG_FEED, dated).withColumnsRenamed(
        EVENT_NAMES
    )


def read_lines(
    reader: DataFrameReader | DataStreamReader, root: Location, feed: Feed
) -> DataFrame:
    """Read each non-blank ``raw_line`` of a feed, with its ``file_path`` relative to ``root``.

    ``file_date`` is parsed from the file name (e.g. ``2018-06-15-events.json``) so that copying
    the file does not change it. If the name has no date, the UTC modification date is used.

    The feed directory is listed recursively and non-matching files are pruned before reading. Given
    the glob pattern, Spark would expand it one directory at a time and then stat every file again.
    """
    feed.refuse_hidden_files(root)
    file_name_date = F.regexp_extract(
        "_metadata.file_name", r"(?<!\d)\d{4}-\d\d-\d\d(?!\d)", 0
    )
    modified_date = utc_date(F.unix_millis("_metadata.file_modification_time"))
    segments = str(root / feed.pattern).split("/")
    recursive_reader = reader.options(
        recursiveFileLookup=True, pathGlobFilter=segments[-1]
    )
    has_expected_depth = F.size(F.split("_metadata.file_path", "/")) == len(segments)
    return (
        recursive_reader.text(str(root / feed.folder))
        .filter(has_expected_depth & ~is_blank(F.col("value")))
        .select(
            F.col("value").alias("raw_line"),
            relative_path(root, F.col("_metadata.file_path")).alias("file_path"),
            F.coalesce(file_name_date.try_cast("date"), modified_date).alias(
                "file_date"
            ),
        )
    )


def relative_path(root: Location, uri: Column) -> Column:
    """Convert a file URI to a decoded path relative to ``root``."""
    root_uri = F.substring_index(uri, "/", len(str(root).rstrip("/").split("/")))
    # Escape "+" first: it is literal in a URI, but url_decode treats it as a form-encoded space.
    return F.url_decode(
        F.replace(F.substr(uri, F.length(root_uri) + 2), F.lit("+"), F.lit("%2B"))
    )


def parse_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse the ``raw_line`` column with the feed's declared schema.

    Adds ``readable`` (the line is a single JSON object), ``record`` (its typed fields, null unless
    readable) and ``mistyped`` (a numeric field had the wrong type and was set to null). Batch
    loads, streaming ingestion and the quarantine share this parser so they treat lines identically.
    Spark's JSON source is unsuitable: it expands arrays into records and ignores trailing text.
    """
    schema = to_ddl({**feed.fields, "_unparsed": "string"})
    options = {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "_unparsed"}
    # A generator's output is not inlined into later filters, so each line is parsed only once.
    parsed = lines.withColumn(
        "_json", F.explode(F.array(F.from_json("raw_line", schema, options)))
    )
    parse_succeeded = F.col("_json._unparsed").isNull()
    validated = parsed.withColumn(
        "readable", is_json_object(F.col("raw_line"), parse_succeeded)
    )
    return validated.withColumns(
        {
            "record": F.when(F.col("readable"), F.col("_json").dropFields("_unparsed")),
            "mistyped": F.col("readable") & ~parse_succeeded,
        }
    ).drop("_json")


def _read_records(
    spark: SparkSession, input_root: str, feed: Feed, dated: bool
) -> DataFrame:
    lines = read_lines(spark.read, Location(spark, input_root), feed)
    parsed = parse_lines(coalesce_small_files(lines), feed)
    return (
        parsed.select("record.*", "file_date") if dated else parsed.select("record.*")
    )
