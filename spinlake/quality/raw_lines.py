"""Schema inference, validation and quarantine for the raw lines of a feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinlake.functions.events import PLAY_PAGE
from spinlake.functions.json_lines import (
    STRICT_JSON_OPTIONS,
    is_blank,
    is_json_object,
    deduplicate_json_keys,
)
from spinlake.functions.nulls import all_not_null
from spinlake.operators.unions import union_by_name
from spinlake.sources.archive import LINE_COLUMNS
from spinlake.sources.feeds import SONG_FEED, Feed, parse_lines
from spinlake.sources.scratch import materialize
from spinlake.sources.tables import Layout, Table

ACCEPTED_LINES = Layout("accepted_lines", {"feed": "string", **LINE_COLUMNS})
QUARANTINED_LINES = Layout(
    "quarantined_lines",
    {
        "feed": "string",
        "file_path": "string",
        "line_no": "bigint",
        "reason": "string",
        "raw_line": "string",
    },
)


def infer_schema(lines: DataFrame, feed: Feed) -> DataFrame:
    """Return each top-level field of a feed with its type, its counts and whether it is declared.

    Type widening follows Spark's schema inference: a mix of integers and floats becomes a double,
    while any other mix, or an all-null field, becomes a string.
    """
    field_types = (
        _count_record_schemas(lines.filter(feed.takes(F.col("file_path"))))
        .withColumn("field", F.explode(F.array_distinct("names")))
        .withColumn(
            "variant_type",
            F.col("types")[F.array_position("names", F.col("field")) - 1],
        )
    )
    value_type = _normalize_variant_type(F.col("variant_type"))
    observed_types = F.col("kinds")
    data_type = (
        F.when(F.size(observed_types) == 1, observed_types[0])
        .when(observed_types == F.lit(["bigint", "double"]), "double")
        .otherwise("string")
    )
    return (
        field_types.groupBy("field")
        .agg(
            F.sort_array(F.collect_set(value_type)).alias("kinds"),
            F.sum("count").alias("present"),
            F.sum(F.when(value_type.isNotNull(), F.col("count")).otherwise(0)).alias(
                "filled"
            ),
        )
        .select(
            F.lit(feed.name).alias("feed"),
            "field",
            data_type.alias("data_type"),
            "present",
            "filled",
            F.col("field").isin(*feed.fields).alias("declared"),
        )
    )


def with_rejection_reason(lines: DataFrame, feed: Feed) -> DataFrame:
    """Add the ``feed`` name and the first ``reason``, if any, a load would drop or corrupt a line."""
    if feed == SONG_FEED:
        is_missing_key = ~all_not_null("record.song_id", "record.artist_id")
    else:
        is_missing_key = (F.col("record.page") == PLAY_PAGE) & ~all_not_null(
            "record.userId", "record.ts"
        )
    reason = (
        F.when(~feed.takes(F.col("file_path")), "stray_file")
        .when(is_blank(F.col("raw_line")), "blank")
        .when(~F.col("readable"), "malformed")
        .when(F.col("mistyped"), "wrong_type")
        .when(is_missing_key, "missing_key")
    )
    validated = parse_lines(lines, feed).withColumns(
        {"feed": F.lit(feed.name), "reason": reason}
    )
    return validated.select(*QUARANTINED_LINES.columns)


def quarantine(root: str, *validated_dfs: DataFrame) -> Table:
    """Write :func:`with_rejection_reason` output to accepted and quarantine tables in ``root``."""
    lines = materialize(union_by_name(validated_dfs))
    Table(lines.sparkSession, root, ACCEPTED_LINES).overwrite(
        lines.filter("reason IS NULL")
    )
    quarantine_table = Table(lines.sparkSession, root, QUARANTINED_LINES)
    quarantine_table.overwrite(lines.filter("reason IS NOT NULL"))
    return quarantine_table


def _count_record_schemas(lines: DataFrame) -> DataFrame:
    """Count records per schema (field ``names`` and ``types``). Few distinct schemas are expected."""

    def parse_fields(line: Column) -> Column:
        return F.from_json(line, "map<string, variant>", STRICT_JSON_OPTIONS)

    def extract_schema(fields: Column) -> dict[str, Column]:
        types = F.transform(
            F.map_values(fields), lambda value: F.schema_of_variant(value)
        )
        return {"names": F.map_keys(fields), "types": types}

    line, fields = F.col("raw_line"), F.col("fields")
    counts = (
        lines.withColumn("fields", F.explode(F.array(parse_fields(line))))
        .filter(is_json_object(line, fields.isNotNull()))
        .withColumns(
            {**extract_schema(fields), "refused": F.when(fields.isNull(), line)}
        )
        .groupBy("names", "types", "refused")
        .count()
    )
    # Variant parsing rejects duplicate keys, so deduplicate them and reparse those rare records.
    reparsed = extract_schema(parse_fields(deduplicate_json_keys(F.col("refused"))))
    return counts.withColumns(
        {name: F.coalesce(name, fallback) for name, fallback in reparsed.items()}
    )


def _normalize_variant_type(variant_type: Column) -> Column:
    return (
        F.when(variant_type.startswith("OBJECT"), "struct")
        .when(variant_type.startswith("ARRAY"), "array")
        .when(variant_type.startswith("DECIMAL"), "double")
        .when(variant_type != "VOID", F.lower(variant_type))
    )
