"""Strict validation and repair of individual JSON lines."""

import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Parser options that turn off Spark's extensions to the JSON standard.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_blank(line: Column) -> Column:
    """Check whether a line is empty or contains only Unicode whitespace."""
    return ~line.rlike(r"(?U)\S")


def is_json_object(line: Column, parsed_cleanly: Column) -> Column:
    """Check whether a line is exactly one complete JSON object.

    Spark's parser stops after the first value, so a clean parse does not rule out trailing text,
    such as a second record appended by a crashed writer. A clean parse is sufficient if the line's
    first closing brace is its last character, which covers most lines. The rest are re-parsed as
    the first element of a two-element array, where trailing text is a syntax error. The second
    element is a sentinel holding the line's hash, so a line that closes the array itself cannot
    spoof it.
    """
    ends_at_first_brace = F.instr(line, "}") == F.length(line)
    sentinel = F.xxhash64(line).cast("string")
    wrapped = F.concat(F.lit("["), line, F.lit(',{"seal":"'), sentinel, F.lit('"}]'))
    parsed_sentinels = F.from_json(
        wrapped, "array<struct<seal: string>>", STRICT_JSON_OPTIONS
    )["seal"]
    sentinel_matches = F.slice(parsed_sentinels, 2, 2).eqNullSafe(F.array(sentinel))
    return (parsed_cleanly & ends_at_first_brace) | (
        line.rlike(r"^\s*\{") & sentinel_matches
    )


def deduplicate_json_keys(line: Column) -> Column:
    """Re-serialize valid JSON, keeping the last value of each duplicate key at every depth."""

    @F.pandas_udf("string")
    def reserialize(lines: pd.Series) -> pd.Series:
        return lines.map(lambda text: json.dumps(json.loads(text)), na_action="ignore")

    return reserialize(line)
