"""Tests for shared column expressions."""

import json
import random
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from spinlake.functions.calendar import (
    add_months,
    is_in_year,
    utc_date,
    utc_hour,
    utc_week,
)
from spinlake.functions.events import fingerprint
from spinlake.functions.ordering import first_row
from spinlake.functions.text import (
    comparison_key,
    probe_signatures,
    partition_signatures,
    user_agent_parts,
)
from spinlake.functions.vectors import dot, l2_normalize
from spinlake.sources.feeds import LOG_FEED, parse_lines
from spinlake.sources.schemas import EVENT_COLUMNS
from tests.builders import at, make_event, make_events_df, make_df
from tests.comparison import collect_row_counts


def test_calendar_fields_are_utc_from_1970_to_9999(spark):
    rng = random.Random(0)
    max_ts = at("9999-12-31T23:59:59.999")
    timestamps = [
        0,
        max_ts,
        at("2018-12-31") - 1,
        *(rng.randrange(max_ts) for _ in range(300)),
    ]
    df = make_df(spark, [(ts,) for ts in timestamps], ts="bigint")
    for ts, day, hour, week_start in df.select(
        "ts", utc_date(), utc_hour(), utc_week()
    ).collect():
        expected = datetime.fromtimestamp(ts // 1000, UTC)
        assert (day, hour, (day - week_start).days) == (
            expected.date(),
            expected.hour,
            expected.weekday(),
        )


def test_is_in_year_uses_half_open_interval(spark):
    start, end = at("2018-01-01"), at("2019-01-01")
    df = make_df(
        spark, [(start - 1,), (start,), (end - 1,), (end,), (None,)], ts="bigint"
    )
    assert set(collect_row_counts(df.filter(is_in_year(2018)))) == {
        (start,),
        (end - 1,),
    }


def test_add_months_crosses_year_boundaries():
    assert add_months(date(2018, 12, 1), 1) == date(2019, 1, 1)
    assert add_months(date(2018, 1, 1), -13) == date(2016, 12, 1)


def test_first_row_takes_all_values_from_one_row_with_nulls_last(spark):
    rows = [
        (None, "a", "a"),
        (2, None, "a"),
        (2, "b", None),
        (2, "b", "z"),
        (1, "a", "b"),
    ]
    df = make_df(spark, rows, rank="bigint", x="string", y="string")
    ranked, unranked, no_match = df.agg(
        first_row("x", "y", greatest=F.col("rank")),
        first_row("x", "y"),
        first_row("x", where=F.col("rank") > 2),
    ).first()
    assert ((ranked.x, ranked.y), (unranked.x, unranked.y), no_match) == (
        ("b", "z"),
        ("a", "a"),
        None,
    )


def test_fingerprints_distinguish_field_values_and_null_positions(spark):
    distinct_events = [
        make_event(),
        *(make_event(**{name: None}) for name in EVENT_COLUMNS),
        make_event(first_name="X", last_name=None),
        make_event(first_name=None, last_name="X"),
        make_event(first_name="AdaA", last_name="sh"),
        make_event(first_name=""),
    ]
    assert len(
        collect_row_counts(
            make_events_df(spark, *distinct_events).select(*fingerprint())
        )
    ) == len(distinct_events)


def test_fingerprints_ignore_file_date_and_sign_of_zero(spark):
    duplicate_events = [
        make_event(length=0.0),
        make_event(length=-0.0, file_date=date(2020, 1, 1)),
    ]
    assert (
        len(
            collect_row_counts(
                make_events_df(spark, *duplicate_events).select(*fingerprint())
            )
        )
        == 1
    )


def test_comparison_key_normalizes_case_spaces_and_unicode_but_keeps_accents(spark):
    expected = {
        "  Cafe\u0301   AU lait ": "caf\u00e9 au lait",
        "ПЕСНЯ": "песня",
        "Cafe!\t": "cafe!\t",
        "": "",
        None: None,
    }
    df = make_df(spark, [(text,) for text in expected], text="string")
    assert dict(df.select("text", comparison_key(F.col("text"))).collect()) == expected


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_strings_within_edit_distance_share_a_signature(spark, max_edits):
    rng = random.Random(max_edits)
    pairs = []
    for _ in range(3000):
        edited = title = "".join(rng.choices("abcdefg 😀é", k=rng.randrange(14)))
        for _ in range(max_edits):
            pos = rng.randint(0, len(edited))
            edited = (
                edited[:pos] + rng.choice(["", "x"]) + edited[pos + rng.randrange(2) :]
            )
        pairs.append((title, edited))
    signatures_overlap = F.arrays_overlap(
        partition_signatures(F.col("title"), max_edits),
        probe_signatures(F.col("edited"), max_edits),
    )
    assert (
        make_df(spark, pairs, title="string", edited="string")
        .filter(~signatures_overlap)
        .collect()
        == []
    )


def test_user_agent_parsing_requires_exact_format(spark):
    unknown = (None, None, None)
    expected = {
        '"App/1.2 (Phone; Sys 3_4) Kit/5"': ("App", "Phone", "Sys"),
        "App/1.2 (Phone; Sys)": unknown,
        " App/1.2 (Phone; Sys 3)": unknown,
        "": unknown,
        None: unknown,
    }
    df = make_df(spark, [(agent,) for agent in expected], agent="string")
    parsed = df.select("agent", *user_agent_parts(F.col("agent"))).collect()
    assert {row[0]: row[1:] for row in parsed} == expected


def test_line_is_readable_iff_it_is_a_single_json_object(spark):
    # Synthetic corruption: truncate one record at every position, or append trailing content.
    valid_line = json.dumps(
        {"song": 'a}"{', "ts": 12, "more": {"x": [1, {}]}, "page": "Home"}
    )
    lines = [valid_line[:end] for end in range(1, len(valid_line) + 1)]
    lines += [valid_line + suffix for suffix in (" ", "x", valid_line, ",{}", "]")] + [
        "[{}]",
        "7",
        "{'a': 1}",
    ]

    def is_json_object(line: str) -> bool:
        try:
            return isinstance(json.loads(line), dict)
        except ValueError:
            return False

    parsed_df = parse_lines(
        make_df(spark, [(line,) for line in lines], raw_line="string"), LOG_FEED
    )
    actual = dict(parsed_df.select("raw_line", "readable").collect())
    assert actual == {line: is_json_object(line) for line in lines}


def test_vector_arithmetic(spark):
    vector = F.lit([3.0, -4.0])
    dot_product, normalized = (
        spark.range(1)
        .select(dot(vector, F.lit([2.0, 1.0])), l2_normalize(vector))
        .first()
    )
    assert (dot_product, normalized) == (2.0, pytest.approx([0.6, -0.8]))
