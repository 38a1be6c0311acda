"""Tests for line and document quality rules. All low-quality samples are synthetic."""

import random

from pyspark.sql import functions as F

from spinlake.llm.line_cleaning import (
    LINE_RULES,
    QualityRules,
    assess_quality,
    clean_documents,
)
from tests.comparison import get_physical_plan, collect_row_counts
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    make_documents_df,
    with_clashing_columns,
)

LINE_CASES = {
    "A plain sentence.": None,
    'She said: "Go home!"': None,
    "これは文です。": None,
    "Either a | b is true, or else a | c holds in every case that we know of.": None,
    "a paragraph that breaks off " * 5: None,
    "Home | Shop | About our firm": "navigation",
    "News > World > Europe": "navigation",
    "» Read more": "navigation",
    "This site uses cookies.": "boilerplate",
    "© 2020 Acme. All Rights Reserved.": "boilerplate",
    "no end in sight": "punctuation",
    "BUY!! IT!! NOW!! AND!! WIN!!": "punctuation",
    "so### many$$$ signs%%% here.": "punctuation",
}


def test_quality_metrics_match_brute_force(spark):
    rng = random.Random(0)
    parts = [
        "a",
        "b",
        "c",
        "A",
        "é",
        "😀",
        "#",
        "a|b",
        " ",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        " ",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(400))) for _ in range(200)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b\n" * 40_000,
        generate_prose(rng, 8000),
    ]
    quality_df = assess_quality(with_clashing_columns(documents(spark, texts))).drop(
        "clean_text"
    )
    assert [row[1:7] for row in sorted(quality_df.collect())] == list(
        map(brute_force.quality_measures, texts)
    )


def test_each_line_triggers_only_the_expected_rule(spark):
    for row, expected_rule in zip(
        sorted(assess_quality(documents(spark, list(LINE_CASES))).collect()),
        LINE_CASES.values(),
    ):
        assert [rule for rule in LINE_RULES if row[f"n_{rule}_lines"]] == [
            expected_rule
        ] * bool(expected_rule), row


def test_removes_failing_lines_and_drops_low_quality_documents(spark):
    rng = random.Random(1)
    clean_text = generate_prose(rng, 3) + "\n\n" + generate_prose(rng, 3) + "\n"
    short_noise, long_noise = (
        generate_prose(rng, n_lines).replace(".", "") for n_lines in (4, 5)
    )
    texts = [
        clean_text,
        f"Menu\n{clean_text}",
        f"{short_noise}\n{clean_text}",
        f"{long_noise}\n{clean_text}",
        generate_prose(rng, 4),
        None,
    ]
    rows = [*enumerate(texts), (0, clean_text), (None, clean_text)]
    docs = with_clashing_columns(
        make_documents_df(spark, rows).withColumn("n_chars", F.length("text"))
    )
    clean_df = clean_documents(docs)
    assert clean_df.dtypes == docs.dtypes
    assert collect_row_counts(clean_df, "doc_id") == {
        (0,): 2,
        (1,): 1,
        (2,): 1,
        (None,): 1,
    }
    assert set(collect_row_counts(clean_df, "text", "n_chars", "row")) == {
        (clean_text, len(clean_text), "row")
    }
    assert get_physical_plan(clean_df).count(
        "xxhash64"
    ) == 1 and "Exchange" not in get_physical_plan(clean_df)


def test_handles_empty_phrase_lists_and_empty_input(spark):
    lenient_rules = QualityRules(min_words=1, menu_entries=(), boilerplate_phrases=())
    assert (
        clean_documents(
            documents(spark, ["This site uses cookies."]), lenient_rules
        ).count()
        == 1
    )
    assert clean_documents(documents(spark, [])).isEmpty()
