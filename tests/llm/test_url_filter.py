"""Tests for URL rules and host reputation. All hosts and pages are synthetic."""

import random
from dataclasses import astuple

import numpy as np
import pytest
from pyspark.sql import functions as F

from spinlake.llm.beta_quantile import beta_quantile
from spinlake.llm.page_text import label_page_quality, extract_visible_text
from spinlake.llm.queries import URL_RULES
from spinlake.llm.url_filter import estimate_host_reputations, classify_urls
from spinlake.llm.url_parts import domain_and_suffix
from spinlake.llm.url_rules import VERDICTS, UrlRule, with_matching_rule
from tests.builders import make_df
from tests.comparison import collect_row_counts
from tests.llm.samples import with_clashing_columns

URL_RULE_CASES = {
    "https://EXAMPLE.com/en/A?x=/y#z": (
        "example.com",
        "/en/A",
        "example.com/en/",
        "block",
    ),
    "http://a.www.example.com/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "http://example.com?/en/": ("example.com", "", None, "allow"),
    "http://x.net/fr/a\nb://y.com/": ("x.net", "/fr/a\nb://y.com/", "net/fr/", "block"),
    "http://x.net:80/es/": ("x.net:80", "/es/", None, "allow"),
    "://É.org/" + "p" * 100_000: ("É.org", "/" + "p" * 100_000, None, "allow"),
    "http://tie.io/": ("tie.io", "/", "tie.io/", "block"),
    "example.com/en/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def pages(spark, urls):
    return make_df(spark, list(enumerate(urls)), page_id="bigint", url="string")


def make_page_outcomes_df(spark, host_counts: dict[str, tuple[int, int]]):
    """Build a DataFrame of page outcomes from (bad, good) page counts per host."""
    rows = [
        (f"http://{host}/", bad)
        for host, (b, g) in host_counts.items()
        for bad in [1] * b + [0] * g
    ]
    return make_df(
        spark, [*rows, (None, 1), ("http://a.b/", None)], url="string", bad="bigint"
    )


def make_rules_df(spark, rows):
    return make_df(spark, list(rows), verdict="string", host="string", path="string")


@pytest.mark.parametrize("as_table", [False, True])
def test_longest_matching_rule_takes_precedence(spark, as_table):
    rules = [*URL_RULES, UrlRule("allow", "tie.io"), UrlRule("block", "tie.io")]
    if as_table:
        rules = make_rules_df(spark, map(astuple, rules))
    input_df = with_clashing_columns(pages(spark, list(URL_RULE_CASES)))
    classified_df = classify_urls(
        input_df.union(input_df), make_page_outcomes_df(spark, {}), rules
    )
    assert [row[1:5] for row in sorted(classified_df.collect())[::2]] == list(
        URL_RULE_CASES.values()
    )


def test_rule_table_lookup_matches_brute_force(large_spark):
    rng = random.Random(0)

    def generate_host_and_path(min_labels: int) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "b", "ab", "c"], k=rng.randint(min_labels, 5))
        )
        return host, "/" + "".join(rng.choices("xyé/", k=rng.randint(0, 4)))

    def find_best_rule(host: str, path: str) -> tuple | None:
        matches = [
            (
                len(str(rule)),
                rule.verdict == "block",
                len(rule.host),
                str(rule),
                rule.verdict,
            )
            for rule in rules
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        return max(matches)[-2:] if matches else None

    rules = [
        UrlRule(rng.choice(VERDICTS), *generate_host_and_path(2)) for _ in range(2000)
    ]
    urls = [generate_host_and_path(1) for _ in range(500)]
    input_df = make_df(large_spark, urls, host="string", path="string")
    result_df = with_matching_rule(
        input_df, make_rules_df(large_spark, map(astuple, rules))
    )
    assert sorted(result_df.collect()) == sorted(
        (*url, find_best_rule(*url)) for url in urls
    )


def test_rule_table_handles_edge_cases_and_rejects_invalid_rules(spark):
    def match_rule(*rows):
        urls_df = make_df(spark, [("a.org", "/x")], host="string", path="string")
        return with_matching_rule(urls_df, make_rules_df(spark, rows)).first().fit

    assert match_rule() is None
    assert match_rule(("block", "A.org", None), ("allow", "a.org", "/")) == (
        "a.org/",
        "block",
    )
    for invalid_rule in [
        ("deny", "a.org", "/"),
        (None, "a.org", "/"),
        ("block", None, "/"),
    ]:
        with pytest.raises(ValueError, match="is no URL rule"):
            match_rule(invalid_rule)


def test_public_suffixes_respect_wildcard_and_exception_rules(spark):
    expected = [
        ("a.b.org", "b.org", "org"),
        ("a.b.co.uk", "b.co.uk", "co.uk"),
        ("a.b.any.ck", "b.any.ck", "any.ck"),
        ("a.www.ck", "www.ck", "ck"),
        ("localhost", "localhost", "localhost"),
        ("192.0.2.1", "192.0.2.1", ""),
    ]
    sites_df = make_df(spark, [row[:1] for row in expected], site="string")
    domain_columns = domain_and_suffix(
        F.col("site"), ["uk", "co.uk", "*.ck", "!www.ck"]
    )
    assert sites_df.withColumns(domain_columns).collect() == expected


def test_host_reputation_combines_own_pages_and_related_hosts(large_spark):
    host_counts = {
        f"h{i}.spam{j or ''}.co.uk": (19, 1) for i in range(6) for j in range(12)
    }
    host_counts |= {"farm.example.com": (60, 0)}
    host_counts |= {f"h{i}.site{j}.co.uk": (1, 19) for i in range(3) for j in range(6)}
    host_counts |= {
        "unlucky.site0.co.uk": (3, 0),
        "new.spam.co.uk": (3, 0),
        "decent.spam.co.uk": (30, 3000),
    }
    verdicts = {
        "http://h0.spam.co.uk/": "block",
        "http://me@new.spam.co.uk.:8080/": "block",
        "http://decent.spam.co.uk/": "allow",
        "http://unlucky.site0.co.uk/": "allow",
        "http://unknown.co.uk/": "allow",
        "http://192.0.2.1/": "allow",
        "http://farm.example.com": "block",
        "http://farm.example.com/": "allow",
    }
    classified_df = classify_urls(
        pages(large_spark, list(verdicts)),
        make_page_outcomes_df(large_spark, host_counts),
        URL_RULES,
    )
    assert [row.verdict for row in sorted(classified_df.collect())] == list(
        verdicts.values()
    )


def test_shrinkage_halves_squared_error_and_lower_bound_holds(spark):
    rng = np.random.default_rng(0)
    true_rates = {}
    host_counts = {}
    for domain, mean in enumerate(rng.beta(2, 4, 60)):
        for host, rate in enumerate(rng.beta(30 * mean, 30 * (1 - mean), 8)):
            hostname = f"h{host}.d{domain}.org"
            bad_count = rng.binomial(6, rate)
            true_rates[hostname], host_counts[hostname] = rate, (
                bad_count,
                6 - bad_count,
            )
    estimates = (
        estimate_host_reputations(make_page_outcomes_df(spark, host_counts))
        .filter("pages > 0")
        .collect()
    )
    raw_error = sum(
        (row.bad / row.pages - true_rates[row.site]) ** 2 for row in estimates
    )
    assert (
        sum((row.bad_rate - true_rates[row.site]) ** 2 for row in estimates)
        < raw_error / 2
    )
    assert (
        np.mean([row.bad_rate_bound <= true_rates[row.site] for row in estimates])
        > 0.88
    )


@pytest.mark.parametrize("a, b", [(5, 5), (20, 3), (4, 60), (300, 200)])
def test_beta_quantile_approximates_empirical_quantile(spark, a, b):
    (bound,) = spark.range(1).select(beta_quantile(F.lit(a), F.lit(b), 0.05)).first()
    samples = np.random.default_rng(0).beta(a, b, 10**5)
    assert bound == pytest.approx(np.quantile(samples, 0.05), abs=0.003)


def test_page_quality_labels_use_visible_text(spark):
    article = "".join(
        f"<p>Sentence {i} has {i + 100} things and {i + 200} more.</p>"
        for i in range(9)
    )
    hidden = f'<script>x = "</p>{article}";</script><!-- {article} --><b>1</b> &lt; 2 &amp;lt;'
    input_df = make_df(
        spark, [("a", article), ("b", hidden), ("c", None)], url="string", html="string"
    )
    assert collect_row_counts(label_page_quality(input_df)) == {
        ("a", False): 1,
        ("b", True): 1,
        ("c", None): 1,
    }
    assert (
        input_df.select(extract_visible_text(F.col("html"))).collect()[1][0]
        == "1 < 2 &lt;"
    )


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(
        pages(spark, []), make_page_outcomes_df(spark, {}).limit(0)
    ).isEmpty()
