"""Filtering URLs by explicit rules and, where none applies, by the reputation of their host.

A host's share of bad pages is taken to follow a beta distribution around that of its registered
domain, the domain's around that of its public suffix, and the suffix's around that of the whole
crawl. How widely each level scatters is estimated from the labelled pages (empirical Bayes). A host
with few pages is thus judged by its relatives, and one with many by itself.

Only built-in expressions are used. Pages are counted by host before any shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinlake.llm.beta_quantile import beta_quantile
from spinlake.llm.url_parts import (
    PUBLIC_SUFFIXES,
    domain_and_suffix,
    extract_host,
    extract_path,
    normalize_host,
)
from spinlake.llm.url_rules import UrlRule, with_matching_rule
from spinlake.operators.joins import lookup_join
from spinlake.operators.unions import union_by_name
from spinlake.sources.scratch import materialize

# The correlation between two pages of one host, domain or suffix is kept within these limits, and
# assumed to be the middle value where no two members of a parent can be compared.
_LEAST_SCATTER = 0.001
_USUAL_SCATTER = 0.1
_MOST_SCATTER = 0.9

_PARENT_LEVELS = ("domain", "suffix", "crawl")


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] | DataFrame = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    suffixes: Sequence[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """The ``verdict`` on each row of ``page_id`` and ``url``: ``allow`` or ``block``.

    The longest ``rule`` that fits decides; of equally long ones, one that blocks. Otherwise a page
    is blocked if, with the given confidence, more than ``max_bad_rate`` of its host's pages are
    bad. ``outcomes`` has a ``url`` and a boolean ``bad`` for each labelled page. Long lists of
    ``rules`` are given as a table of ``verdict``, ``host`` and ``path``.

    Also returns ``host``, ``path``, and the host's ``bad_rate`` and ``bad_rate_bound``. A URL that
    is null or lacks ``://`` has an empty host and path, no reputation, and is allowed. Outcomes
    with such a URL or a null label are ignored, and repeated ones count each time. Repeated pages
    get equal rows. Without outcomes, every host has the uniform prior. Other columns are not read.
    """
    url = F.col("url")
    located = pages.select(
        "page_id", extract_host(url).alias("host"), extract_path(url).alias("path")
    )
    located = with_matching_rule(located, rules).withColumn(
        "site", normalize_host(F.col("host"))
    )
    figures = ["bad_rate", "bad_rate_bound"]
    reputations = estimate_host_reputations(outcomes, pages, confidence, suffixes)
    rated = lookup_join(located, reputations.select("site", *figures), ["site"], "left")
    by_reputation = F.when(F.col("bad_rate_bound") > max_bad_rate, "block").otherwise(
        "allow"
    )
    verdict = F.coalesce("fit.verdict", by_reputation).alias("verdict")
    return rated.select("page_id", "host", "path", "fit.rule", verdict, *figures)


def estimate_host_reputations(
    outcomes: DataFrame,
    unlabelled: DataFrame | None = None,
    confidence: float = 0.95,
    suffixes: Sequence[str] = PUBLIC_SUFFIXES,
) -> DataFrame:
    """The posterior of every ``site`` in the ``url`` columns of the outcomes and the unlabelled.

    A site is a host without user name, port or final dot. Returns its ``domain``, its ``pages`` and
    ``bad`` pages, the posterior mean ``bad_rate`` and the lower credible limit ``bad_rate_bound``.
    """
    seen = [outcomes.select("url", F.col("bad").cast("boolean").cast("int"))]
    if unlabelled is not None:
        seen.append(unlabelled.select("url"))
    by_site = (
        union_by_name(seen)
        .groupBy(normalize_host(extract_host(F.col("url"))).alias("site"))
        .agg(F.count("bad").alias("pages"), F.zeroifnull(F.sum("bad")).alias("bad"))
        .filter(F.col("site") != "")
    )
    ancestors = domain_and_suffix(F.col("site"), suffixes) | {"crawl": F.lit(True)}
    tallies = materialize(by_site.withColumns(ancestors))
    levels = []
    for position, parent in enumerate(_PARENT_LEVELS):
        scatter = _estimate_intraclass_correlation(tallies, parent)
        levels.append((tallies, parent, scatter))
        totals = (
            F.sum(_page_evidence_weight(scatter) * F.col(name)).alias(name)
            for name in ("pages", "bad")
        )
        tallies = materialize(tallies.groupBy(*_PARENT_LEVELS[position:]).agg(*totals))

    beliefs = tallies.withColumns({"prior_bad": F.lit(1.0), "prior_pages": F.lit(2.0)})
    for members, parent, scatter in reversed(levels):
        beliefs = materialize(
            _with_hierarchical_prior(members, beliefs, parent, scatter)
        )

    bad = F.col("prior_bad") + F.col("bad")
    pages = F.col("prior_pages") + F.col("pages")
    mean = (bad / pages).alias("bad_rate")
    bound = beta_quantile(bad, pages - bad, 1 - confidence).alias("bad_rate_bound")
    return beliefs.select("site", "domain", "pages", "bad", mean, bound)


def _page_evidence_weight(scatter: float) -> Column:
    """What each of a member's pages is worth as evidence on its parent.

    Pages of one member are alike, so even a host with a third of the crawl speaks for one host.
    """
    return 1 / (1 + (F.col("pages") - 1) * scatter)


def _estimate_intraclass_correlation(members: DataFrame, parent: str) -> float:
    """The beta-binomial correlation of pages within a member, by the method of moments.

    It is how much more the members of a parent differ than chance explains (Kleinman, JASA 1973).
    """
    say = _page_evidence_weight(_USUAL_SCATTER)
    rate = F.col("bad") / F.col("pages")
    weight = say * F.col("pages")
    mean = F.sum(weight * rate) / F.sum(weight)
    observed = F.sum(weight * rate * rate) - F.sum(weight) * mean * mean
    by_chance, at_most = (
        mean * (1 - mean) * (F.sum(each) - F.sum(each * weight) / F.sum(weight))
        for each in (say, weight)
    )
    excess, room = (
        members.filter("pages > 0")
        .groupBy(parent)
        .agg(
            (observed - by_chance).alias("excess"), (at_most - by_chance).alias("room")
        )
        .agg(F.sum("excess"), F.round(F.sum("room"), 6))
        .first()
    )
    return min(
        max(excess / room if room else _USUAL_SCATTER, _LEAST_SCATTER), _MOST_SCATTER
    )


def _with_hierarchical_prior(
    members: DataFrame, parents: DataFrame, parent: str, scatter: float
) -> DataFrame:
    """Give each member a beta prior, as ``prior_bad`` of ``prior_pages`` imagined pages.

    It centres on what the parent's prior and the member's siblings say, so that no page counts
    twice, and is widened by both the scatter among siblings and the doubt about the parent.
    """
    totals = parents.select(
        parent,
        (F.col("prior_pages") + F.col("pages")).alias("parent_pages"),
        (F.col("prior_bad") + F.col("bad")).alias("parent_bad"),
    )
    evidence = F.col("parent_pages") - _page_evidence_weight(scatter) * F.col("pages")
    mean = (
        F.col("parent_bad") - _page_evidence_weight(scatter) * F.col("bad")
    ) / evidence
    strength = 1 / (scatter + (1 - scatter) / (evidence + 1)) - 1
    prior = [(mean * strength).alias("prior_bad"), strength.alias("prior_pages")]
    return lookup_join(members, totals, [parent]).select(*members.columns, *prior)
