"""Match URLs against allow and block rules, from a short list or a table of millions.

A rule matches its host and all subdomains when its path is a prefix of the URL's path. The longest
matching rule takes precedence. Ties go to block rules, then to the rule with the longer host.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinlake.llm.support.columns import ascii_lower
from spinlake.llm.url_parts import last_labels
from spinlake.operators.joins import lookup_join
from spinlake.sources.scratch import materialize

VERDICTS = ("allow", "block")


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a ``path`` prefix on a lowercase host and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in VERDICTS:
            raise ValueError(f"The verdict on {self} is neither allow nor block.")

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches a URL with the given host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def with_matching_rule(
    urls_df: DataFrame, rules: Sequence[UrlRule] | DataFrame
) -> DataFrame:
    """Add a ``fit`` struct with the best matching ``rule`` and its ``verdict``.

    Rows are matched on ``host`` and ``path``, and ``fit`` is null if no rule matches. A short list
    of rules is compiled into one expression. A DataFrame of rules, with the :class:`UrlRule` fields
    as columns, is joined instead and can be any size. In a DataFrame, a null path defaults to
    ``/``, and a null host or invalid verdict raises ``ValueError``.
    """
    if isinstance(rules, DataFrame):
        return lookup_join(
            urls_df, _match_by_join(urls_df, rules), ["host", "path"], "left"
        )
    return urls_df.withColumn("fit", _match_by_expression(rules))


def _match_by_expression(rules: Sequence[UrlRule]) -> Column:
    def precedence_key(rule: UrlRule) -> tuple:
        return len(str(rule)), rule.verdict == "block", len(rule.host)

    matches = (
        F.when(
            rule.fits(F.col("host"), F.col("path")),
            _match_struct(F.lit(str(rule)), F.lit(rule.verdict)),
        )
        for rule in sorted(rules, key=precedence_key, reverse=True)
    )
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _match_by_join(urls_df: DataFrame, raw_rules_df: DataFrame) -> DataFrame:
    """Return the best match as ``fit`` for each distinct ``host`` and ``path`` that has one.

    Each URL is joined on its host suffixes, then on one path prefix per distinct rule path length
    for that host. This avoids comparing a URL with every rule, however many rules a host has.
    """
    rules_df = _deduplicate_rules(raw_rules_df)
    (max_labels,) = rules_df.select(F.max(F.size(F.split("rule_host", r"\.")))).first()
    lengths_df = rules_df.groupBy("rule_host").agg(
        F.collect_set(F.length("rule_path")).alias("lengths")
    )

    label_counts = F.sequence(F.lit(1), F.lit(max_labels or 1))
    host_suffixes = F.array_distinct(
        F.transform(label_counts, lambda n: last_labels(F.col("host"), n))
    )
    suffixes_df = urls_df.select(
        "host", "path", F.explode(host_suffixes).alias("rule_host")
    )
    path_prefixes = F.explode(
        F.transform("lengths", lambda length: F.left("path", length))
    )
    prefixes_df = lookup_join(suffixes_df, lengths_df, ["rule_host"]).withColumn(
        "rule_path", path_prefixes
    )
    matches_df = lookup_join(
        prefixes_df.drop("lengths"), rules_df, ["rule_host", "rule_path"]
    )

    rule = F.concat("rule_host", "rule_path")
    verdict = F.col("verdict")
    precedence = F.struct(F.length(rule), verdict == "block", F.length("rule_host"))
    best_match = F.max_by(_match_struct(rule, verdict), precedence)
    return matches_df.groupBy("host", "path").agg(best_match.alias("fit"))


def _deduplicate_rules(rules_df: DataFrame) -> DataFrame:
    """Validate rules and deduplicate on ``rule_host`` and ``rule_path``, preferring ``block``."""
    host, verdict = F.col("host"), F.col("verdict")
    if invalid_row := rules_df.filter(
        host.isNull() | verdict.isNull() | ~verdict.isin(*VERDICTS)
    ).first():
        raise ValueError(f"{invalid_row} is no URL rule.")
    keys = ascii_lower(host).alias("rule_host"), F.coalesce("path", F.lit("/")).alias(
        "rule_path"
    )
    strictest_verdict = F.max_by(verdict, verdict == "block").alias("verdict")
    return materialize(rules_df.groupBy(*keys).agg(strictest_verdict))


def _match_struct(rule: Column, verdict: Column) -> Column:
    return F.struct(rule.alias("rule"), verdict.alias("verdict"))
