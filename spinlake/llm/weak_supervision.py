"""Train a candidate classifier from the votes of noisy labelers, without gold labels.

A candidate is a struct of a ``group`` number, an array of ``votes`` (1 for, -1 against, 0 to
abstain) and an array of string ``features``. Expectation-maximisation estimates each labeler's
reliability from inter-labeler agreement (Dawid and Skene, 1979). The resulting soft labels train a
naive Bayes classifier on the features, which no labeler uses directly.

Both steps use all candidates, aggregated into counts per vote pattern and per hashed feature. The
size of those aggregates is bounded by the number of labelers and buckets, not by the corpus size.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spinlake.sources.scratch import materialize

BUCKETS_PER_GROUP = 2048

# Weight of a labeler's prior reliability, in votes. Estimates are clamped to stay above chance.
_PRIOR_VOTES = 20
_LEAST_RELIABILITY, _MOST_RELIABILITY = 0.55, 0.99

# Pseudo-count that smooths a feature towards its group's base rate, so that a single candidate
# cannot reinforce its own label.
_PRIOR_OBSERVATIONS = 4

# The soft label of a candidate on which all labelers abstain.
_UNCLAIMED = 0.02


@dataclass(frozen=True)
class Classifier:
    """An additive log-odds model with terms for the group, each vote and each hashed feature."""

    reliabilities: tuple[float, ...]
    group_odds: tuple[float, ...]
    feature_odds: tuple[float, ...]

    @classmethod
    def fit(
        cls, candidates: DataFrame, num_groups: int, priors: Sequence[float]
    ) -> Classifier:
        """Train on the ``candidate`` column in one pass, given each labeler's prior reliability.

        With no candidates, the model reduces to a vote weighted by ``priors``.
        """
        candidate = F.col("candidate")
        counts = materialize(
            candidates.select(
                "candidate.group",
                "candidate.votes",
                F.posexplode(_feature_buckets(candidate)).alias("feature", "bucket"),
            )
            .groupBy("group", "votes", "bucket")
            .agg(
                F.count("*").alias("seen"),
                F.count_if(F.col("feature") == 0).alias("candidates"),
            )
        )
        pattern_counts = counts.groupBy("votes").sum("candidates").collect()
        reliabilities = estimate_reliabilities(
            {tuple(v): n for v, n in pattern_counts}, priors
        )

        has_vote = F.exists("votes", lambda vote: vote != 0)
        log_odds = _vote_log_odds(F.col("votes"), reliabilities)
        soft_label = F.when(has_vote, 1 / (1 + F.exp(-log_odds))).otherwise(_UNCLAIMED)
        bucket_counts = counts.groupBy("bucket").agg(
            F.sum(soft_label * F.col("seen")), F.sum("seen")
        )
        return cls(
            reliabilities,
            *_fit_naive_bayes(sorted(bucket_counts.collect()), num_groups),
        )

    def accepts(self, candidate: Column, confidence: float = 0.75) -> Column:
        """Return whether a candidate has a positive vote and a probability above ``confidence``."""
        weights = F.from_json(F.lit(json.dumps(self.feature_odds)), "array<double>")
        group_log_odds = F.lit(list(self.group_odds))[candidate["group"]]
        log_odds = F.aggregate(
            _feature_buckets(candidate),
            group_log_odds,
            lambda acc, bucket: acc + weights[bucket],
        )
        votes = candidate["votes"]
        log_odds += _vote_log_odds(votes, self.reliabilities)
        return F.array_contains(votes, 1) & (log_odds > _logit(confidence))


def estimate_reliabilities(
    pattern_counts: Mapping[tuple[int, ...], int],
    priors: Sequence[float],
    iterations: int = 200,
) -> tuple[float, ...]:
    """Estimate each labeler's accuracy, excluding abstentions, from the vote pattern counts."""
    reliabilities = tuple(priors)
    # Single-vote patterns carry no information about reliability and would only slow convergence.
    multi_vote_patterns = sorted(
        item for item in pattern_counts.items() if sum(map(abs, item[0])) > 1
    )
    for _ in range(iterations):
        correct_votes, total_votes = [prior * _PRIOR_VOTES for prior in priors], [
            _PRIOR_VOTES
        ] * len(priors)
        weights = [_logit(reliability) for reliability in reliabilities]
        for votes, count in multi_vote_patterns:
            posterior = 1 / (1 + math.exp(-math.sumprod(votes, weights)))
            for labeler, vote in enumerate(votes):
                if vote:
                    correct_votes[labeler] += count * (
                        posterior if vote > 0 else 1 - posterior
                    )
                    total_votes[labeler] += count
        accuracies = (
            correct / total for correct, total in zip(correct_votes, total_votes)
        )
        reliabilities = tuple(
            min(max(a, _LEAST_RELIABILITY), _MOST_RELIABILITY) for a in accuracies
        )
    return reliabilities


def _fit_naive_bayes(
    bucket_counts: Sequence[tuple[int, float, int]], num_groups: int
) -> tuple[tuple[float, ...], tuple[float, ...]]:
    """Return the base log-odds of each group and the log-odds weight of each bucket.

    Results are rounded because the last digits of a distributed sum can differ between runs.
    """
    positives = [0.5] * num_groups
    totals = [1.0] * num_groups
    for bucket, bucket_positives, bucket_total in bucket_counts:
        positives[bucket // BUCKETS_PER_GROUP] += bucket_positives
        totals[bucket // BUCKETS_PER_GROUP] += bucket_total
    rates = [positive / total for positive, total in zip(positives, totals)]
    weights = [0.0] * (num_groups * BUCKETS_PER_GROUP)
    for bucket, bucket_positives, bucket_total in bucket_counts:
        rate = rates[bucket // BUCKETS_PER_GROUP]
        smoothed_rate = (bucket_positives + _PRIOR_OBSERVATIONS * rate) / (
            bucket_total + _PRIOR_OBSERVATIONS
        )
        weights[bucket] = round(_logit(smoothed_rate) - _logit(rate), 3)
    return tuple(round(_logit(rate), 3) for rate in rates), tuple(weights)


def _feature_buckets(candidate: Column) -> Column:
    group_offset = candidate["group"] * BUCKETS_PER_GROUP
    return F.transform(
        candidate["features"],
        lambda value, i: group_offset + F.pmod(F.hash(i, value), BUCKETS_PER_GROUP),
    )


def _vote_log_odds(votes: Column, reliabilities: Sequence[float]) -> Column:
    return sum(
        votes[labeler] * _logit(reliability)
        for labeler, reliability in enumerate(reliabilities)
    )


def _logit(probability: float) -> float:
    return math.log(probability / (1 - probability))
