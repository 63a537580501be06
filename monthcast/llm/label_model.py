"""Estimate the accuracy of labelling rules without ground truth (Dawid and Skene 1979).

Votes are assumed to be conditionally independent given a row's true class. Expectation-maximisation
then needs only the count of each vote pattern. There are at most ``3 ** n_rules`` patterns,
regardless of the number of rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import exp, log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BAD, ABSTAIN, GOOD = 0, 1, 2

VotePattern = tuple[int, ...]
VoteProbabilities = tuple[float, ...]

# Pseudo-counts for each rule's votes on good and bad rows. They prevent label switching, and
# dominate when a table is too small or too uniform to learn from.
_PRIOR_IF_GOOD = (0.2, 2.0, 17.8)
_PRIOR_IF_BAD = (8.0, 2.0, 10.0)
_MAX_ITERATIONS = 500
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class LabelModel:
    """The prior probability of a good row, and each rule's class-conditional vote probabilities."""

    good_share: float
    if_good: tuple[VoteProbabilities, ...]
    if_bad: tuple[VoteProbabilities, ...]

    def accuracies(self) -> list[float]:
        """Return each rule's estimated accuracy, excluding abstentions."""
        p_good = self.good_share
        p_bad = 1 - self.good_share
        return [
            (p_good * good_probs[GOOD] + p_bad * bad_probs[BAD])
            / (1 - p_good * good_probs[ABSTAIN] - p_bad * bad_probs[ABSTAIN])
            for good_probs, bad_probs in zip(self.if_good, self.if_bad)
        ]

    def posterior(self, votes: Sequence[Column]) -> Column:
        """Return the probability that a row is good, given its votes."""
        log_odds = F.lit(self._prior_log_odds())
        for vote, weights in zip(votes, self._weights()):
            log_odds += F.array(*map(F.lit, weights))[vote]
        return 1 / (1 + F.exp(-log_odds))

    def beliefs(self, patterns: Sequence[VotePattern]) -> list[float]:
        """Compute ``posterior`` locally for each vote pattern."""
        prior = self._prior_log_odds()
        weights = self._weights()
        log_ratios = (
            sum(rule[vote] for rule, vote in zip(weights, votes)) for votes in patterns
        )
        return [1 / (1 + exp(-prior - log_ratio)) for log_ratio in log_ratios]

    def _prior_log_odds(self) -> float:
        return log(self.good_share / (1 - self.good_share))

    def _weights(self) -> list[list[float]]:
        pairs = zip(self.if_good, self.if_bad)
        return [
            [log(if_good / if_bad) for if_good, if_bad in zip(*probs)]
            for probs in pairs
        ]


def fit_label_model(df: DataFrame, votes: Sequence[Column]) -> LabelModel:
    """Count the vote patterns across all rows and fit the model to the counts."""
    pattern_counts = df.groupBy(F.array(*votes)).count().collect()
    return fit_patterns(
        {tuple(pattern): count for pattern, count in pattern_counts}, len(votes)
    )


def fit_patterns(counts: Mapping[VotePattern, int], n_rules: int) -> LabelModel:
    """Run expectation-maximisation from the prior until the posteriors converge."""
    patterns = sorted(counts)

    def estimate_vote_probs(
        weights: Sequence[float], prior: VoteProbabilities
    ) -> tuple[VoteProbabilities, ...]:
        vote_counts = [list(prior) for _ in range(n_rules)]
        for pattern, weight in zip(patterns, weights):
            for rule_counts, vote in zip(vote_counts, pattern):
                rule_counts[vote] += weight
        return tuple(
            tuple(weight / sum(rule_counts) for weight in rule_counts)
            for rule_counts in vote_counts
        )

    model = LabelModel(
        0.5,
        estimate_vote_probs([], _PRIOR_IF_GOOD),
        estimate_vote_probs([], _PRIOR_IF_BAD),
    )
    posteriors = model.beliefs(patterns)
    for _ in range(_MAX_ITERATIONS):
        good_weights = [
            counts[pattern] * posterior
            for pattern, posterior in zip(patterns, posteriors)
        ]
        bad_weights = [
            counts[pattern] - weight for pattern, weight in zip(patterns, good_weights)
        ]
        good_share = (sum(good_weights) + 1) / (sum(counts.values()) + 2)
        model = LabelModel(
            good_share,
            estimate_vote_probs(good_weights, _PRIOR_IF_GOOD),
            estimate_vote_probs(bad_weights, _PRIOR_IF_BAD),
        )
        previous, posteriors = posteriors, model.beliefs(patterns)
        if all(abs(new - old) < _TOLERANCE for new, old in zip(posteriors, previous)):
            break
    return model
