"""Probabilistic record linkage: estimate match odds from the fields on which two accounts agree.

This is the Fellegi-Sunter model, fitted without labels by expectation maximisation. It needs only the
pair count for each agreement pattern, and there are at most a few hundred patterns.
"""

from collections import Counter
from collections.abc import Mapping
from math import prod
from typing import NamedTuple

# For each compared field: True if it agrees, False if it disagrees, or None if a value is missing.
Pattern = tuple[bool | None, ...]

_NUM_ITERATIONS = 200
_SMOOTHING = 0.5


class PairClass(NamedTuple):
    """The pair count (``pairs``) and per-field agreement rates of one class: matches or non-matches."""

    pairs: float
    agreement_rates: list[float]

    def expected(self, pattern: Pattern) -> float:
        """Return the expected number of pairs in this class with ``pattern``, assuming independent fields."""
        observed = [
            (agrees, rate)
            for agrees, rate in zip(pattern, self.agreement_rates)
            if agrees is not None
        ]
        return self.pairs * prod(
            rate if agrees else 1 - rate for agrees, rate in observed
        )


class LinkageModel(NamedTuple):
    """Fitted parameters for matching pairs (``matches``) and non-matching pairs (``strangers``)."""

    matches: PairClass
    strangers: PairClass

    def odds(self, pattern: Pattern) -> float:
        """Return the odds that a pair with this pattern is a match."""
        return self.matches.expected(pattern) / self.strangers.expected(pattern)


def _fit_class(weights: Mapping[Pattern, float], num_fields: int) -> PairClass:
    outcomes = Counter()
    for pattern, weight in weights.items():
        for outcome in enumerate(pattern):
            outcomes[outcome] += weight
    rates = [
        (outcomes[field, True] + _SMOOTHING)
        / (outcomes[field, True] + outcomes[field, False] + 2 * _SMOOTHING)
        for field in range(num_fields)
    ]
    return PairClass(sum(weights.values()) + _SMOOTHING, rates)


def fit_linkage(
    pattern_counts: Mapping[Pattern, float],
    initial_probs: Mapping[Pattern, float],
    num_fields: int,
) -> LinkageModel:
    """Fit the model to ``pattern_counts``, starting from initial match probabilities (zero where omitted)."""
    match_probs = {
        pattern: initial_probs.get(pattern, 0.0) for pattern in pattern_counts
    }
    for _ in range(_NUM_ITERATIONS):
        model = LinkageModel(
            _fit_class(
                {
                    pattern: count * match_probs[pattern]
                    for pattern, count in pattern_counts.items()
                },
                num_fields,
            ),
            _fit_class(
                {
                    pattern: count * (1 - match_probs[pattern])
                    for pattern, count in pattern_counts.items()
                },
                num_fields,
            ),
        )
        match_probs = {
            pattern: model.odds(pattern) / (1 + model.odds(pattern))
            for pattern in pattern_counts
        }
    return model
