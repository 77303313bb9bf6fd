"""Hyperparameter search spaces and random sampling."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from random import Random
from typing import Any

Hyperparameters = Mapping[str, Any]


@dataclass(frozen=True)
class Choice:
    """A discrete set of hyperparameter values."""

    options: Sequence

    @classmethod
    def between(cls, low: int, high: int) -> Choice:
        """Create a choice over the integers from ``low`` to ``high``, inclusive."""
        return cls(range(low, high + 1))

    def draw(self, rng: Random) -> Any:
        """Sample an option uniformly at random."""
        return rng.choice(self.options)


@dataclass(frozen=True)
class Interval:
    """A continuous range, sampled uniformly or log-uniformly."""

    low: float
    high: float
    log: bool = False

    def draw(self, rng: Random) -> float:
        """Sample a value from the interval."""
        if self.log:
            return math.exp(rng.uniform(math.log(self.low), math.log(self.high)))
        return rng.uniform(self.low, self.high)


Dimension = Choice | Interval
