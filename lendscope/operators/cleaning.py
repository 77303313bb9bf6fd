"""Cleaning rules that cap or null out implausible values without dropping rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions.columns import column, nan_to_null
from lendscope.operators.quantiles import column_quantile

SENTINEL = "sentinel"
CAP = "cap"
THRESHOLD = "threshold"

_AUDIT_TYPE = "array<struct<column_name: string, rule_name: string, bound: double, n_changed: bigint>>"


class Rule(NamedTuple):
    """A column rule that nulls out a sentinel value, clips values to a cap, or nulls out values above a threshold."""

    column_name: str
    kind: str
    bound: float

    def changes(self) -> Column:
        """Return a condition that is true where the rule changes the value."""
        value = column(self.column_name)
        return value == self.bound if self.kind == SENTINEL else value > self.bound

    def cleaned(self) -> Column:
        """Return the column with the rule applied."""
        replacement = self.bound if self.kind == CAP else None
        return F.when(self.changes(), replacement).otherwise(column(self.column_name))


@dataclass(frozen=True)
class Cleaner:
    """Rules with fixed bounds, at most one per column. Cleaning is stateless, so it also works for streaming."""

    rules: Sequence[Rule] = ()

    @classmethod
    def from_document(cls, document: Sequence[Mapping]) -> Cleaner:
        """Deserialize a cleaner from the output of ``to_document``."""
        return cls([Rule(**rule) for rule in document])

    def to_document(self) -> list[dict]:
        """Serialize the rules to JSON-compatible dicts."""
        return [rule._asdict() for rule in self.rules]

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace NaN with null and apply the rules, skipping those whose column is missing from ``df``."""
        return nan_to_null(df).withColumns(
            {rule.column_name: rule.cleaned() for rule in self._rules_for(df)}
        )

    def audit(self, df: DataFrame) -> DataFrame:
        """Count the values in ``df`` that each rule would change, omitting rules with no matches."""
        count_exprs = [
            F.struct(
                *map(F.lit, (rule.column_name, rule.kind, float(rule.bound))),
                F.count_if(rule.changes()),
            )
            for rule in self._rules_for(df)
        ]
        counts_df = nan_to_null(df).agg(
            F.array(*count_exprs).cast(_AUDIT_TYPE).alias("rules")
        )
        return counts_df.select(F.inline("rules")).filter(F.col("n_changed") > 0)

    def _rules_for(self, df: DataFrame) -> list[Rule]:
        return [rule for rule in self.rules if rule.column_name in df.columns]


@dataclass(frozen=True)
class CleaningPolicy:
    """Per-column sentinel values, cap quantiles and maximum plausible values."""

    sentinels: Mapping[str, float] = field(default_factory=dict)
    cap_quantiles: Mapping[str, float] = field(default_factory=dict)
    thresholds: Mapping[str, float] = field(default_factory=dict)

    def fit(self, df: DataFrame) -> Cleaner:
        """Build a cleaner with caps computed from ``df``. Missing or all-null columns get no cap."""
        caps = {
            name: column_quantile(df, name, p)
            for name, p in self.cap_quantiles.items()
            if name in df.columns
        }
        bounds_by_kind = {
            SENTINEL: self.sentinels,
            CAP: caps,
            THRESHOLD: self.thresholds,
        }
        rules = (
            Rule(name, kind, bound)
            for kind, bounds in bounds_by_kind.items()
            for name, bound in bounds.items()
        )
        return Cleaner([rule for rule in rules if rule.bound is not None])
