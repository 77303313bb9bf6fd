"""A table of labelled applicants, ready to be encoded for any model family."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import DataFrame

from lendscope.functions.columns import nan_to_null
from lendscope.models.examples import Examples, Split
from lendscope.models.families import Encoding, ModelFamily
from lendscope.operators.sampling import SEED, TEST_SHARE
from lendscope.operators.vocabulary import Vocabulary
from lendscope.operators.wide import WideTable
from lendscope.runtime import concurrent_map, run_concurrently
from lendscope.sources.schemas import NON_PREDICTOR_COLUMNS

Key = TypeVar("Key")
Result = TypeVar("Result")


@dataclass(frozen=True)
class Applicants:
    """The applicant table, the vocabulary of its string columns, and its holdout and cross-validation split."""

    table: WideTable
    vocabulary: Vocabulary
    split: Split

    @classmethod
    def of(
        cls,
        applications: DataFrame,
        test_share: float = TEST_SHARE,
        n_folds: int | None = None,
        seed: int = SEED,
    ) -> Applicants:
        """Fit the categorical vocabulary and create the data split for ``applications``."""
        vocabulary, split = run_concurrently(
            applications.sparkSession,
            lambda: Vocabulary.learn(applications),
            lambda: Split.draw(applications, test_share, n_folds, seed),
        )
        return cls(WideTable(nan_to_null(applications)), vocabulary, split)

    def with_table(self, table: WideTable) -> Applicants:
        """Return the same applicants and split with a new table, which may drop columns or add numeric features.

        The vocabulary and split are reused from the original table, so an expensive feature table is computed only once.
        """
        retained_levels = {
            name: levels
            for name, levels in self.vocabulary.levels.items()
            if name in table.frame.columns
        }
        return Applicants(table, Vocabulary(retained_levels), self.split)

    def encode(self, encoding: Encoding) -> Examples:
        """Encode the applicants as checkpointed feature arrays."""
        design = encoding.design(self.table, self.vocabulary, NON_PREDICTOR_COLUMNS)
        return Examples.encode(self.table.frame, design, self.split)

    def for_each_encoding(
        self,
        families: Iterable[ModelFamily],
        func: Callable[[Examples, Encoding], dict[Key, Result]],
    ) -> dict[Key, Result]:
        """Encode once per distinct encoding in ``families``, apply ``func`` to each, and merge the results."""
        encodings = {family.encoding for family in families}
        outputs = concurrent_map(
            self.table.frame.sparkSession, lambda e: func(self.encode(e), e), encodings
        )
        return {key: result for output in outputs for key, result in output.items()}
