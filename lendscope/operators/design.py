"""Design matrix encoding: assemble a table's predictors into one numeric feature array per row."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.functions.columns import constant_array, double_array, numeric_columns
from lendscope.operators.vocabulary import Vocabulary, indicator_name, level_index
from lendscope.operators.wide import WideTable
from lendscope.runtime import create_local_df

NUMBER = "number"
INDICATOR = "indicator"
CATEGORY = "category"


class Predictor(NamedTuple):
    """One element of the feature array.

    A number is the value of ``source``, or its element at index ``entry`` if it is an array of level features.
    An indicator is 1 where ``source`` equals its single level, with None matching null. A category is the
    one-based index of the value in ``levels``, or 0 if the value is missing or unseen.
    """

    name: str
    kind: str
    source: str
    levels: Sequence[str | None] = ()
    entry: int | None = None

    @property
    def feature(self) -> str:
        """The name of the input feature this predictor encodes. For an indicator, this is the source string column."""
        return self.source if self.kind == INDICATOR else self.name


@dataclass(frozen=True)
class Design:
    """An ordered list of predictors. Once fitted, it encodes new data with the same feature layout."""

    predictors: Sequence[Predictor]

    @classmethod
    def numeric(cls, table: WideTable, exclude: Collection[str]) -> Design:
        """Build a design from the numeric columns in table order, followed by the level features."""
        column_predictors = [
            Predictor(name, NUMBER, name) for name in numeric_columns(table.frame)
        ]
        level_predictors = [
            Predictor(name, NUMBER, array_col, entry=position)
            for array_col, names in table.level_arrays.items()
            for position, name in enumerate(names)
        ]
        return cls(
            [
                predictor
                for predictor in column_predictors + level_predictors
                if predictor.name not in exclude
            ]
        )

    @classmethod
    def one_hot(
        cls, table: WideTable, vocabulary: Vocabulary, exclude: Collection[str]
    ) -> Design:
        """Build a design of numeric features, then one-hot encoded string columns, each with null as its last level."""
        indicators = [
            Predictor(indicator_name(name, level), INDICATOR, name, (level,))
            for name, levels in vocabulary.levels.items()
            if name not in exclude
            for level in [*levels, None]
        ]
        return cls([*cls.numeric(table, exclude).predictors, *indicators])

    @classmethod
    def categorical(
        cls, table: WideTable, vocabulary: Vocabulary, exclude: Collection[str]
    ) -> Design:
        """Build a design of numeric features, then one category index per string column."""
        categories = [
            Predictor(name, CATEGORY, name, tuple(levels))
            for name, levels in vocabulary.levels.items()
            if name not in exclude
        ]
        return cls([*cls.numeric(table, exclude).predictors, *categories])

    @classmethod
    def from_document(cls, document: Sequence[Mapping]) -> Design:
        """Deserialize a design from the output of ``to_document``."""
        return cls(
            [
                Predictor(**{**entry, "levels": tuple(entry["levels"])})
                for entry in document
            ]
        )

    def to_document(self) -> list[dict]:
        """Serialize the predictors to JSON-compatible dicts."""
        return [predictor._asdict() for predictor in self.predictors]

    def __len__(self) -> int:
        return len(self.predictors)

    @property
    def names(self) -> list[str]:
        """The unmodified predictor names, in order."""
        return [predictor.name for predictor in self.predictors]

    def only(self, kind: str) -> Design:
        """Select the predictors of the given kind."""
        return Design(
            [predictor for predictor in self.predictors if predictor.kind == kind]
        )

    def take(self, positions: Sequence[int]) -> Design:
        """Select the predictors at ``positions``."""
        return Design([self.predictors[position] for position in positions])

    def sorted_by_name(self) -> Design:
        """Return a design with the predictors sorted by name, in ascending code point order."""
        return Design(sorted(self.predictors, key=lambda predictor: predictor.name))

    def names_table(self, spark: SparkSession) -> DataFrame:
        """Return a lookup table with each predictor's zero-based position, name and input feature."""
        rows = [
            (position, predictor.name, predictor.feature)
            for position, predictor in enumerate(self.predictors)
        ]
        return create_local_df(
            spark, rows, "position int, feature string, column_name string"
        ).coalesce(1)

    def features(self) -> Column:
        """Assemble the predictors into an ``array<double>`` column."""
        runs = groupby(self.predictors, key=_block_key)
        return F.concat(
            double_array([]),
            *(encode_block(list(run)) for (encode_block, _), run in runs),
        )


def select_entries(array_col: str, positions: Sequence[int]) -> Column:
    """Select the elements of an array column at the zero-based ``positions``."""
    if positions and list(positions) == list(range(positions[0], positions[-1] + 1)):
        return F.slice(array_col, positions[0] + 1, len(positions))
    return F.transform(
        constant_array(positions, "int"), lambda position: F.get(array_col, position)
    )


def _block_key(predictor: Predictor) -> tuple:
    """Return a grouping key. Any number of consecutive predictors with the same key share one compact expression."""
    if predictor.kind == INDICATOR:
        return _indicator_block, predictor.source
    if predictor.kind == CATEGORY:
        return _category_block, None
    return (
        (_column_block, None)
        if predictor.entry is None
        else (_entry_block, predictor.source)
    )


def _column_block(run: Sequence[Predictor]) -> Column:
    return double_array(predictor.source for predictor in run)


def _entry_block(run: Sequence[Predictor]) -> Column:
    return select_entries(run[0].source, [predictor.entry for predictor in run])


def _category_block(run: Sequence[Predictor]) -> Column:
    return F.array(
        *(level_index(predictor.source, predictor.levels) for predictor in run)
    ).cast("array<double>")


def _indicator_block(run: Sequence[Predictor]) -> Column:
    """One-hot encode by slicing a constant array that contains a single 1. Unmatched values produce all zeros."""
    position = level_index(run[0].source, [predictor.levels[0] for predictor in run])
    zeros = [0] * len(run)
    return F.slice(
        constant_array([*zeros, 1, *zeros], "double"), len(run) + 2 - position, len(run)
    )
