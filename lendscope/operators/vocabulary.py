"""Vocabularies for encoding categorical columns, fitted once and applied to new data."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lendscope.functions.columns import column, constant_array, string_columns
from lendscope.operators.frequencies import value_counts
from lendscope.operators.ranking import rank_within
from lendscope.operators.skew import salted_join
from lendscope.runtime import create_local_df
from lendscope.sources.scratch import materialize

# Suffix that represents null in indicator column names.
NULL_LEVEL = "nan"
# A vocabulary within both limits is small enough to be serialised with every task as a literal.
_MAX_LITERAL_LEVELS = 5_000
_MAX_LITERAL_BYTES = 250_000


class TooManyLevelsError(ValueError):
    """Raised when the columns' total cardinality exceeds the caller's limit."""


@dataclass(frozen=True)
class Vocabulary:
    """The distinct non-null values of each column, sorted by code point and matched exactly."""

    levels: Mapping[str, Sequence[str]]

    @classmethod
    def learn(
        cls,
        df: DataFrame,
        names: Sequence[str] | None = None,
        max_levels: int | None = None,
    ) -> Vocabulary:
        """Collect the levels of the named columns (default: all string columns) in a single pass.

        A vocabulary is meant for encodings with one element per level, so it is about the size of one encoded row.
        Set ``max_levels`` to fail fast on free-text columns.
        """
        names = string_columns(df) if names is None else names
        distinct_df = value_counts(df, names, "level").select("column_name", "level")
        rows = (
            (
                distinct_df if max_levels is None else distinct_df.limit(max_levels + 1)
            ).collect()
            if names
            else []
        )
        if max_levels is not None and len(rows) > max_levels:
            raise TooManyLevelsError(
                f"{', '.join(names)} hold more than {max_levels} levels; drop free-text columns."
            )
        return cls._of_rows(names, sorted(rows))

    @classmethod
    def from_table(cls, df: DataFrame) -> Vocabulary:
        """Load a vocabulary from a DataFrame produced by ``to_table``."""
        rows = sorted(df.collect(), key=lambda row: (row.column_no, row.code))
        return cls._of_rows(
            (row.column_name for row in rows),
            (row for row in rows if row.code is not None),
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per column and level. A column without levels gets a row with a null code and level."""
        rows = [
            (column_no, name, code, level)
            for column_no, (name, levels) in enumerate(self.levels.items(), start=1)
            for code, level in list(enumerate(levels)) or [(None, None)]
        ]
        return create_local_df(
            spark, rows, "column_no int, column_name string, code int, level string"
        ).coalesce(1)

    def levels_and_null(self) -> dict[str, list[str | None]]:
        """Return each column's levels with None appended to represent null."""
        return {name: [*levels, None] for name, levels in self.levels.items()}

    def code(self, name: str) -> Column:
        """Return the zero-based level index of a column's value, or null if it is missing or unseen."""
        return F.nullif(level_index(name, self.levels[name]), F.lit(0)) - 1

    @classmethod
    def _of_rows(cls, names: Iterable[str], rows: Iterable[Row]) -> Vocabulary:
        levels = {name: [] for name in names}
        for row in rows:
            levels[row.column_name].append(row.level)
        return cls(levels)


def level_index(name: str, levels: Sequence[str | None]) -> Column:
    """Return the one-based index of a column's value in ``levels``, or 0 if not found. None matches null.

    The levels are embedded as a literal hash table, so a row needs one or two comparisons regardless of cardinality.
    """
    buckets = [{} for _ in range(len(levels) + 1)]
    for position, level in enumerate(levels, start=1):
        if level is not None:
            buckets[zlib.crc32(level.encode()) % len(buckets)][level] = position
    bucket_id = (F.crc32(column(name)) % len(buckets)).cast("int")
    bucket_levels = constant_array(
        (list(entries) for entries in buckets), "array<string>"
    )[bucket_id]
    positions = constant_array(
        ([0, *entries.values()] for entries in buckets), "array<int>"
    )[bucket_id]
    null_position = levels.index(None) + 1 if None in levels else 0
    return F.coalesce(
        positions[F.array_position(bucket_levels, column(name))], F.lit(null_position)
    )


def encode_categories(df: DataFrame, key_col: str) -> tuple[DataFrame, DataFrame]:
    """Label-encode string columns with zero-based codes and return the result with its lookup table.

    Small vocabularies are inlined as literals to avoid shuffling the rows. Large ones stay distributed: all strings
    are encoded by one salted join in long format, then joined back to the input once. ``key_col`` is only used to
    distribute rows, so it may contain duplicates or nulls.
    """
    names = string_columns(df)
    ranked_df = rank_within(
        value_counts(df, names, "level"), ["column_name"], ["level"]
    )
    code = (F.col("place") - 1).cast("int").alias("code")
    levels_df = materialize(
        ranked_df.select("column_name", code, F.col("level").cast("string"))
    )
    if not names:
        return df, levels_df

    n_levels, n_bytes = levels_df.agg(
        F.count("*"), F.zeroifnull(F.sum(F.octet_length("level")))
    ).first()
    if n_levels <= _MAX_LITERAL_LEVELS and n_bytes <= _MAX_LITERAL_BYTES:
        vocabulary = Vocabulary._of_rows(names, sorted(levels_df.collect()))
        return (
            df.withColumns({name: vocabulary.code(name) for name in names}),
            levels_df,
        )

    string_values = F.array(*map(column, names))
    hashed_df = df.withColumn(
        "_row", F.unhex(F.md5(F.to_json(F.struct(column(key_col), string_values))))
    )
    long_df = hashed_df.select(
        "_row", F.posexplode(string_values).alias("position", "level")
    )
    join_key = F.struct(
        constant_array(names, "string")[F.col("position")].alias("column_name"), "level"
    )
    lookup_df = levels_df.select(F.struct("column_name", "level").alias("cell"), "code")
    codes_df = salted_join(
        long_df.select("_row", "position", join_key.alias("cell")),
        lookup_df,
        "cell",
        "_row",
        "left",
    )
    ordered_codes = F.sort_array(F.collect_set(F.struct("position", "code")))["code"]
    # Force a sort-merge join: Spark sizes an array as one element, so it could broadcast arbitrarily wide rows.
    joined_df = hashed_df.join(
        codes_df.groupBy("_row").agg(ordered_codes.alias("_codes")).hint("merge"),
        "_row",
    )
    encoded_df = joined_df.withColumns(
        {name: F.col("_codes")[position] for position, name in enumerate(names)}
    )
    return encoded_df.select(*map(column, df.columns)), levels_df


def indicator_name(name: str, level: str | None) -> str:
    """Return the name of the one-hot indicator column for a level."""
    return f"{name}_{NULL_LEVEL if level is None else level}"


def null_level_to_null(df: DataFrame) -> DataFrame:
    """Replace the string ``nan`` with null to avoid a name collision with the null indicator column."""
    return df.replace(NULL_LEVEL, None)
