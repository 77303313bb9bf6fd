"""Join wide rows, such as full documents, to a narrow lookup table with minimal shuffling.

A small table is broadcast. For a larger one, a Bloom filter of bounded size is broadcast instead, so only rows that
pass the filter are shuffled for the exact join. The filter is blocked: all of a key's bits fall in one 64-bit word
(Putze et al., 2007), so it can be stored as a table of words and probed with an equi-join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions.columns import column
from lendscope.sources.scratch import materialize

BROADCAST_BYTES = 16 << 20
# The false positive rate is about 1/15 at 10M keys. A saturated filter passes every row, but the join stays exact.
FILTER_WORDS = 1 << 20
_BITS_PER_KEY = 3


def fits_broadcast(table: DataFrame) -> bool:
    """Estimate whether a materialized table of numeric, string and binary columns fits in ``BROADCAST_BYTES``."""
    variable_width_cols = [
        name for name, dtype in table.dtypes if dtype in ("string", "binary")
    ]
    fixed_bytes = F.lit(8 + 8 * len(table.columns)).cast("long")
    row_bytes = sum(
        (
            F.coalesce(F.octet_length(column(name)), F.lit(0))
            for name in variable_width_cols
        ),
        fixed_bytes,
    )
    return (table.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table, its join keys, and a Bloom filter if the table is too large to broadcast."""

    table: DataFrame
    keys: Sequence[str]
    bloom: DataFrame | None

    @classmethod
    def of(cls, df: DataFrame, *keys: str) -> Lookup:
        """Materialize ``df`` as a lookup table for joins on ``keys``."""
        table = materialize(df)
        if fits_broadcast(table):
            return cls(F.broadcast(table), keys, None)
        word, mask = _bloom_word_and_mask([table[key] for key in keys])
        bloom = materialize(
            table.groupBy(word.alias("word")).agg(F.bit_or(mask).alias("bits"))
        )
        return cls(table, keys, F.broadcast(bloom))

    def join(self, rows: DataFrame) -> DataFrame:
        """Inner join ``rows`` with the lookup table. Null keys never match."""
        candidates = rows if self.bloom is None else self._sifted(rows, "left_semi")
        return candidates.join(self.table, list(self.keys))

    def exclude(self, rows: DataFrame) -> DataFrame:
        """Return the ``rows`` whose keys are not in the lookup table, using a null-safe anti join."""
        join_conditions = [rows[key].eqNullSafe(self.table[key]) for key in self.keys]
        if self.bloom is None:
            return rows.join(self.table, join_conditions, "left_anti")
        false_positives = self._sifted(rows, "left_semi").join(
            self.table, join_conditions, "left_anti"
        )
        return self._sifted(rows, "left_anti").union(false_positives)

    def _sifted(self, rows: DataFrame, how: str) -> DataFrame:
        # Cast to the lookup table's key types, because equal numbers of different types hash differently.
        word, mask = _bloom_word_and_mask(
            [rows[key].try_cast(self.table.schema[key].dataType) for key in self.keys]
        )
        return rows.join(
            self.bloom,
            (word == self.bloom["word"])
            & (self.bloom["bits"].bitwiseAND(mask) == mask),
            how,
        )


def _bloom_word_and_mask(keys: Sequence[Column]) -> tuple[Column, Column]:
    key_hash = F.xxhash64(*keys)
    bit_positions = (
        F.shiftrightunsigned(key_hash, 58 - 6 * i).bitwiseAND(63)
        for i in range(_BITS_PER_KEY)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position.cast("int"))
        for position in bit_positions
    )
    return F.pmod(key_hash, F.lit(FILTER_WORDS)), reduce(
        lambda left, right: left.bitwiseOR(right), bits
    )
