"""Sparse aggregation of level features (one feature per categorical level).

Nearly all of a row's values are zero, so only the non-zero entries are aggregated, in long format, and the result is
densified once per key. Neither the query plan nor the work per row grows with the number of levels.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from lendscope.operators.vocabulary import Vocabulary, indicator_name, level_index
from lendscope.operators.wide import WideTable

# Each statistic is derived from the aggregates of a feature's positive entries and the row count, including zeros.
_STATISTICS = {
    "mean": lambda agg, n_rows: agg["total"] / n_rows,
    "max": lambda agg, n_rows: agg["high"],
    "min": lambda agg, n_rows: np.where(agg["n"] == n_rows, agg["low"], 0.0),
    "sum": lambda agg, n_rows: agg["total"],
}
_CELLS_PER_BATCH = 2**20


class SparseFeatures(NamedTuple):
    """A group of sparse, non-negative features and the statistics to compute for them.

    ``entries`` is an array with one ``sparse_entry`` per positive value in the row, or null if the whole group is
    missing. If the group is ``exclusive``, every row has exactly one entry and ``entries`` is that single struct.
    """

    names: Sequence[str]
    entries: Column
    statistics: Sequence[str]
    exclusive: bool = False


def sparse_entry(position: Column, value: Column) -> Column:
    """Build a ``(position, value)`` struct. Positions are zero-based; one equal to the group size sets no feature."""
    return F.struct(position.alias("position"), value.cast("double").alias("value"))


def indicators(
    vocabulary: Vocabulary, get_statistics: Callable[[str], Sequence[str]]
) -> list[SparseFeatures]:
    """Build one-hot indicators for each column's levels, including null. Unseen levels encode as all zeros."""
    groups = []
    for name, levels in vocabulary.levels_and_null().items():
        entry = sparse_entry(
            F.pmod(level_index(name, levels) - 1, F.lit(len(levels) + 1)), F.lit(1)
        )
        names = [indicator_name(name, level) for level in levels]
        groups.append(
            SparseFeatures(names, entry, get_statistics(name), exclusive=True)
        )
    return groups


def rollup_sparse(
    df: DataFrame, keys: Sequence[str], prefix: str, groups: Sequence[SparseFeatures]
) -> WideTable:
    """Aggregate to one row per non-null ``keys`` combination, with level features ``<prefix>_<name>_<statistic>``.

    Supported statistics are ``mean``, ``max``, ``min`` and ``sum``. Rows where the group is missing are ignored.
    If a key has no other rows, its sum is 0 and the other statistics are null.
    """
    valid_df = df.dropna(subset=list(keys))
    array_col = f"{prefix}_levels"
    if not groups:
        return WideTable(valid_df.select(*keys).distinct())
    grouped = valid_df.select(*keys, F.inline(_sparse_entries(groups))).groupBy(
        *keys, "group", "position"
    )
    agg_df = grouped.agg(
        F.count("*").alias("n"),
        F.sum("value").alias("total"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    names = [
        f"{prefix}_{name}_{stat}"
        for group in groups
        for name in group.names
        for stat in group.statistics
    ]
    group_specs = [
        (len(group.names), tuple(group.statistics), group.exclusive) for group in groups
    ]
    keys_per_batch = 1 + _CELLS_PER_BATCH // (1 + len(names))

    def to_dense(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, key_starts in _rebatch_by_key(batches, keys, keys_per_batch):
            features = _dense_statistics(batch, key_starts, group_specs)
            yield batch.select(list(keys)).take(key_starts).append_column(
                array_col, features
            )

    schema = StructType(
        [*agg_df.select(*keys).schema, StructField(array_col, ArrayType(DoubleType()))]
    )
    return WideTable(
        agg_df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(to_dense, schema),
        {array_col: names},
    )


def densify(
    entries: Column, length: int, get_values: Callable[[Column], Sequence[Column]]
) -> Column:
    """Expand sparse entries, sorted by ``position``, into a zero-filled dense array covering ``length`` positions."""
    width = len(get_values(entries[0]))

    def prepend_zeros(entry: Column, index: Column) -> Column:
        gap = entry["position"] - F.coalesce(
            F.get(entries, index - 1)["position"] + 1, F.lit(0)
        )
        return F.concat(
            F.array_repeat(F.lit(0.0), gap * width), F.array(*get_values(entry))
        )

    flattened = F.flatten(F.transform(entries, prepend_zeros))
    return F.slice(
        F.concat(flattened, F.array_repeat(F.lit(0.0), length * width)),
        1,
        length * width,
    )


def _sparse_entries(groups: Sequence[SparseFeatures]) -> Column:
    """Concatenate a row's entries from all groups. Non-exclusive groups get a trailing sentinel used to count rows."""

    def tag_entry(group_id: int, entry: Column) -> Column:
        return F.struct(
            F.lit(group_id).alias("group"),
            *(entry[field].alias(field) for field in ("position", "value")),
        )

    def tag_with_sentinel(group_id: int, group: SparseFeatures) -> Column:
        entries = F.array_append(
            group.entries, sparse_entry(F.lit(len(group.names)), F.lit(1))
        )
        return F.coalesce(
            F.transform(entries, lambda entry: tag_entry(group_id, entry)), F.array()
        )

    exclusive = (
        tag_entry(group_id, group.entries)
        for group_id, group in enumerate(groups)
        if group.exclusive
    )
    return F.concat(
        F.array(*exclusive),
        *(tag_with_sentinel(i, g) for i, g in enumerate(groups) if not g.exclusive),
    )


def _rebatch_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], max_keys: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch key-sorted input into batches of up to ``max_keys`` complete keys, with each key's start offset."""
    remainder = None
    for input_batch in filter(len, batches):
        batch = (
            input_batch
            if remainder is None
            else pa.concat_batches([remainder, input_batch])
        )
        key_changes = [
            pc.not_equal(batch[key][1:], batch[key][:-1]).to_numpy(zero_copy_only=False)
            for key in keys
        ]
        key_starts = np.flatnonzero(np.r_[True, np.any(key_changes, axis=0)])
        for key_index in range(0, len(key_starts) - 1, max_keys):
            bounds = key_starts[key_index : key_index + max_keys + 1]
            yield batch[bounds[0] : bounds[-1]], bounds[:-1] - bounds[0]
        remainder = batch[key_starts[-1] :]
    if remainder is not None:
        yield remainder, np.zeros(1, int)


def _dense_statistics(
    batch: pa.RecordBatch, key_starts: np.ndarray, group_specs: Sequence[tuple]
) -> pa.ListArray:
    """Build a dense statistics array per key. ``group_specs`` holds ``(size, statistics, exclusive)`` per group."""
    key_ids = np.repeat(
        np.arange(len(key_starts)), np.diff(key_starts, append=len(batch))
    )
    group_ids = batch["group"].to_numpy()
    positions = batch["position"].to_numpy()
    aggregates = {
        name: batch[name].to_numpy(zero_copy_only=False)
        for name in ("n", "total", "low", "high")
    }
    blocks = []
    for group_id, (size, statistics, exclusive) in enumerate(group_specs):
        count_mask = (group_ids == group_id) & (exclusive | (positions == size))
        n_rows = np.bincount(
            key_ids[count_mask], aggregates["n"][count_mask], len(key_starts)
        )
        idx = np.flatnonzero((group_ids == group_id) & (positions < size))
        group_aggregates = {name: values[idx] for name, values in aggregates.items()}
        block = np.zeros((len(key_starts), size, len(statistics)))
        for stat_index, name in enumerate(statistics):
            block[key_ids[idx], positions[idx], stat_index] = _STATISTICS[name](
                group_aggregates, n_rows[key_ids[idx]]
            )
            block[n_rows == 0, :, stat_index] = 0 if name == "sum" else np.nan
        blocks.append(block.reshape(len(key_starts), size * len(statistics)))
    dense = np.hstack(blocks)
    offsets = np.arange(len(key_starts) + 1, dtype=np.int32) * dense.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(dense.ravel(), from_pandas=True))
