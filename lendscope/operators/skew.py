"""Salted joins and group aggregates for tables with skewed keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The salts used by each key are tracked in a 64-bit bitmask.
_NUM_SALTS = 64


def salt(*salt_by: Column | str) -> Column:
    """Return a deterministic salt that distributes a key's rows by hashing the ``salt_by`` columns."""
    return F.pmod(F.xxhash64(*salt_by), F.lit(_NUM_SALTS)).cast("int")


def with_group_summary(
    df: DataFrame,
    group_key: str,
    salt_by: str,
    *agg_exprs: Column,
    having: Column | None = None,
) -> DataFrame:
    """Add group aggregates to each row, like a window function but without shuffling a group into one task.

    Rows with a null key and groups that fail the ``having`` predicate are dropped. ``df`` is scanned twice.
    """
    salted_df = df.withColumn("_salt", salt(salt_by))
    agg_df = salted_df.groupBy(group_key).agg(*agg_exprs, _salt_bitmask())
    if having is not None:
        agg_df = agg_df.filter(having)
    return salted_df.join(_replicate_per_salt(agg_df), [group_key, "_salt"]).drop(
        "_salt"
    )


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join on a salted key to mitigate skew. Rows of ``lookup_df`` are replicated only for the salts in use."""
    salted_df = df.withColumn("_salt", salt(salt_by))
    matched_df = lookup_df.join(
        salted_df.groupBy(join_key).agg(_salt_bitmask()), join_key
    )
    return salted_df.join(
        _replicate_per_salt(matched_df), [join_key, "_salt"], how
    ).drop("_salt")


def _salt_bitmask() -> Column:
    return F.expr("bit_or(shiftleft(1L, _salt))").alias("_salts")


def _replicate_per_salt(df: DataFrame) -> DataFrame:
    used_salts = F.filter(
        F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)),
        lambda bit: F.bit_get("_salts", bit) == 1,
    )
    return df.withColumn("_salt", F.explode(used_salts)).drop("_salts")
