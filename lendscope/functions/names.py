"""Sanitisation of feature column names derived from data values."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches runs of characters that are not allowed in a column name.
_UNSAFE = re.compile(r"[^A-Za-z0-9_]+")
_SUFFIX_DIGITS = 20


def clean_name(name: str) -> str:
    """Replace each run of characters outside ``[A-Za-z0-9_]`` with ``_``, then strip leading and trailing ``_``."""
    return _UNSAFE.sub("_", name).strip("_")


def unique_names(names: Iterable[str], reserved: Iterable[str] = ()) -> dict[str, str]:
    """Map each name to a sanitised name that is unique under Spark's case-insensitive resolution.

    Names that would collide with each other or with a ``reserved`` name are suffixed with a hash of the
    original name. Unlike a counter, the hash stays stable when another colliding name is added.
    """
    mapping = {name: clean_name(name) for name in names}
    name_counts = Counter(name.lower() for name in (*mapping.values(), *reserved))
    for name, cleaned in mapping.items():
        if name_counts[cleaned.lower()] > 1 or not cleaned:
            mapping[name] = (
                f"{cleaned}_{hashlib.sha256(name.encode()).hexdigest()[:_SUFFIX_DIGITS]}"
            )
    return mapping


def clean_name_column(name: Column) -> Column:
    """Sanitise a column of names using the same rules as ``clean_name``."""
    return F.btrim(F.regexp_replace(name, _UNSAFE.pattern, "_"), F.lit("_"))


def suffixed_name_column(name: Column) -> Column:
    """Sanitise a column of names and append the hash suffix that ``unique_names`` uses for collisions."""
    return F.concat_ws(
        "_", clean_name_column(name), F.substring(F.sha2(name, 256), 1, _SUFFIX_DIGITS)
    )
