"""Word tokenization, shingling and shingle hashing."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5

_ASCII_SEPARATORS = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
)
# Latin-1 symbols and the no-break space, general punctuation, and the ideographic space, comma and full stop.
_OTHER_SEPARATORS = re.compile(r"[\x80-\xbf\u2000-\u206f\u3000-\u3002]")
# 2^64 divided by the golden ratio, the standard odd multiplier for Fibonacci hashing.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def spaced_words(text: str | None) -> list[bytes]:
    """Lowercase A-Z and split on ASCII whitespace. Null input returns an empty list."""
    return (text or "").encode().lower().split()


def plain_words(text: str | None) -> list[bytes]:
    """Lowercase the text and split on whitespace and punctuation. Null input returns an empty list."""
    return (
        _OTHER_SEPARATORS.sub(" ", text or "")
        .lower()
        .encode()
        .translate(_ASCII_SEPARATORS)
        .split()
    )


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_set(words: Sequence[bytes], width: int) -> set[tuple[bytes, ...]]:
    """Return the distinct ``width``-word shingles. Shorter input gives one shingle, and empty input gives none."""
    return set(zip(*(words[start:] for start in range(min(width, len(words))))))


def shingle_hashes(words: Sequence[bytes], width: int) -> np.ndarray:
    """Return the 64-bit hashes of the shingles in ``shingle_set``, in ascending order."""
    hashes, width = word_hashes(words), min(width, len(words))
    if not width:
        return hashes
    n_shingles = len(words) - width + 1
    sorted_hashes = np.sort(
        combine_hashes([hashes[start : start + n_shingles] for start in range(width)])
    )
    return sorted_hashes[np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])]


def hashed_shingles(
    text: str, tokenizer: Callable[[str | None], list[bytes]], width: int
) -> Column:
    """Apply ``shingle_hashes`` to the column named by ``text``, returning an array of longs aliased as ``hashes``."""

    @F.arrow_udf("array<long>")
    def hash_batch(batch: pa.Array) -> pa.Array:
        hash_sets = [
            shingle_hashes(tokenizer(value.as_py()), width).view(np.int64)
            for value in batch
        ]
        return pa.array(hash_sets, pa.list_(pa.int64()))

    return hash_batch(text).alias("hashes")


def combine_hashes(hash_arrays: Sequence[np.ndarray]) -> np.ndarray:
    """Combine equal-length unsigned integer arrays element-wise, using an order-sensitive hash."""
    combined = np.zeros(len(hash_arrays[0]), np.uint64)
    for hashes in hash_arrays:
        combined ^= hashes
        combined *= _MULTIPLIER
        combined ^= combined >> np.uint64(32)
    return combined
