"""Toxicity scoring by compression gain, using a toxic and a non-toxic zstandard dictionary.

Words are encoded as eight-byte hashes before compression, so matches always cover whole words and short toxic
words save as many bytes as long ones. On raw text, accidental substring matches in benign words mask the signal.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import zstandard

from lendscope.llm.shingles import combine_hashes, plain_words, word_hashes

CODE_BYTES = 8

# A discriminative word needs this ratio of normalised context diversity between the classes, and at least
# this many distinct neighbours.
_MIN_CONTRAST = 24
_MIN_CONTEXT_DIVERSITY = 3
# A dictionary match saves about five bytes per word. Smaller differences are noise from offset encoding.
_MIN_GAIN = 3
# The prefix always compresses, so no window is stored raw. The suffix pads the trailing bytes that zstandard
# does not search for matches.
_OPENING = bytes(32)
_CLOSING = bytes(range(1, 17))
# In the dictionary format, the content follows the entropy tables and these three initial repeat offsets.
_REPEAT_OFFSETS = np.array([1, 4, 8], "<u4").tobytes()


def encode_windows(text: str | None, window_words: int) -> list[bytes]:
    """Encode the full text as consecutive windows of word hashes. The last window may be shorter."""
    encoded = word_hashes(plain_words(text)).tobytes()
    window_bytes = window_words * CODE_BYTES
    return [
        encoded[start : start + window_bytes]
        for start in range(0, len(encoded), window_bytes)
    ]


def train_dictionaries(
    non_toxic: Sequence[bytes], toxic: Sequence[bytes], dict_size: int
) -> tuple[bytes, bytes]:
    """Train a dictionary on each class's windows and return their contents as ``(non_toxic, toxic)``.

    Toxic text consists mostly of benign words, which would otherwise fill the dictionary. The toxic windows are
    therefore filtered to discriminative words first, and the non-toxic content is appended as background. A
    window with no discriminative words then compresses equally well with either dictionary.
    """
    toxic_words = _find_discriminative_words(toxic, non_toxic)
    filtered_windows = (
        [
            code
            for code in np.frombuffer(window, np.uint64).tolist()
            if code in toxic_words
        ]
        for window in toxic
    )
    background = _train_dictionary(non_toxic, dict_size // 4)
    return (
        background,
        _train_dictionary(
            [
                np.array(codes, np.uint64).tobytes()
                for codes in filtered_windows
                if codes
            ],
            dict_size,
        )
        + background,
    )


def make_gain_scorer(dictionaries: tuple[bytes, bytes]) -> Callable[[bytes], int]:
    """Build a function that scores a window by the bytes the toxic dictionary saves over the non-toxic one.

    Gains below ``_MIN_GAIN`` score 0.
    """
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=6,
        hash_log=17,
        chain_log=16,
        search_log=3,
        window_log=20,
    )
    compress_non_toxic, compress_toxic = (
        zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(
                content, zstandard.DICT_TYPE_RAWCONTENT
            ),
            compression_params=params,
        ).compress
        for content in dictionaries
    )

    def compute_gain(window: bytes) -> int:
        padded = _OPENING + window + _CLOSING
        bytes_saved = len(compress_non_toxic(padded)) - len(compress_toxic(padded))
        return bytes_saved if bytes_saved >= _MIN_GAIN else 0

    return compute_gain


def _train_dictionary(samples: Sequence[bytes], dict_size: int) -> bytes:
    """Train about ``dict_size`` bytes of dictionary content, or concatenate the samples if they already fit.

    The trained entropy tables are stripped because they would bias every window towards one dictionary. The
    content is padded because its last bytes are never matched.
    """
    if sum(map(len, samples)) <= dict_size:
        return b"".join(samples) + b"\xff" * CODE_BYTES
    dictionary = zstandard.train_dictionary(
        dict_size, list(samples), k=8 * CODE_BYTES, d=CODE_BYTES, split_point=1.0
    )
    return dictionary.as_bytes().partition(_REPEAT_OFFSETS)[2] + b"\xff" * CODE_BYTES


def _find_discriminative_words(
    windows: Sequence[bytes], other_windows: Sequence[bytes]
) -> set[int]:
    (words, diversity), (other_words, other_diversity) = _context_diversity(
        windows
    ), _context_diversity(other_windows)
    smoothed_other_diversity = np.full(len(words), 0.5)
    _, indices, other_indices = np.intersect1d(
        words, other_words, assume_unique=True, return_indices=True
    )
    smoothed_other_diversity[indices] += other_diversity[other_indices]
    is_high_contrast = (
        diversity * other_diversity.sum()
        >= _MIN_CONTRAST * smoothed_other_diversity * diversity.sum()
    )
    return set(words[is_high_contrast & (diversity >= _MIN_CONTEXT_DIVERSITY)].tolist())


def _context_diversity(windows: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct words and, for each, the smaller of its distinct left and right neighbour counts.

    Unlike word frequency, this is not inflated by duplicate documents or passages shared across documents.
    """
    tokens = np.frombuffer(b"".join(windows), np.uint64)
    words, word_ids = np.unique(tokens, return_inverse=True)
    bigram_indices = (
        np.unique(combine_hashes([tokens, np.roll(tokens, shift)]), return_index=True)[
            1
        ]
        for shift in (1, -1)
    )
    return words, np.minimum(
        *(
            np.bincount(word_ids[indices], minlength=len(words))
            for indices in bigram_indices
        )
    )
