"""Splitting texts into words and sets of hashes, as NumPy arrays."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

_PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_NO_PUNCTUATION = bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION))
_LOWER_ASCII = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def plain_words(text: str | None) -> list[bytes]:
    """Lower-case UTF-8 words between white space and ASCII punctuation."""
    return (text or "").lower().encode().translate(_NO_PUNCTUATION).split()


def spaced_words(text: str | None) -> list[bytes]:
    """UTF-8 words between ASCII white space, with only A to Z lower-cased."""
    return (text or "").encode().translate(_LOWER_ASCII).split()


def hashed(words: list[bytes], function: Callable[[bytes], int]) -> np.ndarray:
    return np.fromiter(map(function, words), np.uint64, len(words))


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values; sorting beats the hash table of ``np.unique`` at these sizes."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values
