"""Character n-grams of many words at once, as hash buckets."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_FACTOR = np.uint32(0x01000193)
_SPREAD = np.uint32(0x9E3779B1)


def gram_buckets(words: Sequence[str], sizes: Sequence[int], bits: int,
                 whole: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Buckets (0 to 2**bits - 1) of all n-grams of each word, and how many each word has.

    Words are not empty and get a mark at each end; ``whole`` adds a bucket for the
    entire word.  Every word has at least one n-gram of up to three characters.
    """
    code = np.frombuffer("".join([f"<{w}>" for w in words]).encode("utf-32-le", "surrogatepass"), np.uint32)
    length = np.fromiter(map(len, words), np.int64, len(words)) + 2
    first = np.cumsum(length) - length
    owner = np.repeat(np.arange(len(words)), length)
    found, owners = [], []
    value = np.zeros(len(code), np.uint32)
    for size in range(1, max(sizes) + 1):
        # The n-gram that ends here: that of one character less, and this character.
        value = value * _FACTOR + code if size == 1 else np.concatenate([[np.uint32(0)], value[:-1]]) * _FACTOR + code
        if size in sizes:
            ends = np.flatnonzero(np.arange(len(code)) - first[owner] >= size - 1)
            found.append((value[ends] + np.uint32(size)) * _SPREAD)
            owners.append(owner[ends])
    if whole and len(words):
        place = (np.arange(len(code)) - first[owner]).astype(np.uint32)
        mixed = (code ^ (place * _SPREAD)) * np.uint32(0x85EBCA6B)
        found.append(np.add.reduceat(mixed ^ (mixed >> np.uint32(15)), first, dtype=np.uint32) * _SPREAD)
        owners.append(np.arange(len(words)))
    owners = np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    return ((np.concatenate(found) >> np.uint32(32 - bits)).astype(np.int32)[order],
            np.bincount(owners, minlength=len(words)))
