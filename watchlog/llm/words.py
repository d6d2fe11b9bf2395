"""Words and word windows of many texts at once, as 64-bit hashes in numpy arrays.

Texts are taken as UTF-8 bytes and only the letters A-Z are lower-cased, so a word is
the same bytes in every locale. All functions work on a whole block of texts without a
Python step per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

#: Bytes that end a word where words are runs of anything but blanks: space and \t to \r.
BLANKS = bytes([0x20, *range(0x09, 0x0E)])
#: Bytes that end a word where words are letters, digits and everything beyond ASCII.
NOT_ALPHANUMERIC = bytes([*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])

#: Bytes of text handled in one block; a longer text is a block of its own.
BLOCK_BYTES = 2_000_000

_ODD = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64 bits (one to one)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(_ODD[1])
    x ^= x >> np.uint64(27)
    x *= np.uint64(_ODD[2])
    x ^= x >> np.uint64(31)
    return x


@dataclass
class Words:
    """The words of a block of texts, text after text."""

    hashes: np.ndarray  #: uint64, one per word
    text: np.ndarray  #: int64, the index of each word's text in the block
    first: np.ndarray  #: int64, the index of each text's first word, plus the number of words


def blocks(texts: Iterable[str | None], block_bytes: int = BLOCK_BYTES) -> Iterator[list[bytes]]:
    """Texts as lower-cased UTF-8 in blocks of about ``block_bytes``; null is empty."""
    block: list[bytes] = []
    held = 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass").lower()
        if block and held + len(data) > block_bytes:
            yield block
            block, held = [], 0
        block.append(data)
        held += len(data)
    if block:
        yield block


def words_of(block: list[bytes], separators: bytes = BLANKS) -> Words:
    """Hash every word of every text of a block."""
    gap = separators[:1]
    joined = gap + gap.join(block) + gap * 9
    data = np.frombuffer(joined, dtype=np.uint8)
    is_word = np.ones(256, dtype=bool)
    is_word[list(separators)] = False
    inside = is_word[data].view(np.int8)
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]

    # Eight bytes at a time: each pass mixes in the next eight bytes of the words that have any left.
    eights = np.ndarray((len(data) - 7,), dtype="<u8", buffer=joined, strides=(1,))
    length = ends - starts
    hashes = length.astype(np.uint64) * np.uint64(_ODD[0])
    left = np.minimum(length, 8).astype(np.uint64)
    part = eights[starts] & (np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - np.uint64(8) * left))
    hashes = mix(hashes ^ part)
    at, longer = 8, np.flatnonzero(length > 8)
    while len(longer):
        left = np.minimum(length[longer] - at, 8).astype(np.uint64)
        part = eights[starts[longer] + at] & (np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - np.uint64(8) * left))
        hashes[longer] = mix((hashes[longer] + np.uint64(_ODD[0])) ^ part)
        at += 8
        longer = longer[length[longer] > at]

    sizes = np.fromiter((len(x) + 1 for x in block), dtype=np.int64, count=len(block))
    text_starts = np.concatenate(([1], 1 + np.cumsum(sizes)))
    first = np.searchsorted(starts, text_starts)
    first[-1] = len(starts)
    return Words(hashes, np.repeat(np.arange(len(block)), np.diff(first)), first)


def windows_of(words: Words, size: int, short_texts: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the windows of ``size`` consecutive words, and the word where each begins.

    Windows never reach from one text into the next. With ``short_texts``, a text of
    fewer words, but not none, is one window as a whole.
    """
    n = len(words.hashes)
    counts = np.diff(words.first)
    hashes = np.zeros(n, dtype=np.uint64)
    whole, whole_at = [], []
    for k in range(size):
        if short_texts and k:
            at = words.first[:-1][counts == k]
            whole.append(mix(hashes[at] + np.uint64(k)))
            whole_at.append(at)
        hashes = mix(hashes[: max(0, n - k)] + np.uint64(_ODD[0])) ^ words.hashes[k:]
    left = words.first[words.text + 1] - np.arange(n)
    starts = np.flatnonzero(left >= size)
    hashes = mix(hashes[starts] + np.uint64(size))
    if short_texts:
        starts = np.concatenate((starts, *whole_at))
        order = np.argsort(starts, kind="stable")
        return np.concatenate((hashes, *whole))[order], starts[order]
    return hashes, starts
