"""Document fingerprints whose likeness is that of the texts' word counts.

A text is a set of words, each weighted by how often it occurs. Consistent weighted
sampling picks one weighted word per sample in such a way that two texts pick the same one
with a chance equal to their generalised Jaccard similarity: the sum of the smaller
weights over the sum of the larger ones. A fingerprint keeps 16 bits of every pick.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from .columns import quoted, text_columns
from .words import blocks, mix, words_of

#: Picks in a fingerprint. The likeness of two has a standard error of at most 0.5 / sqrt(SAMPLES).
SAMPLES = 64
#: Bytes of text read at once. The more texts share their words' hashes, the less is computed.
BLOCK_BYTES = 8_000_000
#: Letters that write one pick.
DIGITS = 4


def fingerprints(texts: list[str | None]) -> list[str]:
    """The fingerprint of each text, "" for one without words. Case of A-Z doesn't matter, and a text that repeats is read once."""
    distinct = list(dict.fromkeys(t or "" for t in texts))
    found: list[str] = []
    for block in blocks(distinct, BLOCK_BYTES):
        words = words_of(block)
        # Words of each text with their counts, text after text.
        order = np.lexsort((words.hashes, words.text))
        word, text = words.hashes[order], words.text[order]
        new = np.ones(len(word), dtype=bool)
        new[1:] = (word[1:] != word[:-1]) | (text[1:] != text[:-1])
        first = np.flatnonzero(new)
        count = np.diff(np.append(first, len(word)))
        _, one, place = np.unique(mix(word[first] ^ mix(count.astype(np.uint64))), return_index=True, return_inverse=True)
        has_words, starts = np.unique(text[first], return_index=True)
        picks = np.zeros((len(has_words), SAMPLES), dtype=">u2")
        weighed, log_counts = word[first][one], np.log(count[one].astype(np.float32))
        for k in range(SAMPLES if len(first) else 0):
            picks[:, k] = np.minimum.reduceat(_ranked(weighed, log_counts, k)[place], starts) & np.uint64(0xFFFF)
        written = dict(zip(has_words.tolist(), picks, strict=True))
        found += [written[i].tobytes().hex() if i in written else "" for i in range(len(block))]
    of = dict(zip(distinct, found, strict=True))
    return [of[t or ""] for t in texts]


def _ranked(words: np.ndarray, log_counts: np.ndarray, sample: int) -> np.ndarray:
    """For each weighted word a number whose upper half is its rank in a sample, the lowest being picked, and whose last 16 bits name the pick."""
    # Two hashes hold five even draws, two of 24 bits and one of 16 in the first, two of 24 in the second, and the word's name in what is left.
    hashes = [mix(words ^ seed) for seed in mix(np.arange(2 * sample, 2 * sample + 2, dtype=np.uint64))]
    even = lambda h, low: (((h >> np.uint64(low)) & np.uint64(0xFFFFFF)).astype(np.float32) + np.float32(1)) * np.float32(2**-24)
    # The product of two even draws has a logarithm of gamma distribution with shape 2.
    r, c = (np.maximum(-np.log(even(h, 40) * even(h, 16)), np.float32(1e-7)) for h in hashes)
    shift = (hashes[0] & np.uint64(0xFFFF)).astype(np.float32) * np.float32(2**-16)
    level = np.floor(log_counts / r + shift)
    bits = (np.log(c) - r * (level - shift + 1)).view(np.int32)
    ordered = (bits ^ ((bits >> 31) & 0x7FFFFFFF)).astype(np.int64) + (1 << 31)
    name = (hashes[1] ^ (level.astype(np.int64).view(np.uint64) * np.uint64(0x9E37))) & np.uint64(0xFFFF)
    return (ordered.view(np.uint64) << np.uint64(32)) | name


def add_fingerprints(documents: DataFrame, names: dict[str, str]) -> DataFrame:
    """Documents with a fingerprint column for each of several text columns; ``names`` maps new names to these.

    Whole texts are read. Equal texts have equal fingerprints, texts without words and
    nulls the fingerprint "". Existing columns of the new names are replaced.
    """

    def compute(*texts: list) -> dict[str, list]:
        found = fingerprints([t for column in texts for t in column])
        size = len(texts[0])
        return {name: found[i * size : (i + 1) * size] for i, name in enumerate(names)}

    return text_columns(documents, [quoted(c) for c in names.values()], dict.fromkeys(names, "string"), compute)


def add_likeness(documents: DataFrame, names: dict[str, tuple[str, str]]) -> DataFrame:
    """Documents with the estimated similarity, 0 to 1, of texts whose fingerprints two columns hold, for each of several pairs.

    Two texts without words are alike, and nothing else is like them. Existing columns of
    the new names are replaced.
    """

    def compute(*prints: list) -> dict[str, list]:
        return {name: _likeness(prints[2 * i], prints[2 * i + 1]) for i, name in enumerate(names)}

    return text_columns(documents, [quoted(c) for pair in names.values() for c in pair], dict.fromkeys(names, "double"), compute)


def _likeness(one: list[str], two: list[str]) -> list[float]:
    near = np.array([float((a or "") == (b or "")) for a, b in zip(one, two, strict=True)])
    both = [i for i, (a, b) in enumerate(zip(one, two, strict=True)) if a and b]
    picks = [np.frombuffer("".join(side[i] for i in both).encode(), dtype=f"S{DIGITS}").reshape(-1, SAMPLES) for side in (one, two)]
    near[both] = (picks[0] == picks[1]).mean(axis=1)
    return near.tolist()
