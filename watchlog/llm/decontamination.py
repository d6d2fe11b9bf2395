"""Passages of benchmark items found verbatim in training documents.

Each task takes the documents it reads in shards and builds a suffix array of every
shard's words, ordered to the depth that a passage needs. Every suffix of the benchmark
items is looked up there by binary search, which gives all places where it occurs and,
from neighbouring places, the longest verbatim match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .columns import free_name, others, quoted, text_columns
from .words import NOT_ALPHANUMERIC, Words, blocks, windows_of, words_of

#: Characters of benchmark items that tasks hold at a time. A larger benchmark is searched in several blocks.
BENCHMARK_BLOCK_CHARS = 3_000_000

#: What one block of items tells of a document. A range of words is packed as first * 2**32 + last, end exclusive.
FOUND = {"words": "bigint", "ranges": "array<bigint>", "items": "array<string>", "longest": "bigint", "longest_at": "bigint"}


class PassageIndex:
    """The suffixes of benchmark items, cut to ``size`` words; shorter items are one suffix as a whole."""

    def __init__(self, items: list[tuple[str, str | None]], size: int):
        self.size = size
        self.ids = [item for item, _ in items]
        texts = [(text or "").encode("utf-8", "surrogatepass").lower() for _, text in items]
        words = words_of(texts, NOT_ALPHANUMERIC)
        counts = np.diff(words.first)
        left = words.first[words.text + 1] - np.arange(len(words.hashes))
        self.at = np.flatnonzero((left >= size) | (left == counts[words.text]))
        self.item = words.text[self.at]
        self.offset = self.at - words.first[self.item]
        self.length = np.minimum(left[self.at], size)
        self.low = _suffixes(words, self.at, size, 0)
        self.high = _suffixes(words, self.at, size, 0xFFFFFFFFFFFFFFFF)
        # Suffixes of documents that begin like none of these needn't be sorted.
        self.openings = {}
        for n in np.unique(np.minimum(self.length, 3)).tolist():
            hashes, starts = windows_of(words, n)
            wanted = self.at[np.minimum(self.length, 3) == n]
            self.openings[n] = np.unique(hashes[np.searchsorted(starts, wanted)])

    def search(self, texts: list[str | None]) -> dict[str, list]:
        """Per text: its number of words, ranges of words found in items, those items, and the longest match with its first word."""
        out: dict[str, list] = {name: [] for name in FOUND}
        for shard in blocks(texts):
            for found in self._search_shard(shard):
                for name, value in zip(out, found, strict=True):
                    out[name].append(value)
        return out

    def _search_shard(self, shard: list[bytes]) -> Iterator[tuple]:
        words = words_of(shard, NOT_ALPHANUMERIC)
        begins = np.zeros(len(words.hashes), dtype=bool)
        for n, openings in self.openings.items():
            hashes, starts = windows_of(words, n)
            begins[starts[_among(hashes, openings)]] = True
        places = np.flatnonzero(begins)
        suffixes = _suffixes(words, places, self.size, 0)
        order = np.argsort(suffixes, kind="stable")
        array, places = suffixes[order], places[order]

        low = np.searchsorted(array, self.low, "left")
        count = np.maximum(np.searchsorted(array, self.high, "right") - low, 0)
        suffix = np.repeat(np.arange(len(count)), count)
        place = places[np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())]

        text = words.text[place]
        order = np.lexsort((place, place - self.offset[suffix], self.item[suffix], text))
        text, place, suffix = text[order], place[order], suffix[order]
        item, shift, length = self.item[suffix], place - self.offset[suffix], self.length[suffix]
        # Suffixes found at neighbouring places in the same order are one longer match.
        new = np.ones(len(place), dtype=bool)
        new[1:] = (text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (shift[1:] != shift[:-1]) | (place[1:] != place[:-1] + 1)
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(place))[: len(first)] - 1
        begin = place[first] - words.first[text[first]]
        end = place[last] + length[last] - words.first[text[first]]
        bounds = np.searchsorted(text[first], np.arange(len(shard) + 1))
        for i, n_words in enumerate(np.diff(words.first).tolist()):
            a, b = bounds[i], bounds[i + 1]
            if a == b:
                yield n_words, [], [], 0, None
                continue
            ranges = np.unique((begin[a:b] << 32) + end[a:b])
            longest = a + int(np.argmax(end[a:b] - begin[a:b]))
            items = [self.ids[k] for k in np.unique(item[first[a:b]])]
            yield n_words, ranges.tolist(), items, int(end[longest] - begin[longest]), int(begin[longest])


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, size: int = 10, text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Documents with the benchmark passages of ``size`` words that they hold.

    Adds ``n_words``, ``n_hit`` (words inside any passage found), ``items`` (sorted ids of the items
    found), ``longest_match`` (words) and ``longest_match_at`` (index of its first word,
    null without a match). An item of fewer words is one passage; null texts and texts
    without words match nothing, and an item without an id has the id "". Existing
    columns of these names are replaced.
    """
    result, holders = documents, []
    for block in _benchmark_blocks(benchmark, item_id, item_text):
        index = PassageIndex(block, size)
        holders.append(free_name(result, f"passages{len(holders)}"))
        names = {f"{holders[-1]}_{name}": kind for name, kind in FOUND.items()}

        def search(texts: list, index: PassageIndex = index, names: dict = names) -> dict[str, list]:
            return dict(zip(names, index.search(texts).values(), strict=True))

        result = text_columns(result, text, names, search)
    of = lambda name: [F.col(f"{holder}_{name}") for holder in holders]
    none = F.array().cast("array<bigint>")
    covered = F.aggregate(
        F.array_sort(F.concat(none, *of("ranges"))),
        F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("hit")),
        lambda seen, packed: F.struct(
            F.greatest(seen.end, packed.bitwiseAND(0xFFFFFFFF)).alias("end"),
            (seen.hit + F.greatest(F.lit(0), packed.bitwiseAND(0xFFFFFFFF) - F.greatest(seen.end, F.shiftright(packed, 32)))).alias("hit"),
        ),
        lambda seen: seen.hit,
    )
    matches = [F.struct(n.alias("n"), (-at).alias("back")) for n, at in zip(of("longest"), of("longest_at"), strict=True)]
    best = F.array_max(F.array(F.struct(F.lit(0).cast("long").alias("n"), F.lit(None).cast("long").alias("back")), *matches))
    added = {
        "n_words": of("words")[0],
        "n_hit": covered,
        "items": F.array_sort(F.array_distinct(F.concat(F.array().cast("array<string>"), *of("items")))),
        "longest_match": best.n,
        "longest_match_at": -best.back,
    }
    return result.select(*others(documents, added), *[c.alias(name) for name, c in added.items()])


def _benchmark_blocks(benchmark: DataFrame, item_id: str, item_text: str) -> Iterator[list[tuple[str, str | None]]]:
    block, held = [], 0
    rows = benchmark.select(F.coalesce(quoted(item_id).cast("string"), F.lit("")), quoted(item_text))
    for item, text in rows.toLocalIterator():
        if block and held + len(text or "") > BENCHMARK_BLOCK_CHARS:
            yield block
            block, held = [], 0
        block.append((item, text))
        held += len(text or "")
    yield block


def _suffixes(words: Words, places: np.ndarray, size: int, fill: int) -> np.ndarray:
    """The first ``size`` words from each place as byte strings that sort like the words, ``fill`` after a text's end."""
    at = places[:, None] + np.arange(size)
    inside = at < words.first[words.text[places] + 1][:, None]
    hashes = np.full(at.shape, fill, dtype=">u8")
    hashes[inside] = words.hashes[at[inside]]
    return np.ascontiguousarray(hashes).view(f"S{8 * size}").ravel()


def _among(hashes: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Indices of the hashes that are in the sorted array ``wanted``."""
    maybe = np.zeros(1 << 20, dtype=bool)
    maybe[wanted >> np.uint64(44)] = True
    at = np.flatnonzero(maybe[hashes >> np.uint64(44)])
    found = np.minimum(np.searchsorted(wanted, hashes[at]), len(wanted) - 1)
    return at[wanted[found] == hashes[at]] if len(wanted) else at[:0]
