"""Texts rearranged for learning to fill in a missing middle.

A text is cut at two word borders, given as numbers of words. An indexable skip list over
its words finds where these borders lie: each lane skips over a fixed number of nodes of
the lane below, and a node carries how many words and how many code points it spans.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame

from .columns import quoted, text_columns

BLANKS = np.isin(np.arange(0x21), [0x20, *range(0x09, 0x0E)])
#: Nodes of a lane that one node of the lane above spans.
STRIDE = 16
PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")
COLUMNS = {"n": "bigint", "form": "string", "prefix_chars": "bigint", "middle_chars": "bigint", "output": "string"}


class WordList:
    """A text's words, each with the blanks before it, and blanks at the text's end as one more, found by rank."""

    def __init__(self, text: str):
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
        blank = (points <= 0x20) & BLANKS[np.minimum(points, 0x20)]
        last = np.ones(len(points), dtype=bool)
        last[:-1] = blank[1:] & ~blank[:-1]
        chars = np.diff(np.flatnonzero(last), prepend=-1)
        words = np.ones(len(chars), dtype=np.int64)
        self.lanes = [(words, chars)]
        while len(chars) > STRIDE:
            at = np.arange(0, len(chars), STRIDE)
            words, chars = np.add.reduceat(words, at), np.add.reduceat(chars, at)
            self.lanes.append((words, chars))
        self.n = len(self.lanes[0][0])

    def chars_before(self, rank: int) -> int:
        """Code points in the first ``rank`` words."""
        node = passed = at = 0
        for words, chars in reversed(self.lanes):
            while node < len(words) and passed + words[node] <= rank:
                passed, at, node = passed + int(words[node]), at + int(chars[node]), node + 1
            node *= STRIDE
        return at


def fill_in_middle(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", seed: int = 42, rate: int = 50, suffix_first: int = 80) -> DataFrame:
    """Documents with ``output``, the text prepared for filling in its middle, and how it was cut.

    ``rate`` percent of the texts are cut in three, chosen and cut by a hash of ``seed`` and
    the id: of these ``suffix_first`` percent have the ``form`` spm, suffix before prefix,
    and the others psm. ``n`` counts words, ``prefix_chars`` and ``middle_chars`` the code
    points of these parts. Empty and null texts and those that hold a mark stay as they
    are, with the form plain. Equal rows give equal results, and a null id counts as "".
    Existing columns of these names are replaced.
    """

    def rearranged(ids: list, texts: list) -> dict[str, list]:
        rows = [_rearranged(text or "", hashlib.sha256(f"{seed}:{i or ''}".encode()).hexdigest(), rate, suffix_first) for i, text in zip(ids, texts, strict=True)]
        return {name: [row[k] for row in rows] for k, name in enumerate(COLUMNS)}

    return text_columns(documents, [quoted(doc_id).cast("string"), quoted(text)], COLUMNS, rearranged)


def _rearranged(text: str, digest: str, rate: int, suffix_first: int) -> tuple:
    words = WordList(text)
    one, two, chosen, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or chosen % 100 >= rate or any(mark in text for mark in MARKS):
        return words.n, "plain", None, None, text
    begin, end = (words.chars_before(rank) for rank in sorted((one % (words.n + 1), two % (words.n + 1))))
    prefix, middle, suffix = text[:begin], text[begin:end], text[end:]
    if order % 100 < suffix_first:
        return words.n, "spm", begin, end - begin, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return words.n, "psm", begin, end - begin, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def restore(output: str, form: str) -> str:
    """The text that an output was made from."""
    if form == "plain":
        return output
    first, second = (SUFFIX, PREFIX) if form == "spm" else (PREFIX, SUFFIX)
    one, _, rest = output.removeprefix(first).partition(second)
    other, _, middle = rest.partition(MIDDLE)
    return other + middle + one if form == "spm" else one + middle + other
