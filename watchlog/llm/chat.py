"""Conversations formatted for training, with a loss flag for every piece of text.

A template says how each role's turns are marked and whose words are learned. A
finite-state machine follows the roles and flags turns that are out of order. Control
strings inside a turn's text are broken up by backslashes, which reading takes out again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .columns import quoted

SEGMENTS = "conv_id long, turn long, in_order boolean, segments array<string>, losses array<boolean>"


@dataclass(frozen=True)
class Template:
    """Marks before and after a turn by role, the roles whose text is learned, and the roles that may follow each."""

    marks: dict[str, tuple[str, str]] = field(default_factory=lambda: {"system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")})
    #: Marks of any other role: before its name, between name and text, after the text.
    other: tuple[str, str, str] = ("<<ROLE>>", "<<TEXT>>", "<</ROLE>>")
    learned: frozenset[str] = frozenset({"assistant"})
    #: From "" a conversation begins.
    follows: dict[str, frozenset[str]] = field(default_factory=lambda: {"": frozenset({"system", "user"}), "system": frozenset({"user"}), "user": frozenset({"assistant"}), "assistant": frozenset({"user"})})

    def controls(self) -> list[str]:
        return [*(m for pair in self.marks.values() for m in pair), *self.other]

    def escape(self, text: str) -> str:
        """Text in which no control string occurs: backslashes doubled, one put into each control string."""
        starts = "|".join(re.escape(c) for c in self.controls())
        return re.sub(f"(?=(?:{starts}))(.)", r"\1\\", text.replace("\\", "\\\\"), flags=re.DOTALL)

    def turn(self, role: str, text: str) -> list[tuple[str, bool]]:
        """A turn's segments and whether each is learned."""
        if role in self.marks:
            before, after = self.marks[role]
        else:
            before, after = self.other[0] + self.escape(role) + self.other[1], self.other[2]
        return [(before, False), (self.escape(text), role in self.learned), (after, False)]

    def read(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Role and text of each turn of a formatted text."""
        at = 0
        roles = {before: (role, after) for role, (before, after) in self.marks.items()}
        while at < len(formatted):
            before = next(m for m in [*roles, self.other[0]] if formatted.startswith(m, at))
            at += len(before)
            if before in roles:
                role, after = roles[before]
            else:
                middle = formatted.index(self.other[1], at)
                role, after = unescape(formatted[at:middle]), self.other[2]
                at = middle + len(self.other[1])
            end = formatted.index(after, at)
            yield role, unescape(formatted[at:end])
            at = end + len(after)


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


def format_conversations(turns: DataFrame, template: Template | None = None) -> DataFrame:
    """One row per turn, in order within its conversation, with text segments and their loss flags.

    ``turns`` has conv_id, turn, role and text; other columns are left out. ``in_order``
    is false for a turn whose role may not follow the one before. Null texts and roles
    are empty, turns without a number come first, turns with the same number are ordered
    by role and text, and rows without a conv_id are one conversation. A conversation is
    read as a stream, so a very long one needs no more memory.
    """
    template = template or Template()
    rows = turns.select(quoted("conv_id").cast("long").alias("conv_id"), quoted("turn").cast("long").alias("turn"), quoted("role").alias("role"), quoted("text").alias("text"))
    in_order = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")

    def formatted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conversation, state = object(), ""
        for batch in batches:
            out = []
            for conv, turn, role, text in zip(*(batch[c].astype(object).where(batch[c].notna(), None) for c in batch), strict=True):
                if conv != conversation:
                    conversation, state = conv, ""
                in_order = (role or "") in template.follows.get(state, ())
                state = role or ""
                segments, losses = zip(*template.turn(role or "", text or ""), strict=True)
                out.append((conv, turn, in_order, list(segments), list(losses)))
            yield _frame(out, ["conv_id", "turn", "in_order", "segments", "losses"], ["conv_id", "turn"])

    return _with_text_ids(in_order, "conv_id", "turn").mapInPandas(formatted, SEGMENTS)


def digest_conversations(formatted: DataFrame, template: Template | None = None) -> DataFrame:
    """Per conversation, counts and SHA-256 digests of what its formatted text reads back as.

    ``formatted`` is the result of ``format_conversations``, still in its order.
    ``turns_sha256`` is over role, line break, text and line break of each turn,
    ``loss_sha256`` over all learned text; ``in_order`` tells whether all turns are.
    """
    template = template or Template()
    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, in_order boolean"

    def digested(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [part.split()[0] for part in schema.split(", ")]
        row, turns, loss = None, None, None
        encoded = lambda text: text.encode("utf-8", "surrogatepass")
        finished = lambda: [row[0], row[1], turns.hexdigest(), row[2], loss.hexdigest(), row[3], row[4]]
        frame = lambda rows: _frame(rows, names, ["conv_id"])
        for batch in batches:
            out = []
            for conv, in_order, segments, losses in zip(batch.conv_id.astype(object).where(batch.conv_id.notna(), None), batch.in_order, batch.segments, batch.losses, strict=True):
                if row is None or conv != row[0]:
                    if row is not None:
                        out.append(finished())
                    row, turns, loss = [conv, 0, 0, 0, True], hashlib.sha256(), hashlib.sha256()
                text = "".join(segments)
                for role, said in template.read(text):
                    row[1] += 1
                    turns.update(encoded(f"{role}\n{said}\n"))
                learned = "".join(unescape(s) for s, flag in zip(segments, losses, strict=True) if flag)
                loss.update(encoded(learned))
                row[2] += len(learned)
                row[3] += len(text)
                row[4] = row[4] and bool(in_order)
            if out:
                yield frame(out)
        if row is not None:
            yield frame([finished()])

    return _with_text_ids(formatted, "conv_id").mapInPandas(digested, schema)


def _with_text_ids(rows: DataFrame, *names: str) -> DataFrame:
    """Whole numbers as text: pandas would turn them into floating point beside nulls, and large ones would become equal."""
    return rows.select(*[F.col(c).cast("string").alias(c) if c in names else F.col(c) for c in rows.columns])


def _frame(rows: list, names: list[str], ids: list[str]) -> pd.DataFrame:
    columns = dict(zip(names, zip(*rows, strict=True), strict=True))
    whole = lambda values: pd.array([None if v is None else int(v) for v in values], dtype="Int64")
    return pd.DataFrame({name: whole(values) if name in ids else list(values) for name, values in columns.items()})
