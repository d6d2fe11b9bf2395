"""Columns computed from text columns in Arrow batches, and names that don't clash."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_columns(df: DataFrame, text: str | list[Column], kinds: dict[str, str], compute: Callable[..., dict[str, list]]) -> DataFrame:
    """``df`` with columns of the names and types ``kinds``, computed from its column ``text``.

    ``compute`` takes a list of texts, nulls included, and returns a list per column. It
    takes a list for each of several columns of text if ``text`` is a list of them.
    Columns of ``df`` that bear the name of a computed one, in any case, are replaced.
    """
    inputs = [quoted(text)] if isinstance(text, str) else text

    def batches(rows: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for columns in rows:
            columns = columns if isinstance(columns, tuple) else (columns,)
            yield pd.DataFrame(compute(*([x if isinstance(x, str) else None for x in series] for series in columns)))

    many = Iterator[tuple[pd.Series, ...]] if len(inputs) > 1 else Iterator[pd.Series]
    batches.__annotations__ = {"rows": many, "return": Iterator[pd.DataFrame]}
    computed = F.pandas_udf(batches, ", ".join(f"`{name}` {kind}" for name, kind in kinds.items()))(*inputs)
    holder = free_name(df, "computed")
    return df.withColumn(holder, computed).select(*others(df, kinds), *[F.col(holder)[n].alias(n) for n in kinds])


def quoted(name: str) -> Column:
    """The column of exactly this name, dots and blanks included."""
    return F.col("`" + name.replace("`", "``") + "`")


def others(df: DataFrame, names: Iterable[str]) -> list[Column]:
    """The columns of ``df`` that bear none of ``names``; case doesn't matter, as in Spark."""
    taken = {n.lower() for n in names}
    return [quoted(c) for c in df.columns if c.lower() not in taken]


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` bears it."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name += "_"
    return name
