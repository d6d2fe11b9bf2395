"""Hashes that stand for whole lines, so that steps comparing lines don't carry their text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schema import EVENT_FIELDS


def line_hash(fields=EVENT_FIELDS) -> Column:
    """128 bits that tell lines apart by all their fields; nulls count as values of their own.

    Spark's hash skips nulls, so which fields are null is hashed too.
    """
    nulls = F.concat(*[F.when(F.col(f).isNull(), F.lit("0")).otherwise(F.lit("1")) for f in fields])
    return F.struct(F.xxhash64(nulls, *fields).alias("a"), F.xxhash64(F.lit(1), *fields, nulls).alias("b"))
