"""A filter of fixed size that tells most rows apart from those with a given hash.

It keeps texts that no later step needs out of a shuffle. What it lets through may still be
a row without such a hash, so an exact join has to follow; it never stops one that has.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Slots are told by this many leading bits of a hash; the filter takes one bit for each, 8 MB.
SLOT_BITS = 26


def may_have_hash_of(rows: DataFrame, hashed: str, hashes: Column) -> Column:
    """A condition on the 64-bit ``hashes``: true wherever column ``hashed`` of ``rows`` holds the same one, and rarely elsewhere."""
    slot = F.shiftrightunsigned(F.col(hashed), 64 - SLOT_BITS)
    held = rows.select(slot.alias("slot")).select(F.shiftright("slot", 6).alias("at"), F.expr("shiftleft(1L, CAST(slot & 63L AS INT))").alias("bit"))
    packed = held.groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    bits = np.zeros(1 << (SLOT_BITS - 6), dtype=np.uint64)
    bits[packed["at"].to_numpy()] = packed["bits"].to_numpy().view(np.uint64)

    @F.pandas_udf("boolean")
    def among(values: pd.Series) -> pd.Series:
        slots = values.to_numpy().astype(np.int64).view(np.uint64) >> np.uint64(64 - SLOT_BITS)
        return pd.Series((bits[slots >> np.uint64(6)] >> (slots & np.uint64(63))) & np.uint64(1) == 1)

    return among(hashes)
