"""Bounded samples of texts for learning, chosen by document id before any text is read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .columns import quoted

#: Characters of a sampled text, at most; of a longer one the middle is taken.
TEXT_CHARS = 20_000


def sampled_texts(documents: DataFrame, kinds: DataFrame, most: int, doc_id: str = "doc_id", text: str = "text") -> dict[int, list[str]]:
    """For each kind up to ``most`` different texts of its documents, in an order given by a hash of their ids.

    ``kinds`` has the columns doc_id and kind, an integer. Ids are drawn from it by their
    hash, about as many as wanted, so the driver and the broadcast hold no more than the
    sample. Documents without an id or text are never drawn, and a repeated id or text
    counts once. The same rows give the same sample.
    """
    ids = kinds.select("doc_id", F.col("kind").cast("int").alias("kind")).where("doc_id IS NOT NULL AND kind IS NOT NULL")
    place = F.pmod(F.xxhash64(F.lit(11), "doc_id"), F.lit(1 << 40))
    # A few more than wanted, since hashes fall by chance and some documents have no text.
    bounds = {kind: int(min(1.0, (1.2 * most + 20) / n) * (1 << 40)) for kind, n in ids.groupBy("kind").count().collect()}
    if not bounds:
        return {}
    drawn = F.coalesce(*[F.when(F.col("kind") == kind, place < bound) for kind, bound in bounds.items()])
    chosen = ids.where(drawn).select("doc_id", "kind").distinct()
    value = quoted(text)
    held = documents.select(quoted(doc_id).alias("doc_id"), F.substr(value, F.greatest(F.lit(1), F.floor((F.length(value) - TEXT_CHARS) / 2).cast("int") + 1), F.lit(TEXT_CHARS)).alias("text"))
    rows = held.join(F.broadcast(chosen), "doc_id").where("length(text) > 0").dropDuplicates(["doc_id", "kind"]).withColumn("place", place).collect()
    found: dict[int, dict[str, None]] = {kind: {} for kind in bounds}
    for row in sorted(rows, key=lambda r: (r.place, str(r.doc_id))):
        if len(found[row.kind]) < most:
            found[row.kind][row.text] = None
    return {kind: list(texts) for kind, texts in found.items()}
